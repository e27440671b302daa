"""Integrity checks against their reference SQL and on hand-built faulty rows."""

from __future__ import annotations

import datetime as dt

import pytest

from caretide.model import PATIENT, TASK_ASSIGNMENT, TASK_OCCURRENCE
from caretide.operators import integrity
from caretide.operators.conform import conform_table
from caretide.plans import integrity_reports as R
from tests.oracle import assert_same_rows

CASES = [
    ("check_not_null", R.CHECK_NOT_NULL_SQL),
    ("check_length", R.CHECK_LENGTH_SQL),
    ("check_domain", R.CHECK_DOMAIN_SQL),
    ("clinical_value_warnings", R.CLINICAL_VALUE_WARNINGS_SQL),
    ("check_unique", R.CHECK_UNIQUE_SQL),
    ("check_assignment_unique", R.CHECK_ASSIGNMENT_UNIQUE_SQL),
    ("check_foreign_key", R.CHECK_FOREIGN_KEY_SQL),
    ("integrity_report", R.INTEGRITY_REPORT_SQL),
    ("delete_blockers", R.DELETE_BLOCKERS_SQL),
    ("conform_patient", R.CONFORM_PATIENT_SQL),
    ("assign_serial_ids", R.ASSIGN_SERIAL_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(R, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(R, name)(spark, odd_dir), sql, odd_dir)


def test_serial_ids_are_a_permutation(spark, sf001):
    out = R.assign_serial_ids(spark, sf001)
    n = out.count()
    serials = sorted(r[0] for r in out.select("serial").collect())
    assert serials == list(range(1, n + 1))


def test_serial_ids_do_not_depend_on_partitioning(spark, sf001):
    from caretide.operators import keys
    from caretide.sources.tables import read_table

    obs = read_table(spark, sf001, "observation")
    a = keys.assign_serial_ids(obs.repartition(3), keys.observation_serial_order())
    b = keys.assign_serial_ids(obs.repartition(11), keys.observation_serial_order())
    key = ["serial", "id", "recorded_at", "type", "value", "unit", "encounter_id", "patient_id"]
    assert sorted(map(tuple, a.select(*key).collect()), key=str) == sorted(
        map(tuple, b.select(*key).collect()), key=str)


def test_serial_ids_with_a_hot_order_value(spark):
    from pyspark.sql import functions as F

    from caretide.operators import keys

    # 40% of the rows share one order value; the rest are spread over 50.
    df = spark.range(0, 5000, numPartitions=7).select(
        "id", F.when(F.col("id") % 5 < 2, F.lit(25)).otherwise(F.col("id") % 50).alias("k")
    )
    rows = keys.assign_serial_ids(df, [F.asc("k")]).select("serial", "k", "id").collect()
    assert sorted(r["serial"] for r in rows) == list(range(1, 5001))
    by_serial = sorted(rows, key=lambda r: r["serial"])
    assert [r["k"] for r in by_serial] == sorted(r["k"] for r in rows)
    hot = [r["serial"] for r in rows if r["k"] == 25]
    assert max(hot) - min(hot) + 1 == len(hot)


def test_uuids_are_fresh_v4(spark, sf001):
    out = R.assign_uuids(spark, sf001).collect()
    ids = [r["new_id"] for r in out]
    assert len(set(ids)) == len(ids)
    for u in ids[:200]:
        assert len(u) == 36 and u[14] == "4" and u[19] in "89ab" and u == u.lower()


def test_conform_fills_only_absent_columns(spark):
    as_of = dt.datetime(2026, 1, 1)
    raw = spark.createDataFrame([("a", "MRN-1", "Ann", None)], "id string, identifier string, name string, active boolean")
    out = conform_table(raw, PATIENT, as_of).first()
    assert out["active"] is None and out["created_at"] == as_of and out["gender"] is None
    lacking = spark.createDataFrame([("MRN-2", "Bo")], "identifier string, name string")
    conformed = conform_table(lacking, PATIENT, as_of)
    row = conformed.first()
    assert row["active"] is True and len(row["id"]) == 36
    assert conformed.schema["identifier"].metadata["comment"] == "Patient identifier"
    assert conformed.columns == PATIENT.column_names


def _faulty_tables(spark):
    d = dt.date
    asg = spark.createDataFrame(
        [(1, 1, 2, d(2026, 1, 1), d(2026, 2, 28)), (2, 1, 2, d(2026, 2, 1), None),
         (3, 2, 2, None, d(2026, 12, 31)), (4, 2, 2, None, d(2026, 12, 31)), (5, 2, 1, d(2026, 1, 8), None)],
        TASK_ASSIGNMENT.schema,
    )
    occ = spark.createDataFrame(
        [(1, None, d(2026, 1, 1), "Not Started", None, None), (2, None, d(2026, 1, 1), "Done", None, None),
         (3, 1, d(2026, 1, 1), "completed", 9, None)],
        TASK_OCCURRENCE.schema,
    )
    return asg, occ


def test_unique_rules_on_faulty_rows(spark):
    asg, occ = _faulty_tables(spark)
    four = {r["row_id"] for r in integrity.unique_violations(asg, TASK_ASSIGNMENT).collect()}
    assert four == set()  # NULL parts never conflict
    three = {r["id"] for r in integrity.assignment_start_duplicates(asg).collect()}
    assert three == {3, 4}
    none = integrity.unique_violations(occ, TASK_OCCURRENCE).collect()
    assert none == []  # two NULL task ids on one date do not conflict


def test_domain_and_reference_rules_on_faulty_rows(spark):
    asg, occ = _faulty_tables(spark)
    bad = {(r["row_id"], r["value"]) for r in integrity.domain_violations(occ, TASK_OCCURRENCE).collect()}
    assert bad == {("2", "Done"), ("3", "completed")}
    person = spark.createDataFrame([(1, "A", None), (2, "B", None)], "id long, full_name string, created_at timestamp")
    missing = integrity.missing_references(occ, "assigned_person_id", person).collect()
    assert [r["id"] for r in missing] == [3]


def test_batch_rules_check_keys_against_existing_rows(spark):
    from caretide.model import ENCOUNTER, PATIENT, PRACTITIONER

    t = dt.datetime(2026, 1, 1)
    patient = spark.createDataFrame([("p1", "M1", "A", None, None, None, None, True, t)], PATIENT.schema)
    practitioner = spark.createDataFrame([("d1", "N1", "B", None, None, True, t)], PRACTITIONER.schema)
    existing = spark.createDataFrame([("e1", "p1", "d1", "finished", t, None, t)], ENCOUNTER.schema)
    batch = spark.createDataFrame(
        [("e1", "p1", None, "planned", t, None, t), ("e2", "p9", "d7", None, t, None, t),
         ("e3", "p1", "d1", "x" * 51 + "  ", t, None, t)],
        ENCOUNTER.loose_schema,
    )
    got = sorted(map(tuple, integrity.batch_violations(
        existing, batch, ENCOUNTER, {"patient": patient, "practitioner": practitioner}).collect()))
    assert got == [("foreign_key", "patient_id", "e2"), ("foreign_key", "practitioner_id", "e2"),
                   ("length", "status", "e3"), ("not_null", "status", "e2"), ("unique", "id", "e1")]


def test_digest_uuids_repeat_across_runs(spark, sf001):
    from caretide.operators import keys
    from caretide.sources.tables import read_table

    req = read_table(spark, sf001, "medication_request")
    a = dict(map(tuple, keys.assign_uuids(req, from_columns=["id", "patient_id"]).collect()))
    b = dict(map(tuple, keys.assign_uuids(req.repartition(5), from_columns=["id", "patient_id"]).collect()))
    assert a == b and all(len(v) == 36 for v in a.values())
