"""Streaming jobs on small hand-built inputs: late rows, resent rows and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from caretide.model import ENCOUNTER, OBSERVATION, STATUS_CHANGE_SCHEMA, TASK, TASK_OCCURRENCE
from caretide.operators import cohorts, schedule
from caretide.streaming import jobs
from caretide.streaming.upserts import read_latest

Z = dt.timezone.utc
D = dt.date


def _arrive(spark, rows, schema, source):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _occurrences(spark):
    return spark.createDataFrame(
        [(1, 10, D(2026, 1, 5), "Not Started", None, None), (2, 10, D(2026, 1, 6), "Not Started", None, None),
         (3, 11, D(2026, 2, 1), "Completed", None, dt.datetime(2026, 2, 3, 9, tzinfo=Z))],
        TASK_OCCURRENCE.schema,
    )


def _change(cid, occ, status, changed_day, received_day):
    return (cid, occ, status, None, dt.datetime(2026, 1, changed_day, tzinfo=Z),
            dt.datetime(2026, 1, received_day, tzinfo=Z))


def test_status_changes_late_and_restart(spark, scratch):
    occ = _occurrences(spark)
    source, out = f"{scratch}/feed", f"{scratch}/out"
    first = [_change(1, 1, "Completed", 10, 10), _change(2, 2, "In Progress", 10, 10), _change(9, 3, "Done", 1, 10)]
    late = [_change(3, 1, "In Progress", 5, 20), _change(1, 1, "Completed", 10, 10)]  # an older change and a resent one
    newer = [_change(4, 1, "Not Started", 25, 26), _change(5, 99, "Completed", 25, 26)]
    _arrive(spark, first, STATUS_CHANGE_SCHEMA, source)
    _arrive(spark, late, STATUS_CHANGE_SCHEMA, source)
    _run(jobs.start_status_changes(spark, source, occ, out))
    mid = {r["id"]: r for r in jobs.status_changes_view(spark, occ, out).collect()}
    assert mid[1]["status"] == "Completed" and mid[2]["status"] == "In Progress"

    _arrive(spark, newer, STATUS_CHANGE_SCHEMA, source)
    _run(jobs.start_status_changes(spark, source, occ, out))  # restart from the checkpoint
    got = sorted(map(tuple, jobs.status_changes_view(spark, occ, out).collect()))
    feed = spark.createDataFrame(first + late + newer, STATUS_CHANGE_SCHEMA)
    want = sorted(map(tuple, schedule.apply_status_changes(occ, feed).collect()))
    assert got == want
    final = {r[0]: r for r in got}
    assert final[1][3] == "Not Started" and final[1][5] is not None  # reopened, stamp kept
    # One change has an unknown status, another names an occurrence that is not stored.
    rejected = spark.read.parquet(f"{out}/status_change_quarantine")
    assert {r["change_id"] for r in rejected.collect()} == {9, 5} and rejected.count() == 2
    upserted = read_latest(spark, f"{out}/task_occurrence", occ.schema, ["id"])
    assert {r["id"]: r["status"] for r in upserted.collect()} == {1: "Not Started", 2: "In Progress"}


def _enc(i, patient, when, created):
    return (f"e{i}", patient, None, "finished", when, None, created)


def test_cohorts_follow_late_earlier_encounters(spark, scratch):
    source, out_r, out_n = f"{scratch}/enc", f"{scratch}/ret", f"{scratch}/new"
    t = dt.datetime
    early = [_enc(1, "p1", t(2026, 3, 1, 9), t(2026, 3, 1)), _enc(2, "p1", t(2026, 3, 1, 9), t(2026, 3, 1)),
             _enc(3, "p2", t(2026, 3, 2), t(2026, 3, 2)), _enc(4, "p2", t(2026, 9, 2), t(2026, 9, 2)),
             _enc(5, "p3", None, t(2026, 3, 2))]
    late = [_enc(6, "p1", t(2026, 1, 15), t(2026, 6, 1)), _enc(7, "p2", t(2026, 9, 2, 0, 0, 1), t(2026, 9, 3))]
    _arrive(spark, early, ENCOUNTER.schema, source)
    _run(jobs.start_cohort_retention(spark, source, out_r))
    _run(jobs.start_new_patient_cohorts(spark, source, out_n))
    _arrive(spark, late, ENCOUNTER.schema, source)
    _run(jobs.start_cohort_retention(spark, source, out_r))
    _run(jobs.start_new_patient_cohorts(spark, source, out_n))
    whole = spark.createDataFrame(early + late, ENCOUNTER.schema)
    assert sorted(map(tuple, jobs.cohort_retention_view(spark, out_r).collect())) == sorted(
        map(tuple, cohorts.cohort_retention(whole).collect()))
    assert sorted(map(tuple, jobs.new_patient_cohorts_view(spark, out_n).collect())) == sorted(
        map(tuple, cohorts.new_patient_cohorts(whole).collect()))
    assert dict(map(tuple, jobs.new_patient_cohorts_view(spark, out_n).collect())) == {"2026-01": 1, "2026-03": 1}
    # The month rows themselves are written: p1 left March for January in the second batch.
    months = spark.read.parquet(f"{out_n}/new_patients/batch=*/*").orderBy("patients", "yearmonth").collect()
    assert [tuple(m) for m in months] == [("2026-01", 1), ("2026-03", 1), ("2026-03", 2)]
    retained = spark.read.parquet(f"{out_r}/retained_patients/batch=*/*").orderBy("yearmonth").collect()
    assert [tuple(m) for m in retained] == [("2026-01", 1), ("2026-03", 1)]


def test_month_rows_start_from_the_same_counts_when_a_batch_is_written_again(spark, scratch):
    source, out = f"{scratch}/enc", f"{scratch}/out"
    t = dt.datetime
    _arrive(spark, [_enc(i, f"p{i}", t(2026, 3, i), t(2026, 3, 1)) for i in range(1, 6)], ENCOUNTER.schema, source)
    _run(jobs.start_new_patient_cohorts(spark, source, out))
    _arrive(spark, [_enc(9, "p1", t(2026, 2, 1), t(2026, 6, 1)), _enc(10, "p8", t(2026, 3, 1), t(2026, 6, 1))],
            ENCOUNTER.schema, source)
    _run(jobs.start_new_patient_cohorts(spark, source, out))
    want = {"2026-02": 1, "2026-03": 5}
    assert dict(map(tuple, jobs.new_patient_cohorts_view(spark, out).collect())) == want
    # A job stopped between writing its results and recording that it did runs the batch again.
    for commit in Path(f"{out}/_checkpoints/new_patients/commits").glob("*1*"):
        commit.unlink()
    _run(jobs.start_new_patient_cohorts(spark, source, out))
    assert dict(map(tuple, jobs.new_patient_cohorts_view(spark, out).collect())) == want


def test_visits_are_stored_when_they_change(spark, scratch):
    source, out = f"{scratch}/enc", f"{scratch}/out"
    t = dt.datetime
    for rows in ([_enc(1, "p1", t(2026, 3, 1), None), _enc(2, None, t(2026, 3, 5), None), _enc(3, "p2", None, None)],
                 [_enc(4, "p1", t(2026, 3, 9), None), _enc(5, None, t(2026, 3, 5), None)],
                 [_enc(6, "p1", t(2026, 4, 1), None), _enc(7, None, t(2026, 2, 1), None)]):
        _arrive(spark, rows, ENCOUNTER.loose_schema, source)
        _run(jobs.start_cohort_retention(spark, source, out))
    stored = spark.read.parquet(f"{out}/retained_patients_visits/batch=*/*").collect()
    assert sorted(map(tuple, stored), key=str) == sorted([
        ("p1", t(2026, 3, 1), None, None, None), (None, t(2026, 3, 5), None, None, None),
        ("p1", t(2026, 3, 1), t(2026, 3, 9), t(2026, 3, 1), None),
        (None, t(2026, 2, 1), t(2026, 3, 5), t(2026, 3, 5), None)], key=str)
    assert sorted(map(tuple, jobs.cohort_retention_view(spark, out).collect())) == [("2026-02", 1), ("2026-03", 1)]


def test_a_repeated_id_moves_its_earlier_row_to_quarantine(spark, scratch):
    source, out = f"{scratch}/enc", f"{scratch}/out"
    t = dt.datetime
    people = spark.createDataFrame([("p1",), ("p2",)], "id string")
    doctors = spark.createDataFrame([], "id string")

    def arrive(*rows):
        _arrive(spark, rows, ENCOUNTER.schema, source)
        _run(jobs.start_encounter_quarantine(spark, source, people, doctors, out))

    arrive(_enc(1, "p1", t(2026, 3, 1), None), _enc(2, "p2", t(2026, 3, 1), None), _enc(3, "gone", t(2026, 3, 1), None))
    arrive(_enc(4, "p1", t(2026, 3, 2), None))
    assert {r["id"] for r in jobs.accepted_encounters_view(spark, out).collect()} == {"e1", "e2", "e4"}
    assert jobs.compact_results(spark, out) == {"encounter": 0, "encounter_quarantine": 0}
    arrive(_enc(1, "p2", t(2026, 3, 9), None), _enc(3, "p1", t(2026, 3, 9), None))
    assert {r["id"] for r in jobs.accepted_encounters_view(spark, out).collect()} == {"e2", "e4"}
    rejected = jobs.quarantined_encounters_view(spark, out).collect()
    assert sorted((r["id"], r["patient_id"], tuple(r["reasons"])) for r in rejected) == [
        ("e1", "p1", ("id_repeated",)), ("e1", "p2", ("id_repeated",)),
        ("e3", "gone", ("id_repeated", "patient_missing")), ("e3", "p1", ("id_repeated",))]


def test_observation_copies_are_written_once(spark, scratch):
    source, out = f"{scratch}/obs", f"{scratch}/out"
    t = dt.datetime(2026, 1, 1, 8)
    a = ("o1", "p1", "e1", "Heart Rate", "72", "bpm", t)
    b = ("o1", "p1", "e1", "Heart Rate", "73", "bpm", t)  # same id, different value: kept
    c = ("o2", "p1", None, "Temperature", "36.6", None, None)
    _arrive(spark, [a, c], OBSERVATION.schema, source)
    _run(jobs.start_observation_dedup(spark, source, out))
    _arrive(spark, [a, b, c], OBSERVATION.schema, source)
    _run(jobs.start_observation_dedup(spark, source, out))
    rows = sorted(map(tuple, jobs.observation_dedup_view(spark, out).collect()), key=str)
    assert rows == sorted([a, b, c], key=str)


def test_stream_materialize_never_stores_twice(spark, scratch):
    from caretide.sources.tables import append_batch

    occ_dir, source, out = f"{scratch}/occ", f"{scratch}/tasks", f"{scratch}/out"
    append_batch(_occurrences(spark), occ_dir, 0)
    tasks = [(10, "a", None, D(2026, 1, 5), "daily", 3, None, None),
             (11, "b", None, D(2026, 2, 1), "none", None, None, None)]
    more = [(12, "c", None, D(2026, 1, 31), "monthly", 2, None, None)]
    _arrive(spark, tasks, TASK.schema, source)
    _run(jobs.start_materialize_occurrences(spark, source, occ_dir, out))
    _arrive(spark, more, TASK.schema, source)
    _run(jobs.start_materialize_occurrences(spark, source, occ_dir, out))
    new = jobs.materialized_since(spark, occ_dir).collect()
    assert sorted((r["task_id"], r["occurrence_date"]) for r in new) == [
        (10, D(2026, 1, 7)), (12, D(2026, 1, 31)), (12, D(2026, 2, 28))]
    assert len({r["id"] for r in new}) == 3 and min(r["id"] for r in new) > 3


def test_upsert_table_keeps_latest_row_per_key(spark, scratch):
    from caretide.sources.tables import append_batch

    schema = "k string, v long"
    append_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), f"{scratch}/t", 0)
    append_batch(spark.createDataFrame([("a", 2)], schema), f"{scratch}/t", 1)
    append_batch(spark.createDataFrame([("a", 3)], schema), f"{scratch}/t", 1)  # a replayed batch replaces itself
    got = dict(map(tuple, read_latest(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema, ["k"]).collect()))
    assert got == {"a": 3, "b": 1}


def test_compacted_upsert_table_reads_the_same(spark, scratch):
    from caretide.sources.tables import append_batch, read_append_table
    from caretide.streaming.upserts import compact, compacted_dir

    schema = spark.createDataFrame([], "k string, v long").schema
    table = f"{scratch}/t"
    plain = f"{scratch}/plain"
    batches = [[("a", 1), ("b", 1), ("c", 1)], [("a", 2)], [("b", 3), ("d", 3)], [("a", 4)], [("c", 5)]]

    def write(i):
        for t in (table, plain):
            append_batch(spark.createDataFrame(batches[i], schema), t, i)

    def latest(t):
        return dict(map(tuple, read_latest(spark, t, schema, ["k"]).collect()))

    assert compact(spark, table, schema, ["k"]) is None
    for i in range(4):
        write(i)
    assert compact(spark, table, schema, ["k"]) == 2
    assert compact(spark, table, schema, ["k"]) is None
    assert latest(table) == latest(plain) == {"a": 4, "b": 3, "c": 1, "d": 3}
    write(4)
    assert compact(spark, table, schema, ["k"]) == 3
    assert latest(table) == latest(plain) == {"a": 4, "b": 3, "c": 5, "d": 3}
    snapshot = read_append_table(spark, compacted_dir(table), schema, lambda upto: upto == 3)
    assert dict(map(tuple, snapshot.collect())) == {"a": 4, "b": 3, "c": 1, "d": 3}


def test_what_a_stopped_write_leaves_stays_unseen(spark, scratch):
    from caretide.sources.tables import append_batch, read_append_table
    from caretide.streaming.upserts import compact, compacted_dir

    schema = spark.createDataFrame([], "k string, v long").schema
    table = f"{scratch}/t"
    for i in range(3):
        append_batch(spark.createDataFrame([(f"k{i}", i), ("a", i)], schema), table, i)
    # Complete files of a snapshot and of a batch whose writer stopped before publishing them.
    spark.createDataFrame([("a", 0)], schema).write.parquet(f"{compacted_dir(table)}/batch=1/stopped")
    spark.createDataFrame([("a", 99)], schema).write.parquet(f"{table}/batch=3/stopped")
    want = {"k0": 0, "k1": 1, "k2": 2, "a": 2}
    assert dict(map(tuple, read_latest(spark, table, schema, ["k"]).collect())) == want
    assert compact(spark, table, schema, ["k"]) == 1
    assert dict(map(tuple, read_latest(spark, table, schema, ["k"]).collect())) == want
    assert read_append_table(spark, table, schema).count() == 6
