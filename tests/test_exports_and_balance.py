"""Episodes at their limits, de-identified copies, FHIR documents and evenly spread work."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caretide.operators import balancing, care, fhir
from caretide.operators.schedule import effective_assignees, unassigned_occurrences
from caretide.plans import exports, task_jobs
from caretide.sources.tables import read_tables
from tests.test_histories import at, rows_of


def test_an_episode_ends_after_the_gap(spark):
    second = 1 / 86400
    encounter = rows_of(spark, "encounter", [
        {"id": f"e{i}", "patient_id": "p", "practitioner_id": d, "encounter_date": at(t), "status": s}
        for i, (t, d, s) in enumerate([
            (0, "a", "finished"), (0, None, "finished"), (30, "b", "in-progress"), (45, "c", "planned"),
            (60 + second, "a", "finished"), (200, "a", "Finished")])])
    observation = rows_of(spark, "observation", [
        {"id": i, "patient_id": "q", "encounter_id": e} for i, e in
        (("o1", "e0"), ("o1", "e0"), ("o2", "e2"), ("o3", "e3"), ("o4", None))])
    got = care.care_episodes(encounter, observation).orderBy("started_at").collect()
    assert [tuple(r)[1:] for r in got] == [
        (at(0), at(30), 3, 2, 2, None), (at(60 + second), at(60 + second), 1, 1, 0, 30)]


@pytest.mark.parametrize("dosage,want", [
    ("20mg twice daily", 40), (" 2.5  MG at bedtime", 2.5), ("10 mg once daily", 10), ("100mg every 8 hours", 300),
    ("100mg every 0 hours", None), ("as needed", None), (None, None), ("20mg twice daily with food", None),
    ("5mg once daily\n", None), ("5  mg  every 5 hours", 24), (".5mg once daily", None), ("5.mg once daily", None),
])
def test_daily_dose(spark, dosage, want):
    [row] = spark.createDataFrame([(dosage,)], "d string").select(care.daily_milligrams(F.col("d"))).collect()
    assert row[0] == (want if want is None else pytest.approx(want))


# FHIR documents


def _documents(spark, table, rows):
    return {r.id: json.loads(r.resource) for r in fhir.fhir_resources(rows_of(spark, table, rows), table).collect()}


def test_patient_document(spark):
    got = _documents(spark, "patient", [
        {"id": "p", "identifier": "M1", "name": 'Ann "A"\nLee', "gender": " Female ", "birth_date": dt.date(1980, 2, 3),
         "address": "1 Road", "telecom": " ", "active": False},
        {"id": "bare", "gender": "F"}])
    assert got == {
        "p": {"resourceType": "Patient", "id": "p", "identifier": [{"value": "M1"}], "name": [{"text": 'Ann "A"\nLee'}],
              "active": False, "gender": "female", "birthDate": "1980-02-03", "address": [{"text": "1 Road"}]},
        "bare": {"resourceType": "Patient", "id": "bare", "gender": "unknown"}}


def test_encounter_and_request_documents(spark):
    [visit] = _documents(spark, "encounter", [
        {"id": "e", "patient_id": "p", "practitioner_id": "d", "encounter_date": at(0.5), "reason": "pain"}]).values()
    assert visit.pop("class")["code"]
    assert visit == {
        "resourceType": "Encounter", "id": "e", "status": "unknown", "subject": {"reference": "Patient/p"},
        "participant": [{"individual": {"reference": "Practitioner/d"}}], "period": {"start": "2026-03-02T00:00:00Z"},
        "reasonCode": [{"text": "pain"}]}
    [asked] = _documents(spark, "medication_request", [
        {"id": "r", "patient_id": "p", "medication_name": "X", "status": "On-Hold", "dosage": ""}]).values()
    assert asked == {
        "resourceType": "MedicationRequest", "id": "r", "status": "on-hold", "intent": "order",
        "subject": {"reference": "Patient/p"}, "medicationCodeableConcept": {"text": "X"}}


@pytest.mark.parametrize("value,unit,want", [
    ("98.6", "°F", {"valueQuantity": {"value": 98.6, "unit": "°F"}}),
    ("72 bpm", "bpm", {"valueQuantity": {"value": 72, "unit": "bpm"}}),
    ("72", None, {"valueQuantity": {"value": 72}}),
    ("120/80", "mmHg", {"valueString": "120/80 mmHg"}),
    ("120/80mmHg", "mmHg", {"valueString": "120/80mmHg"}),
    ("N/A", " ", {"valueString": "N/A"}),
    (" ", "mg", {}),
])
def test_observation_values(spark, value, unit, want):
    [got] = _documents(spark, "observation", [{"id": "o", "value": value, "unit": unit}] * 2).values()
    assert {k: v for k, v in got.items() if k.startswith("value")} == want


def test_resources_are_written_apart(spark, odd_dir, scratch):
    found = exports.export_fhir_resources(spark, odd_dir, f"{scratch}/fhir")
    counts = {r.resource_type: r["count"] for r in found.groupBy("resource_type").count().collect()}
    assert set(counts) == {t for t, _ in fhir.RESOURCES.values()}
    for resource_type, n in counts.items():
        written = spark.read.json(f"{scratch}/fhir/{resource_type}")
        assert written.count() == n == written.where(F.col("resourceType") == resource_type).count()
    assert all(f"{scratch}/fhir/" in file and file.endswith(".gz") for file in found.inputFiles())  # built once
    raw = read_tables(spark, odd_dir, exports.CLINICAL_TABLES)
    for name, (resource_type, _) in fhir.RESOURCES.items():
        ids = found.where(F.col("resource_type") == resource_type).select("id")
        assert ids.exceptAll(raw[name].select("id").distinct()).isEmpty() and ids.count() == counts[resource_type]


# De-identified copies


def test_copy_keeps_links_and_intervals_only(spark, sf0001, scratch):
    key = exports.deidentify_clinical_tables(spark, sf0001, "made up for this test", f"{scratch}/a").toPandas()
    again = exports.deidentify_clinical_tables(spark, sf0001, "made up for this test", f"{scratch}/b").toPandas()
    other = exports.deidentify_clinical_tables(spark, sf0001, "another one made up", f"{scratch}/c").toPandas()
    order = ["table_name", "row_id"]
    assert key.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert not set(key.new_id) & set(other.new_id)
    assert key.new_id.is_unique and not set(key.new_id) & set(key.row_id)
    assert key.new_id.str.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}").all()
    assert key.shift_days.dropna().between(1, 365).all() and key.shift_days.nunique() > 20
    assert (key.dropna().groupby("new_patient_id").shift_days.nunique() == 1).all()
    patients = key[key.table_name == "patient"]
    assert (patients.new_id == patients.new_patient_id).all()
    assert key[key.table_name == "practitioner"][["new_patient_id", "shift_days"]].isna().all(axis=None)

    old = read_tables(spark, sf0001, exports.CLINICAL_TABLES)
    new = {n: spark.read.parquet(f"{scratch}/a/copy/{n}") for n in old}
    assert {n: t.schema.simpleString() for n, t in new.items()} == {n: t.schema.simpleString() for n, t in old.items()}
    for parent, column in (("patient", "patient_id"), ("practitioner", "practitioner_id")):
        joined = [t["encounter"].join(t[parent], t["encounter"][column] == t[parent]["id"]).count() for t in (old, new)]
        assert joined[0] == joined[1] > 0
    joined = [t["observation"].dropDuplicates(["id"]).join(
        t["encounter"].select(F.col("id").alias("encounter_id")), "encounter_id").count() for t in (old, new)]
    assert joined[0] == joined[1] > 0
    moved = {r.row_id: (r.new_id, r.shift_days) for r in key[key.table_name == "encounter"].itertuples()}
    dates = {r.id: r.encounter_date for r in new["encounter"].collect()}
    for r in old["encounter"].collect():
        new_id, days = moved[r.id]
        assert dates[new_id] == (r.encounter_date and r.encounter_date - dt.timedelta(days=int(days)))
    names = {r.name for r in old["patient"].select("name").collect()}
    assert not names & {r.name for r in new["patient"].select("name").collect()}
    assert new["patient"].where("address is not null or telecom is not null").isEmpty()


# Evenly spread work


@pytest.mark.parametrize("people,work,busiest", [(5, 0, 3), (5, 1, 3), (7, 40, 9), (3, 5, 30), (1, 9, 2), (0, 4, 0)])
def test_loads_end_even(spark, people, work, busiest):
    rng = random.Random(people * 100 + work)
    day = dt.date(2026, 1, 1)
    held = [p for p in range(1, people + 1) for _ in range(rng.randint(0, busiest))]
    rows = [{"assigned_person_id": p, "status": "Not Started"} for p in held]
    rows += [{"status": rng.choice(["In Progress", "Done"])} for _ in range(work)]
    rows += [{"status": "Completed"}, {"assigned_person_id": 1, "status": "Completed"}]
    occurrence = rows_of(spark, "task_occurrence", [r | {"id": i, "occurrence_date": day} for i, r in enumerate(rows)])
    person = rows_of(spark, "person", [{"id": p} for p in range(1, people + 1)])
    given = balancing.assign_open_occurrences(occurrence, rows_of(spark, "task_assignment", []), person).collect()
    assert len({r.occurrence_id for r in given}) == len(given) == (work if people else 0)
    loads = Counter({p: 0 for p in range(1, people + 1)})
    loads.update(held + [r.person_id for r in given])
    for p in {r.person_id for r in given}:
        assert loads[p] <= min(loads.values()) + 1


def test_a_second_run_has_nothing_to_give(spark, sf0001, scratch):
    given = task_jobs.assign_open_occurrences(spark, sf0001, scratch)
    tables = read_tables(spark, sf0001, ["task_occurrence", "task_assignment", "person"])
    stored = spark.read.parquet(f"{scratch}/task_occurrence")
    assert given.count() > 0 and stored.count() == tables["task_occurrence"].count()
    left = unassigned_occurrences(stored, tables["task_assignment"])
    assert left.where("status != 'Completed'").isEmpty()
    assert balancing.assign_open_occurrences(stored, tables["task_assignment"], tables["person"]).isEmpty()
    who = effective_assignees(stored, tables["task_assignment"])
    assert given.join(who, ["occurrence_id", "person_id"]).count() == given.count()
