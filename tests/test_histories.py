"""As-of joins, status histories, measurements, regenerated schedules and quarantine loads on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caretide.model import MODEL_TABLES, SPECS
from caretide.operators import schedule, task_history
from caretide.operators.clinical import request_encounters
from caretide.operators.measurements import observation_measurements
from caretide.operators.ordered import last_before
from caretide.plans import loads

DAY = dt.datetime(2026, 3, 1, 12)


def at(days: float) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def rows_of(spark, name, rows):
    """Rows of a model table from dicts; columns left out are NULL."""
    schema = SPECS[name].loose_schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


# Looking back


@pytest.mark.parametrize("backward,or_at", [(False, False), (True, False), (False, True)])
def test_last_value_before_each_row(spark, backward, or_at):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([None, i])) for i in rng.sample(range(500), 200)]
    table = spark.createDataFrame(rows, "k string, t int, v int")
    got = last_before(table, "k", F.expr("t div 40"), ["t"], F.col("v"), "seen", backward, or_at).collect()

    def expected(k, t):
        found = [(u, v) for j, u, v in rows if j == k and v is not None and (
            u == t and or_at or (u > t if backward else u < t))]
        return (min(found) if backward else max(found))[1] if found else None

    assert sorted((str(r.k), r.t, r.seen) for r in got) == sorted(
        ((str(k), t, expected(k, t)) for k, t, _ in rows), key=lambda r: r[:2])


def test_requests_find_the_encounter_before_them(spark):
    encounter = rows_of(spark, "encounter", [
        {"id": "e1", "patient_id": "p", "encounter_date": at(0)},
        {"id": "e3", "patient_id": "p", "encounter_date": at(2)},
        {"id": "e2", "patient_id": "p", "encounter_date": at(2)},
        {"id": "e0", "patient_id": "p"},
        {"id": "e4", "patient_id": "other", "encounter_date": at(3)},
        *({"id": f"busy{i:04}", "patient_id": "busy", "encounter_date": at(i / 24)} for i in range(1000)),
    ])
    asked = {"before all": ("p", -0.5), "same time": ("p", 0), "days later": ("p", 1.9), "tie": ("p", 2),
             "long after": ("p", 400), "undated": ("p", None), "stranger": ("nobody", 1)}
    busy = {f"r{i}": ("busy", i / 12 + 0.01) for i in range(500)}
    request = rows_of(spark, "medication_request", [
        {"id": i, "patient_id": p, "created_at": d if d is None else at(d)} for i, (p, d) in (asked | busy).items()])
    found = {r.request_id: (r.encounter_id, r.encounter_date) for r in request_encounters(request, encounter).collect()}
    assert found == {
        "before all": (None, None), "same time": ("e1", at(0)), "days later": ("e1", at(0)), "tie": ("e2", at(2)),
        "long after": ("e2", at(2)), "undated": (None, None), "stranger": (None, None),
        **{f"r{i}": (f"busy{min(2 * i, 999):04}", at(min(2 * i, 999) / 24)) for i in range(500)}}


# Readings


@pytest.mark.parametrize("value,unit,want", [
    ("72", "bpm", (72, None, "bpm")),
    (" 120/80 ", "mmHg", (120, 80, "mmHg")),
    ("120 / 80mmHg", "mmHg", (120, 80, "mmHg")),
    ("120/80 mmHg", None, (None, None, None)),
    ("98.6", "°F", (37.0, None, "°C")),
    ("98.6 °F", "°F", (37.0, None, "°C")),
    ("150 lb", "lb", (68.0388555, None, "kg")),
    ("-3", "", (-3, None, "")),
    ("<40", "mg", (None, None, "mg")), ("", "mg", (None, None, "mg")), ("N/A", "°F", (None, None, "°C")),
    ("1/2/3", "x", (None, None, "x")), ("1.", "x", (None, None, "x")), ("٣", "x", (None, None, "x")),
    ("5\n", "x", (None, None, "x")), ("%", "%", (None, None, "%")),
])
def test_values_become_numbers(spark, value, unit, want):
    row = {"id": "o", "type": "  Body   Temp ", "value": value, "unit": unit}
    [got] = observation_measurements(rows_of(spark, "observation", [row, row])).collect()
    assert got.type_name == "body temp"
    assert (got.value_1, got.value_2, got.unit_name) == tuple(
        pytest.approx(w) if isinstance(w, float) else w for w in want)


# Tasks over time


def test_history_leaves_out_repeats_and_invalid_changes(spark):
    changes = [
        (1, 7, "Not Started", 0), (2, 7, "In Progress", 1), (3, 7, "In Progress", 2), (4, 7, "Done", 3),
        (6, 7, "Not Started", 40), (5, 7, "Completed", 40), (5, 7, "Completed", 40), (8, 9, "Completed", 0)]
    feed = spark.createDataFrame(
        [(c, o, s, None, at(d), at(d + 1)) for c, o, s, d in reversed(changes)],
        "change_id long, occurrence_id long, status string, changed_by long, changed_at timestamp, received_at timestamp")
    got = task_history.occurrence_history(feed).orderBy("occurrence_id", "started_at", "change_id").collect()
    day = 86400
    assert [(r.change_id, r.previous_status, r.status, r.seconds) for r in got] == [
        (1, None, "Not Started", day), (2, "Not Started", "In Progress", 39 * day),
        (5, "In Progress", "Completed", 0), (6, "Completed", "Not Started", None), (8, None, "Completed", None)]
    last = {r.occurrence_id: r.status for r in schedule.latest_status_per_occurrence(feed).collect()}
    assert last == {r.occurrence_id: r.status for r in got if r.ended_at is None}


def test_regenerating_twice_changes_nothing(spark, sf0001):
    task = spark.read.parquet(f"{sf0001}/task.parquet")
    stored = spark.read.parquet(f"{sf0001}/task_occurrence.parquet")
    once = task_history.regenerate_occurrences(task, stored).checkpoint()
    twice = task_history.regenerate_occurrences(task, once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert schedule.occurrence_drift(task, once).where("drift = 'missing'").isEmpty()


def test_regenerating_keeps_what_was_begun(spark):
    monday = dt.date(2026, 1, 5)
    task = rows_of(spark, "task", [
        {"id": 1, "recurrence": "daily", "recurrence_count": 2, "start_date": monday},
        {"id": 2, "recurrence": "daily", "start_date": monday},
        {"id": 3, "recurrence": "yearly", "recurrence_count": 1, "start_date": monday}])
    week_later = monday + dt.timedelta(days=7)
    stored = rows_of(spark, "task_occurrence", [
        {"id": 5, "task_id": 1, "occurrence_date": monday, "status": "Not Started"},
        {"id": 6, "task_id": 1, "occurrence_date": week_later, "status": "Not Started"},
        {"id": 7, "task_id": 1, "occurrence_date": week_later, "status": "In Progress"},
        {"id": 8, "task_id": 1, "occurrence_date": week_later, "status": "Not Started", "completed_at": DAY},
        *({"id": 10 + t, "task_id": t or None, "occurrence_date": week_later, "status": "Not Started"} for t in (0, 2, 3, 4))])
    got = task_history.regenerate_occurrences(task, stored).collect()
    assert {r.id for r in got} == {5, 7, 8, 10, 12, 13, 14, 15}
    [new] = [r for r in got if r.id == 15]
    assert (new.task_id, new.occurrence_date, new.status) == (1, monday + dt.timedelta(days=1), "Not Started")


# Loads that accept row by row


def test_rejection_spreads_to_children(spark, scratch):
    tables = {
        "patient": [{"id": "good", "identifier": "1", "name": "A"}, {"id": "nameless", "identifier": "2"},
                    {"id": "good", "identifier": "1", "name": "A"}],
        "practitioner": [{"id": "d", "identifier": "same", "name": "D"}, {"id": "e", "identifier": "same", "name": "E"}],
        "encounter": [{"id": "fine", "patient_id": "good", "status": "planned"},
                      {"id": "child", "patient_id": "nameless", "status": "planned"},
                      {"id": "treated", "patient_id": "good", "practitioner_id": "d", "status": "x" * 51}],
        "observation": [{"id": i, "patient_id": "good", "encounter_id": e, "type": "t", "value": "1"}
                        for i, e in (("o1", "fine"), ("o2", "child"), ("o3", None))],
    }
    found = loads.load_accepting_rows({n: rows_of(spark, n, rows) for n, rows in tables.items()}, scratch)
    assert {(r.table_name, r.row_id): r.rules for r in found.collect()} == {
        ("patient", "nameless"): ["not_null"], ("practitioner", "d"): ["unique"], ("practitioner", "e"): ["unique"],
        ("encounter", "child"): ["foreign_key"], ("encounter", "treated"): ["foreign_key", "length"],
        ("observation", "o2"): ["foreign_key"]}
    accepted = loads.loaded_tables(spark, scratch, list(tables))
    assert {n: sorted(r.id for r in df.collect()) for n, df in accepted.items()} == {
        "patient": ["good"], "practitioner": [], "encounter": ["fine"], "observation": ["o1", "o3"]}


def test_copies_count_once_and_rows_are_written_once(spark, scratch):
    a, b = {"id": "p", "identifier": "1", "name": "A"}, {"id": "q", "identifier": "2", "name": "B"}
    tables = {"patient": rows_of(spark, "patient", [
        a, a, {**b, "address": "x"}, {**b, "telecom": "x"}, {"name": "C"}, {"name": "C"}])}
    found = loads.load_accepting_rows(tables, scratch)
    assert sorted((str(r.row_id), r.rules) for r in found.collect()) == [
        ("None", ["not_null"]), ("q", ["unique"]), ("q", ["unique"])]
    assert [r.id for r in loads.loaded_tables(spark, scratch, ["patient"])["patient"].collect()] == ["p"]
    assert {p.name for p in Path(scratch).iterdir()} == {"_broken", "batch=0", "published"}


def test_accepted_rows_pass_both_loads(spark, sf0001, scratch):
    loads.quarantine_load_tables(spark, sf0001, scratch)
    names = [t.name for t in MODEL_TABLES]
    accepted = loads.loaded_tables(spark, scratch, names)
    rejected = loads.loaded_tables(spark, scratch, [f"quarantine/{n}" for n in names])
    assert loads.clinical_load_violations(accepted).isEmpty()
    assert loads.task_load_violations(accepted).isEmpty()
    for name in names:
        raw = spark.read.parquet(f"{sf0001}/{name}.parquet").distinct()
        both = accepted[name].unionByName(rejected[f"quarantine/{name}"].drop("rules"))
        assert both.count() == raw.count() and raw.exceptAll(both).isEmpty()
