"""Task reports against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caretide.model import TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE
from caretide.operators import schedule
from caretide.plans import task_reports as R
from tests.oracle import assert_same_rows, duck, spark_rows

CASES = [
    ("expand_occurrences", R.EXPAND_OCCURRENCES_SQL),
    ("occurrences_monthly", R.OCCURRENCES_MONTHLY_SQL),
    ("occurrences_once", R.OCCURRENCES_ONCE_SQL),
    ("occurrences_daily", R.OCCURRENCES_DAILY_SQL),
    ("occurrences_weekly", R.OCCURRENCES_WEEKLY_SQL),
    ("occurrences_bounded", R.OCCURRENCES_BOUNDED_SQL),
    ("stamp_completion", R.STAMP_COMPLETION_SQL),
    ("stamp_mismatches", R.STAMP_MISMATCHES_SQL),
    ("person_task_history", R.PERSON_TASK_HISTORY_SQL),
    ("occurrences_in_assignment", R.OCCURRENCES_IN_ASSIGNMENT_SQL),
    ("early_completions", R.EARLY_COMPLETIONS_SQL),
    ("assignment_handovers", R.ASSIGNMENT_HANDOVERS_SQL),
    ("daily_task_progress", R.DAILY_TASK_PROGRESS_SQL),
    ("effective_assignees", R.EFFECTIVE_ASSIGNEES_SQL),
    ("person_workload", R.PERSON_WORKLOAD_SQL),
    ("unassigned_occurrences", R.UNASSIGNED_OCCURRENCES_SQL),
    ("assignment_overlaps", R.ASSIGNMENT_OVERLAPS_SQL),
    ("occurrence_drift", R.OCCURRENCE_DRIFT_SQL),
    ("task_status_summary", R.TASK_STATUS_SUMMARY_SQL),
    ("occurrences_due_between", R.OCCURRENCES_DUE_BETWEEN_SQL),
    ("latest_status_per_occurrence", R.LATEST_STATUS_PER_OCCURRENCE_SQL),
    ("person_schedule", R.PERSON_SCHEDULE_SQL),
    ("overdue_occurrences", R.OVERDUE_OCCURRENCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(R, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(R, name)(spark, odd_dir), sql, odd_dir)


def test_apply_status_changes_matches_sql(spark, sf001):
    from caretide.sources.tables import read_table

    out = schedule.apply_status_changes(read_table(spark, sf001, "task_occurrence"),
                                        read_table(spark, sf001, "status_change"))
    assert_same_rows(out, R.APPLY_STATUS_CHANGES_SQL, sf001)


def test_update_status_matches_sql(spark, sf001):
    from caretide.sources.tables import read_table

    out = schedule.update_status(read_table(spark, sf001, "task_occurrence"), R.BULK_STATUS)
    assert_same_rows(out, R.UPDATE_STATUS_SQL, sf001)


def test_schedule_sort_orders(spark, sf001):
    rows = spark_rows(R.person_schedule(spark, sf001))
    assert rows == sorted(rows, key=lambda r: (r[2], r[0]))
    due = spark_rows(R.occurrences_due_between(spark, sf001))
    assert [r[0] for r in due] == [r[0] for r in duck(R.OCCURRENCES_DUE_BETWEEN_SQL, sf001)]


# --- hand-built edge cases -------------------------------------------------

D = dt.date


def _tasks(spark):
    rows = [
        (1, "t1", None, D(2026, 1, 31), "monthly", 4, None, None),
        (2, "t2", None, D(2026, 1, 1), "weekly", 3, None, None),
        (3, "t3", None, D(2026, 1, 1), "daily", 0, None, None),
        (4, "t4", None, D(2026, 1, 1), "daily", None, D(2026, 1, 3), None),
        (5, "t5", None, D(2026, 1, 1), "none", None, None, None),
        (6, "t6", None, D(2026, 1, 1), "daily", 5, D(2026, 1, 2), None),
        (7, "t7", None, D(2026, 1, 1), "Weekly", 2, None, None),
        (8, "t8", None, D(2026, 1, 1), "none", -2, None, None),
    ]
    return spark.createDataFrame(rows, TASK.schema)


def test_expansion_edge_cases(spark):
    got = sorted((r[0], r[1]) for r in schedule.expand_occurrences(_tasks(spark)).collect())
    want = [(1, D(2026, 1, 31)), (1, D(2026, 2, 28)), (1, D(2026, 3, 31)), (1, D(2026, 4, 30)),
            (2, D(2026, 1, 1)), (2, D(2026, 1, 8)), (2, D(2026, 1, 15)), (5, D(2026, 1, 1))]
    want += [(6, D(2026, 1, d)) for d in range(1, 6)] + [(8, D(2026, 1, 1))]
    assert got == sorted(want)


def test_bounded_expansion_edge_cases(spark):
    got = sorted((r[0], r[1]) for r in schedule.occurrences_bounded(_tasks(spark), "2026-03-31").collect())
    want = [(1, D(2026, 1, 31)), (1, D(2026, 2, 28)), (1, D(2026, 3, 31)),
            (2, D(2026, 1, 1)), (2, D(2026, 1, 8)), (2, D(2026, 1, 15)),
            (4, D(2026, 1, 1)), (4, D(2026, 1, 2)), (4, D(2026, 1, 3)),
            (5, D(2026, 1, 1)), (6, D(2026, 1, 1)), (6, D(2026, 1, 2)), (8, D(2026, 1, 1))]
    assert got == sorted(want)


def test_long_series_spans_many_chunks(spark):
    rows = [(1, "long", None, D(2000, 1, 1), "daily", 5000, None, None)]
    out = schedule.expand_occurrences(spark.createDataFrame(rows, TASK.schema))
    dates = [r[1] for r in out.collect()]
    assert len(dates) == len(set(dates)) == 5000
    assert min(dates) == D(2000, 1, 1) and max(dates) == D(2000, 1, 1) + dt.timedelta(days=4999)


def _occurrences(spark):
    occ = schedule.expand_occurrences(_tasks(spark).where("id IN (1, 2)"))
    rows = sorted((r[0], r[1]) for r in occ.collect())
    data = []
    for i, (task_id, day) in enumerate(rows, start=1):
        assignee = 3 if (task_id, day) == (1, D(2026, 3, 31)) else None
        data.append((i, task_id, day, "Not Started", assignee, None))
    return spark.createDataFrame(data, TASK_OCCURRENCE.schema)


def _assignments(spark):
    rows = [
        (1, 1, 2, D(2026, 1, 1), D(2026, 2, 28)),
        (2, 1, 2, D(2026, 2, 1), None),
        (3, 2, 2, None, D(2026, 12, 31)),
        (4, 2, 1, D(2026, 1, 8), D(2026, 1, 8)),
    ]
    return spark.createDataFrame(rows, TASK_ASSIGNMENT.schema)


def test_windows_and_responsibility(spark):
    occ, asg = _occurrences(spark), _assignments(spark)
    in_windows = schedule.occurrences_in_assignment(occ, asg, 2).collect()
    assert [r["occurrence_date"] for r in in_windows] == [
        D(2026, 1, 31), D(2026, 2, 28), D(2026, 2, 28), D(2026, 3, 31), D(2026, 4, 30)]
    pairs = {(r[0], r[1]) for r in schedule.effective_assignees(occ, asg).collect()}
    by_date = {(r["task_id"], r["occurrence_date"]): r["id"] for r in occ.collect()}
    assert (by_date[(1, D(2026, 3, 31))], 3) in pairs
    assert (by_date[(2, D(2026, 1, 8))], 1) in pairs
    assert sum(1 for p in pairs if p[1] is None) == 2
    overlaps = [(r[0], r[1], r[2], r[3]) for r in schedule.assignment_overlaps(asg).collect()]
    assert overlaps == [(1, 1, 2, True)]


def test_completion_rule_is_idempotent_and_keeps_reopened_stamps(spark):
    occ = _occurrences(spark)
    done = schedule.update_status(occ, "Completed")
    again = schedule.stamp_completion(done)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, again.collect()))
    reopened = schedule.update_status(done, "In Progress").where("id = 2").first()
    assert reopened["completed_at"] == dt.datetime(2026, 2, 28)


def test_apply_status_changes_order_and_stamps(spark):
    occ = _occurrences(spark)
    z = dt.timezone.utc
    changes = spark.createDataFrame(
        [
            (1, 1, "Completed", None, dt.datetime(2026, 2, 1, tzinfo=z), dt.datetime(2026, 2, 1, tzinfo=z)),
            (2, 1, "In Progress", None, dt.datetime(2026, 3, 1, tzinfo=z), dt.datetime(2026, 3, 1, tzinfo=z)),
            (3, 2, "Completed", None, dt.datetime(2026, 3, 1, tzinfo=z), dt.datetime(2026, 3, 2, tzinfo=z)),
            (4, 2, "Not Started", None, dt.datetime(2026, 3, 1, tzinfo=z), dt.datetime(2026, 3, 2, tzinfo=z)),
            (5, 3, "Done", None, dt.datetime(2026, 3, 1, tzinfo=z), dt.datetime(2026, 3, 2, tzinfo=z)),
            (6, 99, "Completed", None, dt.datetime(2026, 3, 1, tzinfo=z), dt.datetime(2026, 3, 2, tzinfo=z)),
        ],
        "change_id long, occurrence_id long, status string, changed_by long, changed_at timestamp, "
        "received_at timestamp",
    )
    out = {r["id"]: r for r in schedule.apply_status_changes(occ, changes).collect()}
    assert out[1]["status"] == "In Progress" and out[1]["completed_at"] is not None
    assert out[2]["status"] == "Not Started" and out[2]["completed_at"] is not None
    assert out[3]["status"] == "Not Started" and out[3]["completed_at"] is None
    assert len(out) == occ.count()


def test_random_bulk_status_is_uniform_and_repeatable(spark, sf001):
    from caretide.sources.tables import read_table

    occ = read_table(spark, sf001, "task_occurrence")
    a = schedule.update_status(occ, schedule.random_status(5))
    b = schedule.update_status(occ.repartition(7), schedule.random_status(5))
    key = lambda df: sorted((r["id"], r["status"]) for r in df.collect())
    assert key(a) == key(b)
    counts = {r[0]: r[1] for r in a.groupBy("status").count().collect()}
    assert set(counts) == {"Not Started", "In Progress", "Completed"}
    assert min(counts.values()) > 0.25 * occ.count()
    done = a.where("status = 'Completed'").where(F.col("completed_at").isNull()).count()
    assert done == 0
