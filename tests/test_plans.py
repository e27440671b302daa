"""Plan checks: no Python UDFs, no nested-loop or cartesian joins, filters reach the scan."""

from __future__ import annotations

import pytest

from caretide.plans import clinical_reports, integrity_reports, task_reports

JOBS = [
    (clinical_reports, n) for n in (
        "active_patients", "latest_encounters_with_ties", "latest_encounter", "repeat_encounter_counts",
        "multi_practitioner_patients", "top_medications", "non_prescribers", "avg_encounters_seen",
        "medicated_without_encounter", "cohort_long_span", "cohort_retention", "cohort_retention_rate",
        "patient_encounter_summary", "practitioner_activity", "observation_encounter_mismatch",
        "duplicate_encounters",
    )
] + [
    (task_reports, n) for n in (
        "expand_occurrences", "occurrences_bounded", "stamp_completion", "effective_assignees",
        "person_workload", "unassigned_occurrences", "assignment_overlaps", "occurrence_drift",
        "task_status_summary", "latest_status_per_occurrence", "overdue_occurrences",
    )
] + [(integrity_reports, n) for n in ("check_unique", "check_foreign_key", "integrity_report")]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_and_no_all_pairs_joins(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"


def test_patient_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(clinical_reports.patient_encounters(spark, sf0001))
    assert "PushedFilters: [IsNotNull(patient_id), EqualTo(patient_id," in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(clinical_reports.top_medications(spark, sf0001))
    assert "ReadSchema: struct<medication_name:string>" in plan


def test_latest_ties_limit_before_the_shuffle(spark, sf0001):
    plan = _plan(clinical_reports.latest_encounters_with_ties(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_far_off_dates_leave_other_windows_alone(spark):
    import datetime as dt

    from caretide.operators import schedule

    day = dt.date
    columns = "id long, task_id long, person_id long, assigned_from date, assigned_to date"
    near = [(1, 1, 1, day(2026, 1, 5), None), (2, 1, 2, day(2026, 2, 1), day(2026, 3, 1)),
            (3, 2, 1, day(2026, 1, 1), None)]
    spans = "task_id long, _first date, _last date"
    known = [(1, day(2026, 1, 1), day(2026, 3, 31)), (2, day(2026, 1, 1), day(2026, 1, 31))]
    months = schedule._window_months(
        spark.createDataFrame([*near, (4, 3, 1, day(2026, 1, 1), day(9999, 1, 1))], columns),
        spark.createDataFrame([*known, (3, day(2026, 1, 1), day(9999, 1, 1))], spans))
    assert months.where("task_id < 3").count() == 3 + 2 + 1
    pairs = schedule.assignment_overlaps(spark.createDataFrame(near, columns)).collect()
    assert [tuple(r) for r in pairs] == [(1, 1, 2, False)]


def test_stored_ids_stay_out_of_the_driver(spark, sf0001):
    from caretide.operators import schedule
    from caretide.sources.tables import read_table

    rejected = schedule.rejected_changes(
        read_table(spark, sf0001, "status_change"), read_table(spark, sf0001, "task_occurrence"))
    assert "Broadcast" not in _plan(rejected)
