"""Clinical reports against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from caretide.plans import clinical_reports as R
from tests.oracle import assert_same_rows, duck, spark_rows

CASES = [
    ("active_patients", R.ACTIVE_PATIENTS_SQL),
    ("patient_encounters", R.PATIENT_ENCOUNTERS_SQL),
    ("patient_observations", R.PATIENT_OBSERVATIONS_SQL),
    ("latest_encounters_with_ties", R.LATEST_ENCOUNTERS_WITH_TIES_SQL),
    ("latest_encounter", R.LATEST_ENCOUNTER_SQL),
    ("repeat_encounter_counts", R.REPEAT_ENCOUNTER_COUNTS_SQL),
    ("repeat_encounter_patients", R.REPEAT_ENCOUNTER_PATIENTS_SQL),
    ("multi_practitioner_patients", R.MULTI_PRACTITIONER_PATIENTS_SQL),
    ("top_medications", R.TOP_MEDICATIONS_SQL),
    ("non_prescribers", R.NON_PRESCRIBERS_SQL),
    ("avg_encounters_seen", R.AVG_ENCOUNTERS_SEEN_SQL),
    ("avg_encounters_all", R.AVG_ENCOUNTERS_ALL_SQL),
    ("medicated_without_encounter", R.MEDICATED_WITHOUT_ENCOUNTER_SQL),
    ("cohort_long_span", R.COHORT_LONG_SPAN_SQL),
    ("cohort_retention", R.COHORT_RETENTION_SQL),
    ("cohort_retention_rate", R.COHORT_RETENTION_RATE_SQL),
    ("patient_encounter_summary", R.PATIENT_ENCOUNTER_SUMMARY_SQL),
    ("practitioner_activity", R.PRACTITIONER_ACTIVITY_SQL),
    ("medication_status_counts", R.MEDICATION_STATUS_COUNTS_SQL),
    ("patient_timeline", R.PATIENT_TIMELINE_SQL),
    ("observation_encounter_mismatch", R.OBSERVATION_ENCOUNTER_MISMATCH_SQL),
    ("dedupe_observations", R.DEDUPE_OBSERVATIONS_SQL),
    ("duplicate_encounters", R.DUPLICATE_ENCOUNTERS_SQL),
    ("late_entries", R.LATE_ENTRIES_SQL),
    ("observation_value_issues", R.OBSERVATION_VALUE_ISSUES_SQL),
    ("request_encounters", R.REQUEST_ENCOUNTERS_SQL),
    ("observation_measurements", R.OBSERVATION_MEASUREMENTS_SQL),
    ("care_episodes", R.CARE_EPISODES_SQL),
    ("current_medications", R.CURRENT_MEDICATIONS_SQL),
    ("implausible_readings", R.IMPLAUSIBLE_READINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(R, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(R, name)(spark, odd_dir), sql, odd_dir)


ORDERED = [
    ("patient_encounters", R.PATIENT_ENCOUNTERS_SQL, [3]),
    ("latest_encounter", R.LATEST_ENCOUNTER_SQL, [0]),
    ("repeat_encounter_counts", R.REPEAT_ENCOUNTER_COUNTS_SQL, [0]),
    ("top_medications", R.TOP_MEDICATIONS_SQL, [1, 0]),
    ("cohort_retention", R.COHORT_RETENTION_SQL, [0]),
]


@pytest.mark.parametrize("name,sql,cols", ORDERED, ids=[c[0] for c in ORDERED])
def test_sort_order(spark, sf001, name, sql, cols):
    got = spark_rows(getattr(R, name)(spark, sf001))
    want = duck(sql, sf001)
    assert [tuple(r[c] for c in cols) for r in got] == [tuple(r[c] for c in cols) for r in want]


def test_observations_sort_as_text(spark, sf001):
    rows = spark_rows(R.patient_observations(spark, sf001))
    values = [r[3] for r in rows]
    assert values == sorted(values, reverse=True)


def test_multi_practitioner_is_subset_of_repeat_patients(spark, sf001):
    multi = {r[0] for r in R.multi_practitioner_patients(spark, sf001).collect()}
    repeat = {r[0] for r in R.repeat_encounter_patients(spark, sf001).collect()}
    assert multi and multi <= repeat


def test_approx_cohort_retention_within_bound(spark, sf001):
    exact = {r[0]: r[1] for r in R.cohort_retention(spark, sf001).collect()}
    est = {r[0]: r[1] for r in R.approx_cohort_retention(spark, sf001).collect()}
    assert set(exact) == set(est)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_approx_avg_encounters_all_within_bound(spark, sf001):
    exact = duck("SELECT (SELECT count(*) FROM encounter) / (SELECT count(DISTINCT id) FROM patient)", sf001)[0][0]
    est = R.approx_avg_encounters_all(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_medications_within_bound(spark, sf001):
    exact = dict(duck("SELECT medication_name, count(*) FROM medication_request GROUP BY 1", sf001))
    kth = sorted(exact.values(), reverse=True)[2]
    got = R.approx_top_medications(spark, sf001).collect()
    assert len(got) == 3
    for name, est in got:
        assert abs(est - exact[name]) <= 0.01 * exact[name]
        assert exact[name] >= 0.98 * kth
