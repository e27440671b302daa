"""Runnable clinical reports: each job reads the clinical tables from a root
folder and returns the answer as a DataFrame.

Jobs that need a subject (a patient) pick the busiest one by default, which
is also the costliest case for a per-patient query. Beside each job sits
reference SQL that states the same answer over tables registered under their
own names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretide.operators import care, clinical, cohorts, measurements, sketches
from caretide.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


ACTIVE_PATIENTS_SQL = """
SELECT id, identifier, name, gender, birth_date, address, telecom, active, created_at
FROM patient WHERE active
"""


def active_patients(spark: SparkSession, root: str) -> DataFrame:
    """All patients whose active flag is true."""
    return clinical.active_patients(_t(spark, root, "patient"))


BUSIEST_ENCOUNTER_PATIENT_SQL = """
(SELECT patient_id FROM encounter WHERE patient_id IS NOT NULL
 GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)
"""

PATIENT_ENCOUNTERS_SQL = f"""
SELECT id, patient_id, status, encounter_date FROM encounter
WHERE patient_id = {BUSIEST_ENCOUNTER_PATIENT_SQL}
ORDER BY encounter_date ASC NULLS LAST
"""


def patient_encounters(spark: SparkSession, root: str, patient_id: str | None = None) -> DataFrame:
    """One patient's encounters, oldest first; by default the patient with the most encounters."""
    encounter = _t(spark, root, "encounter")
    if patient_id is None:
        patient_id = clinical.busiest_key(encounter, "patient_id")
    return clinical.patient_encounters(encounter, patient_id)


PATIENT_OBSERVATIONS_SQL = """
SELECT id, patient_id, type, value, unit, recorded_at FROM observation
WHERE patient_id = (SELECT patient_id FROM observation WHERE patient_id IS NOT NULL
                    GROUP BY patient_id ORDER BY count(*) DESC, patient_id LIMIT 1)
ORDER BY value DESC NULLS FIRST
"""


def patient_observations(spark: SparkSession, root: str, patient_id: str | None = None) -> DataFrame:
    """One patient's observations by value descending as text; by default the most observed patient."""
    observation = _t(spark, root, "observation")
    if patient_id is None:
        patient_id = clinical.busiest_key(observation, "patient_id")
    return clinical.patient_observations(observation, patient_id)


LATEST_ENCOUNTERS_WITH_TIES_SQL = """
SELECT e.patient_id, e.encounter_date, e.status
FROM encounter e
JOIN (SELECT patient_id, max(encounter_date) AS m FROM encounter GROUP BY patient_id) x
  ON e.patient_id = x.patient_id AND e.encounter_date = x.m
ORDER BY e.patient_id
"""


def latest_encounters_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's encounters at their latest date, ties kept."""
    return clinical.latest_encounters_with_ties(_t(spark, root, "encounter"))


LATEST_ENCOUNTER_SQL = """
SELECT patient_id, encounter_date, status FROM (
  SELECT patient_id, encounter_date, status,
         row_number() OVER (PARTITION BY patient_id
                            ORDER BY encounter_date DESC NULLS FIRST, id) AS rn
  FROM encounter) t
WHERE rn = 1
ORDER BY patient_id
"""


def latest_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one latest encounter per patient."""
    return clinical.latest_encounter(_t(spark, root, "encounter"))


REPEAT_ENCOUNTER_COUNTS_SQL = """
SELECT patient_id, count(practitioner_id) AS encounter_counts
FROM encounter GROUP BY patient_id HAVING count(practitioner_id) > 1
ORDER BY patient_id DESC
"""


def repeat_encounter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Patients with more than one encounter naming a practitioner, with the count."""
    return clinical.repeat_encounter_counts(_t(spark, root, "encounter"))


REPEAT_ENCOUNTER_PATIENTS_SQL = """
SELECT patient_id FROM encounter GROUP BY patient_id HAVING count(practitioner_id) > 1
"""


def repeat_encounter_patients(spark: SparkSession, root: str) -> DataFrame:
    """Ids of patients with more than one encounter naming a practitioner."""
    return clinical.repeat_encounter_patients(_t(spark, root, "encounter"))


MULTI_PRACTITIONER_PATIENTS_SQL = """
SELECT patient_id FROM encounter GROUP BY patient_id HAVING count(DISTINCT practitioner_id) > 1
"""


def multi_practitioner_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients seen by more than one distinct practitioner."""
    return clinical.multi_practitioner_patients(_t(spark, root, "encounter"))


TOP_MEDICATIONS_SQL = """
SELECT medication_name, count(*) AS count FROM medication_request
GROUP BY medication_name ORDER BY count DESC, medication_name LIMIT 3
"""


def top_medications(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most requested medications with their request counts."""
    return clinical.top_medications(_t(spark, root, "medication_request"), k)


NON_PRESCRIBERS_SQL = """
SELECT id FROM practitioner p
WHERE NOT EXISTS (SELECT 1 FROM medication_request m WHERE m.practitioner_id = p.id)
"""


def non_prescribers(spark: SparkSession, root: str) -> DataFrame:
    """Practitioners who never appear on a medication request."""
    return clinical.non_prescribers(_t(spark, root, "practitioner"), _t(spark, root, "medication_request"))


# Rounded half up to two places with integer arithmetic: floor((200a + b) / 2b) / 100.
AVG_ENCOUNTERS_SEEN_SQL = """
SELECT CASE WHEN b = 0 THEN NULL ELSE CAST((200 * a + b) // (2 * b) AS DOUBLE) / 100 END
       AS avg_encounters_per_patient
FROM (SELECT count(*) AS a, count(DISTINCT patient_id) AS b FROM encounter) t
"""


def avg_encounters_seen(spark: SparkSession, root: str) -> DataFrame:
    """Average encounters per patient among patients with any encounter."""
    return clinical.avg_encounters_seen(_t(spark, root, "encounter"))


AVG_ENCOUNTERS_ALL_SQL = """
SELECT CASE WHEN b = 0 THEN NULL ELSE CAST((200 * a + b) // (2 * b) AS DOUBLE) / 100 END
       AS avg_encounters_per_patient
FROM (SELECT (SELECT count(*) FROM encounter) AS a,
             (SELECT count(DISTINCT id) FROM patient) AS b) t
"""


def avg_encounters_all(spark: SparkSession, root: str) -> DataFrame:
    """Average encounters per patient over every patient in the patient table."""
    return clinical.avg_encounters_all(_t(spark, root, "encounter"), _t(spark, root, "patient"))


MEDICATED_WITHOUT_ENCOUNTER_SQL = """
SELECT DISTINCT p.id FROM patient p
WHERE EXISTS (SELECT 1 FROM medication_request m WHERE m.patient_id = p.id)
  AND NOT EXISTS (SELECT 1 FROM encounter e WHERE e.patient_id = p.id)
"""


def medicated_without_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Patients with a medication request and no encounter at all."""
    return clinical.medicated_without_encounter(
        _t(spark, root, "patient"), _t(spark, root, "encounter"), _t(spark, root, "medication_request")
    )


COHORT_LONG_SPAN_SQL = """
WITH s AS (
  SELECT patient_id, min(CAST(encounter_date AS DATE)) AS f, max(CAST(encounter_date AS DATE)) AS l
  FROM encounter WHERE encounter_date IS NOT NULL GROUP BY patient_id)
SELECT strftime(f, '%Y-%m') AS yearmonth, count(*) AS count
FROM s WHERE l > f + INTERVAL 6 MONTH GROUP BY 1
"""


def cohort_long_span(spark: SparkSession, root: str) -> DataFrame:
    """Per first-visit month, patients whose last visit date is over six months after their first."""
    return cohorts.cohort_long_span(_t(spark, root, "encounter"))


FIRST_VISITS_SQL = """
f AS (SELECT patient_id, min(encounter_date) AS first FROM encounter
      WHERE encounter_date IS NOT NULL GROUP BY patient_id),
r AS (SELECT DISTINCT f.patient_id FROM f JOIN encounter e
        ON e.patient_id = f.patient_id AND e.encounter_date > f.first
       AND e.encounter_date <= f.first + INTERVAL 6 MONTH)
"""

COHORT_RETENTION_SQL = f"""
WITH {FIRST_VISITS_SQL}
SELECT strftime(f.first, '%Y-%m') AS yearmonth, count(*) AS retained_patients
FROM f JOIN r ON r.patient_id = f.patient_id GROUP BY 1 ORDER BY 1
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-visit month, patients seen again within six months."""
    return cohorts.cohort_retention(_t(spark, root, "encounter"))


COHORT_RETENTION_RATE_SQL = f"""
WITH {FIRST_VISITS_SQL}
SELECT strftime(f.first, '%Y-%m') AS yearmonth, count(*) AS cohort_size,
       count(r.patient_id) AS retained_patients,
       CAST(count(r.patient_id) AS DOUBLE) / count(*) AS retention_rate
FROM f LEFT JOIN r ON r.patient_id = f.patient_id GROUP BY 1 ORDER BY 1
"""


def cohort_retention_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per first-visit month: cohort size, patients retained and the retention share."""
    return cohorts.cohort_retention_rate(_t(spark, root, "encounter"))


def approx_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention with HLL sketch estimates of the retained patients."""
    return cohorts.approx_cohort_retention(_t(spark, root, "encounter"))


PATIENT_ENCOUNTER_SUMMARY_SQL = """
SELECT p.id, coalesce(e.n, 0) AS encounter_count, e.f AS first_encounter_at, e.l AS last_encounter_at,
       coalesce(e.d, 0) AS distinct_practitioners, coalesce(o.n, 0) AS observation_count,
       coalesce(m.n, 0) AS request_count
FROM patient p
LEFT JOIN (SELECT patient_id, count(*) AS n, min(encounter_date) AS f, max(encounter_date) AS l,
                  count(DISTINCT practitioner_id) AS d FROM encounter GROUP BY patient_id) e
  ON e.patient_id = p.id
LEFT JOIN (SELECT patient_id, count(DISTINCT id) AS n FROM observation GROUP BY patient_id) o
  ON o.patient_id = p.id
LEFT JOIN (SELECT patient_id, count(*) AS n FROM medication_request GROUP BY patient_id) m
  ON m.patient_id = p.id
"""


def patient_encounter_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per patient summarising encounters, practitioners, observations and requests."""
    return clinical.patient_encounter_summary(
        _t(spark, root, "patient"), _t(spark, root, "encounter"),
        _t(spark, root, "observation"), _t(spark, root, "medication_request"),
    )


PRACTITIONER_ACTIVITY_SQL = """
SELECT p.id, coalesce(e.n, 0) AS encounter_count, coalesce(e.d, 0) AS distinct_patients,
       coalesce(m.n, 0) AS request_count, coalesce(m.n, 0) > 0 AS prescribes
FROM practitioner p
LEFT JOIN (SELECT practitioner_id, count(*) AS n, count(DISTINCT patient_id) AS d
           FROM encounter GROUP BY practitioner_id) e ON e.practitioner_id = p.id
LEFT JOIN (SELECT practitioner_id, count(*) AS n FROM medication_request
           GROUP BY practitioner_id) m ON m.practitioner_id = p.id
"""


def practitioner_activity(spark: SparkSession, root: str) -> DataFrame:
    """One row per practitioner: encounters, distinct patients, requests written."""
    return clinical.practitioner_activity(
        _t(spark, root, "practitioner"), _t(spark, root, "encounter"), _t(spark, root, "medication_request")
    )


MEDICATION_STATUS_COUNTS_SQL = """
SELECT medication_name, status, count(*) AS requests, count(DISTINCT patient_id) AS patients
FROM medication_request GROUP BY medication_name, status
"""


def medication_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct patients per medication name and status."""
    return clinical.medication_status_counts(_t(spark, root, "medication_request"))


PATIENT_TIMELINE_SQL = f"""
WITH p AS {BUSIEST_ENCOUNTER_PATIENT_SQL}
SELECT * FROM (
  SELECT 'encounter' AS kind, id AS record_id, encounter_date AS "at", status AS detail
  FROM encounter WHERE patient_id = (SELECT patient_id FROM p)
  UNION ALL
  SELECT 'observation', id, min(recorded_at), min(type)
  FROM observation WHERE patient_id = (SELECT patient_id FROM p) GROUP BY id
  UNION ALL
  SELECT 'medication_request', id, created_at, medication_name
  FROM medication_request WHERE patient_id = (SELECT patient_id FROM p)) t
ORDER BY "at" ASC NULLS LAST, kind, record_id
"""


def patient_timeline(spark: SparkSession, root: str, patient_id: str | None = None) -> DataFrame:
    """One patient's encounters, observations and requests in time order;
    by default the patient with the most encounters."""
    encounter = _t(spark, root, "encounter")
    if patient_id is None:
        patient_id = clinical.busiest_key(encounter, "patient_id")
    return clinical.patient_timeline(
        encounter, _t(spark, root, "observation"), _t(spark, root, "medication_request"), patient_id
    )


OBSERVATION_ENCOUNTER_MISMATCH_SQL = """
SELECT DISTINCT o.id, o.patient_id, o.encounter_id, e.patient_id AS encounter_patient_id
FROM observation o JOIN encounter e ON e.id = o.encounter_id
WHERE o.patient_id <> e.patient_id
"""


def observation_encounter_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose encounter belongs to another patient."""
    return clinical.observation_encounter_mismatch(_t(spark, root, "observation"), _t(spark, root, "encounter"))


DEDUPE_OBSERVATIONS_SQL = """
SELECT DISTINCT id, patient_id, encounter_id, type, value, unit, recorded_at FROM observation
"""


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows received more than once, collapsed to one row each."""
    return clinical.dedupe_observations(_t(spark, root, "observation"))


def approx_top_medications(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most requested medications with per-name count estimates (exact partial-aggregate counts)."""
    return sketches.approx_top_medications(_t(spark, root, "medication_request"), k)


def approx_avg_encounters_all(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per patient with an HLL sketch estimate of the distinct patients."""
    return sketches.approx_avg_encounters_all(_t(spark, root, "encounter"), _t(spark, root, "patient"))


DUPLICATE_ENCOUNTERS_SQL = """
SELECT e.id, e.patient_id, e.encounter_date, g.n AS group_size
FROM encounter e JOIN (SELECT patient_id, encounter_date, count(*) AS n FROM encounter
                       WHERE encounter_date IS NOT NULL GROUP BY patient_id, encounter_date
                       HAVING count(*) > 1) g
  ON g.patient_id = e.patient_id AND g.encounter_date = e.encounter_date
"""


def duplicate_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounter rows sharing patient and time with another row, for review before loading."""
    return clinical.duplicate_encounters(_t(spark, root, "encounter"))


LATE_ENTRY_DAYS = 30

LATE_ENTRIES_SQL = f"""
SELECT strftime(encounter_date, '%Y-%m') AS yearmonth, count(*) AS encounters,
       count(*) FILTER (WHERE epoch(created_at) - epoch(encounter_date) > {LATE_ENTRY_DAYS} * 86400) AS late_entries,
       CAST(floor(max(epoch(created_at) - epoch(encounter_date)) / 86400) AS BIGINT) AS max_lag_days
FROM encounter WHERE encounter_date IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
"""


def late_entries(spark: SparkSession, root: str, days: int = LATE_ENTRY_DAYS) -> DataFrame:
    """Per encounter month, how many encounters were entered more than 30 days late."""
    return clinical.late_entries(_t(spark, root, "encounter"), days)


OBSERVATION_VALUE_ISSUES_SQL = """
SELECT type, unit,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN regexp_full_match(value, '[0-9]+(\\.[0-9]+)?') THEN 'numeric'
            WHEN regexp_full_match(value, '[0-9]+/[0-9]+') THEN 'ratio'
            WHEN regexp_full_match(value, '[<>]=?[0-9]+(\\.[0-9]+)?') THEN 'censored'
            WHEN trim(value) = '' THEN 'empty'
            WHEN regexp_full_match(trim(value), '[0-9]+(\\.[0-9]+)?')
              OR regexp_full_match(trim(value), '[0-9]+/[0-9]+')
              OR regexp_full_match(trim(value), '[<>]=?[0-9]+(\\.[0-9]+)?') THEN 'padded'
            ELSE 'other' END AS value_kind,
       count(*) AS rows
FROM (SELECT DISTINCT * FROM observation) o
GROUP BY ALL
"""


def observation_value_issues(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows per type, unit and value kind (numeric, ratio, censored, padded, empty, other)."""
    return clinical.observation_value_issues(_t(spark, root, "observation"))


REQUEST_ENCOUNTERS_SQL = """
SELECT r.id AS request_id, r.patient_id, r.created_at AS requested_at, e.id AS encounter_id, e.encounter_date
FROM medication_request r
ASOF LEFT JOIN (SELECT patient_id, encounter_date, min(id) AS id FROM encounter
                WHERE encounter_date IS NOT NULL GROUP BY patient_id, encounter_date) e
  ON r.patient_id = e.patient_id AND r.created_at >= e.encounter_date
"""


def request_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Each medication request with the patient's latest encounter up to then."""
    return clinical.request_encounters(_t(spark, root, "medication_request"), _t(spark, root, "encounter"))


OBSERVATION_MEASUREMENTS_SQL = r"""
WITH texts AS (
  SELECT *, trim(value, ' ') AS whole FROM (SELECT DISTINCT ON (id) * FROM observation) o),
bare AS (
  SELECT *, CASE WHEN unit <> '' AND suffix(whole, unit)
                 THEN trim(left(whole, length(whole) - length(unit)), ' ') ELSE whole END AS reading FROM texts),
numbers AS (
  SELECT *, regexp_extract(reading, '^(-?[0-9]+(\.[0-9]+)?)( */ *(-?[0-9]+(\.[0-9]+)?))?$', 1) AS a,
            regexp_extract(reading, '^(-?[0-9]+(\.[0-9]+)?)( */ *(-?[0-9]+(\.[0-9]+)?))?$', 4) AS b FROM bare),
parsed AS (SELECT *, CAST(nullif(a, '') AS DOUBLE) AS v1, CAST(nullif(b, '') AS DOUBLE) AS v2 FROM numbers)
SELECT id, patient_id, lower(regexp_replace(trim(type, ' '), ' +', ' ', 'g')) AS type_name,
       CASE unit WHEN '°F' THEN (v1 - 32) * 5 / 9 WHEN 'lb' THEN v1 * CAST(0.45359237 AS DOUBLE) ELSE v1 END AS value_1,
       CASE unit WHEN '°F' THEN (v2 - 32) * 5 / 9 WHEN 'lb' THEN v2 * CAST(0.45359237 AS DOUBLE) ELSE v2 END AS value_2,
       CASE unit WHEN '°F' THEN '°C' WHEN 'lb' THEN 'kg' ELSE unit END AS unit_name, recorded_at
FROM parsed
"""


def observation_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Observations with their readings as numbers, temperatures in °C and weights in kg."""
    return measurements.observation_measurements(_t(spark, root, "observation"))


EPISODE_GAP_DAYS = 30

CARE_EPISODES_SQL = f"""
WITH visit AS (SELECT *, lag(encounter_date) OVER (PARTITION BY patient_id ORDER BY encounter_date, id) AS before
               FROM encounter WHERE encounter_date IS NOT NULL AND status IN ('finished', 'in-progress')),
placed AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR encounter_date - before > INTERVAL {EPISODE_GAP_DAYS} DAY)
                       OVER (PARTITION BY patient_id ORDER BY encounter_date, id ROWS UNBOUNDED PRECEDING) AS episode
           FROM visit),
recorded AS (SELECT v.patient_id, v.episode, count(DISTINCT o.id) AS n
             FROM placed v JOIN observation o ON o.encounter_id = v.id GROUP BY ALL),
episodes AS (SELECT patient_id, episode, min(encounter_date) AS started_at, max(encounter_date) AS ended_at,
                    count(*) AS encounters, count(DISTINCT practitioner_id) AS practitioners
             FROM placed GROUP BY ALL)
SELECT patient_id, started_at, ended_at, encounters, practitioners, coalesce(n, 0) AS observations,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY patient_id ORDER BY episode)))
         // 86400000000 AS days_since_last
FROM episodes LEFT JOIN recorded USING (patient_id, episode)
"""


def care_episodes(spark: SparkSession, root: str, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's visits joined into episodes, a new one after 30 days without a visit."""
    return care.care_episodes(_t(spark, root, "encounter"), _t(spark, root, "observation"), gap_days)


CURRENT_MEDICATIONS_SQL = r"""
WITH active AS (
  SELECT *, lower(regexp_replace(trim(medication_name, ' '), ' +', ' ', 'g')) AS medication,
         lower(regexp_replace(trim(dosage, ' '), ' +', ' ', 'g')) AS dose
  FROM medication_request WHERE status = 'active'),
doses AS (
  SELECT *, CASE
      WHEN regexp_full_match(dose, '[0-9]+(\.[0-9]+)? ?mg (once daily|at bedtime)') THEN 1.0
      WHEN regexp_full_match(dose, '[0-9]+(\.[0-9]+)? ?mg twice daily') THEN 2.0
      WHEN regexp_full_match(dose, '[0-9]+(\.[0-9]+)? ?mg every 0*[1-9][0-9]* hours')
      THEN 24 / CAST(regexp_extract(dose, 'every ([0-9]+) hours', 1) AS DOUBLE) END
    * CAST(nullif(regexp_extract(dose, '^[0-9]+(\.[0-9]+)?'), '') AS DOUBLE) AS mg
  FROM active)
SELECT patient_id, medication, count(*) AS requests, count(DISTINCT practitioner_id) AS prescribers,
       sum(mg) AS daily_mg, count(*) FILTER (WHERE mg IS NULL) AS unreadable
FROM doses GROUP BY patient_id, medication
"""


def current_medications(spark: SparkSession, root: str) -> DataFrame:
    """What each patient takes now, with the total daily dose and the number of prescribers."""
    return care.current_medications(_t(spark, root, "medication_request"))


IMPLAUSIBLE_READINGS_SQL = f"""
WITH m AS ({OBSERVATION_MEASUREMENTS_SQL}),
readings AS (SELECT id, 1 AS part, type_name, unit_name, value_1 AS reading FROM m WHERE value_1 IS NOT NULL
             UNION ALL
             SELECT id, 2, type_name, unit_name, value_2 FROM m WHERE value_2 IS NOT NULL),
quartiles AS (SELECT type_name, part, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3
              FROM readings GROUP BY ALL)
SELECT id, part, type_name, unit_name, reading, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM readings JOIN quartiles USING (type_name, part)
WHERE reading < q1 - 3 * (q3 - q1) OR reading > q3 + 3 * (q3 - q1)
"""


def implausible_readings(spark: SparkSession, root: str, k: float = 3) -> DataFrame:
    """Readings far outside the usual range of their type, such as swapped fields or wrong units."""
    return measurements.implausible_readings(_t(spark, root, "observation"), k)
