"""Clinical analytics over patient, practitioner, encounter, observation and
medication_request DataFrames.

Each operator takes DataFrames and returns a lazy DataFrame; nothing here
collects data or reads the clock. Design notes that matter at scale:

* Per-patient "latest" questions use a window with a rank filter, which
  Spark plans as a partial ``WindowGroupLimit`` *before* the shuffle, or a
  hash aggregate of a struct. Either way a patient holding a large share of
  all encounters contributes only a few rows per map task to the shuffle.
* Existence questions ("never prescribed", "no encounter") are semi and anti
  joins on a pre-aggregated distinct key set, so a hot key never multiplies
  rows.
* Counts use partial (map-side) aggregation; no operator ever gathers a
  patient's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretide.functions.columns import neg_epoch_micros
from caretide.model import PATIENT
from caretide.operators.ordered import latest_at

ENCOUNTER_COLUMNS = ["id", "patient_id", "status", "encounter_date"]
OBSERVATION_COLUMNS = ["id", "patient_id", "type", "value", "unit", "recorded_at"]


def active_patients(patient: DataFrame) -> DataFrame:
    """Patients whose ``active`` flag is true; false and NULL are left out."""
    return patient.where(F.col("active")).select(*PATIENT.column_names)


def patient_encounters(encounter: DataFrame, patient_id: str) -> DataFrame:
    """One patient's encounters, oldest first, undated encounters last.

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    return (
        encounter.where(F.col("patient_id") == F.lit(patient_id))
        .select(*ENCOUNTER_COLUMNS)
        .orderBy(F.asc_nulls_last("encounter_date"))
    )


def patient_observations(observation: DataFrame, patient_id: str) -> DataFrame:
    """One patient's observations ordered by ``value`` descending *as text*.

    Values are never read as numbers ('99' sorts above '140'); Spark compares
    strings by their UTF-8 bytes, which is code-point order. Equal values are
    ordered by id and time, which also spreads a frequent value over tasks.
    """
    return (
        observation.where(F.col("patient_id") == F.lit(patient_id))
        .select(*OBSERVATION_COLUMNS)
        .orderBy(F.desc_nulls_first("value"), "id", "recorded_at")
    )


def latest_encounters_with_ties(encounter: DataFrame) -> DataFrame:
    """Every encounter at its patient's latest non-NULL date, ties kept.

    ``rank() == 1`` plans as a partial window group limit before the shuffle
    by patient, so only each map task's latest rows per patient move.
    """
    w = Window.partitionBy("patient_id").orderBy(F.desc("encounter_date"))
    return (
        encounter.where(F.col("encounter_date").isNotNull())
        .select("patient_id", "encounter_date", "status", F.rank().over(w).alias("_rank"))
        .where(F.col("_rank") == 1)
        .select("patient_id", "encounter_date", "status")
        .orderBy("patient_id")
    )


def latest_encounter(encounter: DataFrame) -> DataFrame:
    """Exactly one encounter per patient: the latest, an undated one ranking first.

    A NULL date ranks above every date (the descending NULLS FIRST order);
    among equal dates the smallest id wins. Expressed as ``min`` of a struct
    whose fields encode that order, so it is a hash aggregate with map-side
    partial aggregation: one row per patient per map task, whatever the skew.
    """
    key = F.struct(
        F.col("encounter_date").isNotNull().alias("dated"),
        neg_epoch_micros("encounter_date").alias("neg_time"),
        F.col("id").alias("id"),
        F.col("encounter_date").alias("encounter_date"),
        F.col("status").alias("status"),
    )
    return (
        encounter.groupBy("patient_id")
        .agg(F.min(key).alias("_best"))
        .select("patient_id", "_best.encounter_date", "_best.status")
        .orderBy("patient_id")
    )


def _practitioner_encounter_counts(encounter: DataFrame) -> DataFrame:
    return encounter.groupBy("patient_id").agg(F.count("practitioner_id").alias("encounter_counts"))


def repeat_encounter_counts(encounter: DataFrame) -> DataFrame:
    """Patients with more than one encounter naming a practitioner (repeats counted).

    This is the question "more than one practitioner" answered without
    DISTINCT; :func:`multi_practitioner_patients` answers it with DISTINCT.
    Sorted by patient id descending.
    """
    return (
        _practitioner_encounter_counts(encounter)
        .where(F.col("encounter_counts") > 1)
        .orderBy(F.desc("patient_id"))
    )


def repeat_encounter_patients(encounter: DataFrame) -> DataFrame:
    """The patients of :func:`repeat_encounter_counts`, ids only, unsorted."""
    return (
        _practitioner_encounter_counts(encounter)
        .where(F.col("encounter_counts") > 1)
        .select("patient_id")
    )


def multi_practitioner_patients(encounter: DataFrame) -> DataFrame:
    """Patients seen by more than one *distinct* practitioner.

    Deduplicating (patient, practitioner) first shuffles on both columns, so a
    hot patient spreads over many tasks; the second aggregate then sees at
    most one row per practitioner per patient.
    """
    pairs = (
        encounter.where(F.col("practitioner_id").isNotNull())
        .select("patient_id", "practitioner_id")
        .distinct()
    )
    return pairs.groupBy("patient_id").count().where(F.col("count") > 1).select("patient_id")


def medication_counts(medication_request: DataFrame) -> DataFrame:
    """Request rows per exact medication name, every status, repeats counted."""
    return medication_request.groupBy("medication_name").agg(F.count(F.lit(1)).alias("count"))


def top_medications(medication_request: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested medications; equal counts go by name ascending.

    Partial aggregation shrinks each map task to one row per name, and the
    order-plus-limit plans as a top-k (``TakeOrderedAndProject``).
    """
    return medication_counts(medication_request).orderBy(F.desc("count"), "medication_name").limit(k)


def non_prescribers(practitioner: DataFrame, medication_request: DataFrame) -> DataFrame:
    """Practitioners named by no medication request; NULL references match nobody."""
    prescribers = (
        medication_request.where(F.col("practitioner_id").isNotNull())
        .select(F.col("practitioner_id").alias("id"))
        .distinct()
    )
    return practitioner.select("id").join(prescribers, "id", "left_anti")


def _rounded_ratio(numerator, denominator):
    """numerator / denominator, exact, rounded half up to two decimals, as double.

    Both sides are cast to decimal(20,0) so the quotient keeps enough scale to
    round once; a zero denominator gives NULL.
    """
    q = F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.round(q, 2).cast("double")


def avg_encounters_seen(encounter: DataFrame) -> DataFrame:
    """Encounter rows per distinct patient among patients with any encounter."""
    agg = encounter.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("patients")
    )
    return agg.select(_rounded_ratio(F.col("n"), F.col("patients")).alias("avg_encounters_per_patient"))


def avg_encounters_all(encounter: DataFrame, patient: DataFrame) -> DataFrame:
    """All encounter rows divided by all distinct patient ids, two decimals.

    Two independent one-row aggregates combined through a scalar subquery; no
    join of the two tables is needed.
    """
    encounters = encounter.agg(F.count(F.lit(1))).scalar()
    patients = patient.agg(F.count_distinct("id").alias("patients"))
    return patients.select(_rounded_ratio(encounters, F.col("patients")).alias("avg_encounters_per_patient"))


def medicated_without_encounter(patient: DataFrame, encounter: DataFrame,
                                medication_request: DataFrame) -> DataFrame:
    """Patients with a medication request and no encounter, once each."""
    requested = medication_request.select(F.col("patient_id").alias("id")).distinct()
    seen = encounter.select(F.col("patient_id").alias("id")).distinct()
    return (
        patient.select("id")
        .join(requested, "id", "left_semi")
        .join(seen, "id", "left_anti")
        .distinct()
    )


def medication_status_counts(medication_request: DataFrame) -> DataFrame:
    """Requests and distinct patients per exact (medication_name, status) pair."""
    return medication_request.groupBy("medication_name", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("patient_id").alias("patients")
    )


def dedupe_observations(observation: DataFrame) -> DataFrame:
    """Observation rows received more than once collapse to one row each.

    Rows are equal only when every column is; rows sharing an id but
    differing elsewhere are all kept for the uniqueness check to report.
    """
    cols = ["id", "patient_id", "encounter_id", "type", "value", "unit", "recorded_at"]
    return observation.select(*cols).distinct()


def observation_encounter_mismatch(observation: DataFrame, encounter: DataFrame) -> DataFrame:
    """Observations whose encounter exists but belongs to another patient.

    Both sides lose their copies before the join, so the pairs are distinct
    without another aggregate and the rows of a busy encounter can be split
    over several tasks.
    """
    obs = (
        observation.where(F.col("encounter_id").isNotNull())
        .select("id", "patient_id", "encounter_id")
        .distinct()
    )
    enc = encounter.select(
        F.col("id").alias("encounter_id"), F.col("patient_id").alias("encounter_patient_id")
    ).distinct()
    return (
        obs.join(enc, "encounter_id")
        .where(F.col("patient_id") != F.col("encounter_patient_id"))
        .select("id", "patient_id", "encounter_id", "encounter_patient_id")
    )


def patient_encounter_summary(patient: DataFrame, encounter: DataFrame, observation: DataFrame,
                              medication_request: DataFrame) -> DataFrame:
    """One row per patient: encounters, date span, practitioners, observations, requests.

    Each fact table is aggregated to one row per patient on its own (with
    map-side partial aggregation) before the joins, so the joins are
    one-to-one on patient id and a busy patient never fans out.
    """
    enc = encounter.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.min("encounter_date").alias("first_encounter_at"),
        F.max("encounter_date").alias("last_encounter_at"),
        F.count_distinct("practitioner_id").alias("distinct_practitioners"),
    )
    obs = observation.groupBy("patient_id").agg(F.count_distinct("id").alias("observation_count"))
    req = medication_request.groupBy("patient_id").agg(F.count(F.lit(1)).alias("request_count"))
    base = patient.select(F.col("id"))
    out = (
        base.join(enc.withColumnRenamed("patient_id", "id"), "id", "left")
        .join(obs.withColumnRenamed("patient_id", "id"), "id", "left")
        .join(req.withColumnRenamed("patient_id", "id"), "id", "left")
    )
    return out.select(
        "id",
        F.coalesce("encounter_count", F.lit(0)).alias("encounter_count"),
        "first_encounter_at",
        "last_encounter_at",
        F.coalesce("distinct_practitioners", F.lit(0)).alias("distinct_practitioners"),
        F.coalesce("observation_count", F.lit(0)).alias("observation_count"),
        F.coalesce("request_count", F.lit(0)).alias("request_count"),
    )


def practitioner_activity(practitioner: DataFrame, encounter: DataFrame,
                          medication_request: DataFrame) -> DataFrame:
    """One row per practitioner: encounters handled, distinct patients, requests written."""
    enc = encounter.where(F.col("practitioner_id").isNotNull()).groupBy("practitioner_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )
    req = (
        medication_request.where(F.col("practitioner_id").isNotNull())
        .groupBy("practitioner_id")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    out = (
        practitioner.select("id")
        .join(enc.withColumnRenamed("practitioner_id", "id"), "id", "left")
        .join(req.withColumnRenamed("practitioner_id", "id"), "id", "left")
    )
    request_count = F.coalesce("request_count", F.lit(0))
    return out.select(
        "id",
        F.coalesce("encounter_count", F.lit(0)).alias("encounter_count"),
        F.coalesce("distinct_patients", F.lit(0)).alias("distinct_patients"),
        request_count.alias("request_count"),
        (request_count > 0).alias("prescribes"),
    )


def patient_timeline(encounter: DataFrame, observation: DataFrame, medication_request: DataFrame,
                     patient_id: str) -> DataFrame:
    """One patient's encounters, observations and requests as one time-ordered list.

    Observation rows received twice appear once (one row per observation id).
    """
    p = F.lit(patient_id)
    enc = encounter.where(F.col("patient_id") == p).select(
        F.lit("encounter").alias("kind"), F.col("id").alias("record_id"),
        F.col("encounter_date").alias("at"), F.col("status").alias("detail"),
    )
    obs = (
        observation.where(F.col("patient_id") == p)
        .groupBy("id")
        .agg(F.min("recorded_at").alias("at"), F.min("type").alias("detail"))
        .select(F.lit("observation").alias("kind"), F.col("id").alias("record_id"), "at", "detail")
    )
    req = medication_request.where(F.col("patient_id") == p).select(
        F.lit("medication_request").alias("kind"), F.col("id").alias("record_id"),
        F.col("created_at").alias("at"), F.col("medication_name").alias("detail"),
    )
    return enc.unionByName(obs).unionByName(req).orderBy(F.asc_nulls_last("at"), "kind", "record_id")


def busiest_key(df: DataFrame, key: str) -> str | None:
    """The key value with the most rows, ties to the smallest; None on empty input.

    Used to pick a default subject for the per-patient and per-person reports.
    Only one row reaches the driver.
    """
    row = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .select(key)
        .first()
    )
    return None if row is None else row[0]


def duplicate_encounters(encounter: DataFrame) -> DataFrame:
    """Encounter rows that share patient and (non-NULL) encounter time with another row.

    One row per such encounter row: id, patient_id, encounter_date and
    ``group_size``, the number of rows sharing that patient and time. The
    groups are counted with partial aggregation and joined back by key, so a
    large group is never gathered into one list.
    """
    keyed = encounter.where(F.col("encounter_date").isNotNull())
    groups = (
        keyed.groupBy("patient_id", "encounter_date")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, ["patient_id", "encounter_date"]).select(
        "id", "patient_id", "encounter_date", "group_size"
    )


def late_entries(encounter: DataFrame, days: int = 30) -> DataFrame:
    """Per encounter month: dated encounters, those entered more than ``days`` days after they
    happened, and the longest entry lag in whole days.

    Encounters lacking a date or an entry time are left out. Tells how late
    encounter feeds run, which is what a stream of encounters must tolerate.
    """
    lag = F.timestamp_diff("SECOND", F.col("encounter_date"), F.col("created_at"))
    dated = encounter.where(F.col("encounter_date").isNotNull() & F.col("created_at").isNotNull())
    return dated.groupBy(F.date_format("encounter_date", "yyyy-MM").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(lag > days * 86400).alias("late_entries"),
        F.floor(F.max(lag) / 86400).cast("bigint").alias("max_lag_days"),
    )


# Shapes of observation values, tested in this order on the stored text.
VALUE_KINDS = [
    ("numeric", r"^[0-9]+(\.[0-9]+)?$"),
    ("ratio", r"^[0-9]+/[0-9]+$"),
    ("censored", r"^[<>]=?[0-9]+(\.[0-9]+)?$"),
]


def value_kind(value: str | Column) -> Column:
    """How an observation value reads: numeric, ratio (such as 120/80), censored (such as <40),
    padded (one of those with edge spaces), empty (blank), or other."""
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v.isNull(), F.lit("missing"))
    for kind, pattern in VALUE_KINDS:
        expr = expr.when(v.rlike(pattern), F.lit(kind))
    trimmed = F.trim(v)
    padded = trimmed.rlike(VALUE_KINDS[0][1]) | trimmed.rlike(VALUE_KINDS[1][1]) | trimmed.rlike(VALUE_KINDS[2][1])
    return expr.when(trimmed == "", F.lit("empty")).when(padded, F.lit("padded")).otherwise(F.lit("other"))


def observation_value_issues(observation: DataFrame) -> DataFrame:
    """Per exact (type, unit, value kind): observation rows, with copies counted once.

    Shows how much of each observation type can be read as a number before
    any analysis relies on it.
    """
    return (
        dedupe_observations(observation)
        .groupBy("type", "unit", value_kind("value").alias("value_kind"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def request_encounters(request: DataFrame, encounter: DataFrame) -> DataFrame:
    """Each medication request with the patient's latest encounter at or before the request.

    Encounters of any status count; of several at the same time, the one with the smallest id. A
    request without one keeps its row with NULLs.
    """
    asked = request.select(F.col("id").alias("request_id"), "patient_id", F.col("created_at").alias("requested_at"))
    found = latest_at(
        asked, encounter, "patient_id", "requested_at", "encounter_date", F.struct("id", "encounter_date"), "_encounter")
    return found.select(*asked.columns, F.col("_encounter.id").alias("encounter_id"), "_encounter.encounter_date")
