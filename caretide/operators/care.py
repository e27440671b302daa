"""Care over time: episodes of visits, and what each patient takes now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.functions.columns import plain_text
from caretide.operators.ordered import last_before

VISIT_STATUSES = ("finished", "in-progress")
_MICROS_PER_DAY = 86_400_000_000

_DOSE = r"^([0-9]+(?:\.[0-9]+)?) ?mg (?:(once daily|at bedtime)|(twice daily)|every ([0-9]+) hours)\z"


def care_episodes(encounter: DataFrame, observation: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per episode of care: a patient's visits with at most ``gap_days`` between one and the next.

    Visits are dated encounters that are finished or in progress. ``observations`` counts those
    recorded under the episode's visits, copies once. ``days_since_last`` is the time since the patient's
    episode before, in full days, and NULL for the first.
    """
    visits = encounter.where(F.col("encounter_date").isNotNull() & F.col("status").isin(*VISIT_STATUSES)).select(
        "id", "patient_id", "practitioner_id", "encounter_date")
    day, order = F.to_date("encounter_date"), ["encounter_date", "id"]
    following = last_before(visits, "patient_id", day, order, F.col("encounter_date"), "_before")
    gap = F.timestamp_diff("MICROSECOND", F.col("_before"), F.col("encounter_date"))
    opening = F.when(F.col("_gap").isNull() | (F.col("_gap") > gap_days * _MICROS_PER_DAY), F.col("encounter_date"))
    placed = last_before(following.withColumn("_gap", gap), "patient_id", day, order, opening, "started_at", or_at=True)
    # a long stay can hold a large share of all observations, so they are counted before they meet the visits
    recorded = observation.where(F.col("encounter_id").isNotNull()).select("id", "encounter_id").distinct().groupBy(
        F.col("encounter_id").alias("_visit")).agg(F.count(F.lit(1)).alias("_recorded"))
    return placed.join(recorded, F.col("id") == F.col("_visit"), "left").groupBy("patient_id", "started_at").agg(
        F.max("encounter_date").alias("ended_at"),
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("practitioner_id").alias("practitioners"),
        F.coalesce(F.sum("_recorded"), F.lit(0)).alias("observations"),
        # only the first visit of an episode lies further than the gap from the one before it
        F.max(F.when(F.col("_gap") > gap_days * _MICROS_PER_DAY, F.expr(f"_gap div {_MICROS_PER_DAY}"))).cast("int")
        .alias("days_since_last"))


def daily_milligrams(dosage: Column) -> Column:
    """Milligrams a day from texts such as ``20mg twice daily`` or ``5 mg every 8 hours``; NULL for any other."""
    text = plain_text(dosage)
    amount = F.nullif(F.regexp_extract(text, _DOSE, 1), F.lit("")).cast("double")
    hours = F.nullif(F.regexp_extract(text, _DOSE, 4), F.lit("")).cast("double")
    times = F.when(F.regexp_extract(text, _DOSE, 2) != "", 1.0).when(
        F.regexp_extract(text, _DOSE, 3) != "", 2.0).when(hours > 0, F.try_divide(F.lit(24.0), hours))
    return amount * times


def current_medications(request: DataFrame) -> DataFrame:
    """One row per patient and medication with an active request: requests, prescribers and total daily dose.

    Names are compared in lower case with single spaces. ``daily_mg`` adds up the doses that can
    be read; ``unreadable`` counts the requests whose dose cannot.
    """
    active = request.where("status = 'active'").select(
        "patient_id", plain_text("medication_name").alias("medication"), "practitioner_id",
        daily_milligrams(F.col("dosage")).alias("_mg"))
    return active.groupBy("patient_id", "medication").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("practitioner_id").alias("prescribers"),
        F.sum("_mg").alias("daily_mg"),
        F.count_if(F.col("_mg").isNull()).alias("unreadable"))
