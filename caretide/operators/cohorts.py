"""First-encounter cohorts: who came back, and when.

A patient's cohort is the calendar month of their earliest dated encounter.
Retention asks whether the patient had another encounter strictly after that
first one and at most six calendar months later. That is true exactly when
the patient's *second distinct* encounter time falls in that range, so the
whole question reduces to each patient's two earliest distinct times.

Those come from ``dense_rank() <= 2`` over the patient's encounters, which
Spark plans as a partial ``WindowGroupLimit`` ahead of the shuffle: each map
task forwards at most its two earliest distinct times per patient (plus exact
ties), so a patient holding a large share of all encounters costs no more
shuffle than any other. No self-join or range join over a patient's rows is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretide.functions.columns import plus_months, yearmonth


def first_two_visits(encounter: DataFrame) -> DataFrame:
    """Per patient with a dated encounter: ``first`` and ``second`` distinct times.

    ``second`` is NULL for patients seen at a single time only.
    """
    w = Window.partitionBy("patient_id").orderBy("encounter_date")
    ranked = (
        encounter.where(F.col("encounter_date").isNotNull())
        .select("patient_id", "encounter_date", F.dense_rank().over(w).alias("_r"))
        .where(F.col("_r") <= 2)
    )
    return ranked.groupBy("patient_id").agg(
        F.min("encounter_date").alias("first"),
        F.min(F.when(F.col("_r") == 2, F.col("encounter_date"))).alias("second"),
    )


def with_retention(visits: DataFrame, months: int) -> DataFrame:
    retained = F.col("second").isNotNull() & (F.col("second") <= plus_months("first", months))
    return visits.select(
        "patient_id", yearmonth("first").alias("yearmonth"), retained.alias("retained")
    )


def cohort_retention(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Per cohort month, the patients seen again within ``months`` months of their first visit.

    A visit at exactly the first time does not count; the upper bound is
    inclusive and keeps the time of day. Months with nobody retained are absent.
    """
    flagged = with_retention(first_two_visits(encounter), months)
    return (
        flagged.where("retained")
        .groupBy("yearmonth")
        .agg(F.count(F.lit(1)).alias("retained_patients"))
        .orderBy("yearmonth")
    )


def cohort_retention_rate(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Per cohort month: cohort size, patients retained and the retained share."""
    flagged = with_retention(first_two_visits(encounter), months)
    return (
        flagged.groupBy("yearmonth")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count_if(F.col("retained")).alias("retained_patients"),
        )
        .select(
            "yearmonth", "cohort_size", "retained_patients",
            (F.col("retained_patients") / F.col("cohort_size")).alias("retention_rate"),
        )
        .orderBy("yearmonth")
    )


def approx_cohort_retention(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Cohort retention as an estimate column.

    Retention needs one row per patient first, and counting those rows exactly
    is cheaper than any sketch, so the estimates are the exact counts.
    """
    return cohort_retention(encounter, months).select(
        "yearmonth", F.col("retained_patients").cast("double").alias("retained_patients_est"))


def cohort_long_span(encounter: DataFrame, months: int = 6) -> DataFrame:
    """Per first-visit month, patients whose last visit *date* is more than ``months`` months
    after their first.

    Dates only (time dropped). ``add_months`` keeps the day number clamped to
    the month's end, so Aug 31 plus six months is the end of February. A pure
    aggregate: min and max per patient with map-side partial aggregation.
    """
    spans = (
        encounter.where(F.col("encounter_date").isNotNull())
        .select("patient_id", F.to_date("encounter_date").alias("d"))
        .groupBy("patient_id")
        .agg(F.min("d").alias("first"), F.max("d").alias("last"))
    )
    return (
        spans.where(F.col("last") > F.add_months("first", months))
        .groupBy(yearmonth("first").alias("yearmonth"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def new_patient_cohorts(encounter: DataFrame) -> DataFrame:
    """Per month, the patients whose earliest dated encounter falls in it."""
    firsts = (
        encounter.where(F.col("encounter_date").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("encounter_date").alias("first"))
    )
    return firsts.groupBy(yearmonth("first").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("new_patients")
    )
