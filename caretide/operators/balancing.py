"""Giving open work to people so that their loads end as even as they can."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretide.operators.keys import consecutive_ids
from caretide.operators.schedule import responsibilities, unassigned_occurrences


def unfinished_loads(person: DataFrame, occurrence: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per person, how many occurrences they are responsible for that are not Completed."""
    unfinished = occurrence.where(~F.col("status").eqNullSafe("Completed"))
    held = responsibilities(unfinished, assignment).where("person_id is not null").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_held"))
    return person.select(F.col("id").alias("person_id")).distinct().join(held, "person_id", "left").select(
        "person_id", F.coalesce("_held", F.lit(0)).alias("load"))


def even_level(loads: DataFrame, work: int) -> int | None:
    """The load that everyone below it can be raised to with ``work`` more pieces; NULL without people.

    Only one row per different load takes part in the running totals.
    """
    lower = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = loads.groupBy("load").agg(F.count(F.lit(1)).alias("_n")).select(
        "load", F.sum("_n").over(lower).alias("_people"), F.sum(F.col("load") * F.col("_n")).over(lower).alias("_held"))
    reached = steps.where(F.col("load") * F.col("_people") - F.col("_held") <= work)
    return reached.agg(F.max_by(F.expr(f"({work} + _held) div _people"), "load")).first()[0]


def assign_open_occurrences(occurrence: DataFrame, assignment: DataFrame, person: DataFrame) -> DataFrame:
    """A person for every unfinished occurrence that nobody is responsible for: (occurrence_id, person_id).

    Nobody who is given any ends with a load more than 1 above anybody else's. Everyone below the
    even level offers a place for each piece of work up to one above it; the lowest places are taken
    first. Places and occurrences are numbered across the cluster and meet by number. Without people
    there are no rows.
    """
    open_ = unassigned_occurrences(occurrence, assignment).where(~F.col("status").eqNullSafe("Completed"))
    numbered = consecutive_ids(open_.select(F.col("id").alias("occurrence_id")), [F.asc("occurrence_id")], name="_place")
    loads = unfinished_loads(person, occurrence, assignment).checkpoint()
    level = even_level(loads, numbered.count())
    places = loads.where(F.col("load") <= F.lit(level)).select(
        "person_id", F.explode(F.sequence(F.col("load") + 1, F.lit(level).cast("long") + 1)).alias("_level"))
    offered = consecutive_ids(places, [F.asc("_level"), F.asc("person_id")], name="_place")
    return numbered.join(offered, "_place").select("occurrence_id", "person_id")
