"""Numbers from the text values of observations, in one unit per kind of reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.functions.columns import plain_text
from caretide.operators.keys import consecutive_ids

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
ONE_OR_TWO_NUMBERS = rf"^({_NUMBER})(?: */ *({_NUMBER}))?\z"

KG_PER_LB = 0.45359237


def without_unit(value: Column, unit: Column) -> Column:
    """A text value without outer spaces and without the unit at its end, if it repeats the unit."""
    text = F.trim(value)
    repeats = F.endswith(text, unit) & (unit != "")
    return F.when(repeats, F.trim(F.substring(text, F.lit(1), F.char_length(text) - F.char_length(unit)))).otherwise(text)


def number_at(text: Column, place: int) -> Column:
    """The first or second number of texts such as ``72`` or ``120/80``; NULL for any other text."""
    return F.nullif(F.regexp_extract(text, ONE_OR_TWO_NUMBERS, place), F.lit("")).cast("double")


def in_standard_unit(number: Column, unit: Column) -> Column:
    """Degrees Fahrenheit as Celsius and pounds as kilograms; other numbers as they are."""
    return F.when(unit == "°F", (number - 32) * 5 / 9).when(unit == "lb", number * KG_PER_LB).otherwise(number)


def observation_measurements(observation: DataFrame) -> DataFrame:
    """One row per observation id with its reading as one or two numbers.

    A value is read when it is a number or two numbers joined by a slash, as in ``120/80``; the row's own
    unit may follow. Any other text (empty, ``N/A``, ``<40``) gives NULLs, so that the row still
    shows that something was recorded. ``type_name`` is the type in lower case with single spaces.
    A unit that does not fit the type is kept, as the type may be what is wrong.
    """
    unit = F.col("unit")
    text = without_unit(F.col("value"), unit)
    return observation.select(
        "id", "patient_id",
        plain_text("type").alias("type_name"),
        in_standard_unit(number_at(text, 1), unit).alias("value_1"),
        in_standard_unit(number_at(text, 2), unit).alias("value_2"),
        F.when(unit == "°F", "°C").when(unit == "lb", "kg").otherwise(unit).alias("unit_name"),
        "recorded_at",
    ).dropDuplicates(["id"])


def _quartile(quarters: int) -> Column:
    """A quartile from the sorted readings of a group, interpolated between the two next to its position."""
    place = quarters * (F.col("_n") - 1)
    below = F.floor(place / 4)
    value = F.max(F.when(F.col("_rank") == below, F.col("reading")))
    above = F.max(F.when(F.col("_rank") == F.ceil(place / 4), F.col("reading")))
    return value + F.max(place / 4 - below) * (above - value)


def implausible_readings(observation: DataFrame, k: float = 3) -> DataFrame:
    """Readings more than ``k`` interquartile ranges outside the middle half of their type.

    Both numbers of values such as ``120/80`` are judged, each (``part`` 1 or 2) against its own kind.
    Quartiles are exact: all readings are sorted across the cluster once, so a type that most rows
    have needs no task that holds it whole.
    """
    readings = observation_measurements(observation).select(
        "id", "type_name", "unit_name", F.expr("stack(2, 1, value_1, 2, value_2) as (part, reading)")
    ).where(F.col("reading").isNotNull())
    group = ["type_name", "part"]
    ranked = consecutive_ids(readings, [F.asc(c) for c in (*group, "reading")], name="_place")
    sizes = ranked.groupBy(*group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    quartiles = (
        ranked.join(sizes, group).withColumn("_rank", F.col("_place") - F.col("_first"))
        .groupBy(*group).agg(_quartile(1).alias("_q1"), _quartile(3).alias("_q3"))
    )
    reach = k * (F.col("_q3") - F.col("_q1"))
    limits = quartiles.select(*group, (F.col("_q1") - reach).alias("low"), (F.col("_q3") + reach).alias("high"))
    return ranked.join(limits, group).where("reading < low or reading > high").select(
        "id", "part", "type_name", "unit_name", "reading", "low", "high")
