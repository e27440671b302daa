"""Looking back along a key's history: the last value before each row, and as-of joins.

A window over a key puts the whole history of that key into one task, and a single busy
patient can hold a third of all rows. Here a history is cut into parts (days, say). Within a
part, a window finds the last value; a second window looks over one summary row per part to
carry values from part to part. No task holds more than one part or one summary a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, key: str, part: Column, order: list[str], value: Column, name: str,
                backward: bool = False, or_at: bool = False) -> DataFrame:
    """``rows`` with column ``name``: the last non-NULL ``value`` before each row of the same ``key``.

    ``order`` names the columns that rows follow each other by. ``part`` cuts histories into parts and must
    never fall as ``order`` grows. ``backward`` looks for the next value instead, and ``or_at``
    lets a row's own value count. Rows with a NULL key form one history.
    """
    direction = F.desc_nulls_last if backward else F.asc_nulls_first
    end = Window.currentRow if or_at else -1
    within = Window.partitionBy(key, "_part").orderBy(*[direction(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, end)
    across = Window.partitionBy("_key").orderBy(direction("_of_part")).rowsBetween(Window.unboundedPreceding, -1)
    valued = rows.withColumn("_part", part).withColumn("_value", value)
    outermost = F.min_by if backward else F.max_by
    parts = valued.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_of_part")).agg(
        outermost("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_closing"))
    carried = parts.select(
        "_key", "_of_part", F.last("_closing", ignorenulls=True).over(across).alias("_carried"))
    near = valued.withColumn("_near", F.last("_value", ignorenulls=True).over(within))
    return near.join(
        carried, F.col(key).eqNullSafe(F.col("_key")) & F.col("_part").eqNullSafe(F.col("_of_part")), "left"
    ).withColumn(name, F.coalesce("_near", "_carried")).select(*rows.columns, name)


def latest_at(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, value: Column,
              name: str) -> DataFrame:
    """As-of join: every row of ``left`` with the ``value`` of the latest ``right`` row at or before its time.

    Rows match on exactly the same ``key``. Among ``right`` rows of the same key and time the
    smallest value wins. ``left`` rows without a match, a time or a key keep NULL; ``right`` rows
    without a time or a key never match.
    """
    facts = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).groupBy(
        F.col(key), F.col(right_time).alias("_time")).agg(F.min(value).alias("_fact"))
    asked = left.select(F.col(key), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"))
    timed = F.col(key).isNotNull() & F.col("_time").isNotNull()
    both = facts.withColumn("_asks", F.lit(0)).unionByName(
        asked.where(timed).withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    matched = last_before(both, key, F.to_date("_time"), ["_time", "_asks"], F.col("_fact"), name, or_at=True)
    unmatched = asked.where(~timed).select("_row", F.lit(None).cast(both.schema["_fact"].dataType).alias(name))
    return matched.where("_asks = 1").select("_row", name).unionByName(unmatched).select("_row.*", name)
