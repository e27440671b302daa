"""Key generation: consecutive serial keys and fresh UUID keys.

Consecutive keys in a stated order are what a database sequence hands out.
A global ``row_number()`` window would pull every row into one task, so
instead rows are range-partitioned on the order and sorted within each
partition; each row's key is its position in its partition plus the number
of rows in all earlier partitions. Only one count per partition is gathered
(a table no larger than the partition count, broadcast back), so the work
stays spread over the cluster however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretide.functions.columns import digest_uuid
from caretide.sources.tables import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def consecutive_ids(df: DataFrame, order: list[Column], start: Column | int = 1,
                    name: str = "serial") -> DataFrame:
    """Add column ``name`` holding ``start``, ``start + 1``, ... in ``order``.

    ``order`` is a list of sort expressions (e.g. ``F.asc_nulls_last("ts")``).
    Rows equal in every sort expression are numbered in an arbitrary but
    fixed order: a per-row tag ends the range key, so a run of equal rows,
    however long, is split over range partitions like any other rows. The
    range-partitioned, sorted data is checkpointed to the shared checkpoint
    folder first, so the partition counts and the final numbering read the
    same rows even if executors are lost in between.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    keyed = [*order, F.col("_tie")]
    ordered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*keyed)
        .sortWithinPartitions(*keyed)
        .drop("_tie")
        .checkpoint()
    )
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _POSITION_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (base.cast("bigint") + F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_pid", "_pos", "_off")
    )


def assign_serial_ids(df: DataFrame, order: list[Column], start: int = 1, name: str = "serial") -> DataFrame:
    """Consecutive integer keys from ``start`` in ``order``, as a serial column would give."""
    out = consecutive_ids(df, order, start, name)
    return out.select(name, *[c for c in df.columns])


def observation_serial_order() -> list[Column]:
    """Time order of observations: recorded_at (NULL last), then the other columns as tie-breakers."""
    cols = ["recorded_at", "id", "type", "value", "unit", "encounter_id", "patient_id"]
    return [F.asc_nulls_last(c) for c in cols]


def assign_uuids(df: DataFrame, key: str = "id", name: str = "new_id",
                 from_columns: list[str] | None = None) -> DataFrame:
    """Give every row a UUID key, as rows loaded without one receive.

    By default a fresh random version-4 UUID (Spark's ``uuid()``, seeded per
    query and partition, so a retried task regenerates the same values). With
    ``from_columns`` the key is a digest of those columns instead, the same
    on every run.
    """
    if from_columns:
        return df.select(key, digest_uuid(*from_columns).alias(name))
    return df.select(key, F.expr("uuid()").alias(name))
