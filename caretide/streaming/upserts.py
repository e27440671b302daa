"""Keyed upsert tables for streaming results.

Structured Streaming emits, per micro-batch, the keys whose result changed
(update output mode). A ``foreachBatch`` sink appends those rows as one batch of
an append table (:func:`caretide.sources.tables.append_batch`); readers take,
per key, the rows of the highest batch. Replaying a micro-batch after a failure
replaces its batch with the same rows, so a restart from the checkpoint neither
loses nor doubles anything.

:func:`compact` bounds what readers merge as a table keeps growing: it writes
the current rows per key, up to some batch, to the sibling append table
``<table>.compacted``. Readers then take the newest snapshot plus only the
batches after it. Nothing is ever deleted, so a reader of an older state is
never disturbed, and a stopped compaction is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caretide.sources.tables import append_batch, published, read_numbered


def compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}.compacted"


def read_history(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of the batches ``before`` one, or of all, with their batch.

    They are the newest snapshot (as the last batch it covers) and the batches after it.
    """
    end = float("inf") if before is None else before
    upto = max((b for b in published(spark, compacted_dir(table_dir)) if b < end), default=None)
    if upto is None:
        return read_numbered(spark, table_dir, schema, lambda batch: batch < end)
    snapshot = read_numbered(spark, compacted_dir(table_dir), schema, lambda batch: batch == upto)
    return snapshot.unionByName(read_numbered(spark, table_dir, schema, lambda batch: upto < batch < end))


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    newest_first = Window.partitionBy(*key).orderBy(F.desc("batch"))
    return rows.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").drop("_rank", "batch")


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, key: list[str],
                before: int | None = None) -> DataFrame:
    """The current rows per key: those written by its highest batch.

    A sink that builds on earlier results reads them ``before`` its own batch, so that writing the batch again
    starts from the same rows.
    """
    return _latest(read_history(spark, table_dir, schema, before), key)


def compact(spark: SparkSession, table_dir: str, schema: T.StructType, key: list[str]) -> int | None:
    """Snapshot the current rows per key up to the second-newest batch; return that batch.

    The newest batch is left out because a stream restarting from its
    checkpoint may be rewriting it; it is merged on read like any later one.
    Returns None when there is nothing new to compact. Safe to run while the
    stream is writing.
    """
    upto = max(published(spark, table_dir), default=0) - 1
    if upto <= max(published(spark, compacted_dir(table_dir)), default=-1):
        return None
    rows = read_history(spark, table_dir, schema).where(F.col("batch") <= upto)
    append_batch(_latest(rows, key), compacted_dir(table_dir), upto)
    return upto
