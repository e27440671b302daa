"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. Documents of a source that is too
small for its target are taken whole once or twice; what the target still
lacks is filled by sampling. Every document has its own odds of being taken, which grow with the
square root of its size: long documents are worth more each, but do not crowd out
the short ones. With a random number u, a document's rank is u / (1 - u) divided by its
odds, and the lowest ranks are taken until the words are reached. The size of
the sample is thus fixed, not random.

The cut-off rank is found without sorting a source: words are summed into
fixed rank buckets, and only the one bucket in which the target is reached is
looked at document by document. A document then decides by itself whether it
lies below its source's cut-off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretide.sources.tables import work_dir, write_snapshot

RANK_BUCKETS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Target size of each source, from one row per source (``source``, ``source_size``).

    Sources ordered by name, null last, take the weights in turn and divide ``share`` times the
    total by them. None gets more than ``max_copies`` times its own size; what it cannot use
    goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_copies))
    )
    # With the sources that fill up first put aside, the others share the rest: the fair level
    # per unit of weight is the highest that any such split gives.
    after = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    split = limited.withColumn("level", (
        F.sum("source_size").over(everything) * share - F.sum("most").over(everything) + F.sum("most").over(after)
    ) / F.sum("weight").over(after))
    return split.select(
        "source", "source_size",
        F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
                seed: int = 0, size_power: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` says how often the mix takes the document and ``taken`` is that times its size. The
    odds of a document's last copy are proportional to its size, plus one, to the power of ``size_power``;
    with 0 all documents of a source have the same.
    The draw depends on the key, the size and ``seed`` alone, so reruns agree and repeated rows
    are taken alike. A null source is a source of its own; a null size counts as 0, and such
    documents of a sampled source may be taken or not without changing its total. Input columns
    named like the added ones are replaced, others kept.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.col(key), F.lit(seed))
    slim = write_snapshot(docs.select(
        F.col(source).alias("source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"),
    ), work_dir(spark, "mix_sources"))

    sizes = slim.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg(F.pow(F.col("size") + 1, F.lit(size_power))).alias("typical"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (
        source_targets(sizes.drop("typical"), weights, share, max_copies)
        .withColumn("whole", F.floor(ratio + F.lit(1e-9)).cast("int"))
        .withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    )
    typical = sizes.select(F.col("source").alias("_of"), "typical")
    targets = write_snapshot(
        targets.join(typical, F.col("source").eqNullSafe(F.col("_of"))).drop("_of"), work_dir(spark, "mix_sources"))

    def ranked(rows: DataFrame, limits: DataFrame, size: Column) -> DataFrame:
        """Rows with their source's figures and their own rank, squeezed into 0 to 1."""
        u = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        own = F.pow(size + 1, F.lit(size_power)) / F.col("typical") * F.col("chance") / (1 - F.col("chance"))
        odds = u / (1 - u) / own
        named = limits.withColumnRenamed("source", "_of")
        return rows.join(named, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of").withColumn(
            "rank", F.when(F.col("chance") > 0, odds / (1 + odds)))

    bucket = F.floor(F.col("rank") * RANK_BUCKETS)
    sampled = ranked(slim, targets, F.col("size")).where("rank is not null").withColumn("bucket", bucket)
    in_order = Window.partitionBy("source").orderBy("bucket")
    sums = (
        sampled.groupBy("source", "bucket", (F.col("chance") * F.col("source_size")).alias("wanted"))
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
    )
    reached = sums.where("before <= wanted and before + words > wanted").select(
        F.col("source").alias("_of"), F.col("bucket").alias("_bucket"), "before", "wanted")
    last = (
        sampled.join(reached, F.col("source").eqNullSafe(F.col("_of")) & (F.col("bucket") == F.col("_bucket")))
        .groupBy("source", "rank", "size", "before", "wanted").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.col("before") + F.sum("words").over(
            Window.partitionBy("source").orderBy("rank", "size")))
        # the document across the target is taken if that comes nearer to it
        .groupBy("source").agg(
            F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("wanted"), F.struct("rank", "size"))).alias("cut"),
            F.min("rank").alias("from_rank"))
    )
    cuts = targets.join(last.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "target", "whole", "chance", "typical", "cut", "from_rank")
    cuts = write_snapshot(cuts, work_dir(spark, "mix_sources"))

    words = F.coalesce(F.col("_size"), F.lit(0)).cast("long")
    own = F.struct(F.col("rank"), words.alias("size"))
    below = F.when(F.col("cut").isNotNull(), own <= F.col("cut")).when(
        F.col("from_rank").isNotNull(), F.col("rank") < F.col("from_rank")).otherwise(F.col("rank").isNotNull())
    packed = docs.select(
        F.struct("*").alias("_row"), F.col(source).alias("source"), F.col(size).alias("_size"), draw.alias("draw"))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("source_size", "target", "copies", "taken")]
    return ranked(packed, cuts, words).withColumn(
        "copies", F.col("whole") + F.coalesce(below, F.lit(False)).cast("int")
    ).select(
        *kept, "source_size", "target", "copies",
        (F.col("copies") * words).alias("taken"))
