"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretide.sources.tables import work_dir, write_snapshot

ROWS_PER_TASK = 50_000


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node (``node``, long) with the smallest node it can reach (``component``).

    Two steps alternate until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest of them. Each is one aggregation and one join, so a node with
    very many links is added up before the shuffle and split in the join. The number of rounds
    grows with the logarithm of the longest chain. Each round is written to the shared folder.
    Few links are left after the first rounds; tasks without any would take most of the time, so
    each round merges its shuffled parts down to ``ROWS_PER_TASK`` links each or one part per core.
    """
    spark = links.sparkSession

    def saved(edges: DataFrame, tasks: int | None = None) -> tuple[DataFrame, tuple]:
        edges = edges.distinct()
        edges = write_snapshot(edges.coalesce(tasks) if tasks else edges, work_dir(spark, "components"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return edges, tuple(state)

    edges, state = saved(links.select(
        F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).where("a != b"))
    while state[0]:
        tasks = max(spark.sparkContext.defaultParallelism, 2 * state[0] // ROWS_PER_TASK)
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low")).coalesce(tasks)
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # every pair now points from a larger node to a smaller one
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges, new = saved(smaller.union(lowest.select("a", F.col("low").alias("b"))), tasks)
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
