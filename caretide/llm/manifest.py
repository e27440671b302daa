"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it is part of it.

Every group of rows (a language, say) has a binary tree over its row digests, and one more
tree joins the groups. Row digests are numbered in order and cut into aligned blocks of
``BLOCK``. A block keeps each level of its part of the tree as one string of hex digests: a
substring of two digests hashes to their parent, and the substrings beside a node are its
siblings. The digests on top of the blocks are nodes of the same kind, a ``BLOCK``-th as many,
and go through the same step until one is left.

No task holds more than a block, so a group with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.operators.keys import consecutive_ids
from caretide.sources.tables import work_dir, write_snapshot

HEIGHT = 8
BLOCK = 1 << HEIGHT
HEX = 64


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of some values, each written with its length so that none runs into the next.

    A value is its UTF-8 byte count, a colon and its text; a null is a single dash.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a row digest leads to when it is hashed with its siblings level by level."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the row up to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _parents(level: Column) -> Column:
    """The level above one: a digest for every two nodes in turn, the last of an odd number alone."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * 2 * HEX + 1, 2 * HEX), 256)), "")


def _levels(nodes: Column, n: Column) -> Column:
    """All levels of a block, from its nodes to its top.

    A tree that goes on beyond its blocks takes each of them up by ``HEIGHT`` levels.
    """
    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when((n > BLOCK) | (F.length(last) > HEX), F.concat(levels, F.array(_parents(last)))).otherwise(levels)

    return F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(F.array_join(nodes, "")), climb)


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node's ancestors within their pairs; nothing is an empty string."""
    def beside(level: Column, height: Column) -> Column:
        own = F.call_function("shiftright", place, height)
        odd = own % 2 == 1
        return F.struct(
            F.when(odd, F.substring(level, (own - 1) * HEX + 1, F.lit(HEX))).otherwise("").alias("left"),
            F.when(odd, "").otherwise(F.substring(level, (own + 1) * HEX + 1, F.lit(HEX))).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    """``nodes`` with the ``path`` of each to the ``top`` of its tree.

    ``nodes`` has ``tree``, ``position``, ``n`` (nodes of the tree at this level), ``node`` and
    ``row`` (carried along); ``largest`` is the largest ``n``.
    """
    spark = nodes.sparkSession
    blocks = nodes.groupBy("tree", F.expr(f"position div {BLOCK}").alias("block"), "n").agg(
        F.array_sort(F.collect_list(F.struct("position", "node", "row"))).alias("rows"))
    blocks = write_snapshot(
        blocks.withColumn("levels", _levels(F.col("rows.node"), F.col("n"))), work_dir(spark, "manifest"))
    top = F.element_at("levels", -1)
    if largest > BLOCK:
        above = _climb(blocks.select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("n") / BLOCK).alias("n"), top.alias("node"),
            F.lit(None).cast("int").alias("row")), -(-largest // BLOCK))
        blocks = blocks.join(above.select("tree", F.col("position").alias("block"), "path", "top"), ["tree", "block"])
    else:
        blocks = blocks.withColumn("path", F.slice(_siblings(F.col("levels"), F.lit(0)), 1, 0)).withColumn("top", top)
    own_path = F.transform("rows", lambda r: r.withField(
        "path", F.concat(_siblings(F.col("levels"), (r["position"] % BLOCK).cast("int")), F.col("path"))))
    return blocks.select("tree", "top", F.explode(own_path).alias("r")).select("tree", "top", "r.*")


def prove_rows(rows: DataFrame, digest: str, group: str, key: str) -> DataFrame:
    """Every row with the digests ``subroot`` of its group and ``root`` of the table, and its ``path`` to the root.

    ``digest`` names the column with the row digests. Rows are ordered by ``group`` (null first,
    then by UTF-8 bytes), ``key`` (null first) and digest, so the order of the input does not
    matter and repeated rows are leaves of their own. ``path`` lists, from the row upwards, what
    stands ``left`` and ``right`` of each node on the way; a node without a sibling is hashed
    alone. An empty table gives no rows. Input columns named like the new ones are replaced. All
    columns are carried through the trees, so leave long texts out.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    rows = write_snapshot(rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("node"),
        F.struct(*kept).alias("row")), work_dir(rows.sparkSession, "manifest"))
    numbered = consecutive_ids(rows, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("node")], 0, "serial")
    groups = consecutive_ids(
        numbered.groupBy("group").agg(F.min("serial").alias("first"), F.count("*").alias("n")),
        [F.asc_nulls_first("group")], 0, "tree").withColumnRenamed("group", "of_group")
    n_groups, largest = groups.agg(F.count("*"), F.max("n")).first()
    leaves = numbered.join(groups, F.col("group").eqNullSafe(F.col("of_group"))).select(
        "tree", (F.col("serial") - F.col("first")).alias("position"), "n", "node", "row")
    proved = _climb(leaves, largest or 0).select("tree", F.col("top").alias("subroot"), "path", "row")

    subroots = proved.groupBy("tree").agg(F.first("subroot").alias("node")).select(
        F.lit(0).alias("tree"), F.col("tree").alias("position"), F.lit(n_groups).alias("n"), "node",
        F.lit(None).cast("int").alias("row"))
    above = _climb(subroots, n_groups).select(
        F.col("position").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return proved.join(above, "tree").select("row.*", "subroot", "root", F.concat("path", "rest").alias("path"))
