"""The tree of conversation beginnings: what conversations share from their first turn on.

Training on many conversations that start alike computes the shared turns again and again. The
tree has one node for each distinct sequence of first turns and tells how many conversations
run through it and how many tokens it would save to compute it once.

Turns become fixed-width ids and are laid out in columns by position, ``WIDTH`` to a row. One
``ROLLUP`` over these columns counts the conversations of every beginning at once. A longer
conversation goes on in further rows; each names the node that its earlier turns lead to, so
the same ``ROLLUP`` covers conversations of any length.

Totals over subtrees need no walk through the tree. Each node is credited to the smallest
conversation that runs through it. The total below a node is then the sum of all that its
conversations are credited with, less what the smallest of them has above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretide.llm.columns import word_count
from caretide.operators.keys import consecutive_ids
from caretide.sources.tables import work_dir, write_snapshot

WIDTH = 8
SPAN = 1024
IDS_PER_TEXT = 4096

_TURNS = ", ".join(f"t{i}" for i in range(WIDTH))
_ROLLUP = f"""
SELECT block, before_a, before_b, {_TURNS}, CAST({WIDTH} - bit_count(grouping_id()) AS INT) AS used,
  min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest, {{totals}}
FROM {{{{blocks}}}}
GROUP BY block, before_a, before_b, ROLLUP({_TURNS})
"""


def _earlier(rows: DataFrame, key: str, index: str, totals: dict[str, tuple[Callable, str]]) -> DataFrame:
    """``rows`` with totals over the rows of the same key with a smaller index.

    ``totals`` maps each new column to a function and the column it adds up. Keys are worked
    through in spans of ``SPAN`` indexes, so a key with very many rows is not one task's work.
    """
    rows = rows.withColumn("_span", F.expr(f"{index} div {SPAN}"))
    inside = Window.partitionBy(key, "_span").orderBy(index).rowsBetween(Window.unboundedPreceding, -1)
    spans = Window.partitionBy("_key").orderBy("_of_span").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(key).alias("_key"), F.col("_span").alias("_of_span")).agg(
        *[add(c).alias(f"_{name}") for name, (add, c) in totals.items()])
    sums = sums.select("_key", "_of_span", *[add(f"_{n}").over(spans).alias(f"_{n}") for n, (add, _) in totals.items()])
    found = rows.withColumns({n: add(c).over(inside) for n, (add, c) in totals.items()}).join(
        sums, (F.col(key) == F.col("_key")) & (F.col("_span") == F.col("_of_span")))
    zero = F.lit(0).cast("long")

    def both(name: str, add: Callable) -> Column:
        near, far = F.coalesce(name, zero), F.coalesce(f"_{name}", zero)
        return near.bitwiseXOR(far) if add is F.bit_xor else near + far

    return found.withColumns({n: both(n, add) for n, (add, _) in totals.items()}).drop(
        "_key", "_span", "_of_span", *[f"_{n}" for n in totals])


def _xor(columns: list[Column]) -> Column:
    first, *rest = columns
    for c in rest:
        first = first.bitwiseXOR(c)
    return first


def _turn_marks(turn: Column, position: Column) -> tuple[Column, Column]:
    """Two 64-bit marks of a turn at its position; the marks of a beginning are those of its turns, xored."""
    zero = F.lit(0).cast("long")
    return (F.when(turn.isNotNull(), F.xxhash64(position, turn["id"])).otherwise(zero),
            F.when(turn.isNotNull(), F.xxhash64(turn["id"], position)).otherwise(zero))


def _column_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows of ``WIDTH`` turns: conv_id, block, t0.., n_turns, before_a and before_b (the marks of all earlier turns)."""
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = write_snapshot(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        word_count(text).alias("words")), work_dir(spark, "conversations"))
    numbered = consecutive_ids(ids, [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("id")], 0, "serial")
    sizes = numbered.groupBy("conv_id").agg(F.min("serial").alias("first"), F.count("*").alias("n_turns"))
    placed = numbered.join(sizes, "conv_id").withColumn("position", F.col("serial") - F.col("first"))
    in_turn = F.array_sort(F.collect_list(F.struct("position", "id", "words")))
    blocks = placed.groupBy("conv_id", "n_turns", F.expr(f"position div {WIDTH}").alias("block")).agg(
        in_turn.alias("turns")).select("conv_id", "n_turns", "block", *[
            F.when(F.size("turns") > i, F.struct(F.get("turns", F.lit(i))["id"].alias("id"),
                                                 F.get("turns", F.lit(i))["words"].alias("words"))).alias(f"t{i}")
            for i in range(WIDTH)])
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(
            sizes, "conv_id", "left_anti")
        blocks = blocks.unionByName(
            silent.withColumn("n_turns", F.lit(0).cast("long")).withColumn("block", F.lit(0).cast("long")),
            allowMissingColumns=True)
    marks = [_turn_marks(F.col(f"t{i}"), F.col("block") * WIDTH + i) for i in range(WIDTH)]
    blocks = blocks.withColumn("own_a", _xor([a for a, _ in marks])).withColumn("own_b", _xor([b for _, b in marks]))
    return write_snapshot(
        _earlier(blocks, "conv_id", "block", {"before_a": (F.bit_xor, "own_a"), "before_b": (F.bit_xor, "own_b")}),
        work_dir(spark, "conversations"))


def _rollup(blocks: DataFrame, totals: str) -> DataFrame:
    """One row per node: its smallest conversation, depth, marks, those of its parent, and counts."""
    found = blocks.sparkSession.sql(_ROLLUP.format(totals=totals), blocks=blocks)
    turns = F.array(*[F.col(f"t{i}") for i in range(WIDTH)])
    last = F.when(F.col("used") > 0, F.get(turns, F.col("used") - 1))
    marks = [_turn_marks(F.col(f"t{i}"), F.col("block") * WIDTH + i) for i in range(WIDTH)]
    end_a, end_b = _turn_marks(last, F.col("block") * WIDTH + F.col("used") - 1)
    # A ROLLUP also gives rows for positions after a conversation's end, and each further block
    # begins with the node that the block before it ended with.
    nodes = found.where(F.when(F.col("used") == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    node_a = _xor([F.col("before_a"), *[a for a, _ in marks]])
    node_b = _xor([F.col("before_b"), *[b for _, b in marks]])
    return nodes.select(
        "conv_id", (F.col("block") * WIDTH + F.col("used")).alias("depth"), "n_convs", "longest",
        F.coalesce(last["words"], F.lit(0).cast("long")).alias("words"),
        node_a.alias("a"), node_b.alias("b"), node_a.bitwiseXOR(end_a).alias("up_a"),
        node_b.bitwiseXOR(end_b).alias("up_b"), *[c for c in found.columns if c.startswith("all_")])


def _ends(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their sorted ids, joined by commas.

    Ids are first joined to texts of bounded length. The texts of a node then pass through the
    digest one after the other, so a node where very many conversations end needs no memory.
    """
    last = blocks.where(F.col("block") == F.greatest(F.expr(f"(n_turns - 1) div {WIDTH}"), F.lit(0)))
    texts = last.groupBy(
        F.col("before_a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("before_b").bitwiseXOR(F.col("own_b")).alias("b"),
        F.expr(f"conv_id div {IDS_PER_TEXT}").alias("part"),
    ).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")]):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids").mapInArrow(
        digests, "a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns follow each other
    by ``turn``, a null first, equal ones in a fixed order. Two turns are the same when role and text are; a null
    counts as empty. Rows without a conv_id are left out. ``conversations`` may name conversations by
    conv_id that have no turn. No conversations at all give no rows.

    A node is named by ``conv_id``, its smallest conversation, and ``depth``, its number of turns.
    ``parent_conv_id`` is the conv_id of the node one turn shorter, null for the root. ``n_convs``
    conversations begin with it and ``n_children`` nodes follow it directly; its subtree has
    ``n_leaves`` nodes without children. ``saved_tokens`` is how many words of the subtree need not be
    computed again: each node's last turn, for all its conversations but one. ``ends_sha256`` is the
    SHA-256 of the sorted ids, joined by commas, of the conversations that end here.
    """
    spark = turns.sparkSession
    blocks = _column_blocks(turns, conversations)
    leaf = (F.col("longest") == F.col("depth")).cast("long")
    credited = _rollup(blocks, "0 AS no_total").select(
        "conv_id", leaf.alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    credits = credited.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    nodes = _rollup(
        blocks.join(credits, "conv_id", "left"), "sum(leaves) AS all_leaves, sum(saved) AS all_saved")
    nodes = nodes.withColumns({
        "leaves": leaf, "saved": (F.col("n_convs") - 1) * F.col("words"), "one": F.lit(1).cast("long")})
    nodes = write_snapshot(_earlier(nodes, "conv_id", "depth", {
        "above": (F.sum, "one"), "leaves_above": (F.sum, "leaves"), "saved_above": (F.sum, "saved")},
    ), work_dir(spark, "conversations"))

    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    # Only where a conversation leaves the path of a smaller one does its parent belong to another.
    branches = nodes.where("above = 0 AND depth > 0").select("conv_id", "depth", "up_a", "up_b")
    parents = branches.join(
        nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("other")),
        ["up_a", "up_b"]).select("conv_id", "depth", "other")
    zero = F.lit(0).cast("long")
    return (
        nodes.join(children, ["a", "b"], "left").join(_ends(blocks), ["a", "b"], "left")
        .join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"),
            F.when(F.col("depth") > 0, F.coalesce("other", "conv_id")).alias("parent_conv_id"), "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            (F.coalesce("all_leaves", zero) - F.col("leaves_above")).alias("n_leaves"),
            (F.coalesce("all_saved", zero) - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
    )
