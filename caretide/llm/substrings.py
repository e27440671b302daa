"""Removing passages that the corpus has already had, word by word, wherever they start and end.

Every word starts a suffix of its text. A passage repeats where two suffixes share their first
``length`` words: they hang below the same deep node of the corpus's suffix tree. The tree is
never built as a whole. Suffixes are dealt into groups by a prefix, and each group finds the deep
nodes of its own subtree:

* Among the ``PREFIX``-word runs of each window of ``length`` words, the one with the smallest
  hash names the group. Equal windows choose alike, and neighbouring windows mostly choose the
  same run, so they travel together in one row, about one for every seven words.
* Runs of words that are frequent in the whole corpus would make groups of any size. For these
  the prefix is extended to the full window.
* A group of one row has no deep node, unless its text goes round in circles, and is dropped
  unopened. In the others equal windows meet, and all but the first in corpus order are repeats.

Copies within one batch of texts are settled before anything is sent, so a passage that a third
of the corpus carries reaches its group once a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretide.llm import words as w

LENGTH = 20
PREFIX = 8
#: So many of the most frequent prefixes are extended.
FREQUENT = 1_000
_RUN = 16  # most windows in a row
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n if len(out) else 0):
        out = out * _ODD + hashes[k:len(hashes) - n + 1 + k]
    return w.mix(out)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` consecutive values."""
    span = 1
    while 2 * span <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (n - span)], values[n - span:]) if n > span else values


def grouped_windows(row: np.ndarray, place: np.ndarray, named: np.ndarray, windows: np.ndarray,
                    frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows with the hash that names their group, neighbours of the same group together.

    Returns each group's row, prefix, first place and number of windows, and all windows. Where
    the name is ``frequent``, the window itself takes its place.
    """
    named = np.where(np.isin(named, frequent), windows, named)
    new = np.ones(len(row), bool)
    new[1:] = (named[1:] != named[:-1]) | (row[1:] != row[:-1]) | (place[1:] % _RUN == 0)
    begin = np.flatnonzero(new)
    return row[begin], named[begin], place[begin], np.diff(np.r_[begin, len(row)]), windows


def named_arrays(parts: list[tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
    """The results of :func:`grouped_windows` for several blocks as one: row, prefix, start, n and windows."""
    kinds = {"row": np.int64, "prefix": np.uint64, "start": np.int64, "n": np.int64, "windows": np.uint64}
    return {k: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, t)
            for i, (k, t) in enumerate(kinds.items())}


def word_windows(texts: pa.Array, frequent: np.ndarray, length: int, prefix: int) -> dict[str, np.ndarray]:
    """The windows of some texts, neighbours with the same prefix together.

    ``row``, ``prefix``, ``start`` (word number in the text) and ``n`` (windows) describe each
    group of neighbours; ``windows`` holds the window hashes of all, one group after the other.
    """
    parts = []
    for block in w.blocks(texts):
        found = w.words(block, ~w.BLANKS)
        if len(found.hash) < length:
            continue
        rows = found.rows()
        first = np.flatnonzero(rows[:len(rows) - length + 1] == rows[length - 1:])
        windows = _grams(found.hash, length)[first]
        named = _smallest(_grams(found.hash, prefix), length - prefix + 1)[first]
        start = first - found.bounds[rows[first]]
        parts.append(grouped_windows(rows[first] + block.first, start, named, windows, frequent))
    return named_arrays(parts)


def _repeated_in_batch(found: dict[str, np.ndarray], order: np.ndarray) -> np.ndarray:
    """Which groups of neighbours have an equal one earlier in the batch, rows ranked by ``order``."""
    if not len(found["row"]):
        return np.zeros(0, bool)
    first = np.cumsum(found["n"]) - found["n"]
    turn = np.arange(len(found["windows"])) - np.repeat(first, found["n"])
    content = np.add.reduceat(w.mix(found["windows"] + turn.astype(np.uint64) * _ODD), first)
    by = np.lexsort((found["start"], order[found["row"]], content))
    again = np.zeros(len(by), bool)
    again[by[1:]] = content[by[1:]] == content[by[:-1]]
    return again


def _frequent_prefixes(texts: DataFrame, find: Callable) -> np.ndarray:
    """The most frequent prefixes of all texts, by a sketch of bounded size."""
    none = np.zeros(0, np.uint64)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find(batch.column("text"), none)
            yield pa.RecordBatch.from_arrays([pa.array(found["prefix"].view(np.int64))], ["prefix"])

    top = texts.select("text").mapInArrow(prefixes, "prefix long").agg(
        F.expr(f"approx_top_k(prefix, {FREQUENT}, {10 * FREQUENT})").alias("top")).first()["top"]
    return np.array([r["item"] for r in top or []], np.int64).view(np.uint64)


def repeated_windows(texts: DataFrame, find: Callable[[pa.Array, np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """Windows with an earlier equal one, for each text (``key``, ``text_key``) with any.

    ``texts`` has key, text_key and text. ``find`` gives the windows of some texts, grouped by
    prefix, those that are frequent extended. ``starts`` and ``bits`` of the result list the number of a window
    and, bit by bit, which of those from there on are repeats.
    """
    frequent = _frequent_prefixes(texts, find)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find(batch.column("text"), frequent)
            order = np.zeros(batch.num_rows, np.int64)
            order[pc.sort_indices(batch.select(["key", "text_key"]), sort_keys=[
                ("key", "ascending"), ("text_key", "ascending")], null_placement="at_start").to_numpy()] = np.arange(
                batch.num_rows)
            again = _repeated_in_batch(found, order)
            sent = np.repeat(~again, found["n"])
            sizes = np.where(again, 0, found["n"])
            row = pa.array(found["row"])
            # Settled rows only pass through; a prefix of their own spreads them.
            named = np.where(again, w.mix(found["prefix"] + found["row"].astype(np.uint64) * _ODD), found["prefix"])
            yield pa.RecordBatch.from_arrays([
                pa.array(named.view(np.int64)), batch.column("key").take(row), batch.column("text_key").take(row),
                pa.array(found["start"].astype(np.int32)),
                pa.array(np.where(again, (1 << found["n"]) - 1, 0).astype(np.int32)),
                pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                    pa.array((found["windows"][sent] >> np.uint64(32)).astype(np.uint32).view(np.int32))),
            ], ["prefix", "key", "text_key", "start", "settled", "windows"])

    key_type = texts.schema["key"].dataType.simpleString()
    dealt = texts.mapInArrow(
        deal, f"prefix long, key {key_type}, text_key int, start int, settled int, windows array<int>")
    in_group = Window.partitionBy("prefix")
    in_node = Window.partitionBy("prefix", "window").orderBy("key", "text_key", "place")
    # Text that goes round in circles repeats windows within a single row.
    several = (F.col("rows") > 1) | (F.size(F.array_distinct("windows")) < F.size("windows"))
    opened = dealt.withColumn("rows", F.count("*").over(in_group)).where(several | (F.col("settled") > 0)).select(
        "prefix", "key", "text_key", "start", "settled", F.posexplode_outer("windows").alias("at", "window"))
    ranked = opened.withColumn("place", F.col("start") + F.coalesce("at", F.lit(0))).withColumn(
        "earlier", F.rank().over(in_node) - 1)
    bit = F.when((F.col("earlier") > 0) & F.col("window").isNotNull(), F.expr("shiftleft(1, at)")).otherwise(F.lit(0))
    return ranked.groupBy("prefix", "key", "text_key", "start").agg(
        (F.sum(bit) + F.max("settled")).cast("int").alias("bits")).where("bits > 0").groupBy("key", "text_key").agg(
        F.collect_list(F.struct("start", "bits")).alias("found")).select(
        "key", "text_key", F.col("found.start").alias("starts"), F.col("found.bits").alias("bits"))


def marked_texts(docs: DataFrame, text: str, key: str, find: Callable) -> DataFrame:
    """``docs`` with columns ``_starts`` and ``_bits`` for the windows of each text that came earlier."""
    texts = docs.select(F.col(key).alias("key"), F.hash(text).alias("text_key"), F.col(text).alias("text"))
    found = repeated_windows(texts, find).withColumnsRenamed(
        {"key": "_key", "text_key": "_text_key", "starts": "_starts", "bits": "_bits"})
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.hash(text) == F.col("_text_key"))
    return docs.join(found, same, "left").drop("_key", "_text_key")


def window_numbers(block: w.Block, starts: pa.ListArray, bits: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row within the block and number of each marked window."""
    here = slice(block.first, block.first + block.rows)
    n = pc.fill_null(pc.list_value_length(starts[here]), 0).to_numpy(zero_copy_only=False)
    row, first, marks = np.repeat(np.arange(block.rows), n), starts[here].flatten().to_numpy(), bits[here].flatten().to_numpy()
    at, place = np.nonzero(marks[:, None] >> np.arange(_RUN) & 1)
    return row[at], first[at] + place


def _cut(texts: pa.Array, starts: pa.ListArray, bits: pa.ListArray, length: int) -> list[pa.Array]:
    """The texts without covered words and the blanks after them, and how many words each had and lost."""
    out, totals, losses = [], [], []
    for block in w.blocks(texts):
        found = w.words(block, ~w.BLANKS)
        row, number = window_numbers(block, starts, bits)
        first = found.bounds[row] + number
        edges = np.zeros(len(found.hash) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        lost = np.r_[0, np.cumsum(gone)]
        totals.append(found.counts())
        losses.append(lost[found.bounds[1:]] - lost[found.bounds[:-1]])
        until = np.r_[found.start[1:], len(block.data)]
        until = np.minimum(until, block.offsets[found.rows() + 1])
        change = np.zeros(len(block.data) + 1, np.int8)
        change[found.start[gone]] += 1
        np.subtract.at(change, until[gone], 1)
        out.append(w.left_texts(block, np.cumsum(change[:-1]) == 0))
    if not out:
        return [texts, pa.array([], pa.int64()), pa.array([], pa.int64())]
    left = pc.if_else(pc.is_null(texts), pa.scalar(None, pa.string()), pa.concat_arrays(out))
    return [left, pa.array(np.concatenate(totals)), pa.array(np.concatenate(losses))]


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH,
                             prefix: int = PREFIX) -> DataFrame:
    """Every row of ``docs`` without the words of passages of ``length`` words or more that came earlier.

    Words are what stands between blanks and line breaks, compared as they are. A word goes if
    some ``length`` consecutive words around it also start earlier: in a document of a smaller key, or
    before them in the same text. The blanks after a removed word go with it. ``n_words`` and ``n_removed`` (long)
    count the words of the text and those removed. Null and empty texts stay as they are. A null
    key comes before all others; texts of the same key are put in a fixed order, and repeated
    rows (same key and text) count as one document and come out alike. Input columns named like
    the new ones are replaced, all others are kept.
    """
    docs = docs.drop("n_words", "n_removed")
    marked = marked_texts(docs, text, key, partial(word_windows, length=length, prefix=prefix))
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    kept = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, total, lost = _cut(batch.column(text), batch.column("_starts"), batch.column("_bits"), length)
            columns = [left if c == text else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, total, lost], schema.names)

    return marked.mapInArrow(cut, schema)
