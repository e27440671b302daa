"""Linking texts whose word n-gram sets overlap by a given Jaccard similarity, without missing a pair.

**Meeting.** Texts with the same set of n-grams form one class, and only classes are
compared. A set's n-grams are dealt by hash into a little more parts than two similar sets
can differ in, so at least two parts of any similar pair are equal. All sets that share the content of a
part meet. Bitmaps of their n-grams give the least number in which two of them differ; only
pairs that may still be similar are put into one group. A passage that many otherwise
different texts quote brings them together but does not join them.

**Token-group matrix.** A large group is cut into blocks. For two blocks the
union of one's n-grams bounds how much any set of the other can share with its
members; only sets that pass that bound open the block and are compared with
its members, many at a time, by matrix products. A task holds two blocks at
most, and hands on no more links than it takes to connect its sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.llm import words as w
from caretide.llm.components import connected
from caretide.sources.tables import work_dir, write_snapshot

BLOCK_SETS = 256
BLOCK_TOKENS = 1 << 20
MEETING_SETS = 4096
_LEVEL_GROWTH = 1.5
#: Of the parts of a set, so many are compared. A third of all parts of two similar sets are
#: equal even if they differ as much as they may, so that none of these is has a chance of 1e-23, far
#: less than that two different 64-bit hashes are equal. Sets of fewer parts have two equal ones for certain.
COMPARED_PARTS = 128
#: Signatures are dealt into buckets of about so many, of which a task compares one at a time.
BUCKET_SIGNATURES = 1 << 20
#: Keys of texts to compare are looked up by hash in so many places before any text is shuffled.
KEY_PLACES = 1 << 24


def _distinct_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block: its first row, all distinct n-gram hashes in row order, and each row's bounds."""
    for block in w.blocks(texts, lower=True):
        hashes, rows = w.shingles(w.words(block, ~w.BLANKS), n)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        yield block.first, hashes, np.searchsorted(rows, np.arange(block.rows + 1))


def _sums(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The 64-bit sum of the hashes in each of ``size`` places: a hash of the set found there."""
    low = np.bincount(at, (hashes & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
    high = np.bincount(at, (hashes >> np.uint64(32)).astype(np.float64), size)
    return w.mix(low.astype(np.uint64) + high.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _levels(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Size levels: the largest size of each, and how many parts its sets are dealt into."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(int(tops[-1] * _LEVEL_GROWTH), tops[-1] * 100 // percent + 1))
    tops = np.array(tops)
    # Sets of a and b members that share s of the union differ in (a + b) (1 - s) / (1 + s) at most.
    differing = (tops + tops * 100 // percent) * (100 - percent) // (100 + percent)
    return tops, differing + 2


def set_identities(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Size and identity of each text's n-gram set, and a bitmap of it.

    Each n-gram sets one bit of the bitmap, which has at least as many bits as the set has members.
    """
    sizes = np.zeros(len(texts), np.int64)
    identity = np.zeros(len(texts), np.uint64)
    bitmaps = []
    for first, hashes, bounds in _distinct_sets(texts, n):
        size = np.diff(bounds)
        sizes[first:first + len(size)] = size
        rows = np.repeat(np.arange(len(size)), size)
        identity[first:first + len(size)] = _sums(hashes, rows, len(size))
        width = 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)
        begin = np.r_[0, np.cumsum(width)]
        bits = np.zeros(begin[-1], bool)
        bits[begin[rows] + (hashes >> np.uint64(20)).astype(np.int64) % width[rows]] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        bitmaps += [packed[a // 8:b // 8] for a, b in zip(begin, begin[1:])]
    return sizes, identity.view(np.int64), bitmaps


def possible_links(tile: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect all sets of the same tile which may be similar, judged by their bitmaps.

    Rows are ordered by ``tile``. Two sets differ in at least as many members as their bitmaps do in
    bits. Bitmaps are folded to the narrowest of their tile first.
    """
    wide = np.array([len(b) for b in bitmaps], np.int64)
    first = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]][:len(tile)])
    narrow = np.repeat(np.minimum.reduceat(wide, first), np.diff(np.r_[first, len(tile)])) if len(tile) else wide
    parent = np.arange(len(tile))

    def roots(rows: np.ndarray) -> np.ndarray:
        up = parent[rows]
        while (parent[up] != up).any():
            up = parent[up]
        parent[rows] = up
        return up

    links = []
    for width in np.unique(narrow):
        rows = np.flatnonzero(narrow == width)
        folded = np.stack([
            np.bitwise_or.reduce(np.frombuffer(bitmaps[i], np.uint64).reshape(-1, width // 8), axis=0) for i in rows])
        for gap in range(1, len(rows)):
            a = np.flatnonzero(tile[rows[gap:]] == tile[rows[:-gap]])
            if not len(a):
                break
            a = a[roots(rows[a]) != roots(rows[a + gap])]
            for part in np.array_split(a, len(a) // 65536 + 1):
                i, j = rows[part], rows[part + gap]
                apart = np.bitwise_count(folded[part] ^ folded[part + gap]).sum(1, dtype=np.int64)
                near = apart * (100 + percent) <= (sizes[i] + sizes[j]) * (100 - percent)
                for x, y in zip(i[near].tolist(), j[near].tolist()):
                    while parent[x] != x:
                        x = int(parent[x])
                    while parent[y] != y:
                        y = int(parent[y])
                    if x != y:
                        parent[y] = x
                        links.append((x, y))
    return links


def set_signatures(texts: pa.Array, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a part's signature and the identity of a set that has it, each once."""
    identity = np.zeros(len(texts), np.uint64)
    found_rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, hashes, bounds in _distinct_sets(texts, n):
        size = np.diff(bounds)
        rows = np.repeat(np.arange(len(size)), size)
        identity[first:first + len(size)] = _sums(hashes, rows, len(size))
        if not len(hashes):
            continue
        tops, parts = _levels(int(size.max()), percent)
        own, lowest = np.searchsorted(tops, size), np.searchsorted(tops, -(-size * percent // 100))
        for level_of in (own, np.where(lowest < own, lowest, -1)):  # meets larger, then smaller partners
            count = np.where((level_of >= 0) & (size > 0), parts[level_of], 0)
            base = np.r_[0, np.cumsum(count)]
            used = np.repeat(count > 0, size)
            place = base[rows[used]] + (hashes[used] % count[rows[used]].astype(np.uint64)).astype(np.int64)
            content, filled = _sums(hashes[used], place, base[-1]), np.bincount(place, minlength=base[-1])
            row = np.repeat(np.arange(len(size)), count)
            part = np.arange(base[-1]) - base[row]
            salt = (level_of[row] * (1 << 40) + part).astype(np.uint64)
            signature = w.mix(content ^ w.mix(salt))
            # Parts of one member or none say little. Two equal ones say enough, and of two
            # equal parts at least, either one is fuller or both are such.
            full = (filled >= 2) & (part < COMPARED_PARTS)
            thin = np.flatnonzero((filled < 2) & (part < COMPARED_PARTS))
            found_rows.append(row[full] + first)
            found.append(signature[full])
            for gap in range(1, COMPARED_PARTS):
                pair = row[thin[gap:]] == row[thin[:-gap]]
                if not pair.any():
                    break
                found_rows.append(row[thin[gap:]][pair] + first)
                found.append(w.mix(signature[thin[gap:]][pair] + w.mix(signature[thin[:-gap]][pair])))
    signature, of = np.concatenate(found), identity[np.concatenate(found_rows)]
    order = np.lexsort((of, signature))
    signature, of = signature[order], of[order]
    new = np.r_[True, (signature[1:] != signature[:-1]) | (of[1:] != of[:-1])][:len(of)]
    return signature[new].view(np.int64), of[new].view(np.int64)


def pack_signatures(signature: np.ndarray, of: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each bucket that has any: its number, the signatures in it and the set of each.

    A bucket tells signatures apart by 32 bits. As it holds a bounded number of them, few are taken
    for another one, and their sets only meet in vain.
    """
    signature = signature.view(np.uint64)
    bucket = (signature % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    short, of = (signature >> np.uint64(32)).astype(np.uint32)[order], of[order]
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[number], bounds[number + 1])
        yield number, short[own].tobytes(), of[own].tobytes()


def shared_signatures(signatures: list[bytes], sets: list[bytes]) -> tuple[np.ndarray, ...]:
    """Sets of one bucket that share a signature with another set, once for each such signature.

    With each come the number of its signature's holders, a hash of them all, and its place among them.
    """
    signature, of = np.frombuffer(b"".join(signatures), np.uint32), np.frombuffer(b"".join(sets), np.int64)
    order = np.lexsort((of, signature))
    signature, of = signature[order], of[order]
    new = np.r_[True, (signature[1:] != signature[:-1]) | (of[1:] != of[:-1])][:len(of)]
    signature, of = signature[new], of[new]
    first = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]][:len(of)])
    count = np.diff(np.r_[first, len(of)])
    holders = np.repeat(count, count)
    everyone = np.bitwise_xor.reduceat(w.mix(of.view(np.uint64)), first) if len(of) else of.view(np.uint64)
    place = np.arange(len(of)) - np.repeat(first, count)
    several = holders > 1
    return of[several], holders[several], np.repeat(everyone, count)[several].view(np.int64), place[several]


def block_links(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets numbered in ``first`` and ``second``, as many as connect what is linked."""
    size = np.array([len(s) for s in sets], np.int64)
    union = np.unique(np.concatenate([sets[i] for i in second]))
    bound = np.array([np.isin(sets[i], union, assume_unique=True).sum() for i in first])
    first = first[100 * bound >= percent * size[first]]
    if not len(first):
        return []
    shared = np.zeros((len(first), len(second)), np.float32)
    width = 4096

    def matrix(members: np.ndarray, columns: np.ndarray) -> np.ndarray:
        out = np.zeros((len(members), len(columns)), np.float32)
        for k, i in enumerate(members):
            at = np.searchsorted(columns, sets[i])
            at[at == len(columns)] = 0
            out[k, at[columns[at] == sets[i]]] = 1
        return out

    for start in range(0, len(union), width):
        columns = union[start:start + width]
        shared += matrix(first, columns) @ matrix(second, columns).T
    total = size[first][:, None] + size[second][None, :]
    linked = (100 + percent) * shared.astype(np.int64) >= percent * total
    parent = {int(i): int(i) for i in np.r_[first, second]}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i, j in zip(*np.nonzero(linked)):
        a, b = root(int(first[i])), root(int(second[j]))
        if a != b:
            parent[a] = b
            links.append((int(first[i]), int(second[j])))
    return links


def link_near_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5,
                    percent: int = 80) -> DataFrame:
    """Every row of ``docs`` (without its text) with ``n_shingles``, ``text_class`` and ``component_id``.

    Words stand between blanks and are compared with A-Z in lower case. ``n_shingles`` is the
    number of different runs of ``n`` words; a text of fewer words has its whole sequence as its
    one run. Two texts are linked when their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest key that links lead to, and ``text_class`` is equal for
    equal sets. Null and empty texts have no runs, are linked with nothing and keep their own
    key. A text with a null key is linked like any other, but its key is never the smallest. Repeated rows
    share a class. Sets are told apart by 64-bit hashes. Input columns named like the added ones
    are replaced.
    """
    spark = docs.sparkSession
    added = ("n_shingles", "text_class", "component_id")
    rest = [c for c in docs.columns if c not in (*added, text)]
    rest_type = docs.select(*rest).schema

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, identity, bitmaps = set_identities(batch.column("_text"), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(sizes), pa.array(identity), pa.array(bitmaps, pa.binary())],
                ["_row", "n_shingles", "text_class", "bitmap"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = list(pack_signatures(*set_signatures(batch.column("_text"), n, percent), buckets))
            types = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in packed], kind) for i, kind in enumerate(types)],
                ["bucket", "signatures", "classes"])

    # Reading the texts twice is cheaper than keeping the signatures of all of them.
    found = write_snapshot(
        docs.select(F.struct(*rest).alias("_row"), F.col(text).alias("_text")).mapInArrow(
            describe, f"_row {rest_type.simpleString()}, n_shingles long, text_class long, bitmap binary"),
        work_dir(spark, "near_texts"))
    buckets = found.count() * 2 * COMPARED_PARTS // BUCKET_SIGNATURES + 1
    signed = docs.select(F.col(text).alias("_text")).mapInArrow(sign, "bucket int, signatures binary, classes binary")
    groups = connected(_meetings(signed, found, percent))
    links = _links_in_groups(docs, found, groups, text, key, n, percent)
    linked = connected(links)

    labelled = found.join(linked.withColumnRenamed("node", "text_class"), "text_class", "left").withColumn(
        "component", F.coalesce("component", "text_class"))
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min(f"_row.{key}").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        *[F.col("_row")[c].alias(c) for c in rest], "n_shingles", "text_class",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_row")[key]).alias("component_id"))


def _meetings(signed: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that put text classes which share a signature and may be similar into one group.

    All holders of a signature meet. Similar texts share many signatures; those with the same holders
    count once. If there are more than ``MEETING_SETS`` holders, they meet in tiles of two blocks each.
    """
    def share(bucket: pa.Table) -> pa.Table:
        columns = shared_signatures(bucket.column("signatures").to_pylist(), bucket.column("classes").to_pylist())
        return pa.table([pa.array(c) for c in columns], ["text_class", "holders", "all_holders", "place"])

    shared = signed.groupBy("bucket").applyInArrow(
        share, "text_class long, holders long, all_holders long, place long")
    block = F.expr(f"place div {MEETING_SETS}")
    blocks = F.expr(f"(holders - 1) div {MEETING_SETS}")
    tiles = shared.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks))).select(
        "text_class", F.xxhash64("all_holders", "holders", F.least(block, "other"), F.greatest(block, "other")).alias("tile"),
    ).distinct()
    classes = found.groupBy("text_class").agg(F.first("n_shingles").alias("size"), F.first("bitmap").alias("bitmap"))

    def meet(rows: pa.Table) -> pa.RecordBatch:
        links = possible_links(rows.column("tile").to_numpy(), rows.column("size").to_numpy(),
                               rows.column("bitmap").to_pylist(), percent)
        names = rows.column("text_class").to_numpy()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b])], ["a", "b"])

    def in_whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]).combine_chunks() if waiting else rows
            tile = rows.column("tile").to_numpy()
            last = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            yield meet(rows.slice(0, last))
            waiting = rows.slice(last)
        if waiting:
            yield meet(waiting)

    return tiles.join(classes, "text_class").repartition("tile").sortWithinPartitions("tile").mapInArrow(
        in_whole_tiles, "a long, b long")


def _links_in_groups(docs: DataFrame, found: DataFrame, groups: DataFrame, text: str, key: str, n: int,
                     percent: int) -> DataFrame:
    """Links between text classes of the same group, columns ``a`` and ``b``."""
    spark = docs.sparkSession
    members = write_snapshot(
        found.join(groups.withColumnRenamed("node", "text_class"), "text_class")
        .groupBy("component", "text_class", "n_shingles").agg(F.min(f"_row.{key}").alias("_key")),
        work_dir(spark, "near_texts"))
    cut = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_TOKENS)).cast("int").alias("blocks"))
    placed = members.join(cut, "component").withColumn(
        "block", F.pmod(F.xxhash64("text_class"), F.col("blocks")).cast("int"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                hashes[a:b].tobytes()
                for _, hashes, bounds in _distinct_sets(batch.column("_text"), n) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("component", "text_class", "block", "blocks")),
                 pa.array(sets, pa.binary())], ["component", "text_class", "block", "blocks", "tokens"])

    # Most texts are in no group. A bit for each place of a key's hash keeps these out of the shuffle.
    def place(of: str) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(of), F.lit(KEY_PLACES))
        return F.floor(at / 64).alias("_word"), (at % 64).cast("int").alias("_bit")

    taken = members.select(*place("_key")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    wanted = docs.select(F.col(key).alias("_of"), F.col(text).alias("_text")).select("*", *place("_of")).join(
        F.broadcast(taken), "_word").where(F.getbit("_bits", F.col("_bit")) == 1).select("_of", "_text")

    # A key may repeat with other texts: the class is checked again below by its own hash. The
    # members grow with the texts, so they are never broadcast.
    sets = wanted.join(
        placed.hint("merge"), F.col("_of").eqNullSafe(F.col("_key"))).select(
        "component", "text_class", "block", "blocks", "_text",
    ).mapInArrow(tokens, "component long, text_class long, block int, blocks int, tokens binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = sets.select("component", "text_class", "block", "tokens", other).select(
        "component", "text_class", "block", "tokens",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(tile: pa.Table) -> pa.Table:
        known: dict[int, int] = {}
        sets, blocks = [], []
        for name, block, tokens in zip(*(tile.column(c).to_pylist() for c in ("text_class", "block", "tokens"))):
            members = np.frombuffer(tokens, np.uint64)
            identity = int(_sums(members, np.zeros(len(members), np.int64), 1).view(np.int64)[0])
            if identity == name and name not in known:
                known[name] = len(sets)
                sets.append(members)
                blocks.append(block)
        names, at = np.array(list(known), np.int64), np.array(blocks)
        pairs = []
        if len(sets) > 1:
            low, high = np.flatnonzero(at == at.min()), np.flatnonzero(at == at.max())
            pairs = block_links(sets, low, high, percent)
        return pa.table({
            "a": pa.array([int(names[i]) for i, _ in pairs], pa.int64()),
            "b": pa.array([int(names[j]) for _, j in pairs], pa.int64())})

    return tiles.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
