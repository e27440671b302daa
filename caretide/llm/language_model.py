"""Scoring texts with a weighted backoff automaton learned from the whole corpus.

**Model.** Every run of one to three words that training holds is a state; the root
stands for no words at all. A state has an arc for each word that followed its words in
training. An arc weighs as much as the word's share of what followed, smoothed with what
the next shorter state gives. A failure arc leads to that shorter state, which lacks the
first word, and weighs what is left for words that never followed. So the probabilities
of all next words add up to one in each state. The root's arcs are single-word counts
with one added, and it knows one more arc for words that training never saw. A text is
walked from its first word to its end mark: each token takes failure arcs until one state
has an arc for it, adds up the logarithms on the way, and goes on from the longest state
that its last words form.

**Data.** Texts are packed into blocks of some megabytes. Each block lists its different
runs of one to four tokens by hash, and cuts the sorted list at fixed hashes into pieces.
The pieces for one range of hashes meet, are added up over the corpus and go back to
their blocks as totals. From these a block builds the part of the automaton that its
texts can reach. No table of runs is ever held in one place: the number of ranges grows
with the corpus, and a run in every text is one entry per block.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.llm import words as w
from caretide.sources.tables import work_dir, write_snapshot

BLOCK_BYTES = 4 << 20

#: Tokens in the longest counted runs. States have one token less.
ORDER = 4

#: An arc's share counts as if so many further occurrences of its state had followed the shorter one.
SMOOTHING = 2.0

#: Ranges of hashes: at least so many, and one for so many tokens of text.
MIN_RANGES = 64
RANGE_TOKENS = 2_000_000

#: Hashes are this many bits longer than numbering all runs of the corpus takes. So at every size
#: about one run in 65,000 is taken for another one.
SPARE_BITS = 16

#: Stands for the end of a text where words stand as hashes.
END = np.uint64(0x5851F42D4C957F2D)

PIECES = "range int, block long, size long, hashes binary, counts binary"
TOTALS = "block long, range int, size long, totals binary, distinct long"


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as their first bytes, then the second ones and so on, each kind compressed by itself.

    Compressed together, random bytes would spoil the code for the others. The sizes of the eight parts come first.
    """
    planes = numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T
    parts = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return np.array([len(part) for part in parts], np.int32).tobytes() + b"".join(parts)


def _unpacked(packed: pa.Scalar, size: int) -> np.ndarray:
    data = packed.as_buffer()
    numbers, start = np.empty((size, 8), np.uint8), 32
    for i, length in enumerate(np.frombuffer(data, np.int32, 8).tolist()):
        numbers[:, i] = np.frombuffer(pa.decompress(data.slice(start, length), size, "zstd"), np.uint8)
        start += length
    return numbers.view(np.int64).reshape(-1)


class Block(NamedTuple):
    """Some texts as numbers into the list of their different words."""

    n_words: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    learned: np.ndarray

    def runs(self, cut: int) -> Runs:
        """The different runs of up to ``ORDER`` tokens, ends of texts included, by hashes without their last ``cut`` bits."""
        bounds = np.r_[0, np.cumsum(self.n_words + 1)]
        token = np.full(bounds[-1], END)
        inner = np.ones(len(token), bool)
        inner[bounds[1:] - 1] = False
        token[inner] = self.words[self.tokens]
        age = np.arange(len(token)) - np.repeat(bounds[:-1], self.n_words + 1)
        places, hashes, run = [], [], token
        for n in range(ORDER):
            if n:
                run = w.mix(np.r_[np.uint64(0), run[:-1]] * np.uint64(0x9E3779B97F4A7C15) + token)
            places.append(np.flatnonzero(age >= n))
            # the two lowest bits that are left tell how long a run is
            hashes.append((run[places[-1]] >> np.uint64(cut + 2) << np.uint64(2) | np.uint64(n)) << np.uint64(cut))
        different, found = np.unique(np.concatenate(hashes), return_inverse=True)
        at = np.full((ORDER, len(token)), -1)
        for n, (place, ids) in enumerate(zip(places, np.split(found, np.cumsum([len(x) for x in places])[:-1]))):
            at[n, place] = ids
        return Runs(different, at, bounds)


class Runs(NamedTuple):
    """The different runs of a block in order of hash, and which of them end at each token.

    ``at[n]`` numbers the run of ``n + 1`` tokens, or is -1 where the text has not so many yet.
    """

    hashes: np.ndarray
    at: np.ndarray
    bounds: np.ndarray

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each run occurs in the texts marked as ``learned``."""
        ends = self.at[:, np.repeat(learned, np.diff(self.bounds))]
        return np.bincount(ends[ends >= 0], minlength=len(self.hashes))


class Automaton(NamedTuple):
    """The arcs that a block's texts can take, by the run that a state and an arc's token form.

    ``arc`` holds log10 weights, and so does ``failure``, for leaving the state that a run is.
    ``known`` tells which runs training holds: only these are arcs and states. ``unseen`` is the
    root's weight for a word that training lacks.
    """

    arc: np.ndarray
    failure: np.ndarray
    known: np.ndarray
    unseen: float

    @classmethod
    def build(cls, runs: Runs, count: np.ndarray, total: int, distinct: int) -> Automaton:
        weight = (count + 1) / (total + distinct + 1)
        for n in range(1, ORDER):
            place = np.flatnonzero(runs.at[n] >= 0)
            run, state, shorter = runs.at[n, place], runs.at[n - 1, place - 1], runs.at[n - 1, place]
            weight[run] = (count[run] + SMOOTHING * weight[shorter]) / (count[state] + SMOOTHING)
        return cls(np.log10(weight), np.log10(SMOOTHING / (count + SMOOTHING)), count > 0, -np.log10(total + distinct + 1))

    def walk(self, runs: Runs) -> np.ndarray:
        """The log10 probability of every token.

        The state before a token is the longest known run that ends there, so a walk need not wait
        for the one before it: all tokens go down their failure arcs together.
        """
        passed = np.zeros(runs.at.shape[1])
        walking = np.arange(len(passed))
        for n in range(ORDER - 1, -1, -1):
            run = runs.at[n, walking]
            taken = (run >= 0) & self.known[run]
            passed[walking[taken]] += self.arc[run[taken]]
            walking, run = walking[~taken], run[~taken]
            if n:
                state = runs.at[n - 1, walking - 1]
                fails = (run >= 0) & self.known[state]
                passed[walking[fails]] += self.failure[state[fails]]
        passed[walking] += self.unseen
        return passed


def pack_block(texts: pa.Array, learned: np.ndarray) -> Block:
    found = [w.words(block, ~w.BLANKS) for block in w.blocks(texts, lower=True)]
    n_words = np.concatenate([f.counts() for f in found])
    words, tokens, seen = np.unique(np.concatenate([f.hash for f in found]), return_inverse=True, return_counts=True)
    rank = np.argsort(-seen, kind="stable")  # frequent words get small numbers, which compress well
    place = np.empty(len(words), np.int64)
    place[rank] = np.arange(len(words))
    return Block(n_words, place[tokens], words[rank], learned)


def _read_block(row: pa.RecordBatch | pa.Table) -> Block:
    """The block in the first row of a table."""
    n_texts, size, n_different = (row.column(c)[0].as_py() for c in ("n_texts", "size", "n_different"))
    return Block(
        _unpacked(row.column("n_words")[0], n_texts), _unpacked(row.column("tokens")[0], size),
        _unpacked(row.column("words")[0], n_different).view(np.uint64),
        _unpacked(row.column("learned")[0], n_texts).astype(bool))


def _pieces(block: int, hashes: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Sorted ``hashes`` and their ``counts``, cut into ranges of hashes."""
    of = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.searchsorted(of, np.arange(ranges + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(cuts))
    spans = [(cuts[i], cuts[i + 1]) for i in filled]
    return pa.RecordBatch.from_pydict({
        "range": pa.array(filled, pa.int32()), "block": pa.array([block] * len(spans), pa.int64()),
        "size": pa.array([b - a for a, b in spans], pa.int64()),
        "hashes": pa.array([_packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()),
    })


def _add_up(found: pa.Table, cut: int) -> pa.Table:
    """The pieces of one range with corpus-wide totals in place of counts.

    ``distinct`` of the first piece is the number of different tokens that training holds in the range.
    """
    sizes = found.column("size").to_pylist()
    hashes = np.concatenate([
        np.cumsum(_unpacked(x, n).view(np.uint64), dtype=np.uint64) for x, n in zip(found.column("hashes"), sizes)])
    counts = np.concatenate([_unpacked(x, n) for x, n in zip(found.column("counts"), sizes)])
    different, at = np.unique(hashes, return_inverse=True)
    sums = np.bincount(at, counts, len(different)).astype(np.int64)
    tokens = int(np.count_nonzero((different >> np.uint64(cut) & np.uint64(3) == 0) & (sums > 0)))
    return pa.table({
        "block": found.column("block"), "range": found.column("range"), "size": found.column("size"),
        "totals": pa.array([_packed(x) for x in np.split(sums[at], np.cumsum(sizes)[:-1])], pa.binary()),
        "distinct": pa.array([tokens] + [0] * (len(sizes) - 1), pa.int64()),
    })


def score_texts(docs: DataFrame, learned: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from rows where ``learned`` is true. Tokens are the words between blanks, A-Z
    in lower case, and one end per text; a null text is an empty one. ``n_known`` counts tokens
    seen in training, ``train_tokens`` is the number of all training tokens. ``base_score`` is the
    log10 probability under single-word counts with one added, ``score`` that of the automaton,
    whose root gives the same. Repeated rows are learned from and scored
    one by one. Without any training row every word is unseen and both scores of a text are 0.
    Columns other than the key are not returned.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learned"))
    key_type = rows.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.r_[0, np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1, batch.num_rows]
            for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                known = part.column("learned").to_numpy(zero_copy_only=False)
                found = pack_block(part.column("text"), known)
                arrays = {
                    "block": pa.array([secrets.randbits(63)], pa.int64()),
                    "keys": pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), part.column("key")),
                    "trained": pa.array([int((found.n_words + 1)[known].sum())]),
                    "n_texts": pa.array([b - a]), "size": pa.array([len(found.tokens)]),
                    "n_different": pa.array([len(found.words)]),
                }
                for name, values in found._asdict().items():
                    arrays[name] = pa.array([_packed(values)], pa.binary())
                yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))

    blocks = write_snapshot(rows.mapInArrow(pack, (
        f"block long, keys array<{key_type}>, trained long, n_texts long, size long, n_different long, "
        "n_words binary, tokens binary, words binary, learned binary")), work_dir(spark, "language_model"))
    total, size = (x or 0 for x in blocks.agg(F.sum("trained"), F.sum(F.col("size") + F.col("n_texts"))).first())
    ranges = max(MIN_RANGES, size // RANGE_TOKENS)
    cut = max(0, 62 - SPARE_BITS - int(ORDER * size).bit_length())

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _read_block(batch.slice(i, 1))
                runs = block.runs(cut)
                yield _pieces(batch.column("block")[i].as_py(), runs.hashes, runs.counts(block.learned), ranges)

    pieces = blocks.drop("keys", "trained").mapInArrow(list_runs, PIECES)
    totals = write_snapshot(
        pieces.groupBy("range").applyInArrow(lambda found: _add_up(found, cut), TOTALS), work_dir(spark, "language_model"))
    distinct = totals.agg(F.sum("distinct")).first()[0] or 0

    def score(row: pa.Table, found: pa.Table) -> pa.Table:
        block, found = _read_block(row), found.sort_by("range")
        runs = block.runs(cut)
        count = np.concatenate([_unpacked(x, n) for x, n in zip(found.column("totals"), found.column("size").to_pylist())])
        automaton = Automaton.build(runs, count, total, distinct)
        single, starts = runs.at[0], runs.bounds[:-1]
        return pa.table({
            key: row.column("keys").combine_chunks().flatten(), "n_tokens": block.n_words + 1,
            "n_known": np.add.reduceat(automaton.known[single].astype(np.int64), starts),
            "train_tokens": np.full(len(starts), total, np.int64),
            "base_score": np.add.reduceat(automaton.arc[single], starts),
            "score": np.add.reduceat(automaton.walk(runs), starts),
        })

    return blocks.drop("trained").groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, (
        f"`{key}` {key_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
