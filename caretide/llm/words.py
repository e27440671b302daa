"""Word positions and hashes of whole text columns, computed with numpy on Arrow buffers.

The text operators that need word identities (n-gram joins, decontamination,
language models, run deletion) all start from the same step: find every word
of every text and give it a 64-bit hash. Doing that on the UTF-8 bytes of an
Arrow batch costs a few nanoseconds a byte and never builds Python strings.

A text column is worked through in blocks of whole texts of about one MiB, so
memory stays small however many rows a batch holds; a text longer than that
is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Bytes that separate words: the blank and the controls tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that make up letter-and-digit words: digits, a-z and all of non-ASCII UTF-8.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Block(NamedTuple):
    """Some consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """The words of a block in text order; ``bounds[i]:bounds[i + 1]`` are those of its text ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def blocks(texts: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first]:offsets[last]]
        yield Block(first, LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first])
        first = last


def left_texts(block: Block, kept: np.ndarray) -> pa.Array:
    """The texts of a block with only the bytes marked by ``kept``."""
    before = np.r_[0, np.cumsum(kept)]
    return pa.Array.from_buffers(pa.string(), block.rows, [
        None, pa.py_buffer(before[block.offsets].astype(np.int32)), pa.py_buffer(block.data[kept])])


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a sort key or a remainder."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(block: Block, inside: np.ndarray) -> Words:
    """Every maximal run of the bytes marked by ``inside`` (256 flags) that lies within one text."""
    mask = inside[block.data]
    n = len(mask)
    begins, ends = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = mask[edges]
    ends[edges - 1] = mask[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[block.data] * power, out=sums[1:])
    return Words(start, end, mix((sums[end] - sums[start]) * inverse[start]), np.searchsorted(start, block.offsets))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the row of each.

    A text of fewer words, but not none, gives its whole word sequence as its one shingle.
    """
    counts, rows = found.counts(), found.rows()
    total = len(found.hash)
    hashes = np.zeros(max(0, total - n + 1), np.uint64)
    for k in range(n):
        hashes = hashes * np.uint64(_MULTIPLIER) + found.hash[k:total - n + 1 + k] if total >= n else hashes
    whole = np.zeros(0, bool) if total < n else rows[:total - n + 1] == rows[n - 1:]
    hashes, at = mix(hashes[whole]), rows[:len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            extra[has] = extra[has] * np.uint64(_MULTIPLIER) + found.hash[found.bounds[short[has]] + k]
        extra = mix(extra + counts[short].astype(np.uint64))
        order = np.argsort(np.concatenate([at, short]), kind="stable")
        hashes, at = np.concatenate([hashes, extra])[order], np.concatenate([at, short])[order]
    return hashes, at
