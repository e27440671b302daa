"""Removing passages of whole lines that the corpus has already had.

Every line gets a hash. The shortest run of lines with ``min_words`` words that
begins at a line is a window, and so is the shortest one that ends at it. Each
window selects its smallest line hash as its fingerprint. A passage that
two texts share holds whole windows, so both select the same fingerprints in it.

Only fingerprints travel, each with the windows that selected it. Those found in one
place are dropped. Where positions of a fingerprint meet, their windows are
compared, and every window that came earlier in the corpus extends the match by the lines it
adds, both ways, up to the first and the last line that the passages share. Only lines
of later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretide.llm import words as w
from caretide.llm.substrings import grouped_windows, marked_texts, named_arrays, window_numbers

MIN_WORDS = 50
_NOT_NEWLINE = np.arange(256) != 0x0A


def line_windows(block: w.Block, min_words: int) -> tuple[np.ndarray, ...]:
    """The windows of each text of a block: row, fingerprint, content hash, first and last byte."""
    lines, found = w.words(block, _NOT_NEWLINE), w.words(block, ~w.BLANKS)
    upto = np.searchsorted(found.start, np.r_[lines.start, len(block.data)])
    filled = np.flatnonzero(np.diff(upto) > 0)  # lines with a word; the others join no run
    row, start, end, line = lines.rows()[filled], lines.start[filled], lines.end[filled], lines.hash[filled]
    if not len(filled):
        return row, line, line, start, end
    before = upto[filled]
    total = np.r_[before, upto[-1]]
    last = np.searchsorted(total, before + min_words) - 1  # the line that completes the window
    first = np.flatnonzero((last < len(filled)) & (row[np.minimum(last, len(filled) - 1)] == row))
    last = last[first]
    # Runs that end at a line; those that also are the shortest from their first line are there already.
    begin = np.searchsorted(total, total[1:] - min_words, "right") - 1
    finish = np.flatnonzero((begin >= 0) & (row[begin] == row))
    begin = begin[finish]
    longer = total[finish] - total[begin] >= min_words
    first, last = np.r_[first, begin[longer]], np.r_[last, finish[longer]]
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    smallest, content = line[first], line[first]
    for k in range(1, int((last - first).max(initial=0)) + 1):
        more = np.flatnonzero(first + k <= last)
        following = line[first[more] + k]
        smallest[more] = np.minimum(smallest[more], following)
        content[more] = w.mix(content[more] * np.uint64(0x9E3779B97F4A7C15) + following)  # order counts
    return row[first], smallest, content, start[first], end[last]


def fingerprints(texts: pa.Array, frequent: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """The selected line hashes of some texts, each with the windows that selected it."""
    parts = []
    for block in w.blocks(texts):
        row, smallest, content, _, _ = line_windows(block, min_words)
        number = np.arange(len(row)) - np.searchsorted(row, row)
        parts.append(grouped_windows(row + block.first, number, smallest, content, frequent))
    return named_arrays(parts)


def _cut(texts: pa.Array, starts: pa.ListArray, bits: pa.ListArray, min_words: int) -> pa.Array:
    """The texts without the lines of marked windows, each cut with its newline."""
    out = []
    for block in w.blocks(texts):
        row, _, _, start, end = line_windows(block, min_words)
        of, number = window_numbers(block, starts, bits)
        marked = np.searchsorted(row, of) + number
        stop = block.offsets[of + 1]
        change = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(change, start[marked], 1)
        np.add.at(change, np.minimum(end[marked] + 1, stop), -1)
        kept = np.cumsum(change[:-1]) == 0
        # A text that loses its last line ends with the line before it, not with a newline.
        for i in np.unique(of[end[marked] >= stop]):
            left = np.flatnonzero(kept[block.offsets[i]:block.offsets[i + 1]])
            if len(left) and block.data[block.offsets[i] + left[-1]] == 0x0A:
                kept[block.offsets[i] + left[-1]] = False
        out.append(w.left_texts(block, kept))
    return pc.if_else(pc.is_null(texts), pa.scalar(None, pa.string()), pa.concat_arrays(out)) if out else texts


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs``, without lines that repeat an earlier passage of ``min_words`` words or more.

    A passage is a run of whole lines, lines without words left aside. The first copy, by key
    and then by place in the text, stays. ``removed_bytes`` says how much of a text went; a text
    made up of earlier passages becomes empty. Null and empty texts stay as they are. A null key
    comes before all others; texts of the same key are put in a fixed order. Repeated rows (same
    key and text) count as one document and come out alike. An input column ``removed_bytes`` is
    replaced, all others are kept.
    """
    docs = docs.drop("removed_bytes")
    marked = marked_texts(docs, text, key, partial(fingerprints, min_words=min_words))
    schema = docs.withColumn("removed_bytes", F.lit(0)).schema
    kept = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(text)
            left = _cut(whole, batch.column("_starts"), batch.column("_bits"), min_words)
            lost = pc.fill_null(pc.subtract(pc.binary_length(whole), pc.binary_length(left)), 0)
            yield pa.RecordBatch.from_arrays(
                [*(left if c == text else batch.column(c) for c in kept), lost], schema.names)

    return marked.mapInArrow(cut, schema)
