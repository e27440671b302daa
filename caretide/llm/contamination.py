"""Finding benchmark text in training documents with one suffix automaton of all test items.

The automaton accepts every run of words of every test item. Training words
stream through it once; its state and the current match length say, at each
word, how long a run of test words ends there. Words that no item contains end
every match, so only stretches of known words at least as long as the shortest
match that counts enter the automaton; numpy finds them for whole batches.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretide.llm.batches import map_texts
from caretide.llm.words import ALNUM, blocks, words

WINDOW = 13
MAX_ITEM_BYTES = 64 << 20


class ItemAutomaton:
    """A suffix automaton over the items' word numbers, with the items behind each counted match.

    A match counts when it spans ``window`` words of an item, or a whole shorter item.

    Everything lies in flat arrays. Most states continue with one word only; what a few have beyond it
    is gathered in dictionaries while the automaton grows and then sorted into arrays by state and word.
    """

    def __init__(self, texts: pa.Array, items: list, window: int = WINDOW):
        self.window = window
        self.items = items
        self.word, self.following = array("i", [-1]), array("i", [0])
        self.more: dict[int, dict[int, int]] = {}
        self.link, self.length = array("i", [-1]), array("i", [0])
        found = [(b.first, words(b, ALNUM)) for b in blocks(texts, lower=True)]
        self.known = np.unique(np.concatenate([w.hash for _, w in found] or [np.zeros(0, np.uint64)]))
        runs = []
        for first, w in found:
            ids = np.searchsorted(self.known, w.hash).astype(np.int32)
            runs += [(first + i, ids[a:b]) for i, (a, b) in enumerate(zip(w.bounds, w.bounds[1:])) if b > a]
        for _, run in runs:
            last = 0
            for word in run.tolist():
                last = self._extend(last, word)
        self._settle()
        self.shortest = min([window, *(len(run) for _, run in runs)])
        self.owner = array("i", [-1]) * len(self.link)  # by state: an item with the window that ends a match there
        self.owners: dict[int, set[int]] = {}  # the other items with that window
        self.short: dict[int, list[tuple[int, int]]] = {}  # by state: (length, item) of whole short items
        for item, run in runs:
            state, length = 0, 0
            for word in run.tolist():
                state, length = self.step(state, length, word)
                if length >= window:
                    self._own(self.window_state(state), item)
            if len(run) < window:
                self.short.setdefault(state, []).append((len(run), item))

    def _settle(self) -> None:
        """Move what states have beyond their first word into arrays; the automaton is complete."""
        self.more_from, self.more_word, self.more_following = array("i", [0]), array("i"), array("i")
        for state in range(len(self.link)):
            for word, to in sorted(self.more.pop(state, {}).items()):
                self.more_word.append(word)
                self.more_following.append(to)
            self.more_from.append(len(self.more_word))

    def _own(self, state: int, item: int) -> None:
        if self.owner[state] < 0:
            self.owner[state] = item
        elif self.owner[state] != item:
            self.owners.setdefault(state, set()).add(item)

    def _after(self, state: int, word: int) -> int:
        """The state that ``word`` leads to while the automaton grows, or -1."""
        if self.word[state] == word:
            return self.following[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.following[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _state(self, length: int, link: int, like: int | None = None) -> int:
        """A new state, with the same continuations as ``like``."""
        new = len(self.link)
        self.link.append(link)
        self.length.append(length)
        self.word.append(-1 if like is None else self.word[like])
        self.following.append(0 if like is None else self.following[like])
        if like in self.more:
            self.more[new] = dict(self.more[like])
        return new

    def _split(self, before: int, word: int) -> int:
        """The state reached from ``before`` by ``word``, split off if it also stands for longer runs."""
        at = self._after(before, word)
        if self.length[at] == self.length[before] + 1:
            return at
        new = self._state(self.length[before] + 1, self.link[at], at)
        self.link[at] = new
        while before >= 0 and self._after(before, word) == at:
            self._lead(before, word, new)
            before = self.link[before]
        return new

    def _extend(self, last: int, word: int) -> int:
        if self._after(last, word) >= 0:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0)
        while last >= 0 and self._after(last, word) < 0:
            self._lead(last, word, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _next(self, state: int, word: int) -> int:
        """The state that ``word`` leads to in the complete automaton, or -1."""
        if self.word[state] == word:
            return self.following[state]
        end = self.more_from[state + 1]
        at = bisect_left(self.more_word, word, self.more_from[state], end)
        return self.more_following[at] if at < end and self.more_word[at] == word else -1

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``."""
        after = self._next(state, word)
        while state and after < 0:
            state = self.link[state]
            length = self.length[state]
            after = self._next(state, word)
        return (after, length + 1) if after >= 0 else (0, 0)

    def window_state(self, state: int) -> int:
        """The state that stands for the last ``window`` words of a match in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, run: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans of ``run`` covered by counted matches, in order and apart, and the items matched."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()

        def cover(begin: int, end: int) -> None:
            while spans and begin <= spans[-1][1]:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, end))

        state, length = 0, 0
        for i, word in enumerate(run, 1):
            state, length = self.step(state, length, word)
            if length >= self.window:
                cover(i - self.window, i)
                found = self.window_state(state)
                items.add(self.owner[found])
                items |= self.owners.get(found, set())
            above = state if self.short else 0
            while above > 0:
                for size, item in self.short.get(above, ()):
                    if size <= length:
                        cover(i - size, i)
                        items.add(item)
                above = self.link[above]
        return spans, {self.items[i] for i in items}


def find_items(texts: pa.Array, automaton: ItemAutomaton) -> list[pa.Array]:
    """For each text: words, covered words, matched items and the covered spans as byte positions."""
    n_words = np.zeros(len(texts), np.int64)
    n_hit = np.zeros(len(texts), np.int64)
    items: dict[int, set] = {}
    spans: dict[int, list] = {}
    for block in blocks(texts, lower=True):
        w = words(block, ALNUM)
        n_words[block.first:block.first + block.rows] = w.counts()
        if not len(w.hash) or not len(automaton.known):
            continue
        ids = np.minimum(np.searchsorted(automaton.known, w.hash), len(automaton.known) - 1)
        known = automaton.known[ids] == w.hash
        # stretches of known words that stay within one text
        rows = w.rows()
        breaks = np.flatnonzero((np.diff(rows) != 0) | (known[1:] != known[:-1])) + 1
        begin, end = np.r_[0, breaks], np.r_[breaks, len(known)]
        long = known[begin] & (end - begin >= automaton.shortest)
        for a, b in zip(begin[long].tolist(), end[long].tolist()):
            covered, matched = automaton.matches(ids[a:b].tolist())
            if covered:
                row, origin = block.first + int(rows[a]), int(block.offsets[rows[a]])
                items.setdefault(row, set()).update(matched)
                for x, y in covered:
                    n_hit[row] += y - x
                    spans.setdefault(row, []).append(
                        {"start": int(w.start[a + x]) - origin, "end": int(w.end[a + y - 1]) - origin, "words": y - x})
    every = range(len(texts))
    return [
        pa.array(n_words), pa.array(n_hit),
        pa.array([sorted(items.get(i, ())) for i in every], pa.list_(pa.string())),
        pa.array([spans.get(i, []) for i in every],
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))),
    ]


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text",
                       item_key: str = "item_id", window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    Words are runs of digits, letters and non-ASCII characters, compared with A-Z in lower
    case. A word is hit when it lies in a run of ``window`` words that an item also has, or in
    a whole item of fewer words. ``items`` holds the keys of the items found, as text, each
    once; ``spans`` the hit stretches as byte positions in the UTF-8 text. Null and empty texts
    have no words; items without words match nothing; items with a null key are ignored.
    Repeated rows are judged alike. Input columns named like the added ones are replaced.

    The items go to every executor, so their text may total 64 MiB at most; a larger benchmark
    raises an error, to be run in parts.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the items hold {size} bytes of text; the limit is {MAX_ITEM_BYTES}, split them")
    rows = items.select(F.col(item_key).cast("string").alias("k"), F.col(item_text).alias("t")).dropna().distinct().collect()
    automaton = docs.sparkSession.sparkContext.broadcast(
        ItemAutomaton(pa.array([r["t"] for r in rows], pa.string()), [r["k"] for r in rows], window))
    return map_texts(
        docs, text, "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int,words:int>>",
        lambda texts: find_items(texts, automaton.value), keep_text)


def remove_contamination(found: DataFrame, text: str = "text", max_span_words: int | None = None,
                         min_coverage_percent: int = 5) -> DataFrame:
    """Act on the columns of :func:`find_contamination` and drop them.

    Documents with hits on at least ``min_coverage_percent`` of their words go. From the others,
    hit stretches of more than ``max_span_words`` words are cut out; None leaves them whole.
    """
    clean = found.where(~((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_coverage_percent * F.col("n_words"))))
    if max_span_words is not None:
        raw = F.col(text).cast("binary")
        long = F.filter("spans", lambda s: s["words"] > max_span_words)
        # what lies between the end of one long span and the start of the next
        begins = F.concat(F.array(F.lit(0)), F.transform(long, lambda s: s["end"]))
        ends = F.concat(F.transform(long, lambda s: s["start"]), F.array(F.octet_length(text)))
        pieces = F.zip_with(begins, ends, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
        clean = clean.withColumn(text, F.when(F.size(long) > 0, F.array_join(pieces, "")).otherwise(F.col(text)))
    return clean.drop("n_words", "n_hit", "items", "spans")
