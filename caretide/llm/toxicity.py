"""A toxicity classifier: a small bidirectional recurrent network over overlapping windows.

Each word enters as the sum of three learned vectors: one of the word and two
of its first and last three characters, so that rare and altered words still
say something. A gated recurrent network reads each window of words in both
directions, attention pools its states into one vector, and the window gets a
score. A text is as toxic as its worst window.

Only texts carry labels, so training works with the windows that decide a text's
score: the worst one of each toxic text against the worst and one other of each
clean text. Word vectors start from how much more often a word occurs in toxic
texts. Everything is numpy; the network learns from a bounded sample and then
scores every window of the corpus in batches, where the texts lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretide.llm import words as w
from caretide.llm.batches import map_texts

WINDOW, STRIDE = 32, 24
WORD_ROWS, PART_ROWS, WIDTH, HIDDEN = 1 << 14, 1 << 12, 8, 8
ROUNDS, BATCH, RATE = 8, 256, 0.01
_STATES = 2 * HIDDEN  # of both directions
_PAD = WORD_ROWS + PART_ROWS  # row of the padding


def token_rows(block: w.Block) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a block its three rows in the vector table, and the bounds of the texts' words."""
    found = w.words(block, w.ALNUM)
    data = block.data.astype(np.uint64)
    ends = []
    for at in (found.start, np.maximum(found.start, found.end - 3)):
        code = np.full(len(at), len(ends) + 1, np.uint64)
        for k in range(3):
            byte = data[np.minimum(at + k, len(data) - 1)] if len(data) else at
            code = code * np.uint64(257) + np.where(at + k < found.end, byte, 256).astype(np.uint64)
        ends.append(w.mix(code) % np.uint64(PART_ROWS) + np.uint64(WORD_ROWS))
    return np.stack([found.hash % np.uint64(WORD_ROWS), *ends], 1).astype(np.int32), found.bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; each text has one at least, the last ends with the text or after it."""
    size = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return bounds[:-1][text] + place * STRIDE, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ToxicityModel:
    """The network's weights ``p``, and the slope and offset that turn a text's worst score into a probability."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        # Columns of ``enter``, ``offset`` and ``recur``: reset, update and new state, of both directions each.
        self.apart = np.tile(np.kron(np.eye(2), np.ones((HIDDEN, HIDDEN))), (1, 3)).astype(np.float32)
        self.p = {
            "vectors": normal(_PAD + 1, WIDTH, scale=0.1), "enter": normal(WIDTH, 3 * _STATES, scale=0.4),
            "offset": np.zeros(3 * _STATES, np.float32),
            "recur": normal(_STATES, 3 * _STATES, scale=0.3) * self.apart,
            "look": normal(_STATES, HIDDEN, scale=0.3), "attend": normal(HIDDEN, scale=0.3),
            "score": normal(_STATES, scale=0.5), "bias": np.zeros(1, np.float32),
        }
        self.slope, self.shift = 1.0, 0.0

    def _gather(self, rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of the windows' words by place, window and part; and which places hold a word."""
        at = first[None, :] + np.arange(WINDOW)[:, None]
        inside = at < last[None, :]
        return np.where(inside[:, :, None], rows[np.minimum(at, len(rows) - 1)] if len(rows) else _PAD, _PAD), inside

    def forward(self, entered: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of windows from their words' inputs; ``keep`` collects what the gradients need."""
        p, s = self.p, _STATES
        steps, n, _ = entered.shape
        forth = np.tile(np.r_[np.ones(HIDDEN, bool), np.zeros(HIDDEN, bool)], 3)
        h = np.zeros((n, s), np.float32)
        states = np.empty((steps, n, s), np.float32)
        for t in range(steps):
            x = np.where(forth, entered[t], entered[steps - 1 - t])
            u = h @ p["recur"]
            gates = _sigmoid(x[:, :2 * s] + u[:, :2 * s])
            reset, update = gates[:, :s], gates[:, s:]
            new = np.tanh(x[:, 2 * s:] + reset * u[:, 2 * s:])
            live = np.where(forth[:s], inside[t][:, None], inside[steps - 1 - t][:, None])
            hold = np.where(live, update, 1)
            if keep is not None:
                keep.append((h, u[:, 2 * s:], reset, update, new, live))
            h = hold * h + (1 - hold) * new
            states[t, :, :HIDDEN], states[steps - 1 - t, :, HIDDEN:] = h[:, :HIDDEN], h[:, HIDDEN:]
        look = np.tanh(states @ p["look"])
        e = np.where(inside, look @ p["attend"], -30)
        a = np.exp(e - e.max(0))
        a /= a.sum(0)
        z = (a[:, :, None] * states).sum(0)
        if keep is not None:
            keep.append((states, look, a, z))
        return z @ p["score"] + p["bias"]

    def gradients(self, table_rows: np.ndarray, inside: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        p, s = self.p, _STATES
        vectors = p["vectors"][table_rows].sum(2)
        keep: list = []
        scores = self.forward(vectors @ p["enter"] + p["offset"], inside, keep)
        states, look, a, z = keep.pop()
        ds = ((_sigmoid(scores) - label) * weight / len(label)).astype(np.float32)
        dz = ds[:, None] * p["score"]
        da = (states * dz).sum(2)
        de = a * (da - (a * da).sum(0))
        dlook = de[:, :, None] * p["attend"] * (1 - look ** 2)
        dstates = a[:, :, None] * dz + dlook @ p["look"].T
        grads = {"score": z.T @ ds, "bias": ds.sum(keepdims=True), "attend": np.einsum("tnk,tn->k", look, de),
                 "look": np.einsum("tns,tnk->sk", states, dlook), "recur": np.zeros_like(p["recur"])}
        steps = len(states)
        dentered = np.zeros((steps, len(label), 3 * s), np.float32)
        forth = np.tile(np.r_[np.ones(HIDDEN, bool), np.zeros(HIDDEN, bool)], 3)
        dh = np.zeros((len(label), s), np.float32)
        for t in range(steps - 1, -1, -1):
            before, u, reset, update, new, live = keep[t]
            dh = dh + np.concatenate([dstates[t][:, :HIDDEN], dstates[steps - 1 - t][:, HIDDEN:]], 1)
            step = dh * live
            dnew = step * (1 - update) * (1 - new ** 2)
            dupdate = step * (before - new) * update * (1 - update)
            dreset = dnew * u * reset * (1 - reset)
            dx = np.concatenate([dreset, dupdate, dnew], 1)
            du = np.concatenate([dreset, dupdate, dnew * reset], 1)
            grads["recur"] += before.T @ du
            dh = np.where(live, dh * update, dh) + du @ p["recur"].T
            dentered[t] += dx * forth
            dentered[steps - 1 - t] += dx * ~forth
        grads["recur"] *= self.apart
        grads["offset"] = dentered.sum((0, 1))
        grads["enter"] = np.einsum("tnd,tnk->dk", vectors, dentered)
        dvectors = np.repeat((dentered @ p["enter"].T)[:, :, None, :], 3, 2).reshape(-1, WIDTH)
        flat = table_rows.reshape(-1)
        grads["vectors"] = np.stack([np.bincount(flat, dvectors[:, k], _PAD + 1) for k in range(WIDTH)], 1)
        grads["vectors"][_PAD] = 0
        return grads

    def window_scores(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score, first word and text of every window of some texts."""
        first, text = windows(bounds)
        last = bounds[1:][text]
        table = self.p["vectors"] @ self.p["enter"]
        scores = np.zeros(len(first), np.float32)
        for at in range(0, len(first), 1024):
            part = slice(at, at + 1024)
            table_rows, inside = self._gather(rows, first[part], last[part])
            entered = table[table_rows[:, :, 0]]
            entered += table[table_rows[:, :, 1]]
            entered += table[table_rows[:, :, 2]]
            entered += self.p["offset"]
            scores[part] = self.forward(entered, inside)
        return scores, first, text

    def fit(self, texts: list[np.ndarray], label: np.ndarray, seed: int = 0) -> ToxicityModel:
        """``texts`` hold the table rows of each text's words. Both labels weigh the same in total."""
        if not len(texts) or label.min() == label.max():
            self.slope, self.shift = 0.0, 0.0 if not len(texts) else (4.0 if label[0] else -4.0)
            return self
        rng = np.random.default_rng(seed)
        rows, bounds = np.concatenate(texts), np.r_[0, np.cumsum([len(t) for t in texts])]
        seen = np.zeros((2, _PAD + 1))
        for t, y in zip(texts, label.astype(int)):
            seen[y, np.unique(t)] += 1
        share = label.mean()
        # as if each word had been in ten more texts of the average kind
        lean = np.log((seen[1] + 10 * share) / share) - np.log((seen[0] + 10 * (1 - share)) / (1 - share))
        self.p["vectors"][:, 0] = lean * (np.arange(_PAD + 1) < WORD_ROWS)
        self.p["vectors"][:, 1] = lean * (np.arange(_PAD + 1) >= WORD_ROWS) / 2
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        first, text = windows(bounds)
        # Before anything is learned, the window with the most telling word counts as the worst.
        telling = np.r_[lean[rows[:, 0]], np.zeros(WINDOW)]
        scores = np.max([telling[np.minimum(first + k, len(telling) - 1)] for k in range(WINDOW)], 0)
        for turn in range(ROUNDS):
            if turn:
                scores = self.window_scores(rows, bounds)[0]
            order = np.lexsort((scores, text))
            worst = order[np.r_[np.flatnonzero(np.diff(text[order])), len(order) - 1]]
            other = rng.permutation(np.flatnonzero(label[text] == 0))[:len(worst)]
            chosen = rng.permutation(np.unique(np.r_[worst, other]))
            y = label[text[chosen]]
            weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
            # a small sample is gone through more often
            for at in list(range(0, len(chosen), BATCH)) * max(1, 2000 // len(chosen)):
                part = slice(at, at + BATCH)
                table_rows, inside = self._gather(rows, first[chosen[part]], bounds[1:][text[chosen[part]]])
                step += 1
                for k, g in self.gradients(table_rows, inside, y[part], weight[part]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    rate = RATE / 5 if k == "vectors" else RATE  # most words are seen too seldom to learn more
                    self.p[k] -= (rate * (1 - turn / ROUNDS) * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        scores = self.window_scores(rows, bounds)[0]
        worst = np.maximum.reduceat(scores, np.searchsorted(text, np.arange(len(texts)))).astype(np.float64)
        weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / len(label)
        for _ in range(500):  # logistic regression on the texts' worst scores
            off = (_sigmoid(self.slope * worst + self.shift) - label) * weight
            self.slope -= float(off @ worst) * 0.5
            self.shift -= float(off.sum()) * 2
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for block in w.blocks(texts, lower=True):
            rows, bounds = token_rows(block)
            scores, _, text = self.window_scores(rows, bounds)
            worst = np.maximum.reduceat(scores, np.searchsorted(text, np.arange(block.rows)))
            out[block.first:block.first + block.rows] = _sigmoid(self.slope * worst.astype(np.float64) + self.shift)
        return out


def train_toxicity_model(sample: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (0 or 1); the caller bounds the rows, which come to the driver as numbers."""
    def numbered(texts: pa.Array) -> list[pa.Array]:
        out = []
        for block in w.blocks(texts, lower=True):
            rows, bounds = token_rows(block)
            out += [rows[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return [pa.array(out, pa.binary())]

    rows = map_texts(sample, "text", "words binary", numbered, keep_text=False).toArrow()
    texts = [np.frombuffer(v.as_buffer(), np.int32).reshape(-1, 3) for v in rows.column("words")]
    label = np.array(rows.column("label").to_pylist(), np.float32)
    order = sorted(range(len(texts)), key=lambda i: (label[i], texts[i].tobytes()))  # whatever order they came in
    return ToxicityModel().fit([texts[i] for i in order], label[order])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability that its text is toxic.

    Null and empty texts are scored as one window without words. Repeated rows score alike. An
    input column ``score`` is replaced, all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, "score double", lambda t: [pa.array(shared.value.score(t))], keep_text)
