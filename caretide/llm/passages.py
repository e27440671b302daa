"""A quality classifier that reads a text as a bag of passages (attention-based multiple-instance learning).

A text is cut into passages of equal size. Each is encoded from its hashed
byte trigrams; gated attention, learned from the texts' labels alone, says how
much each passage tells; the weighted sum of the encodings is scored. One
short stretch of junk in a long text can thus decide its score, although no
passage was ever labelled.

The network is small and trained with numpy on a bounded sample of labelled
texts; every text of the corpus is then scored whole, in batches, where it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretide.llm import words as w
from caretide.llm.batches import map_texts

PASSAGE_BYTES = 1024
FEATURES = 512
HIDDEN, GATE = 24, 12
EPOCHS, BATCH, RATE = 30, 128, 0.01


def passage_features(block: w.Block) -> tuple[np.ndarray, np.ndarray]:
    """Trigram counts of each passage of a block's texts, and the bounds of each text's passages.

    Every text has one passage at least; an empty one has no trigrams.
    """
    size = np.diff(block.offsets)
    bounds = np.r_[0, np.cumsum(np.maximum(1, -(-size // PASSAGE_BYTES)))]
    row = np.repeat(np.arange(len(size)), size)
    passage = bounds[row] + (np.arange(len(block.data)) - block.offsets[row]) // PASSAGE_BYTES
    data = block.data.astype(np.uint32)
    code = data * np.uint32(0x9E3779B1)
    code[1:] += data[:-1] * np.uint32(0x85EBCA77)
    code[2:] += data[:-2] * np.uint32(0xC2B2AE3D)
    bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(23)).astype(np.int64)
    counts = np.bincount(passage * FEATURES + bucket, minlength=bounds[-1] * FEATURES)
    return counts.reshape(-1, FEATURES), bounds


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Roots of the trigram shares, around 1."""
    counts = counts.astype(np.float32)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)) * FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Encoder, gated attention and scorer; ``fit`` learns them from labelled bags of passages."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "offset": (HIDDEN,), "look": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
                  "attend": (GATE,), "score": (HIDDEN,), "bias": (1,)}
        self.p = {k: (rng.standard_normal(s) / np.sqrt(s[0]) * (len(s) > 1 or k in ("attend", "score"))).astype(np.float32)
                  for k, s in shapes.items()}

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.p, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        h = np.tanh(x @ p["encode"] + p["offset"])
        look, gate = np.tanh(h @ p["look"]), _sigmoid(h @ p["gate"])
        e = (look * gate) @ p["attend"]
        a = np.exp(e - np.maximum.reduceat(e, bounds[:-1])[bag])
        a /= np.add.reduceat(a, bounds[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, bounds[:-1])
        return {"bag": bag, "h": h, "look": look, "gate": gate, "a": a, "z": z,
                "score": _sigmoid(z @ p["score"] + p["bias"])}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        p, f = self.p, self.forward(x, bounds)
        bag, h, a = f["bag"], f["h"], f["a"]
        ds = ((f["score"] - label) * weight / len(label)).astype(np.float32)
        dz = (ds[:, None] * p["score"])[bag]
        da = (dz * h).sum(1)
        de = a * (da - np.add.reduceat(a * da, bounds[:-1])[bag])
        dlook = de[:, None] * p["attend"] * f["gate"] * (1 - f["look"] ** 2)
        dgate = de[:, None] * p["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        dh = (a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ dh, "offset": dh.sum(0), "look": h.T @ dlook, "gate": h.T @ dgate,
                "attend": (f["look"] * f["gate"]).T @ de, "score": f["z"].T @ ds, "bias": ds.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], label: np.ndarray, seed: int = 0) -> PassageModel:
        """``bags`` hold the passages' trigram counts. Both labels weigh the same in total."""
        if not len(bags) or label.min() == label.max():
            self.p["bias"][:] = 0 if not len(bags) else (4 if label[0] else -4)
            self.p["score"][:] = 0
            return self
        rng = np.random.default_rng(seed)
        weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), BATCH):
                part = order[at:at + BATCH]
                bounds = np.r_[0, np.cumsum([len(bags[i]) for i in part])]
                grads = self.gradients(_scaled(np.concatenate([bags[i] for i in part])), bounds, label[part], weight[part])
                step += 1
                for k, g in grads.items():
                    g = g + 1e-4 * self.p[k]
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= RATE * (1 - epoch / EPOCHS) * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for block in w.blocks(texts):
            counts, bounds = passage_features(block)
            scores[block.first:block.first + block.rows] = self.forward(_scaled(counts), bounds)["score"]
        return scores


def train_passage_model(sample: DataFrame) -> PassageModel:
    """Learn from ``text`` and ``label`` (0 or 1); the caller bounds the rows, which come to the driver as counts."""
    def features(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for block in w.blocks(texts):
            counts, bounds = passage_features(block)
            counts = np.minimum(counts, 255).astype(np.uint8)
            rows += [counts[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return [pa.array(rows, pa.binary())]

    rows = map_texts(sample, "text", "passages binary", features, keep_text=False).toArrow()
    bags = [np.frombuffer(v.as_buffer(), np.uint8).reshape(-1, FEATURES) for v in rows.column("passages")]
    label = np.array(rows.column("label").to_pylist(), np.float32)
    order = sorted(range(len(bags)), key=lambda i: (label[i], bags[i].tobytes()))  # whatever order they came in
    return PassageModel().fit([bags[i] for i in order], label[order])


def score_quality(docs: DataFrame, model: PassageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability of label 1.

    Null and empty texts are scored as one passage without content. Repeated rows score alike. An
    input column ``score`` is replaced, all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, "score double", lambda t: [pa.array(shared.value.score(t))], keep_text)
