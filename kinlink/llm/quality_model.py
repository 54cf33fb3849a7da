"""Quality scores by attention-based multiple-instance learning.

Only whole documents have labels, yet often a few passages decide.  Every passage of
``PASSAGE_WORDS`` words is encoded by what it looks like (kinds of characters, word
lengths, repetition) and a gated attention network learns from the documents' labels how
much each passage counts.  The score of a document is that of its weighted passages.

The model is small and fitted on the driver from a bounded sample of labelled documents;
then all documents are scored where they are.  A null or empty text has one empty
passage.  Documents with several labels count with their mean; null labels don't.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bytetext import SPACES, SpanHasher, Texts, byte_flags, map_texts, mix

PASSAGE_WORDS = 64
#: Labelled documents that a model is fitted on, whatever the corpus.
SAMPLE = 2000
IS_WORD = ~byte_flags(SPACES)
#: Kinds of bytes whose share is a feature.
KINDS = (range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b".,;:", b"!?", b"#*$%&|<>=@^~_{}[]\\/+", range(0x80, 0x100), b"\n")
FEATURES = len(KINDS) + 7


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the index of each text's first passage."""
    data = texts.data
    starts, ends = texts.starts_and_ends(IS_WORD[data])
    row = texts.row_of(starts)
    n_words = np.bincount(row, minlength=texts.rows)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    in_text = np.arange(len(row)) - (np.cumsum(n_words) - n_words)[row]
    of = first[row] + in_text // PASSAGE_WORDS
    total = first[-1]

    out = np.zeros((total, FEATURES), np.float32)
    opening = np.flatnonzero(np.diff(of, prepend=-1))
    begin = np.append(np.repeat(texts.bounds[:-1], n_passages), len(data))
    begin[of[opening]] = starts[opening]
    end = begin[1:].copy()
    end[first[1:] - 1] = texts.bounds[1:]  # not where the next text's first word begins
    size = np.maximum(end - begin[:-1], 1)
    for k, values in enumerate(KINDS):
        sums = np.concatenate([[0], np.cumsum(byte_flags(values)[data], dtype=np.int64)])
        out[:, k] = (sums[end] - sums[begin[:-1]]) / size
    words = np.bincount(of, minlength=total)
    n = np.maximum(words, 1)
    hashes = SpanHasher(data)(starts, ends)
    keys = mix(hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order, again = np.argsort(keys), np.zeros(len(hashes), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    beside = np.zeros(len(hashes), bool)
    beside[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    length = ends - starts
    last = data[ends - 1] if len(ends) else data[:0]
    at = len(KINDS)
    for k, value in enumerate((again, beside, length / 10, (length == 1), (last < 0x30) | (last == 0x7C), length > 25)):
        out[:, at + k] = np.bincount(of, weights=value, minlength=total) / n
    out[:, at + 6] = words / PASSAGE_WORDS
    return out, first


class AttentionModel:
    """Gated attention over passages: tanh encoding, attention from a tanh and a sigmoid
    gate, and a logistic score of the weighted sum."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {"encode": draw(FEATURES, hidden), "bias": np.zeros(hidden), "tanh": draw(hidden, hidden),
                        "gate": draw(hidden, hidden), "attend": draw(hidden), "score": draw(hidden), "base": np.zeros(1)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh((x - self.mean) / self.scale @ w["encode"] + w["bias"])
        t, s = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw, of = t * s @ w["attend"], np.repeat(np.arange(len(first) - 1), np.diff(first))
        e = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[of])
        a = e / np.add.reduceat(e, first[:-1])[of]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "of": of, "y": 1 / (1 + np.exp(-(z @ w["score"] + w["base"])))}

    def predict(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each document from its passages (``first``: where each begins, and the end)."""
        return self._forward(x, first)["y"]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        """Minimise the log loss of the documents' labels (Adam on all of them at a time)."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        w, normal = self.weights, (x - self.mean) / self.scale
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for step in range(1, steps + 1):
            f = self._forward(x, first)
            h, t, s, a, of = f["h"], f["t"], f["s"], f["a"], f["of"]
            error = (f["y"] - labels) / len(labels)
            dz = error[:, None] * w["score"]
            da = (dz[of] * h).sum(axis=1)
            draw = a * (da - np.add.reduceat(a * da, first[:-1])[of])
            dgate = draw[:, None] * w["attend"]
            dt, ds = dgate * s * (1 - t * t), dgate * t * s * (1 - s)
            dh = (a[:, None] * dz[of] + dt @ w["tanh"].T + ds @ w["gate"].T) * (1 - h * h)
            slopes = {"encode": normal.T @ dh, "bias": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ ds,
                      "attend": (t * s).T @ draw, "score": f["z"].T @ error, "base": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-5 * w[k]
                one, two = moments[k]
                one += 0.1 * (slope - one)
                two += 0.001 * (slope * slope - two)
                w[k] -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)


def train(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", id_column: str = "doc_id",
          sample: int = SAMPLE) -> AttentionModel:
    """A model fitted on up to ``sample`` labelled documents for which ``usable``, an
    expression over ``labels``, holds.  Which ones is drawn by a hash of their ids."""
    chosen = (labels.filter(usable).filter(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("_id")).agg(F.avg(label).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("_id")).select("_label", "text")

    def measure(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        x, first = passages(texts)
        return {"features": [x[a:b].tobytes() for a, b in zip(first, first[1:])]}

    found = map_texts(rows, ["_label"], "_x", "features binary", measure).select("_label", "_x.features").collect()
    model = AttentionModel()
    if found:
        parts = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in found]
        order = sorted(range(len(parts)), key=lambda k: (found[k]["_label"], found[k]["features"]))
        model.fit(np.concatenate([parts[k] for k in order]).astype(float),
                  np.concatenate([[0], np.cumsum([len(parts[k]) for k in order])]), np.array([found[k]["_label"] for k in order], float))
    return model


def score(docs: DataFrame, carry: Sequence[str], model: AttentionModel) -> DataFrame:
    """The columns ``carry`` of ``docs`` and ``quality.score``, from 0 to 1."""

    def measure(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        return {"score": model.predict(*passages(texts))}

    return map_texts(docs, carry, "quality", "score double", measure)
