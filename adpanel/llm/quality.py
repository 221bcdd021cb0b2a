"""Score document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Every passage is encoded from
what its words look like (length, capitals, digits, symbols, repetition).  Gated
attention, learned from document labels alone, weighs the passages, and the weighted
mean of their encodings gives the score: a document is judged by its telling
passages, wherever they stand.

The network is small and is fitted on the driver from the passage features of a
bounded sample (``SAMPLE_PER_CLASS`` documents of either class); every document is
scored over its whole text.

Defined results: a text without words is one empty passage and gets a score like any
other; with labels of one class only, or none, every score is that class's share (0.5
without any).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpanel.llm.labels import labelled_sample
from adpanel.llm.words import WordArena, batches

PASSAGE = 64
SAMPLE_PER_CLASS = 8_000
N_FEATURES = 11
HIDDEN = 16


def _describe(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Six numbers per word: characters, capitals, digits, symbols, whether it
    has a letter, and a check sum that tells words apart."""
    rows = []
    for w in words:
        letters = sum(map(str.isalpha, w))
        digits = sum(map(str.isdigit, w))
        upper = sum(map(str.isupper, w))
        rows.append((len(w), upper, digits, len(w) - letters - digits, letters > 0, zlib.crc32(w.lower().encode()) >> 1))
    return np.array(rows, np.int64).ravel(), np.full(len(words), 6)


def passage_features(arena: WordArena, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts, and the passages of each text."""
    # An empty text is one passage with one empty word.
    values, sizes = arena.lookup([t.split() or [""] for t in texts])
    words, sizes = values.reshape(-1, 6).astype(np.int64), sizes // 6
    passages = -(-sizes // PASSAGE)
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - (ends - sizes)[doc]
    first = place % PASSAGE == 0
    starts, passage = np.flatnonzero(first), np.cumsum(first) - 1
    n = np.diff(np.append(starts, len(words)))
    chars, upper, digits, symbols, lettered = np.add.reduceat(words[:, :5], starts, axis=0).T
    same = np.concatenate([[False], words[1:, 5] == words[:-1, 5]]) & ~first
    key = np.sort(passage << 31 | words[:, 5])
    new = np.concatenate([[True], key[1:] != key[:-1]])
    distinct = np.bincount(key[new] >> 31, minlength=len(starts))
    odd_words = np.add.reduceat((words[:, 3] >= 2).astype(np.int64), starts)
    chars = np.maximum(chars, 1)
    long_words = np.add.reduceat((words[:, 0] > 12).astype(np.int64), starts)
    features = np.column_stack([
        chars / n / 10, upper / chars, digits / chars * 3, symbols / chars * 3, 1 - lettered / n, distinct / n,
        np.add.reduceat(same.astype(np.int64), starts) / n, odd_words / n, np.log1p(n) / 4, long_words / n,
        np.log1p(sizes[doc[starts]]) / 8])
    return features.astype(np.float32), passages


class AttentionModel:
    """Passage encoder, gated attention and output weights."""

    def __init__(self, constant: float | None = None, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.constant = constant
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)
        shapes = [(N_FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        self.weights = [rng.normal(0, 0.3, s) if len(s) == 2 else np.zeros(s) for s in shapes]
        self.weights[4] = rng.normal(0, 0.3, HIDDEN)

    @cached_property
    def arena(self) -> WordArena:
        """Results per word, kept for all tasks of a worker."""
        return WordArena(_describe)

    def _forward(self, x, sizes):
        encode, shift, value, gate, attend, out, bias = self.weights
        starts = np.cumsum(sizes) - sizes
        h = np.tanh(x @ encode + shift)
        v, g = np.tanh(h @ value), 1 / (1 + np.exp(-h @ gate))
        a = (v * g) @ attend
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return h, v, g, a, z, 1 / (1 + np.exp(-np.clip(z @ out + bias, -30, 30)))

    def score(self, features, sizes) -> np.ndarray:
        """Probability of label 1 for each document."""
        if self.constant is not None:
            return np.full(len(sizes), self.constant)
        return self._forward((features - self.mean) / self.scale, sizes)[-1]

    def _gradients(self, x, sizes, y):
        encode, shift, value, gate, attend, out, bias = self.weights
        h, v, g, a, z, p = self._forward(x, sizes)
        dp = (p - y) / len(y)
        dz = np.repeat(dp[:, None] * out, sizes, axis=0)
        da = (dz * h).sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        ds = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))  # through the softmax
        dv, dg = ds[:, None] * attend * g * (1 - v * v), ds[:, None] * attend * v * g * (1 - g)
        dh = (a[:, None] * dz + dv @ value.T + dg @ gate.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dv, h.T @ dg, (v * g).T @ ds, z.T @ dp, np.array([dp.sum()])]

    def fit(self, features, sizes, y, epochs: int = 40, batch: int = 256, rate: float = 0.01, seed: int = 0) -> "AttentionModel":
        """Adam on shuffled batches of documents, with the rate falling to zero."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x = ((features - self.mean) / self.scale).astype(np.float64)
        starts, rng = np.cumsum(sizes) - sizes, np.random.default_rng(seed)
        m, s = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        total = max(epochs * -(-len(y) // batch), 300)
        for t in range(1, total + 1):
            own = rng.choice(len(y), min(batch, len(y)), replace=False)
            rows = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in own])
            for k, grad in enumerate(self._gradients(x[rows], sizes[own], y[own])):
                grad = grad + 1e-4 * self.weights[k]
                m[k] = 0.9 * m[k] + 0.1 * grad
                s[k] = 0.999 * s[k] + 0.001 * grad**2
                step = m[k] / (1 - 0.9**t) / (np.sqrt(s[k] / (1 - 0.999**t)) + 1e-8)
                self.weights[k] = self.weights[k] - rate * (1 - t / total) * step
        return self


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        per_class: int = SAMPLE_PER_CLASS) -> AttentionModel:
    """Learn from the documents that ``labels`` marks 0 or 1."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arena = WordArena(_describe)
        for batch in rows:
            for start, texts in _numbered(batches(batch.column(0).to_pylist())):
                features, sizes = passage_features(arena, texts)
                ends = np.append(0, np.cumsum(sizes) * N_FEATURES).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[start : start + len(texts)], pa.ListArray.from_arrays(ends, features.ravel())], ["label", "x"])

    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    table = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "label int, x array<float>").toPandas()
    y = table["label"].to_numpy(float)
    if len(set(y)) < 2:
        return AttentionModel(constant=float(y.mean()) if len(y) else 0.5)
    sizes = np.array([len(x) // N_FEATURES for x in table["x"]])
    return AttentionModel().fit(np.concatenate(table["x"].to_list()).reshape(-1, N_FEATURES), sizes, y)


def _numbered(parts):
    start = 0
    for part in parts:
        yield start, part
        start += len(part)


def with_score(docs: DataFrame, model: AttentionModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability of label 1, for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches_in: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arena = shared.value.arena
        for texts in batches_in:
            parts = [shared.value.score(*passage_features(arena, t)) for t in batches(texts.to_pylist())]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    run.__annotations__ = {"batches_in": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(score_col, F.arrow_udf(run, "double")(F.col(text_col)))
