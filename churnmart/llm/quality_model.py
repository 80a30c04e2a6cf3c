"""Text quality by a generalised additive model with pairwise interactions.

Boosting visits the features in turn and fits a shallow tree on one of them at a
time, so the sum of a feature's trees is a lookup table over its bins. The pairs
of features that explain most of what is left get tables of two dimensions. A
text's score is the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import words
from churnmart.llm.common import FIT_DOCUMENTS, held_out, labelled, read, text_slices

BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 6
RATE = 0.15
SMOOTHING = 5.0  # rows' worth of evidence for a leaf value of zero
THRESHOLD = 0.3  # score from which a text counts as good

FEATURES = [
    "log_bytes", "word_bytes", "capitals", "digits", "punctuation", "symbols", "bars", "exclamations",
    "lines", "repeated_lines", "distinct_words", "most_frequent_word", "non_ascii",
]

_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"-()?",
    "symbols": b"#$%&*+<=>@[\\]^_`{}~/",
    "bars": b"|",
    "exclamations": b"!",
    "lines": b"\n",
}


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row of FEATURES for each text; an empty text has zeros."""
    found, first = words.of_texts(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        if not text:
            continue
        codes = found.codes[first[i] : first[i + 1]]
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        n, lines = max(1, len(codes)), text.split(b"\n")
        _, times = np.unique(codes, return_counts=True)
        shares = [counts[list(group)].sum() / n for group in _GROUPS.values()]
        out[i] = [
            np.log1p(len(text)), len(text) / n, *shares, 1 - len(set(lines)) / len(lines),
            len(times) / n, times.max(initial=0) / n, counts[128:].sum() / len(text),
        ]
    return out


@dataclass
class Model:
    start: float
    cuts: list[np.ndarray]
    tables: np.ndarray  # feature by bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair by bin by bin

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = _bins(x, self.cuts)
        total = np.full(len(x), self.start)
        for f in range(len(self.cuts)):
            total += self.tables[f][bins[:, f]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _bins(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, x[:, f], side="right") for f, c in enumerate(cuts)], axis=1)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of the best shallow tree over ordered bins, from each bin's summed slope and curvature."""
    value = slope.sum() / (weight.sum() + SMOOTHING)
    if depth and len(slope) > 1:
        left, below = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = left**2 / (below + SMOOTHING) + (slope.sum() - left) ** 2 / (weight.sum() - below + SMOOTHING)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > slope.sum() * value + 1e-9:
            return np.concatenate([_tree(slope[:at], weight[:at], depth - 1), _tree(slope[at:], weight[at:], depth - 1)])
    return np.full(len(slope), value)


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit the tables by logistic loss; without rows of both labels, the score is their smoothed mean."""
    mean = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(mean / (1 - mean)))
    grid = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.quantile(x[:, f], grid) if len(x) else np.zeros(BINS - 1) for f in range(len(FEATURES))]
    model = Model(start, cuts, np.zeros((len(FEATURES), BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(y)) < 2:
        return model
    bins = _bins(x, cuts)
    total = np.full(len(x), start)

    def slopes(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f in range(len(FEATURES)):
            step = RATE * _tree(*slopes(bins[:, f], BINS))
            model.tables[f] += step
            total += step[bins[:, f]]

    coarse, size = bins * PAIR_BINS // BINS, PAIR_BINS * PAIR_BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(len(FEATURES)), 2)}

    def left_over(pair: tuple[int, int]) -> float:
        slope, weight = slopes(cells[pair], size)
        return float((slope**2 / (weight + SMOOTHING)).sum())

    model.pairs = sorted(cells, key=left_over, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            slope, weight = (v.reshape(PAIR_BINS, PAIR_BINS) for v in slopes(cells[pair], size))
            rows = _tree(slope.sum(1), weight.sum(1), 1)  # one split on the first feature, then one within each side
            step = np.empty_like(slope)
            for side in np.unique(rows):
                part = rows == side
                step[part] = RATE * _tree(slope[part].sum(0), weight[part].sum(0), 1)
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def learn(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> Model:
    """Fit on the features of at most ``limit`` labelled documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(features(texts).tolist(), pa.list_(pa.float64())), part.column("label")], ["x", "label"])

    rows = labelled(docs, labels, "quality", limit).mapInArrow(measure, "x array<double>, label int").toPandas()
    rows = rows.iloc[np.lexsort(np.array(rows.x.tolist()).T)] if len(rows) else rows
    return fit(np.array(rows.x.tolist()).reshape(-1, len(FEATURES)), rows.label.to_numpy(float))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` for each row; a null text counts as empty. Other columns are not read."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(features(texts)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    scored = score_documents(docs, learn(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
