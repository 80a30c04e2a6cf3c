"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend. A
document counts as toxic if at least one of its sentences is: the sentences'
probabilities are combined by noisy-or and trained from the documents' labels,
after which they locate the offending sentences. A sentence's probability comes
from its own weighted terms alone, so sentences without any add nothing and
length alone does not raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import words
from churnmart.llm.common import FIT_DOCUMENTS, held_out, labelled, read, stored, text_slices

TERMS = 8_192  # words and word beginnings that are weighted
LEAST_DOCUMENTS = 5  # toxic documents that a term must occur in
BEGINNINGS = (4, 5, 6, 7)  # bytes; offensive words take many endings
STEPS, RATE, PENALTY = 400, 0.1, 1e-4
THRESHOLD = 0.5

_BETWEEN_WORDS = words.byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
_SENTENCE_ENDS = words.byte_table(b".!?\n")


@dataclass
class Terms:
    """The terms of several texts, each with its sentence."""

    codes: np.ndarray
    sentence: np.ndarray
    document: np.ndarray  # of each sentence
    start: np.ndarray  # of each sentence, in bytes from the start of its text
    end: np.ndarray


def terms(texts: list[bytes | None]) -> Terms:
    parts = [(t or b"").decode().lower().encode() for t in texts]
    buffer = b"\n".join(parts) + b"\n"  # each text ends a sentence
    found = words.split(buffer, _BETWEEN_WORDS, BEGINNINGS)
    ends = np.flatnonzero(_SENTENCE_ENDS[np.frombuffer(buffer, np.uint8)])
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-1] + 1))
    document = np.searchsorted(offsets, starts, side="right") - 1
    sentence = np.searchsorted(ends, found.start)
    codes, of = [found.codes], [sentence]
    for k, (length, prefix) in enumerate(zip(BEGINNINGS, found.prefixes, strict=True), 1):
        longer = found.end - found.start > length
        codes.append(prefix[longer] + np.uint64(k))  # apart from the whole word of the same letters
        of.append(sentence[longer])
    return Terms(np.concatenate(codes), np.concatenate(of), document, starts - offsets[document], ends - offsets[document])


@dataclass
class Model:
    codes: np.ndarray  # sorted
    weights: np.ndarray  # above 0
    base: float  # log-odds of a document without weighted terms

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the codes are weighted, and their places in the model."""
        if not len(self.codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = np.zeros(1 << 20, bool)
        known[self.codes >> np.uint64(44)] = True
        near = np.flatnonzero(known[codes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.codes, codes[near]), len(self.codes) - 1)
        same = self.codes[place] == codes[near]
        return near[same], place[same]

    def sentences(self, found: Terms) -> np.ndarray:
        """The hazard of each sentence: -log(1 - its probability of being toxic)."""
        at, place = self.find(found.codes)
        return hazard(np.bincount(found.sentence[at], self.weights[place], len(found.document)), self.base)

    def documents(self, hazards: np.ndarray, document: np.ndarray, count: int) -> np.ndarray:
        """The noisy-or of each document's sentences and of the base rate, which counts once."""
        return -np.expm1(-(_softplus(self.base) + np.bincount(document, hazards, count)))


def _softplus(z: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, z)


def hazard(evidence: np.ndarray, base: float) -> np.ndarray:
    """What a sentence adds to the hazard of its document beyond the base rate; 0 without evidence."""
    return _softplus(base + evidence) - _softplus(base)


def fit(codes: np.ndarray, entries: np.ndarray, documents: np.ndarray, y: np.ndarray) -> Model:
    """Fit weights of 0 or more by projected gradient descent, and keep the terms whose weight is above 0.

    ``entries`` holds (sentence, term) pairs, ``documents`` the document of each
    sentence with terms.
    """
    weights, base = np.zeros(len(codes)), -5.0
    moment, scale = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1)
    sentence, term = entries.T
    odds = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, STEPS + 1):
        evidence = np.bincount(sentence, weights[term], len(documents))
        toxic = np.clip(-np.expm1(-(_softplus(base) + np.bincount(documents, hazard(evidence, base), len(y)))), 1e-9, 1)
        pull = np.where(y == 1, -(1 - toxic) / toxic, 1.0) / len(y)  # of the loss on a document's hazard
        p, calm = odds(base + evidence), odds(base)
        slope = pull[documents] * p
        grad = np.append(np.bincount(term, slope[sentence], len(codes)) + PENALTY, pull.sum() * calm + (pull[documents] * (p - calm)).sum())
        moment, scale = 0.9 * moment + 0.1 * grad, 0.99 * scale + 0.01 * grad**2
        move = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-7)
        weights = np.maximum(weights - move[:-1], 0)
        base -= move[-1]
    return Model(codes[weights > 0], weights[weights > 0], float(base))


def learn(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> Model:
    """Choose the terms that mark toxic documents and fit their weights, on at most ``limit`` labelled documents."""
    sample = stored(labelled(docs, labels, "toxic", limit), "toxicity-sample")

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = terms(texts)
            pairs = np.unique(np.stack([found.document[found.sentence].astype(np.uint64), found.codes]), axis=1) if len(found.codes) else np.zeros((2, 0), np.uint64)
            toxic = part.column("label").to_numpy()[pairs[0].astype(np.int64)]
            codes, at = np.unique(pairs[1], return_inverse=True)
            counts = [pa.array(np.bincount(at, toxic == y, len(codes)).astype(np.int64)) for y in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *counts], ["code", "toxic", "clean"])

    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    rate = lambda c, y: (F.sum(c) + 0.5) / F.lit(size.get(y, 0) + 1.0)
    chosen = (
        sample.mapInArrow(occurring, "code long, toxic long, clean long")
        .groupBy("code")
        .agg(F.sum("toxic").alias("toxic"), F.log(rate("toxic", 1) / rate("clean", 0)).alias("lift"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("lift") > 1))
        .orderBy(F.desc(F.col("toxic") * F.col("lift")), "code")
        .limit(TERMS)
        .select("code")
        .toPandas()
    )
    codes = np.sort(chosen.code.to_numpy(np.int64).view(np.uint64))
    blank = Model(codes, np.zeros(len(codes)), 0.0)

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = terms(texts)
            at, place = blank.find(found.codes)
            sentence = found.sentence[at]
            order = np.lexsort([place, sentence])
            cut = np.searchsorted(found.document[sentence[order]], np.arange(len(texts) + 1))
            lists = [pa.array(np.split(v[order], cut[1:-1]), pa.list_(pa.int64())) for v in (sentence, place)]
            yield pa.RecordBatch.from_arrays([*lists, part.column("label")], ["sentence", "term", "label"])

    rows = sample.mapInArrow(weighted, "sentence array<long>, term array<long>, label int").toPandas()
    entries, documents = [], []
    for i, row in enumerate(rows.itertuples()):
        own, at = np.unique(row.sentence, return_inverse=True)
        entries.append(np.stack([at + len(documents), row.term], axis=1))
        documents += [i] * len(own)
    entries = np.concatenate(entries).astype(np.int64) if entries else np.zeros((0, 2), np.int64)
    y = rows.label.to_numpy(float)
    if not len(codes) or len(np.unique(y)) < 2:
        return Model(codes[:0], np.zeros(0), -20.0)
    return fit(codes, entries, np.array(documents, np.int64), y)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` and the offending ``sentences`` for each row.

    A sentence is given by its first and last byte in the lower-cased text and
    its own score. Null and empty texts get the base rate.
    Without labels of both kinds to learn from, no document is toxic.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for part, texts in text_slices(batches):
            found = terms(texts)
            hazards = model.sentences(found)
            score = model.documents(hazards, found.document, len(texts))
            bad: list[list[dict]] = [[] for _ in texts]
            for s in np.flatnonzero(hazards >= np.log(2)):  # a probability of a half
                bad[found.document[s]].append({"start": found.start[s], "end": found.end[s], "score": -np.expm1(-hazards[s])})
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(bad, pa.list_(kind))], ["doc_id", "score", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, score double, sentences array<struct<start: long, end: long, score: double>>"
    )


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = terms(texts)
            yield part.filter(pa.array(model.documents(model.sentences(found), found.document, len(texts)) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    scored = score_documents(docs, learn(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("sentences").alias("offending_sentences"),
    )
