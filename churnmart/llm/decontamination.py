"""Benchmark decontamination by latent semantic retrieval.

Passages of documents are weighted by TF-IDF over the benchmark's words and
placed in a space of few dimensions, found by a randomised singular value
decomposition over all passages. Passages near a benchmark item there are
candidates. A candidate counts if the longest common subsequence covers enough of
the item's words and of its answer, so that changed or inserted words do not
hide a leak.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import words
from churnmart.llm.common import read, text_slices, unused

HALF = 32  # words; the passages that terms are weighted by
LEAST_WIDTH = 8  # words of the shortest passages that are searched
STEPS = 4  # passages begin at each fourth of their width
BLOCK = 4_096  # passages compared at a time
DIMENSIONS = 48
COMMON = 0.005  # words in more of the passages than this tell little apart
LEAST_WORDS = 8  # an item's rarest words have weight, however common they are
NEAR = 0.3  # least cosine of a candidate; an item's copy stays above it, whatever words stand around
OVERLAP = 0.7  # share of an item's words found in order
ANSWER_OVERLAP = 0.5  # share of its answer's
ANSWER_WORDS = 5  # an answer has at least so many words, if the item does
ITEMS = 20_000  # benchmark items searched for at a time

_SEPARATORS = words.byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def codes_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-cased words without punctuation, and where each text's begin."""
    found, first = words.of_texts([(t or b"").decode().lower().encode() for t in texts], _SEPARATORS)
    return found.codes, first


@dataclass
class Item:
    item_id: int
    codes: list[int]
    words: frozenset[int]
    answer: list[int]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is faster here than hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def item_of(item_id: int, text: str | None) -> Item:
    """An item's words; its answer is its last sentence."""
    codes = codes_of([(text or "").encode()])[0].tolist()
    last = [s for s in re.split(r"[.!?\n]+", text or "") if codes_of([s.encode()])[0].size]
    size = len(codes_of([last[-1].encode()])[0]) if last else 0
    return Item(item_id, codes, frozenset(codes), codes[-max(size, ANSWER_WORDS) :])


def common_subsequence(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, with a row of the table as the bits of one integer."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        if match := where.get(x, 0):
            taken = row & match
            row = (row + taken | row - taken) & full
    return len(a) - row.bit_count()


class Space:
    """The benchmark's words, their weights, and their place in the latent space."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.terms = np.unique(np.array([c for i in items for c in i.codes], np.uint64))
        self.weight = np.ones(len(self.terms))
        self.place = np.zeros((len(self.terms), 0))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of weighted words and their terms."""
        known = np.zeros(1 << 20, bool)
        known[self.terms[self.weight > 0] >> np.uint64(44)] = True
        near = np.flatnonzero(known[codes >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.terms, codes[near]), len(self.terms) - 1)
        same = (self.terms[term] == codes[near]) & (self.weight[term] > 0)
        return near[same], term[same]

    def halves(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the half passages of several texts for each weighted word, its term, and each text's first number."""
        begin = np.concatenate(([0], np.cumsum(np.diff(first) // HALF + 2)))  # an empty half keeps texts apart
        at, term = self.find(codes)
        text = np.searchsorted(first, at, side="right") - 1
        return begin[text] + (at - first[text]) // HALF, term, begin

    def passages(self, at: np.ndarray, term: np.ndarray, first: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of the passages of ``width`` words: each one's text, its middle word, and the sum of its words' places.

        ``at`` and ``term`` are the weighted words of several texts, which begin at ``first``.
        """
        step, more = width // STEPS, STEPS - 1
        begin = np.concatenate(([0], np.cumsum(np.diff(first) // step + 1 + more)))  # empty steps keep texts apart
        text = np.searchsorted(first, at, side="right") - 1
        cell = begin[text] + more + (at - first[text]) // step
        for low in range(0, int(begin[-1]), BLOCK):
            high = min(low + BLOCK, int(begin[-1]))
            left, right = np.searchsorted(cell, [low, high + more])
            if left == right:
                continue
            own, start = np.unique(cell[left:right], return_index=True)
            sums = np.zeros((high - low + more, self.place.shape[1]), self.place.dtype)
            sums[own - low] = np.add.reduceat(self.place[term[left:right]], start, axis=0)
            number = np.arange(low, high)
            of = np.searchsorted(begin, number, side="right") - 1
            yield of, first[of] + (number - begin[of] - more) * step + width // 2, sum(sums[k : k + high - low] for k in range(STEPS))


def _count(docs: DataFrame, space: Space) -> None:
    """Weigh each term by the passages of all documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(len(space.terms), np.int64), 0
        for _, texts in text_slices(batches):
            codes, first = codes_of(texts)
            half, term, _ = space.halves(codes, first)
            pairs = distinct(half * len(space.terms) + term)
            held += np.bincount(pairs % len(space.terms), minlength=len(held))
            total += int((-(-np.diff(first) // HALF)).sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(held[some], total))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = dict(zip(rows.term, rows.n, strict=True))
    total = held.pop(-1, 0)
    times = np.array([held.get(t, 0) for t in range(len(space.terms))], float)
    kept = times <= max(COMMON * total, 3)
    for item in space.items:
        own = np.searchsorted(space.terms, np.unique(np.array(item.codes, np.uint64)))
        kept[own[np.argsort(times[own], kind="stable")][:LEAST_WORDS]] = True
    space.weight = np.where(kept, np.log((total + 2) / (times + 1)), 0.0)


def _decompose(docs: DataFrame, space: Space) -> None:
    """Place the terms in the space of the passages' largest singular vectors.

    With A the passages by terms, each task sums its part of A'(A R) for a random
    matrix R of few columns. These sums give the leading singular vectors.
    """
    size = min(DIMENSIONS, len(space.terms))
    random = np.random.default_rng(0).standard_normal((len(space.terms), size))

    def part_of(codes: np.ndarray, first: np.ndarray, into: np.ndarray) -> None:
        half, term, _ = space.halves(codes, first)
        if not len(half):
            return
        cells, times = np.unique(half * len(space.terms) + term, return_counts=True)
        passage, term = np.unique(cells // len(space.terms), return_inverse=True)[1], cells % len(space.terms)
        value = times * space.weight[term]
        value /= np.sqrt(np.bincount(passage, value**2))[passage]
        starts = np.searchsorted(passage, np.arange(passage[-1] + 1))
        sketch = np.add.reduceat(random[term] * value[:, None], starts, axis=0)
        order = np.argsort(term, kind="stable")
        own, begin = np.unique(term[order], return_index=True)
        into[own] += np.add.reduceat(sketch[passage[order]] * value[order][:, None], begin, axis=0)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(space.terms), size))
        for _, texts in text_slices(batches):
            part_of(*codes_of(texts), total)
        some = np.flatnonzero(np.any(total, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, i]) for i in range(size))], ["term", *(f"y{i}" for i in range(size))])

    columns = [f"y{i}" for i in range(size)]
    sums = docs.select("text").mapInArrow(sketch, "term long, " + ", ".join(f"{c} double" for c in columns))
    rows = sums.groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    total = np.zeros((len(space.terms), size))
    total[rows.term.to_numpy(np.int64)] = rows[columns].to_numpy(float)
    # The items are passages too: each has a place, even where no document holds its words.
    lengths = [len(i.codes) for i in space.items]
    part_of(np.array([c for i in space.items for c in i.codes], np.uint64), np.concatenate(([0], np.cumsum(lengths))), total)
    values, vectors = np.linalg.eigh((random.T @ total + total.T @ random) / 2)
    good = values > 1e-9 * values.max(initial=1e-9)
    axes, _, _ = np.linalg.svd(total @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    space.place = axes * space.weight[:, None]


def _own_words(held: np.ndarray, item: np.ndarray, term: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many of the words ``left`` to ``right`` each item has; ``held`` are the sorted sums of items and their terms."""
    size = right - left
    candidate = np.repeat(np.arange(len(size)), size)
    pair = item[candidate] + term[np.arange(len(candidate)) + (left - np.cumsum(size) + size)[candidate]]
    same = held[np.minimum(np.searchsorted(held, pair), len(held) - 1)] == pair
    return np.bincount(candidate[same], minlength=len(size))


def _search(docs: DataFrame, space: Space) -> DataFrame:
    begin = np.concatenate(([0], np.cumsum([len(i.codes) for i in space.items])))
    at, term = space.find(np.array([c for i in space.items for c in i.codes], np.uint64))
    items = np.zeros((len(space.items), space.place.shape[1]))
    np.add.at(items, np.searchsorted(begin, at, side="right") - 1, space.place[term])
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1), 1e-12)[:, None]
    items = unit(items).astype(np.float32)
    # An item that is found lacks few words, so at least so many of its weighted ones stand near the passage.
    lengths = np.diff(begin)
    held = distinct((np.searchsorted(begin, at, side="right") - 1) * len(space.terms) + term)  # (item, term) pairs
    needed = np.bincount(held // len(space.terms), minlength=len(lengths)) - np.floor((1 - OVERLAP) * lengths + 1e-9)
    # Other words in a passage hide a short item, so each is sought in passages of about its own length.
    widths = np.maximum(LEAST_WIDTH, 2 ** np.floor(np.log2(lengths / 0.75)).astype(np.int64))
    reach = np.maximum(widths // 2, HALF) + lengths // 2
    space.place = space.place.astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((space, items))  # at most ITEMS items

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items = shared.value
        for part, texts in text_slices(batches):
            codes, first = codes_of(texts)
            at, term = space.find(codes)
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for width in np.unique(widths):
                sought = np.flatnonzero(widths == width)
                for text, middle, vectors in space.passages(at, term, first, int(width)):
                    near = unit(vectors) @ items[sought].T
                    p, i = np.nonzero(near >= NEAR)
                    near, i, text, middle = near[p, i], sought[i], text[p], middle[p]
                    left, right = np.maximum(first[text], middle - reach[i]), np.minimum(first[text + 1], middle + reach[i])
                    enough = _own_words(held, i * len(space.terms), term, np.searchsorted(at, left), np.searchsorted(at, right)) >= needed[i]
                    for t, k, a, b, near_by in zip(*(v[enough].tolist() for v in (text, i, left, right, near)), strict=True):
                        item, own = space.items[k], codes[a:b].tolist()
                        if len(item.words.intersection(own)) < len(item.words) - (1 - OVERLAP) * len(item.codes) - 1e-9:
                            continue
                        overlap = common_subsequence(item.codes, own) / len(item.codes)
                        if overlap >= OVERLAP:
                            answer = common_subsequence(item.answer, own) / len(item.answer)
                            if answer >= ANSWER_OVERLAP:
                                best[t, k] = max(best.get((t, k), (0.0, 0.0, 0.0)), (overlap, answer, near_by))
            rows = pa.array([t for t, _ in best], pa.int64())
            values = [pa.array([v[k] for v in best.values()], pa.float64()) for k in range(3)]
            ids = pa.array([space.items[i].item_id for _, i in best], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), ids, *values], ["doc_id", "item_id", "overlap", "answer_overlap", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(match, f"doc_id {kind}, item_id long, overlap double, answer_overlap double, similarity double")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and the shares found, for each benchmark item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``; it is the set of queries, taken in
    blocks of ITEMS. Items and documents without words match nothing. Repeated items
    and rows are each reported.
    """
    found = docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, overlap double, answer_overlap double, similarity double")
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS)):
        space = Space([i for i in (item_of(r.item_id, r.text) for r in block) if i.codes])
        if space.items:
            _count(docs, space)
            if space.weight.any():
                _decompose(docs, space)
                found = found.unionByName(_search(docs, space))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item.

    A row goes for its own text only: others with the same id, or without one, stay.
    Null and empty texts hold nothing and stay.
    """
    name = unused(docs, "leaking")[0]
    row = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    found = leaks(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(found, row.eqNullSafe(F.col(name)), "left_anti")


def leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
