"""Which words of a corpus are spelling variants of more common ones.

Words that differ by one letter have nearly the same letter counts: the sums of
absolute differences are 2 after a replacement and 1 after an insertion or
deletion. A k-d tree over the letter counts therefore finds all near words of
one length pair in a few small boxes; the order of the letters then decides.
The upper part of each tree deals the words to tasks, the lower part is grown there.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.common import read, stored, text_slices

SHORTEST, LEAST_USES, RATIO = 7, 2, 10
# One in this many distinct words of a document loses a letter on purpose.
DROPPED = 31
# Words of one length that a task searches together, and the words that the cells' bounds are taken from.
CELL, SAMPLE = 16_384, 4_096
LEAF = 128
AXES = 32
HELD = 500_000

WORD = re.compile("[a-zÀ-ÿ]{%d,}" % SHORTEST)


class Split(NamedTuple):
    """Points with at most ``cut`` on ``axis`` are below, the others above; a whole number is a leaf."""

    axis: int
    cut: int
    below: Split | int
    above: Split | int


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How many letters of each word fall on each axis. ``words`` has a row of Latin-1 bytes per word.

    Letters that share an axis only bring words closer, so no near words are missed.
    """
    rows = np.repeat(np.arange(len(words)), words.shape[1])
    flat = np.bincount(rows * AXES + (words & (AXES - 1)).ravel(), minlength=len(words) * AXES)
    return flat.reshape(-1, AXES).astype(np.int32)


def grow(points: np.ndarray, leaf: int) -> tuple[Split | int, list[np.ndarray]]:
    """A k-d tree with at most ``leaf`` points in a leaf unless they are equal, and each leaf's points."""
    leaves: list[np.ndarray] = []

    def part(members: np.ndarray) -> Split | int:
        own = points[members]
        axis = int(np.argmax(own.var(axis=0))) if len(own) > leaf else 0
        low, high = (own[:, axis].min(), own[:, axis].max()) if len(own) > leaf else (0, 0)
        if low == high:
            leaves.append(members)
            return len(leaves) - 1
        cut = min(int(np.median(own[:, axis])), int(high) - 1)
        below = own[:, axis] <= cut
        return Split(axis, cut, part(members[below]), part(members[~below]))

    return part(np.arange(len(points))), leaves


def reach(tree: Split | int, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each leaf, the queries whose sum of differences to the leaf's box is within the radius, and that sum."""
    wide = np.full(AXES, 1 << 30)
    stack = [(tree, np.arange(len(queries)), np.zeros(len(queries), np.int64), -wide, wide)]
    while stack:
        node, some, away, low, high = stack.pop()
        if isinstance(node, int):
            yield node, some, away
            continue
        value = queries[some, node.axis]
        lower, upper = high.copy(), low.copy()
        lower[node.axis], upper[node.axis] = node.cut, node.cut + 1
        below = away + np.maximum(value - node.cut, 0) - np.maximum(value - high[node.axis], 0)
        above = away + np.maximum(node.cut + 1 - value, 0) - np.maximum(low[node.axis] - value, 0)
        for child, sums, box in ((node.below, below, (low, lower)), (node.above, above, (upper, high))):
            near = sums <= radius
            if near.any():
                stack.append((child, some[near], sums[near], *box))


def _matrix(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of letters, whether ``b`` is ``a`` with one letter replaced, or inserted if ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def marks(counts: np.ndarray) -> np.ndarray:
    """A bit for each axis with a letter, and one for each with two or more.

    Words differ in no more bits than the sum of differences of their counts.
    """
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def near_pairs(queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all queries and points that are one edit apart; points are as long as queries or one letter longer."""
    radius = 2 if queries.shape[1] == points.shape[1] else 1
    asked, held = letter_counts(queries), letter_counts(points)
    asked_marks, held_marks = marks(asked), marks(held)
    tree, leaves = grow(held, LEAF)
    found = [np.zeros((2, 0), np.int64)]
    for leaf, some, _ in reach(tree, asked, radius):
        members = leaves[leaf]
        step = 1 + (1 << 20) // len(members)
        for at in range(0, len(some), step):
            part = some[at : at + step]
            q, p = np.nonzero(np.bitwise_count(asked_marks[part][:, None] ^ held_marks[members]) <= radius)
            q, p = part[q], members[p]
            close = np.abs(asked[q] - held[p]).sum(axis=1) <= radius
            q, p = q[close], p[close]
            for of in range(0, len(q), 1 + (1 << 24) // points.shape[1]):
                cut = slice(of, of + 1 + (1 << 24) // points.shape[1])
                ok = one_edit(queries[q[cut]], points[p[cut]])
                found.append(np.stack([q[cut][ok], p[cut][ok]]))
    return tuple(np.concatenate(found, axis=1))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of enough letters and uses.

    Some words of some documents lose one letter, chosen by a checksum of the
    document's id and the word, so that a corpus always holds known misspellings.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for part, texts in text_slices(batches):
            for doc, text in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                for word, n in Counter(WORD.findall((text or b"").lower().decode())).items():
                    h = zlib.crc32(word.encode(), start)
                    if h % DROPPED == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                    found[word] += n
            if len(found) > HELD:
                yield rows(found)
                found = Counter()
        yield rows(found)

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where(F.length("word") >= SHORTEST)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def _cells(words: DataFrame) -> dict[int, Split | int]:
    """The upper trees of lengths with more words than a task should search.

    A bounded sample of each such length sets the bounds; they decide which task
    searches a word, never what is found.
    """
    sizes = words.groupBy(F.length("word").alias("size")).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > CELL)
    drawn = words.join(F.broadcast(sizes), F.length("word") == F.col("size"))  # one row per length
    drawn = drawn.where(F.pmod(F.xxhash64("word"), F.greatest(F.lit(1), F.expr(f"words div {SAMPLE}"))) == 0)
    trees = {}
    for size, count, sample in drawn.groupBy("size", "words").agg(F.collect_list("word")).collect():
        trees[size] = grow(letter_counts(_matrix(sample, size)), max(8, CELL * len(sample) // count))[0]
    return trees


def _best(word: np.ndarray, other: np.ndarray, n: np.ndarray) -> pa.Table:
    """For each of ``word``, how many others it is near and the most used of them (the first in order of letters among equals)."""
    rank = np.unique(other, return_inverse=True)[1]
    words, of = np.unique(word, return_inverse=True)
    order = np.lexsort((rank, -n, of))
    first = order[np.searchsorted(of[order], np.arange(len(words)))]
    return pa.table({"word": pa.array(words, pa.string()), "n_near": np.bincount(of, minlength=len(words)), "near": pa.array(other[first], pa.string()), "near_n": n[first]})


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: their number ``n_near``, and the most used one ``near`` with its uses ``near_n``."""
    trees = _cells(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(w) for w in batch.column("word").to_pylist()])
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                counts = letter_counts(_matrix(own.column("word").to_pylist(), size))
                for length, radius in ((size, 2), (size + 1, 1)):
                    for cell, some, away in reach(trees.get(length, 0), counts, radius):
                        place = [pa.array(np.full(len(some), x, np.int32)) for x in (length, cell)]
                        held = pa.array((away == 0) & (length == size))  # only its own cell's box holds a word
                        yield pa.RecordBatch.from_arrays([*place, held, *own.take(pa.array(some)).columns], ["length", "cell", "held", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        length = group.column("length")[0].as_py()
        held = group.filter(group.column("held"))
        found = [_best(np.array([], object), np.array([], object), np.zeros(0, np.int64))]
        if len(held):
            points, uses = np.array(held.column("word").to_pylist(), object), held.column("n").to_numpy()
            words, n = np.array(group.column("word").to_pylist(), object), group.column("n").to_numpy()
            sizes = np.array([len(w) for w in words])
            for size in (length, length - 1):
                asked = np.flatnonzero(sizes == size)
                if not len(asked):
                    continue
                q, p = near_pairs(_matrix(words[asked], size), _matrix(points, length))
                found.append(_best(words[asked[q]], points[p], uses[p]))
                if size < length:  # words of equal length find each other, each in the other's cell
                    found.append(_best(points[p], words[asked[q]], n[asked[q]]))
        return pa.concat_tables(found)

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, held boolean, word string, n long")
    found = dealt.groupBy("length", "cell").applyInArrow(search, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def variants(docs: DataFrame) -> DataFrame:
    """Rows ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of at least 7 letters and 2 uses.

    Words are runs of Latin letters; only A-Z are lower-cased. Words are near if
    one letter inserted, deleted or replaced makes them equal. A word's form is
    its near word with the most uses, if it has ten times the word's own; the root
    is the last word that is reached from form to form. Null and empty texts
    give no words; a repeated row counts again; a null id counts as an empty one.
    """
    words = stored(word_counts(docs), "words")
    near = stored(near_words(words), "near-words")
    joined = words.join(near, "word", "left").withColumn("form", F.expr(f"if(near_n >= {RATIO} * n, near, null)"))
    joined = stored(joined, "word-forms")
    roots = joined.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each form has ten times the uses, so a few rounds reach every root
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return joined.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr("if(form IS NULL, null, near_n)").alias("form_n"),
    )


def spelling_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    return variants(read(spark, folder, "documents"))
