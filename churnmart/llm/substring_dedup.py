"""Repeated passages by recompression.

Documents are parsed in rounds. A round gives runs of one word, then pairs of
neighbouring symbols, names that follow from their content alone, so equal
passages get equal symbols inside, wherever they stand. A passage can repeat
only if every symbol inside it occurs again. Symbols that occur once rule out
most of the text; the windows of words that remain are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm import words
from churnmart.llm.common import read, release, stored, text_slices, unused
from churnmart.llm.words import mix

WINDOW = 20
ROUNDS = 5


def parse(codes: np.ndarray, document: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of the last round, and for each the range of words that it follows from.

    Wherever the words of that range stand, the same symbol comes out. ``document``
    numbers the text of each word; no symbol reaches into another text.
    """
    # Runs: where one ends also depends on the words beside it.
    fresh = np.concatenate(([True], (codes[1:] != codes[:-1]) | (document[1:] != document[:-1])))[: len(codes)]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(codes))
    symbol = mix(codes[first] + mix(last - first))
    text, low, high = document[first], first - 1, last + 1
    for step in range(1, rounds + 1):
        # A name is drawn to the left or the right half; only a left one followed by a right one is a pair.
        left = mix(symbol ^ mix(np.full(1, step))).astype(np.int64) < 0
        together = text[1:] == text[:-1]
        pair = np.append(left[:-1] & ~left[1:] & together, False)[: len(symbol)]
        second = np.insert(pair[:-1], 0, False)[: len(symbol)]
        # A left symbol without a partner stays alone because of its right neighbour, a right one because of its left.
        wide_low, wide_high = low.copy(), high.copy()
        after, before = np.flatnonzero(left[:-1]), np.flatnonzero(~left[1:] & ~pair[:-1]) + 1
        wide_high[after] = np.maximum(high[after], high[after + 1])
        wide_low[after] = np.minimum(low[after], low[after + 1])
        wide_low[before] = np.minimum(low[before], low[before - 1])
        wide_high[before] = np.maximum(high[before], high[before - 1])
        named = symbol.copy()
        at = np.flatnonzero(pair)
        named[at] = mix(mix(symbol[at]) + symbol[at + 1] + np.uint64(step))
        keep = ~second
        symbol, text, low, high = named[keep], text[keep], wide_low[keep], wide_high[keep]
    return symbol, low, high


def _open_windows(length: int, lone: np.ndarray, width: int) -> np.ndarray:
    """The starts of the windows that hold no range of a symbol that occurs once."""
    count = length - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    low, high = lone >> 8, (lone >> 8) + (lone & 255)
    shut = np.bincount(np.maximum(high - width, 0), minlength=count + 1)[: count + 1] - np.bincount(np.minimum(low + 1, count), minlength=count + 1)[: count + 1]
    return np.flatnonzero(np.cumsum(shut[:count]) == 0)


def remove_repeats(docs: DataFrame, width: int = WINDOW, respace: bool = False) -> DataFrame:
    """The documents without the passages that stand earlier, with ``n_words`` and ``n_removed``.

    A word goes if one of the windows of ``width`` (at most 255) words that cover
    it also starts earlier: in a document with a smaller id, or before it in the
    same one. ``text`` becomes the words left, joined by single spaces; words are
    split at ASCII white space only. A text that loses nothing stays as it is,
    unless ``respace`` asks for single spaces there too; null is then empty.
    Null ids come first. Rows with one id are ordered by a hash of their text,
    and rows equal in both count as one document. All other columns stay.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(order.alias("_order"), F.xxhash64("doc_id", "text").alias("_row"), "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_slices(batches):
            found, first = words.of_texts(own)
            document = np.repeat(np.arange(len(own)), np.diff(first))
            symbol, low, high = parse(found.codes, document)
            inside = np.minimum(np.maximum(low, 0), max(0, len(document) - 1))
            of = document[inside] if len(document) else np.zeros(0, np.int64)
            fits = (high - low <= width) & (low >= first[of]) & (high <= first[of + 1])
            symbol, low, high, of = symbol[fits], low[fits], high[fits], of[fits]
            # A symbol that occurs again within the part is known to repeat: one row says so.
            symbol, at, times = np.unique(symbol, return_index=True, return_counts=True)
            place = ((low - first[of]) << 8 | (high - low))[at]
            row = part.column("_row").to_numpy()[of[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (symbol, np.minimum(times, 2), row, place)], ["symbol", "times", "_row", "place"])

    lone = (
        texts.mapInArrow(name, "symbol long, times long, _row long, place long")
        .repartition("symbol")
        .groupBy("symbol")
        .agg(F.sum("times").alias("times"), F.max("_row").alias("_row"), F.max("place").alias("place"))
        .where("times = 1")
        .groupBy("_row")
        .agg(F.collect_list("place").alias("lone"))
    )
    # A whole text that stands earlier needs no comparison of windows.
    earliest = (
        texts.select("_order", "_row", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
        .groupBy("h1", "h2")
        .agg(F.min(F.struct("_order", "_row")).alias("first"))
        .select("first._row")
    )
    originals = stored(earliest.join(lone, "_row", "left"), "lone-symbols")
    del lone, earliest
    release(spark)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_slices(batches):
            found, first = words.of_texts(own)
            starts = [_open_windows(b - a, _array(rare), width) for a, b, rare in zip(first, first[1:], part.column("lone"))]
            of = np.repeat(np.arange(len(own)), [len(s) for s in starts])
            at = np.concatenate(starts)
            order, row = (part.column(c).to_numpy()[of] for c in ("_order", "_row"))
            w1, w2 = (words.windows(found.codes, width, seed)[first[of] + at].view(np.int64) if len(at) else at for seed in (1, 2))
            w2 = w2 >> 32  # 96 bits tell windows apart
            # The earliest of equal windows in the part stands for them.
            rank = np.lexsort([at, row, order, w2, w1])
            new = np.concatenate(([True], (np.diff(w1[rank]) != 0) | (np.diff(w2[rank]) != 0)))[: len(rank)]
            pick = rank[new]
            yield pa.RecordBatch.from_arrays([pa.array(c[pick], k) for c, k in zip((w1, w2, order, row, at), kinds, strict=True)], ["w1", "w2", "_order", "_row", "start"])

    firsts = (
        texts.join(originals, "_row")
        .select("_order", "_row", "text", "lone")
        .mapInArrow(compare, "w1 long, w2 int, _order long, _row long, start int")
        .repartition("w1")
        .groupBy("w1", "w2")
        .agg(F.min(F.struct("_order", "_row", "start")).alias("first"))
        .groupBy("first._row")
        .agg(F.collect_list("first.start").alias("firsts"))
    )
    firsts = stored(firsts, "first-windows")
    release(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in text_slices(batches):
            rows = []
            for text, rare, known, is_first in zip(own, part.column(lone), part.column(early), part.column(original).to_pylist(), strict=True):
                split = (text or b"").split()
                late = _open_windows(len(split), _array(rare), width)
                if is_first:
                    late = np.setdiff1d(late, _array(known), assume_unique=True)
                change = np.bincount(late, minlength=len(split) + 1) - np.bincount(late + width, minlength=len(split) + 1)
                keep = np.cumsum(change[: len(split)]) == 0
                left = int(keep.sum())
                rest = text if left == len(split) and not respace else b" ".join(compress(split, keep.tolist()))
                rows.append((rest, len(split), len(split) - left))
            text, total, removed = zip(*rows, strict=True)
            changed = {"text": pa.array(text, pa.binary()).cast(pa.string()), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([changed[c] if c in changed else part.column(c) for c in names], names)

    others = [f for f in docs.schema if f.name not in ("n_words", "n_removed")]
    names = [f.name for f in others] + ["n_words", "n_removed"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", n_words long, n_removed long"
    row, lone, original, early = unused(docs, "_row", "lone", "original", "early")
    whole = docs.select(*[F.col(f"`{f.name}`") for f in others], F.xxhash64("doc_id", "text").alias(row))
    originals = originals.select(F.col("_row").alias(row), F.col("lone").alias(lone), F.lit(True).alias(original))
    firsts = firsts.select(F.col("_row").alias(row), F.col("firsts").alias(early))
    return whole.join(originals, row, "left").join(firsts, row, "left").mapInArrow(cut, schema)


def _array(values: pa.Scalar) -> np.ndarray:
    return values.values.to_numpy().astype(np.int64) if values.is_valid else np.zeros(0, np.int64)


def remove_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, respace=True).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
