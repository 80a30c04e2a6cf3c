"""How the sources of each language differ from each other, by the terms they use.

Only terms in enough documents of their language count. They are found by
iceberg refinement: documents are counted for short prefixes of the terms
first, and only prefixes in enough documents are extended, until whole terms are
left. The long tail of rare terms thus never leaves the task that reads it.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.llm.common import read, stored, text_slices

MIN_DOCUMENTS, TOP_TERMS = 10, 10
# Bytes of the first prefixes, and how many times longer each next level's are.
FIRST_PREFIX, GROWTH = 6, 4
# Bits of the filter that tells tasks which prefixes go on: 2 MB whatever the corpus.
FILTER_BITS = 1 << 24
# Counters that a task holds before it hands them on.
HELD = 500_000
# Shares are whole numbers of billionths, so that all sums are exact.
UNIT = 1_000_000_000

# Lower-cases A-Z, keeps a-z and all bytes of other characters, and blanks the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The runs of letters and of characters beyond ASCII in a UTF-8 text."""
    return (text or b"").translate(LETTERS).split()


def _tally(texts: DataFrame, by: list[str], keys: Callable[[bytes], Iterable[bytes]], alive: Callable[[str, list[bytes]], np.ndarray] | None) -> DataFrame:
    """How often ``keys`` gives each key, per value of ``by`` (the language first), for keys still ``alive``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Counter] = defaultdict(Counter)

        def prune() -> int:
            """Drop the keys that are no longer alive, and say how many are left."""
            for group, counts in found.items():
                if alive and counts:
                    names = list(counts)
                    found[group] = Counter(dict(compress(counts.items(), alive(group[0], names).tolist())))
            return sum(map(len, found.values()))

        def rows() -> pa.RecordBatch:
            sizes = [len(counts) for counts in found.values()]
            groups = [pa.array(values, pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))) for values in zip(*found, strict=True)]
            names = pa.array(chain.from_iterable(found.values()), pa.binary())
            numbers = pa.array(chain.from_iterable(counts.values() for counts in found.values()), pa.int64())
            found.clear()
            return pa.RecordBatch.from_arrays([*groups, names, numbers], [*by, "key", "n"])

        for part, values in text_slices(batches):
            for text, *group in zip(values, *[part.column(c).to_pylist() for c in by], strict=True):
                found[tuple(group)].update(keys(text))
            if sum(map(len, found.values())) > HELD and prune() > HELD // 2:
                yield rows()
        if prune():
            yield rows()

    schema = ", ".join(f"{c} string" for c in by) + ", key binary, n long"
    return texts.select(*by, "text").mapInArrow(count, schema).groupBy(*by, "key").agg(F.sum("n").alias("n"))


def _filter(prefixes: DataFrame, length: int | None = None) -> Callable[[str, list[bytes]], np.ndarray]:
    """Tells which keys, or their first ``length`` bytes, are among ``prefixes``; a collision of checksums only lets more through."""
    slot = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "key")) % FILTER_BITS
    words = prefixes.select(slot.alias("slot")).groupBy(F.expr("slot div 64")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
    table = np.zeros(FILTER_BITS // 64, "<i8")
    for word, bits in words.collect():  # at most FILTER_BITS / 64 rows
        table[word] = bits
    packed = table.view(np.uint8)

    def among(lang: str, keys: list[bytes]) -> np.ndarray:
        starts = keys if length is None else [key[:length] for key in keys]
        slots = np.fromiter(map(zlib.crc32, starts, repeat(zlib.crc32(lang.encode() + b"\0"))), np.int64, len(keys)) % FILTER_BITS
        return (packed[slots >> 3] >> (slots & 7) & 1).astype(bool)

    return among


def kept_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang`` and ``key`` (the term's bytes) of terms in at least ``min_documents`` rows of their language.

    A key shorter than its level's prefixes is a whole term, so the next level looks at longer terms only.
    """
    length, before, among, whole = FIRST_PREFIX, 0, None, []
    while True:
        keys = lambda text, length=length, before=before: {t[:length] for t in set(terms_of(text)) if len(t) >= before}
        level = stored(_tally(texts, ["lang"], keys, among).where(F.col("n") >= min_documents).select("lang", "key"), "prefixes")
        whole.append(level.where(F.length("key") < length))
        longer = level.where(F.length("key") == length)
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, whole)
        among, before, length = _filter(longer, length), length, length * GROWTH


def term_counts(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``key`` and occurrences ``n`` of the kept terms."""
    among = _filter(kept)
    return _tally(texts, ["lang", "source"], terms_of, among).join(kept, ["lang", "key"], "left_semi")


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's smoothed share of a group's terms, in whole billionths."""
    exact = lambda c: c.cast("decimal(20,0)")
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    return F.lit(1) + F.call_function("div", exact(n + 2) * UNIT, exact(total + 2 * terms))


def _distances(shares: DataFrame) -> DataFrame:
    """For each language, the summed distance ``value`` of its groups number ``i`` and ``j``.

    Tasks add their terms up first, so that one row per pair of groups and task is shuffled.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                rows = batch.column("p").filter(pa.array(langs == lang))
                p = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
                for i in range(p.shape[1]):
                    own = p[:, i : i + 1]
                    total[i] += ((own - p) ** 2 // (own + p)).sum(axis=0)
        for lang, total in sums.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["lang", "i", "j", "value"])

    return shares.mapInArrow(add, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rows ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each language's sources.

    Part ``pair`` ranks the language's other sources by how far their shares of
    the kept terms are from the source's own. Part ``term`` names the ``top``
    terms that the source uses more than its language does. Terms are runs of
    letters and of characters beyond ASCII; only A-Z are lower-cased. A null
    text, language or source counts as an empty one. Each row is a document, so
    a repeated row counts again. Sources without kept terms have all their pairs;
    a table without rows gives none.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = kept_terms(texts, min_documents)
    counts = stored(term_counts(texts, kept), "term-counts")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["size"])
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("groups"), F.sum("size").alias("whole"))
    langs = stored(langs.join(terms, "lang", "left").fillna(0, ["terms"]), "languages")

    uses = counts.groupBy("lang", "key").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by"), F.sum("n").alias("n"))
    shares = uses.join(langs, "lang").select(
        "lang",
        F.decode("key", "UTF-8").alias("item"),
        _share("n", "whole", "terms").alias("q"),
        F.transform("groups", lambda g: _share(F.coalesce(F.col("by")[g.source], F.lit(0)), g.size, F.col("terms"))).alias("p"),
        F.transform("groups", lambda g: F.struct(g.source.alias("source"), F.col("by")[g.source].isNotNull().alias("used"))).alias("groups"),
    )
    shares = stored(shares, "term-shares")

    first, second = (langs.select("lang", F.posexplode("groups").alias(i, s)).select("lang", i, F.col(s)["source"].alias(s)) for i, s in (("i", "source"), ("j", "item")))
    pairs = first.join(second, "lang").where("i != j").join(_distances(shares.select("lang", "p")), ["lang", "i", "j"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    marked = shares.select("lang", "item", "q", F.explode(F.arrays_zip("groups", "p")).alias("g")).where("g.groups.used AND g.p > q")
    marked = marked.select("lang", F.col("g.groups.source").alias("source"), F.lit("term").alias("part"), "item", F.expr("(g.p - q) * (g.p - q) div (g.p + q)").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).unionByName(marked.withColumn("rank", ranked).where(F.col("rank") <= top))


def source_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    return audit(read(spark, folder, "documents"))
