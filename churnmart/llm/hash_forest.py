"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each of
64 random planes, and keeps the strings sorted. Vectors that share a prefix with
a query stand together. The search starts at the longest prefix that is shared
and ascends, in all trees by the same rule, until enough candidates share it.
Candidates are then ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.llm.common import read, stored

TREES = 40
CANDIDATES = 2_048  # in each tree, at least
SHARE = 100  # and at least one in so many of the vectors, as a fixed number finds fewer neighbours the more there are
NEIGHBOURS = 5
QUERY_STEP = 50  # vectors whose id this divides are queries
BITS = 64
RANGE_NODES = 16  # a task holds so many times a query's candidates, as it sees no others


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hash_strings(x: np.ndarray, tree: int) -> np.ndarray:
    """The bits of each vector in a tree, first plane first, as unsigned integers."""
    planes = np.random.default_rng(tree).standard_normal((x.shape[1], BITS))
    return np.packbits(x @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)


def node(codes: np.ndarray, code: np.uint64, least: int) -> tuple[int, int]:
    """The range of sorted codes under the longest prefix of ``code`` that ``least`` of them share."""
    low, high = 0, BITS  # free bits at the end: too few share the prefix, enough do
    while high - low > 0:
        free = (low + high) // 2
        first, last = _under(codes, code, free)
        low, high = (free + 1, high) if last - first < least else (low, free)
    return _under(codes, code, high)


def _under(codes: np.ndarray, code: np.uint64, free: int) -> tuple[int, int]:
    if free >= BITS:
        return 0, len(codes)
    mask = np.uint64((1 << free) - 1)
    return int(np.searchsorted(codes, code & ~mask)), int(np.searchsorted(codes, code | mask, side="right"))


def cosines(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (x * query).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((query * query).sum()))


def _search(codes: np.ndarray, vectors: np.ndarray, queries: np.ndarray, count: int, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query's row in a tree: the rows of its best candidates and their cosines."""
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    for q in queries:
        first, last = node(codes, codes[q], least)
        rough = unit[first:last] @ unit[q]
        keep = min(count + 3, len(rough))  # a few more than asked for, as these cosines are rounded differently
        best = first + np.argpartition(-rough, keep - 1)[:keep]
        yield int(q), best, cosines(vectors[best], vectors[q])


def nearest(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, trees: int = TREES, candidates: int = CANDIDATES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest rows found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Equal vectors are indexed once,
    with their smallest ids, so that a vector of many rows costs what one does.
    Each tree gives at least ``candidates`` vectors, and more in a large index.
    Ties go to the smaller id. Null or zero vectors, those with null or
    non-finite components, null ids, and vectors of another length than most
    take no part. Rows that repeat an id and vector count as one.
    """
    spark = vectors.sparkSession
    valid = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    lengths = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = lengths.n
    valid = valid.where(F.size("embedding") == width).select(
        "vec_id",
        F.col("embedding").cast("array<double>").alias("embedding"),
        is_query.alias("is_query"),
        F.xxhash64("embedding").alias("h1"),
        F.xxhash64(F.lit(1), "embedding").alias("h2"),
    ).dropDuplicates(["vec_id", "h1", "h2"])
    # The smallest ids of each distinct vector: one more than asked for, as a query leaves out itself.
    place = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("vec_id"))
    distinct = (
        valid.withColumn("place", place)
        .where(F.col("place") <= count + 1)
        .groupBy("h1", "h2")
        .agg(F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    queries = stored(valid.where("is_query").select(F.col("vec_id").alias("query_id"), "h1", "h2"), "queries")
    asked = queries.select("h1", "h2").distinct().withColumn("asked", F.lit(True))
    index = stored(distinct.join(asked, ["h1", "h2"], "left").withColumn("asked", F.coalesce("asked", F.lit(False))), "vectors")
    indexed = index.count()
    least = max(candidates, indexed // SHARE)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("embedding").flatten().to_numpy().reshape(-1, width)
            rows = pa.array([v.tobytes() for v in x], pa.binary())
            for tree in range(trees if len(x) else 0):
                codes = hash_strings(x, tree)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), tree, np.int32)), pa.array((codes ^ np.uint64(1 << 63)).view(np.int64)), rows]
                    + [batch.column(c) for c in ("h1", "h2", "ids", "asked")],
                    ["tree", "code", "vector", "h1", "h2", "ids", "asked"],
                )

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        tree = table["tree"].to_numpy()
        codes = table["code"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        asked = table["asked"].to_numpy()
        for t in np.unique(tree[asked]):
            low, high = np.searchsorted(tree, [t, t + 1])
            own = table.slice(low, high - low)
            x = np.frombuffer(b"".join(own["vector"].to_pylist())).reshape(-1, width)
            found = list(_search(codes[low:high], x, np.flatnonzero(asked[low:high]), count, least))
            query = np.repeat([q for q, _, _ in found], [len(b) for _, b, _ in found])
            best = own.take(np.concatenate([b for _, b, _ in found]))
            of = own.select(["h1", "h2"]).take(query)
            yield from pa.table(
                {"h1": of["h1"], "h2": of["h2"], "c1": best["h1"], "c2": best["h2"], "ids": best["ids"], "score": np.concatenate([s for _, _, s in found])}
            ).combine_chunks().to_batches()

    ranges = max(1, indexed * trees // (RANGE_NODES * least))
    found = (
        index.mapInArrow(plant, "tree int, code long, vector binary, h1 long, h2 long, ids array<long>, asked boolean")
        .repartitionByRange(ranges, "tree", "code")
        .sortWithinPartitions("tree", "code")
        .mapInArrow(climb, "h1 long, h2 long, c1 long, c2 long, ids array<long>, score double")
    )
    # The trees' best candidates together; of these, the best few distinct vectors hold all answers.
    best = Window.partitionBy("h1", "h2").orderBy(F.desc("score"), F.element_at("ids", 1))
    found = (
        found.groupBy("h1", "h2", "c1", "c2")
        .agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= count + 1)
        .groupBy("h1", "h2")
        .agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    )
    pairs = queries.join(stored(found, "neighbours"), ["h1", "h2"]).select("query_id", F.explode("found").alias("f"))
    pairs = pairs.select("query_id", F.explode("f.ids").alias("vec_id"), "f.score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_query(spark: SparkSession, folder: str) -> DataFrame:
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
