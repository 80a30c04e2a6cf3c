from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnmart.llm.hash_forest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(rows, queries, count):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for q in queries:
        score = np.round(unit @ unit[ids == q][0], 12)
        order = [k for k in np.lexsort([ids, -score]) if ids[k] != q][:count]
        yield q, ids[order].tolist()


def test_recall_ties_and_invalid_vectors(spark):
    r = np.random.default_rng(3)
    rows = [(i, r.standard_normal(16).astype(np.float32).tolist()) for i in range(3000)]
    rows[500:900] = [(i, rows[500][1]) for i in range(500, 900)]  # one vector many times
    bad = [(5000, None), (5050, [0.0] * 16), (5100, [None] * 16), (5150, [float("nan")] * 16), (5200, [float("inf")] + [1.0] * 15), (5250, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*row, None) for row in [*rows, *bad, rows[7]]], SCHEMA)
    found = nearest(vectors, F.col("vec_id") % 50 == 0, candidates=300).toPandas().sort_values(["query_id", "rank"])
    got = found.groupby("query_id").vec_id.apply(list).to_dict()
    want = dict(exact(rows, range(0, 3000, 50), 5))
    assert got.keys() == want.keys()
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    assert got[550] == [500, 501, 502, 503, 504] and got[500] == [501, 502, 503, 504, 505]
    assert (found.groupby("query_id")["rank"].max() == 5).all()


def test_candidates_grow_with_the_index(spark):
    r = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(r.standard_normal((20_000, 16)).astype(np.float32).tolist())]
    vectors = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    found = nearest(vectors, F.col("vec_id") % 500 == 0, candidates=10).toPandas()
    got = found.groupby("query_id").vec_id.apply(set).to_dict()
    want = dict(exact(rows, range(0, 20_000, 500), 5))
    assert sum(len(got[q] & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_few_and_no_vectors(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        _few_and_no_vectors(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [1.0, 1.0], None)], SCHEMA)
    assert [tuple(r)[:3] for r in nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
