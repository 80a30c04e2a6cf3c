"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of ids, ``a`` and ``b``. Each step ties a node's
    larger neighbours, then its smaller ones, to the smallest of them, until all
    nodes hang on their root. The number of steps grows with the logarithm of
    the longest path. Each step is stored, so none is ever repeated for a later one.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")), "lowest").select("of", F.least("of", "m").alias("m"))
        larger = both.join(lowest, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = stored(larger, "larger")
        lowest = stored(larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")), "lowest")
        smaller = larger.join(lowest, F.col("a") == F.col("of")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(lowest.select(F.col("of").alias("a"), F.col("m").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
