"""URL filters: a sort-merge range join of addresses and host/path rules.

A rule for a host and a path prefix covers one interval of keys that begin with
the host's labels in reverse (``org.example//en/``). Such intervals nest or are
apart. One sorted sweep over addresses and rules finds, for each address, the
last rule that began before it; the rules around that one are its stack, and the
innermost of them that still covers the address is the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.llm.common import read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _labels(host: Column) -> Column:
    """The labels of a host, last first; an empty host has none."""
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.reverse(F.split(host, "\\.")))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)  # a host holds no slash


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules that cover it, innermost (itself) first."""
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    path = F.coalesce("path", F.lit(""))
    keyed = (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _key(_labels(F.col("host")), F.col("path")).alias("key"),
            F.size(_labels(F.col("host"))).alias("depth"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
    )
    slash = F.instr(F.col("key"), "/")
    inner = keyed.select("key", F.explode(F.sequence(slash, F.length("key"))).alias("n")).select(
        F.col("key").alias("of"), F.expr("substring(key, 1, n)").alias("key")
    )
    entry = F.struct(F.length("key").alias("n"), "key", "rule", "verdict")
    stacks = inner.join(keyed, "key").groupBy("of").agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack"))
    return stacks.join(keyed, stacks.of == keyed.key).select("key", "depth", "stack")


def match_rules(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """The longest rule that fits each address, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains, an empty host fits every host; the path must begin with the
    rule's. The longest rule text wins. If two rules are equal, ``block`` wins.
    Addresses without a rule get a null rule and ``default``. Every input row
    gives one row, repeated rows included; other columns are left out.
    """
    host, path = host_and_path(F.col("url"))
    addresses = urls.groupBy(F.col(id_column).alias("id"), "url").agg(F.count(F.lit(1)).alias("copies"))
    addresses = addresses.select("id", "copies", "url", host.alias("host"), path.alias("path"))
    nested = stored(_nested(rules), "url-rules")
    # A host has at most 127 labels, so there are few depths.
    depths = sorted(r.depth for r in nested.select("depth").distinct().collect())

    # One key for each depth at which there are rules, in ranges of equal size; rules come
    # before equal keys, and the address spreads those over ranges.
    labels = _labels(F.col("host"))
    keys = F.array(*[F.when(F.size(labels) >= d, _key(F.slice(labels, 1, d), F.col("path"))) for d in depths] or [F.lit(None).cast("string")])
    points = addresses.withColumn("key", F.explode(F.array_distinct(keys))).withColumn("stack", F.lit(None).cast(nested.schema["stack"].dataType))
    points = points.where("key IS NOT NULL")
    starts = nested.select(*[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in addresses.columns], "key", "stack")
    ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = points.unionByName(starts).repartitionByRange(
        ranges, "key", F.col("stack").isNull(), F.xxhash64("id", "url")
    )
    events = stored(events.withColumn("range", F.spark_partition_id()), "url-sweep")

    # The stack that is open where a range begins: that of the last rule in an earlier range.
    opened = events.where("stack IS NOT NULL").groupBy("range").agg(F.max_by("stack", "key").alias("carried"))
    edges = events.select("range").distinct().join(opened, "range", "left")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select("range", F.last("carried", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("range").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        events.withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
        .where("copies IS NOT NULL")
        .join(F.broadcast(edges), "range")  # one row for each range
        .withColumn("open", F.coalesce("open", "carried"))
        .withColumn("hit", F.expr("get(filter(open, r -> startswith(key, r.key)), 0)"))
    )
    best = swept.where("hit IS NOT NULL").select(
        "id", "url", F.struct(F.length("hit.rule").alias("n"), F.col("hit.rule").alias("rule"), F.col("hit.verdict").alias("verdict")).alias("best")
    )
    rest = addresses.select("id", "url", "copies", "host", "path", F.lit(None).cast(best.schema["best"].dataType).alias("best"))
    both = rest.unionByName(best, allowMissingColumns=True)
    found = both.groupBy("id", "url").agg(
        F.max("best").alias("best"), F.max("copies").alias("copies"), F.max("host").alias("host"), F.max("path").alias("path")
    )
    return found.select(
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    ).drop("copy")


def url_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return match_rules(read(spark, folder, "pages").select("page_id", "url"), rules)
