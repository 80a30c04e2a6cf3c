"""Keeping the first row per key, without sorting whole groups.

"First" means smallest by an explicit ordering (a source's file and sheet
row). ``min_by`` is an ordinary aggregate, so Spark combines it map-side
before the shuffle and a hot key costs one partial row per task, not one
task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("source_file", "sheet_row")


def first_per_key(
    df: DataFrame,
    keys: list[str],
    values: list[str],
    order: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per distinct key (NULL equal to NULL) with the values of its first row.

    Without an ordering the smallest value struct wins, which is still deterministic.
    """
    if order is None:
        order = [c for c in DEFAULT_ORDER if c in df.columns] or list(values)
    if not values:
        return df.select(*keys).distinct()
    chosen = F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col("_first." + v).alias(v) for v in values])


def anti_join_null_safe(new: DataFrame, stored: DataFrame, keys: list[str], collation: str | None = None) -> DataFrame:
    """Rows of ``new`` whose key (NULL equal to NULL) is not in ``stored``, compared under ``collation`` if given.

    Both sides are shuffled: a broadcast would take the stored keys through the driver in every load. A left join
    lets ``new`` be reduced to distinct rows first, before which Spark would place an anti-join.
    """

    def key(c):
        return F.collate(F.col(c), collation) if collation else F.col(c)

    s = stored.select(*[key(k).alias("_s_" + k) for k in keys], F.lit(True).alias("_stored"))
    cond = None
    for k in keys:
        c = key(k).eqNullSafe(s["_s_" + k])
        cond = c if cond is None else cond & c
    return new.join(s.hint("merge"), cond, "left").where(F.col("_stored").isNull()).select(*new.columns)


# A key is hot when a sample shows it on at least this share of rows; at most
# 1 / HOT_SHARE keys can qualify, which bounds the lookup rows that are broadcast.
HOT_SHARE = 0.01
SAMPLE_FRACTION = 0.01


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> list:
    """Non-NULL key values that hold at least ``share`` of a sample of the rows.

    At most ``1 / share`` values can qualify, so the list is small whatever
    the data size; only the most frequent ``1 / share`` sampled keys reach
    the driver.
    """
    sampled = rows.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    # The rollup's row without a key counts the whole sample, so the rows are read once.
    counts = sampled.rollup(key).count()
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc_nulls_first()).limit(int(1 / share) + 2).collect()
    total = next((r["count"] for r in top if r[0] is None), 0)
    return [r[0] for r in top if r[0] is not None and r["count"] >= share * total]


def hot_values(rows: DataFrame, columns: list[str], share: float = HOT_SHARE, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> dict[str, list]:
    """Per text column, its values that hold at least ``share`` of the non-NULL ones in a sample; the rows are read once for all columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])
    sampled = rows.select(*columns).sample(fraction=fraction, seed=seed).select(F.inline(cells)).where(F.col("value").isNotNull())
    most = len(columns) * (int(1 / share) + 2)
    top = sampled.rollup("name", "value").count().where("name IS NOT NULL").orderBy(F.desc("count")).limit(most).collect()
    totals = {r.name: r["count"] for r in top if r.value is None}
    return {c: [r.value for r in top if r.name == c and r.value is not None and r["count"] >= share * totals[c]] for c in columns}


def _lookup(rows: DataFrame, lookup: DataFrame, key: Column, is_hot: Column | None) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` rows with the key ``_key``, unique there.

    Rows of hot keys meet a broadcast of those keys' own lookup rows; all others
    are shuffled. In the shuffle, a row that has its answer already, or has a
    NULL key, goes where the hash of its content sends it and matches nothing,
    so neither kind gathers in one task, and a repeated task deals alike.
    """
    values = [c for c in lookup.columns if c != "_key"]
    found = F.struct(*values)
    settled = key.isNull()
    left = rows
    if is_hot is not None:
        # At most 1 / HOT_SHARE keys are hot, and the lookup is unique per key.
        few = lookup.where(is_hot).select(F.col("_key").alias("_hot_key"), found.alias("_hot"))
        left = left.join(F.broadcast(few), key == F.col("_hot_key"), "left")
        settled = settled | F.col("_hot_key").isNotNull()
    left = left.withColumns({"_own": F.when(~settled, key), "_spread": F.when(settled, F.xxhash64(*rows.columns)).otherwise(0)})
    rest = lookup.select(F.col("_key").alias("_other_key"), F.lit(0).cast("long").alias("_zero"), found.alias("_rest"))
    joined = left.join(rest, (F.col("_own") == F.col("_other_key")) & (F.col("_spread") == F.col("_zero")), "left")
    best = F.coalesce("_hot", "_rest") if is_hot is not None else F.col("_rest")
    joined = joined.withColumn("_found", best)
    return joined.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in values])


def left_lookup(rows: DataFrame, lookup: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Left join on one key, where a NULL key never matches; ``lookup`` is unique per key.

    ``hot`` lists the keys of many rows (see ``hot_keys``).
    """
    return _lookup(rows, lookup.withColumnRenamed(key, "_key"), F.col(key), F.col("_key").isin(hot) if hot else None)


def tuple_hash(cols: list[str]):
    """A 64-bit hash of several columns, used only to tell hot tuples."""
    return F.xxhash64(F.struct(*cols))


def hot_tuples(rows: DataFrame, cols: list[str], share: float = HOT_SHARE, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> list:
    """Hashes of value tuples holding at least ``share`` of a sample of the rows (at most ``1 / share``)."""
    hashed = rows.select(tuple_hash(cols).alias("_th"))
    return hot_keys(hashed, "_th", share, fraction, seed)


def tuple_lookup(rows: DataFrame, lookup: DataFrame, cols: list[str], hot: list | None = None) -> DataFrame:
    """Left join on several columns where NULL equals NULL; ``lookup`` is unique per tuple.

    The tuple is one struct join key (struct equality treats NULL fields as
    equal). ``hot`` lists the hashes of the tuples of many rows (see ``hot_tuples``).
    """
    keyed = lookup.withColumn("_key", F.struct(*cols)).drop(*cols)
    return _lookup(rows, keyed, F.struct(*cols), F.xxhash64("_key").isin(hot) if hot else None)
