"""Approximate reports: cheap at any scale, with a stated relative error.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so each
task summarises its rows into a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.functions import strip_ws
from churnmart.plans.common import extract_rows
from churnmart.sources.tables import SOURCES, read_table

# HyperLogLog++ relative standard deviation: 1%, so 5% is five standard errors.
DISTINCT_RSD = 0.01


def approx_distinct_customers_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customer ids per snapshot month."""
    rows = read_table(spark, root, SOURCES["core"]).select("snapshot_date", "customer_id")
    return rows.groupBy(
        F.year("snapshot_date").cast("int").alias("year"), F.month("snapshot_date").cast("int").alias("month")
    ).agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("approx_active_customers"))


def approx_charge_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of cleaned monthly charges per stripped contract.

    Rows are first counted per contract and price. A sketch of ranks could be far
    off in value where prices have gaps; the counts are exact, and there are no
    more of them than prices.
    """
    rows = extract_rows(spark, root).select(strip_ws("contract").alias("contract"), "monthly_charges")
    prices = rows.groupBy("contract", "monthly_charges").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("contract")
    ranked = prices.withColumns({"upto": F.sum("n").over(group.orderBy("monthly_charges")), "rows": F.sum("n").over(group)})

    def quantile(tenths: int) -> Column:
        """The smallest price that so many tenths of the rows do not exceed."""
        return F.min(F.when(10 * F.col("upto") >= tenths * F.col("rows"), F.col("monthly_charges"))).cast("double")

    return ranked.groupBy("contract").agg(
        F.max("rows").cast("long").alias("rows"),
        quantile(5).alias("median_monthly_charges"),
        quantile(9).alias("p90_monthly_charges"),
    )
