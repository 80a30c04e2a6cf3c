"""Keeping a stored warehouse current: deliveries that arrive over time, revised figures, and customers that must be erased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.functions import strip_ws
from churnmart.operators.cleaning import clean_extract
from churnmart.operators.kpis import KPI_COLUMNS, combine, kpi_values, partial_sums
from churnmart.plans import jobs
from churnmart.plans.common import CLEAN_EXTRACTS_SQL, sql_mean_cents, sql_pct, sql_strip
from churnmart.plans.quality import QUARANTINE_ROWS_SQL
from churnmart.plans.star import loaded_warehouse, new_warehouse
from churnmart.schemas import KPI_SUMS
from churnmart.sources.tables import SOURCES, read_table
from churnmart.sources.warehouse import PARTITION, Warehouse, conform

# When the deliveries after the first one begin, in UTC.
DELIVERIES_FROM = ["2022-10-01", "2024-01-01"]
# Customers who had churned by this day are erased.
ERASED_UNTIL = "2022-12-31"
# Deliveries before this day are recorded in one pass, later ones by themselves.
HISTORY_UNTIL = "2025-01-01"


def incremental_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date of a warehouse loaded in three deliveries: how many touched it, and its facts."""
    wh = new_warehouse(spark)
    core = read_table(spark, root, SOURCES["core"])
    starts = [F.to_timestamp(F.lit(f"{day}T00:00:00Z")) for day in DELIVERIES_FROM]
    number = sum((F.col("received_at") >= start).cast("int") for start in starts)
    for i in range(len(starts) + 1):
        jobs.load_delivery(wh, core.where(number == i), f"part {i + 1}", root)
    loads = wh.table("deliveries").where("table_name = 'fact_churn'").select(F.explode("dates").alias(PARTITION))
    facts = wh.table("fact_churn").groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("churn_flag").cast("long")).alias("churned_rows"),
        F.sum("monthly_charges").cast("decimal(20,2)").alias("monthly_charges"),
    )
    counts = loads.groupBy(PARTITION).agg(F.count(F.lit(1)).cast("int").alias("load_count"))
    return counts.join(facts, PARTITION).select(PARTITION, "load_count", "fact_rows", "churned_rows", "monthly_charges")


INCREMENTAL_REFRESH_SQL = f"""
SELECT date_sk, CAST(COUNT(DISTINCT {' + '.join(f"CAST(received_at >= TIMESTAMPTZ '{d} 00:00:00+00' AS INTEGER)" for d in DELIVERIES_FROM)}) AS INTEGER) AS load_count,
       CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(SUM(churn_flag) AS BIGINT) AS churned_rows,
       CAST(SUM(monthly_charges) AS DECIMAL(20,2)) AS monthly_charges
FROM ({CLEAN_EXTRACTS_SQL}) GROUP BY date_sk
"""


def erase_customers_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored, removed and left per table after former customers were erased from a full warehouse."""
    wh = loaded_warehouse(spark, root)
    status = read_table(spark, root, SOURCES["status"])
    churned = F.lower(strip_ws("customer_status")) == "churned"
    former = status.where(churned & (F.col("status_date") <= F.to_date(F.lit(ERASED_UNTIL))))
    counts = jobs.erase_customers(wh, former, read_table(spark, root, SOURCES["core"]))
    return counts.replace({"quarantine": "quarantine_rows"}, subset=["table_name"])


ERASE_CUSTOMERS_SQL = f"""
WITH gone AS (
  SELECT DISTINCT lower({sql_strip('customer_id')}) AS person FROM customer_status
  WHERE status_date <= DATE '{ERASED_UNTIL}' AND lower({sql_strip('customer_status')}) = 'churned' AND {sql_strip('customer_id')} <> ''),
e AS (SELECT *, COALESCE(lower({sql_strip('customer_id')}) IN (SELECT person FROM gone), FALSE) AS lost FROM churn_extracts),
q AS (SELECT COALESCE((source_file, sheet_row) IN (SELECT (source_file, sheet_row) FROM e WHERE lost), FALSE) AS lost FROM ({QUARANTINE_ROWS_SQL})),
t AS (SELECT 'stg_churn' AS table_name, lost FROM e UNION ALL SELECT 'fact_churn', lost FROM e UNION ALL SELECT 'quarantine_rows', lost FROM q
  UNION ALL SELECT 'dim_customer', lost FROM (SELECT DISTINCT customer_id, lost FROM e WHERE customer_id IS NOT NULL))
SELECT table_name, CAST(COUNT(*) AS BIGINT) AS rows_before, CAST(COUNT(*) FILTER (WHERE lost) AS BIGINT) AS rows_removed,
       CAST(COUNT(*) FILTER (WHERE NOT lost) AS BIGINT) AS rows_after
FROM t GROUP BY table_name
"""


def record_kpis(wh: Warehouse, raw: DataFrame) -> None:
    """Store what deliveries add to the monthly figures, by the month (in UTC) in which their rows arrived.

    ``raw`` holds all rows of one or more such months. Only these months' sums are
    written, so earlier figures stay, and a repeated delivery replaces its own.
    """
    wh.create()
    day = F.expr("date_from_unix_date(CAST(unix_seconds(received_at) div 86400 AS INT))")
    rows = clean_extract(raw).withColumn("delivered_month", F.trunc(day, "month"))
    by_date = partial_sums(rows, ["delivered_month", "snapshot_date"])
    sums = combine(by_date, ["delivered_month", F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month")])
    sums = sums.withColumnsRenamed({"_churned": "churned", "_rows": "total", "_charges": "charges"})
    (
        conform(sums, KPI_SUMS)
        .repartition("delivered_month")  # a few rows for each, in one file
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivered_month")
        .parquet(wh.path("kpi_sums"))
    )


def kpi_revisions(wh: Warehouse) -> DataFrame:
    """The KPIs of every month as they stood after each delivery with rows of that month, numbered from 1."""
    so_far = Window.partitionBy("year", "month").orderBy("delivered_month")
    sums = wh.table("kpi_sums").select(
        "year",
        "month",
        "delivered_month",
        F.row_number().over(so_far).alias("revision"),
        F.sum("churned").over(so_far).alias("_churned"),
        F.sum("total").over(so_far).alias("_rows"),
        F.sum("charges").over(so_far).cast("decimal(38,2)").alias("_charges"),
    )
    keys = ["year", "month", "revision", "delivered_month"]
    return kpi_values(sums, keys).select(*keys, *KPI_COLUMNS)


def kpi_revisions_report(spark: SparkSession, root: str) -> DataFrame:
    """How late files changed each month's reported figures: the history in one pass, then the deliveries after it."""
    wh = new_warehouse(spark)
    core = read_table(spark, root, SOURCES["core"])
    recent = F.col("received_at") >= F.to_timestamp(F.lit(f"{HISTORY_UNTIL}T00:00:00Z"))
    record_kpis(wh, core.where(~recent))
    record_kpis(wh, core.where(recent))
    return kpi_revisions(wh)


KPI_REVISIONS_SQL = f"""
WITH d AS (
  SELECT CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
         CAST(date_trunc('month', make_timestamp(epoch_us(received_at))) AS DATE) AS delivered_month,
         SUM(churn_flag) AS churned, COUNT(*) AS total, SUM(monthly_charges) AS charges
  FROM ({CLEAN_EXTRACTS_SQL}) GROUP BY ALL),
r AS (
  SELECT year, month, CAST(row_number() OVER w AS INTEGER) AS revision, delivered_month,
         CAST(SUM(churned) OVER w AS BIGINT) AS churned_customers, CAST(SUM(total) OVER w AS BIGINT) AS total_customers, SUM(charges) OVER w AS charges
  FROM d WINDOW w AS (PARTITION BY year, month ORDER BY delivered_month))
SELECT year, month, revision, delivered_month, churned_customers, total_customers,
       {sql_pct('churned_customers', 'total_customers')} AS churn_rate_pct,
       {sql_mean_cents('charges', 'total_customers')} AS avg_monthly_charges
FROM r
"""
