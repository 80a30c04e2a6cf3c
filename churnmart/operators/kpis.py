"""Churn KPI reports.

Every report aggregates fact (or cleaned extract) rows. Rows are reduced to a
few partial sums as early as possible — per date key, per customer, or per
service tuple — and only those small aggregates are joined to dimension
attributes, so no row-level join or shuffle is needed for the KPIs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions import exact_pct, mean_money, money_diff, pct_of_money
from churnmart.schemas import SERVICE_COLUMNS, TENURE_BANDS

KPI_COLUMNS = ["churned_customers", "total_customers", "churn_rate_pct", "avg_monthly_charges"]


def partial_sums(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Churned rows, all rows and the exact charge sums per key."""
    return df.groupBy(*keys).agg(
        F.sum(F.col("churn_flag").cast("long")).alias("_churned"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("monthly_charges").cast("decimal(38,2)").alias("_charges"),
        F.sum(F.when(F.col("churn_flag") == 1, F.col("monthly_charges"))).cast("decimal(38,2)").alias("_lost"),
    )


def combine(partials: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Add partial sums up to coarser keys."""
    return partials.groupBy(*keys).agg(
        F.sum("_churned").alias("_churned"),
        F.sum("_rows").alias("_rows"),
        F.sum("_charges").cast("decimal(38,2)").alias("_charges"),
        F.sum("_lost").cast("decimal(38,2)").alias("_lost"),
    )


def kpi_values(sums: DataFrame, keys: list[str]) -> DataFrame:
    """churned, total, rate and average charge from partial sums."""
    return sums.select(
        *keys,
        F.col("_churned").cast("long").alias("churned_customers"),
        F.col("_rows").cast("long").alias("total_customers"),
        exact_pct(F.col("_churned"), F.col("_rows")).alias("churn_rate_pct"),
        mean_money(F.col("_charges"), F.col("_rows")).alias("avg_monthly_charges"),
    )


def monthly_sums(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Partial sums per (year, month): reduced per date key first, then joined to the calendar."""
    per_date = partial_sums(fact, ["date_sk"])
    cal = dim_time.select("date_sk", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
    return combine(per_date.join(cal, "date_sk"), ["year", "month"])


def churn_kpis(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Monthly churn KPIs: rows, churned rows, rate and mean charge per calendar month, in order."""
    return kpi_values(monthly_sums(fact, dim_time), ["year", "month"]).orderBy("year", "month")


def churn_trend(kpis: DataFrame) -> DataFrame:
    """KPIs with the change in rate and rows since the previous reported month.

    The window runs over the monthly aggregate (one row per month), not over fact rows.
    """
    w = Window.orderBy("year", "month")
    prev_rate = F.lag("churn_rate_pct").over(w)
    prev_total = F.lag("total_customers").over(w)
    return kpis.select(
        "year",
        "month",
        *KPI_COLUMNS,
        money_diff(F.col("churn_rate_pct"), prev_rate).alias("rate_change_pct"),
        (F.col("total_customers") - prev_total).alias("total_change"),
    ).orderBy("year", "month")


def revenue_values(sums: DataFrame, keys: list[str]) -> DataFrame:
    lost = F.coalesce(F.col("_lost"), F.lit(0)).cast("decimal(20,2)")
    total = F.col("_charges").cast("decimal(20,2)")
    return sums.select(
        *keys,
        lost.alias("lost_monthly_charges"),
        total.alias("total_monthly_charges"),
        pct_of_money(lost, total).alias("lost_share_pct"),
    )


def revenue_lost(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Monthly charges of churned rows and their share of all monthly charges, per month."""
    return revenue_values(monthly_sums(fact, dim_time), ["year", "month"]).orderBy("year", "month")


def tenure_band(months: Column | str) -> Column:
    c = F.col(months) if isinstance(months, str) else months
    expr = None
    for label, low, high in TENURE_BANDS:
        cond = c >= low if high is None else c.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def tenure_analysis(rows: DataFrame) -> DataFrame:
    """Rows, churned rows, churn and retention rate and mean charge per tenure band."""
    sums = combine(partial_sums(rows, ["tenure_months"]), [tenure_band("tenure_months").alias("tenure_band")])
    rate = exact_pct(F.col("_churned"), F.col("_rows"))
    return sums.where(F.col("tenure_band").isNotNull()).select(
        "tenure_band",
        F.col("_rows").cast("long").alias("total_rows"),
        F.col("_churned").cast("long").alias("churned_rows"),
        rate.alias("churn_rate_pct"),
        exact_pct(F.col("_rows") - F.col("_churned"), F.col("_rows")).alias("retention_rate_pct"),
        mean_money(F.col("_charges"), F.col("_rows")).alias("avg_monthly_charges"),
    )


def kpis_by_attributes(customer_sums: DataFrame, attributes: dict[str, Column], name_col: str, value_col: str) -> DataFrame:
    """KPIs per (attribute, value): one partial-sum row per customer (or tuple) is unpivoted and summed."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("n"), v.cast("string").alias("v")) for n, v in attributes.items()]
    )
    exploded = customer_sums.select("_churned", "_rows", "_charges", "_lost", F.explode(pairs).alias("_p"))
    sums = combine(exploded, [F.col("_p.n").alias(name_col), F.col("_p.v").alias(value_col)])
    return sums


def service_usage(tuple_sums: DataFrame) -> DataFrame:
    """Rows and churn rate per (service, value) over the twelve service columns."""
    sums = kpis_by_attributes(tuple_sums, {c: F.col(c) for c in SERVICE_COLUMNS}, "service_name", "service_value")
    return sums.select(
        "service_name",
        "service_value",
        F.col("_rows").cast("long").alias("total_rows"),
        F.col("_churned").cast("long").alias("churned_rows"),
        exact_pct(F.col("_churned"), F.col("_rows")).alias("churn_rate_pct"),
    )
