"""A star whose customer dimension keeps every plan version, with each fact tied to the version of its date.

A late file can split, join or move versions that are stored already. So each
load finds the versions again from one stored plan per customer and date, which
is far less than the extracts, and writes only the dates again whose facts then
point to another version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions import date_key, date_parts, strip_ws
from churnmart.operators import dimensions as dims
from churnmart.operators.cleaning import clean_extract, staging_rows
from churnmart.operators.dedup import first_per_key, hot_keys, left_lookup
from churnmart.operators.facts import MEASURES
from churnmart.operators.history import ORDER_COLUMNS, version_dates, versions_of
from churnmart.operators.keys import assign_keys, number_new_rows, stored_max
from churnmart.plans.common import CLEAN_EXTRACTS_SQL
from churnmart.plans.customers import CUSTOMER_HISTORY_SQL
from churnmart.plans.jobs import checked_fact
from churnmart.schemas import PLAN_ATTRIBUTES
from churnmart.session import scratch_path
from churnmart.sources.tables import SOURCES, read_table
from churnmart.sources.warehouse import PARTITION, LoadReport, Warehouse

VERSION = ["customer_id", "effective_from"]
# When the second delivery begins, in UTC.
SECOND_DELIVERY = "2022-10-06"


def load_delivery(wh: Warehouse, raw: DataFrame, delivery: str, demographics: DataFrame | None = None) -> LoadReport:
    """Add a delivery of extract rows to a versioned warehouse; the same delivery adds nothing twice.

    A version keeps its key as long as its customer and first date occur. Versions
    that a late file ends stay until no fact names them, so a load that stops at any
    point can be repeated. Facts without a customer id name no version. The
    attributes of ``demographics`` are as of this load, for all versions alike.
    """
    wh.create()
    cleaned = clean_extract(raw).withColumns({c: strip_ws(c) for c in PLAN_ATTRIBUTES})
    named = cleaned.where("customer_id IS NOT NULL")
    staged = wh.append_once("stg_churn", lambda: staging_rows(cleaned), delivery)
    wh.append_once(
        "customer_plans",
        lambda: first_per_key(named, ["customer_id", "snapshot_date", PARTITION], [*ORDER_COLUMNS, *PLAN_ATTRIBUTES], ORDER_COLUMNS),
        delivery,
    )
    days = wh.table("stg_churn").select(F.to_date(F.col(PARTITION).cast("string"), "yyyyMMdd").alias("day")).distinct()
    wh.insert_new_members(dims.TIME, days.select(*date_parts("day")))

    plans = wh.table("customer_plans").withColumn("churn_flag", F.lit(0))
    # All plans of a customer meet in one task, which holds at most one per date and delivery.
    valid = _stored(version_dates(plans.repartition("customer_id"), PLAN_ATTRIBUTES), "version-dates")
    versions = _stored(versions_of(valid, PLAN_ATTRIBUTES), "versions")
    ended = _store_versions(wh, versions, demographics)
    members = wh.table("dim_customer").select(*VERSION, "customer_sk")
    places = valid.join(members, VERSION).select("customer_id", date_key("snapshot_date").alias(PARTITION), "customer_sk")
    places = _stored(places, "version-places")

    # A date is written again if it lacks facts of a version that is valid on it.
    stored = wh.table("fact_churn").select("customer_sk", PARTITION).distinct()
    moved = places.join(stored, ["customer_sk", PARTITION], "left_anti").select(PARTITION).distinct()
    dates = sorted({*staged.dates, *(r[0] for r in moved.collect())})  # one row per snapshot date
    report = LoadReport(rows={"stg_churn": staged.row_count}, notes={"dates": dates})
    report.rows["fact_churn"] = _write_facts(wh, places, dates)
    if ended:
        current = wh.table("dim_customer").join(versions.select(*VERSION), VERSION, "left_semi")
        wh.replace_table("dim_customer", current)
    report.rows["dim_customer"] = wh.table("dim_customer").count()
    wh.refresh_kpis(dates)
    wh.register_views()
    return report


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to the scratch folder, for the several steps that read them."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_versions(wh: Warehouse, versions: DataFrame, demographics: DataFrame | None) -> int:
    """Store the versions, new ones with new keys, beside those that ended; returns how many ended."""
    old = wh.table("dim_customer")
    attributes = dims.customer_members(versions, demographics).select("customer_id", *dims.DEMOGRAPHIC_VALUES)
    keyed = versions.join(attributes, "customer_id").join(old.select(*VERSION, "customer_sk"), VERSION, "left")
    new = number_new_rows(keyed.where("customer_sk IS NULL").drop("customer_sk"), "customer_sk", VERSION, stored_max(old, "customer_sk"))
    ended = old.join(versions.select(*VERSION), VERSION, "left_anti")
    count = ended.count()
    wh.replace_table("dim_customer", keyed.where("customer_sk IS NOT NULL").unionByName(new).unionByName(ended))
    return count


def _write_facts(wh: Warehouse, places: DataFrame, dates: list[int]) -> int:
    """Build the facts of ``dates`` from staging, each with the version in ``places`` of its customer and date."""
    key = F.concat_ws(":", PARTITION, "customer_id")
    place = F.when(F.col("customer_id").isNotNull(), key).alias("place")
    rows = wh.table("stg_churn").where(F.col(PARTITION).isin(dates)).select(PARTITION, *MEASURES, place)
    keyed = left_lookup(rows, places.select(place, "customer_sk"), "place", hot_keys(rows, "place"))
    return wh.write_partitions("fact_churn", assign_keys(checked_fact(wh, keyed), "fact_sk", wh.fact_key_start(dates)), dates)


def customer_versions_report(spark: SparkSession, root: str) -> DataFrame:
    """Every plan version of a warehouse loaded in two deliveries, with the sums of the facts that name it."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), versioned=True)
    core = read_table(spark, root, SOURCES["core"])
    late = F.col("received_at") >= F.to_timestamp(F.lit(f"{SECOND_DELIVERY}T00:00:00Z"))
    load_delivery(wh, core.where(~late), "first")
    load_delivery(wh, core.where(late), "second")
    return version_facts(wh)


def version_facts(wh: Warehouse) -> DataFrame:
    """Each stored version with its number of facts, those flagged as churned, and their charges."""
    facts = wh.table("fact_churn").groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(F.col("churn_flag").cast("long")).alias("churned_rows"),
        F.sum("monthly_charges").cast("decimal(20,2)").alias("monthly_charges"),
    )
    columns = [*VERSION, "effective_to", "is_current", *PLAN_ATTRIBUTES, "fact_rows", "churned_rows", "monthly_charges"]
    return wh.table("dim_customer").join(facts, "customer_sk").select(*columns)


CUSTOMER_VERSIONS_SQL = f"""
SELECT v.customer_id, v.effective_from, v.effective_to, v.is_current, v.contract, v.internet_service, v.payment_method,
       CAST(COUNT(*) AS BIGINT) AS fact_rows, CAST(SUM(s.churn_flag) AS BIGINT) AS churned_rows,
       CAST(SUM(s.monthly_charges) AS DECIMAL(20,2)) AS monthly_charges
FROM ({CUSTOMER_HISTORY_SQL}) v
JOIN ({CLEAN_EXTRACTS_SQL}) s ON s.customer_id = v.customer_id AND s.snapshot_date >= v.effective_from
  AND s.snapshot_date <= COALESCE(v.effective_to, DATE '9999-12-31')
GROUP BY ALL
"""
