"""Queries that run the warehouse jobs into a fresh warehouse and read the stored result back.

Each call builds its own warehouse under the shared checkpoint folder
(``spark.checkpoint.dir``), so runs never interfere; the returned DataFrame
reads the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions import date_key, strip_ws
from churnmart.operators import dimensions as dims
from churnmart.operators import history
from churnmart.operators.dedup import hot_keys, hot_tuples
from churnmart.operators.links import (
    GEO_KEY,
    PLACE_KEY,
    customer_geography,
    customer_population,
    hot_addresses,
    link_geography,
    service_choice,
    service_keys,
    service_values,
)
from churnmart.plans import jobs
from churnmart.plans.common import (
    CLEAN_EXTRACTS_SQL,
    DIM_CUSTOMER_SQL,
    FIRST_LOCATION_SQL,
    FIRST_POPULATION_SQL,
    extract_rows,
    sql_flag,
    sql_money,
    sql_months,
)
from churnmart.schemas import SERVICE_COLUMNS
from churnmart.session import scratch_path
from churnmart.sources.tables import SOURCES, read_table
from churnmart.sources.warehouse import PARTITION, Warehouse, dimension_tables, foreign_key_report

# Snapshot date a flat fallback extract is stamped with when the core is missing.
FALLBACK_SNAPSHOT = dt.date(2023, 12, 31)
# Snapshot date reloaded by the reload check.
RELOAD_SNAPSHOT = dt.date(2024, 6, 30)
# Last snapshot date of the first batch in the incremental load.
FIRST_BATCH_END = dt.date(2023, 6, 30)


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, name))
    wh.create()
    return wh


def loaded_warehouse(spark: SparkSession, root: str, linked: bool = False) -> Warehouse:
    """A fresh warehouse after one ingest and one promotion of everything."""
    wh = new_warehouse(spark)
    jobs.ingest(wh, root)
    jobs.promote(wh, root, linked=linked)
    return wh


def ingest_staging_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging as stored by the ingest job, read back."""
    wh = new_warehouse(spark)
    jobs.ingest(wh, root)
    return wh.table("stg_churn")


def source_fallback_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging after an ingest with the core missing: the fallback extract, stamped with one date."""
    wh = new_warehouse(spark)
    report = jobs.ingest(wh, root, snapshot_date=FALLBACK_SNAPSHOT, sources={"core": None})
    if report.notes["source"] != "fallback":
        raise RuntimeError("the fallback extract was not used")
    return wh.table("stg_churn")


SOURCE_FALLBACK_SQL = f"""
SELECT customerid AS customer_id, {sql_money('monthlycharges', 10, 2)} AS monthly_charges,
       {sql_money('totalcharges', 12, 2)} AS total_charges, {sql_months('tenure')} AS tenure_months,
       {sql_flag('churn')} AS churn_flag, churn AS churn_label, 20231231 AS date_sk
FROM churn_fallback
"""


def promote_star_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored star table after one ingest and one promotion."""
    return loaded_warehouse(spark, root).row_counts(jobs.STAR_TABLES)


_SVC_TRIMMED = ", ".join(
    f"regexp_replace({c}, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') AS {c}" for c in SERVICE_COLUMNS
)

PROMOTE_STAR_SQL = f"""
SELECT 'dim_customer' AS table_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS row_count FROM churn_extracts
UNION ALL SELECT 'dim_geography', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT state, city, zip_code FROM locations)
UNION ALL SELECT 'dim_population', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT state, city FROM city_population)
UNION ALL SELECT 'dim_services', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT {_SVC_TRIMMED} FROM service_subscriptions UNION SELECT {_SVC_TRIMMED} FROM churn_extracts)
UNION ALL SELECT 'dim_time', CAST(COUNT(DISTINCT snapshot_date) AS BIGINT) FROM churn_extracts
UNION ALL SELECT 'fact_churn', CAST(COUNT(*) AS BIGINT) FROM churn_extracts
"""


def promote_restart_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per star table after a promotion stopped before the fact and a full rerun."""
    wh = new_warehouse(spark)
    jobs.ingest(wh, root)
    jobs.promote(wh, root, stop_after_dimensions=True)
    jobs.promote(wh, root)
    return wh.row_counts(jobs.STAR_TABLES)


PROMOTE_RESTART_SQL = PROMOTE_STAR_SQL


def _dimension_report(spark: SparkSession, spec: dims.DimensionSpec, members: DataFrame) -> DataFrame:
    wh = new_warehouse(spark)
    wh.insert_new_members(spec, members)
    return wh.table(spec.name)


def dim_customer_report(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension loaded from the core extract and demographics."""
    core = read_table(spark, root, SOURCES["core"])
    return _dimension_report(spark, dims.CUSTOMER, dims.customer_members(core, read_table(spark, root, SOURCES["demographics"])))


def dim_services_report(spark: SparkSession, root: str) -> DataFrame:
    """The service dimension loaded from the services source and the core extract."""
    members = dims.services_members(read_table(spark, root, SOURCES["services"]), read_table(spark, root, SOURCES["core"]))
    return _dimension_report(spark, dims.SERVICES, members)


def dim_services_standardized_report(spark: SparkSession, root: str) -> DataFrame:
    """The service dimension with variant spellings replaced by the caller's mapping."""
    members = dims.services_members(read_table(spark, root, SOURCES["services"]), read_table(spark, root, SOURCES["core"]))
    return _dimension_report(spark, dims.SERVICES, jobs.standard_services(members, read_table(spark, root, "category_map")))


def dim_geography_report(spark: SparkSession, root: str) -> DataFrame:
    """The geography dimension loaded from the location source."""
    return _dimension_report(spark, dims.GEOGRAPHY, dims.geography_members(read_table(spark, root, SOURCES["location"])))


def dim_population_report(spark: SparkSession, root: str) -> DataFrame:
    """The population dimension loaded from the city statistics."""
    return _dimension_report(spark, dims.POPULATION, dims.population_members(read_table(spark, root, SOURCES["population"])))


def dim_time_report(spark: SparkSession, root: str) -> DataFrame:
    """The calendar rows of the loaded snapshot dates."""
    return _dimension_report(spark, dims.TIME, dims.time_members(read_table(spark, root, SOURCES["core"])))


DIM_TIME_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS d_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT DISTINCT snapshot_date AS d FROM churn_extracts)
"""


def fact_churn_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored churn fact after one ingest and one promotion."""
    return loaded_warehouse(spark, root).table("fact_churn")


def fact_churn_linked_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored churn fact with all five keys linked where the sources allow."""
    return loaded_warehouse(spark, root, linked=True).table("fact_churn")


def _extract_addresses(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (source_file, sheet_row) of the core extract (its copies are equal)."""
    return read_table(spark, root, SOURCES["core"]).select("source_file", "sheet_row", "customer_id").distinct()


def link_geography_report(spark: SparkSession, root: str) -> DataFrame:
    """Each extract row with the geography member of its customer's first location row."""
    locations = read_table(spark, root, SOURCES["location"])
    dim = _dimension_report(spark, dims.GEOGRAPHY, dims.geography_members(locations))
    hot = hot_keys(read_table(spark, root, SOURCES["core"]), "customer_id")
    cust_geo = customer_geography(locations, dim, hot_addresses(locations, GEO_KEY))
    linked = link_geography(_extract_addresses(spark, root), cust_geo, hot)
    return linked.select("source_file", "sheet_row", "customer_id", "has_location", "geo_sk", "state", "city", "zip_code")


def link_services_report(spark: SparkSession, root: str) -> DataFrame:
    """Each extract row with its service tuple, where it came from, and its service key."""
    services = read_table(spark, root, SOURCES["services"])
    dim = _dimension_report(spark, dims.SERVICES, dims.services_members(services, read_table(spark, root, SOURCES["core"])))
    core = read_table(spark, root, SOURCES["core"])
    hot = hot_keys(core, "customer_id")
    hot_services = hot_tuples(core.select(*[strip_ws(c).alias(c) for c in SERVICE_COLUMNS]), SERVICE_COLUMNS)
    # Every tuple has its member, so rows change their twelve values for its key before they are compared and joined.
    rows = core.select("source_file", "sheet_row", "customer_id", *[strip_ws(c).alias(c) for c in SERVICE_COLUMNS])
    keyed = service_keys(rows, dim, hot_services).drop(*SERVICE_COLUMNS).distinct()
    chosen = service_choice(keyed, services, hot, dim_services=dim)
    return service_values(chosen, dim, hot_services).select("source_file", "sheet_row", "service_source", "service_sk", *SERVICE_COLUMNS)


def link_population_report(spark: SparkSession, root: str) -> DataFrame:
    """Each core customer with a location row, and whether its state and city match a population member."""
    locations = read_table(spark, root, SOURCES["location"])
    dim = _dimension_report(spark, dims.POPULATION, dims.population_members(read_table(spark, root, SOURCES["population"])))
    ids = read_table(spark, root, SOURCES["core"]).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    pops = customer_population(locations, dim, hot_addresses(locations, PLACE_KEY))
    return ids.join(pops, "customer_id").select("customer_id", "state", "city", "matched", "population")


LINK_POPULATION_SQL = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM churn_extracts WHERE customer_id IS NOT NULL),
f AS ({FIRST_LOCATION_SQL}),
p AS ({FIRST_POPULATION_SQL})
SELECT i.customer_id, f.state, f.city, p.city IS NOT NULL AS matched, CAST(round(p.population) AS INTEGER) AS population
FROM ids i JOIN f ON i.customer_id = f.customer_id
LEFT JOIN p ON f.state = p.state AND f.city = p.city
"""


def customer_360_report(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per customer: latest state, demographics, location, population and plan.

    The result is written as one file set per run to an export folder of the
    warehouse and read back from there.
    """
    wh = new_warehouse(spark)
    core = read_table(spark, root, SOURCES["core"])
    locations = read_table(spark, root, SOURCES["location"])
    wh.insert_new_members(dims.CUSTOMER, dims.customer_members(core, read_table(spark, root, SOURCES["demographics"])))
    wh.insert_new_members(dims.POPULATION, dims.population_members(read_table(spark, root, SOURCES["population"])))
    rows = extract_rows(spark, root).withColumns({c: strip_ws(c) for c in SERVICE_COLUMNS})
    latest = history.latest_state(rows, ["monthly_charges", "tenure_months", "churn_flag", *SERVICE_COLUMNS])
    plan = service_choice(latest, read_table(spark, root, SOURCES["services"]))
    place = dims.first_locations(locations).select("customer_id", "state", "city", "zip_code")
    pop = customer_population(locations, wh.table("dim_population"), hot_addresses(locations, PLACE_KEY)).select("customer_id", "population")
    members = wh.table("dim_customer").select("customer_id", "gender", "senior_citizen", "age_group")
    wide = (
        members.join(plan, "customer_id", "left")
        .join(place, "customer_id", "left")
        .join(pop, "customer_id", "left")
        .select(
            "customer_id", "snapshot_date", "monthly_charges", "tenure_months", "churn_flag", "gender",
            "senior_citizen", "age_group", "state", "city", "zip_code", "population", "contract",
            "internet_service", "payment_method",
        )
    )
    export = wh.path(f"exports/customer_360/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}")
    wide.write.mode("errorifexists").parquet(export)
    return spark.read.parquet(export)


def reload_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of one date after loading everything and then reloading that date."""
    wh = loaded_warehouse(spark, root)
    only = F.col("snapshot_date") == F.lit(RELOAD_SNAPSHOT)
    jobs.ingest(wh, root, extract_filter=only)
    jobs.promote(wh, root, dates=[int(RELOAD_SNAPSHOT.strftime("%Y%m%d"))])
    return wh.table("stg_churn").where(F.col(PARTITION) == int(RELOAD_SNAPSHOT.strftime("%Y%m%d")))


RELOAD_SNAPSHOT_SQL = f"""
SELECT customer_id, monthly_charges, total_charges, tenure_months, churn_flag, churn_label, date_sk
FROM ({CLEAN_EXTRACTS_SQL}) WHERE snapshot_date = DATE '2024-06-30'
"""


def incremental_dimensions_report(spark: SparkSession, root: str) -> DataFrame:
    """Customer members after loading two batches, with the batch each member first arrived in."""
    wh = new_warehouse(spark)
    core = read_table(spark, root, SOURCES["core"])
    demo = read_table(spark, root, SOURCES["demographics"])
    first = core.where(F.col("snapshot_date") <= F.lit(FIRST_BATCH_END))
    wh.insert_new_members(dims.CUSTOMER, dims.customer_members(first, demo))
    wh.insert_new_members(dims.CUSTOMER, dims.customer_members(core, demo))
    early = dims.customer_ids(first).withColumn("_early", F.lit(True))
    stored = wh.table("dim_customer").select("customer_id", "customer_sk")
    return stored.join(early, "customer_id", "left").select(
        "customer_id", "customer_sk", F.when(F.col("_early"), 1).otherwise(2).cast("int").alias("loaded_in")
    )


def stage_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per snapshot date across source, staging and fact, and facts without a customer key."""
    wh = loaded_warehouse(spark, root)
    source = read_table(spark, root, SOURCES["core"]).groupBy(date_key("snapshot_date").alias(PARTITION)).agg(
        F.count(F.lit(1)).cast("long").alias("source_rows")
    )
    staged = wh.table("stg_churn").groupBy(PARTITION).agg(F.count(F.lit(1)).cast("long").alias("staging_rows"))
    facts = wh.table("fact_churn").groupBy(PARTITION).agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.count(F.when(F.col("customer_sk").isNull(), 1)).cast("long").alias("unkeyed_fact_rows"),
    )
    out = source.join(staged, PARTITION, "left").join(facts, PARTITION, "left").fillna(0)
    matched = (F.col("source_rows") == F.col("staging_rows")) & (F.col("staging_rows") == F.col("fact_rows"))
    return out.select(PARTITION, "source_rows", "staging_rows", "fact_rows", matched.alias("matched"), "unkeyed_fact_rows")


STAGE_RECONCILIATION_SQL = """
SELECT CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS date_sk, CAST(COUNT(*) AS BIGINT) AS source_rows,
       CAST(COUNT(*) AS BIGINT) AS staging_rows, CAST(COUNT(*) AS BIGINT) AS fact_rows, TRUE AS matched,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS unkeyed_fact_rows
FROM churn_extracts GROUP BY 1
"""


def check_foreign_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Checked and missing rows per fact key over the promoted warehouse."""
    wh = loaded_warehouse(spark, root)
    return foreign_key_report(wh.table("fact_churn"), dimension_tables(wh))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'customer_sk' AS key_column, CAST(COUNT(customer_id) AS BIGINT) AS checked_rows, CAST(0 AS BIGINT) AS missing_rows FROM churn_extracts
UNION ALL SELECT 'geo_sk', 0, 0 UNION ALL SELECT 'population_sk', 0, 0 UNION ALL SELECT 'service_sk', 0, 0
UNION ALL SELECT 'date_sk', CAST(COUNT(*) AS BIGINT), 0 FROM churn_extracts
"""


def _sql_latest() -> str:
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, source_file, sheet_row) AS rn
      FROM ({CLEAN_EXTRACTS_SQL}) WHERE customer_id IS NOT NULL) WHERE rn = 1"""


CUSTOMER_360_SQL = f"""
WITH dc AS ({DIM_CUSTOMER_SQL}),
l AS ({_sql_latest()}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, sheet_row) AS rn
      FROM service_subscriptions WHERE customer_id IS NOT NULL) WHERE rn = 1),
f AS ({FIRST_LOCATION_SQL}),
p AS ({FIRST_POPULATION_SQL})
SELECT dc.customer_id, l.snapshot_date, l.monthly_charges, l.tenure_months, l.churn_flag, dc.gender, dc.senior_citizen,
       dc.age_group, f.state, f.city, f.zip_code, CAST(round(p.population) AS INTEGER) AS population,
       CASE WHEN s.customer_id IS NULL THEN l.contract ELSE regexp_replace(s.contract, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') END AS contract,
       CASE WHEN s.customer_id IS NULL THEN l.internet_service ELSE regexp_replace(s.internet_service, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') END AS internet_service,
       CASE WHEN s.customer_id IS NULL THEN l.payment_method ELSE regexp_replace(s.payment_method, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') END AS payment_method
FROM dc LEFT JOIN l ON dc.customer_id = l.customer_id
LEFT JOIN s ON dc.customer_id = s.customer_id
LEFT JOIN f ON dc.customer_id = f.customer_id
LEFT JOIN p ON f.state = p.state AND f.city = p.city
"""

INGEST_STAGING_SQL = f"""
SELECT customer_id, monthly_charges, total_charges, tenure_months, churn_flag, churn_label, date_sk FROM ({CLEAN_EXTRACTS_SQL})
"""

