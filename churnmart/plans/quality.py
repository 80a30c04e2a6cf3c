"""Data-quality reports over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.functions import date_key, strip_ws
from churnmart.operators import quality
from churnmart.operators.cleaning import resolve_extract
from churnmart.operators.dedup import left_lookup
from churnmart.operators.standardize import standardize
from churnmart.plans.common import CLEAN_EXTRACTS_SQL, SQL_LITERAL, extract_rows, sql_strip
from churnmart.schemas import CORE_ALIASES, SERVICE_COLUMNS, TEXT_WIDTHS
from churnmart.sources.columns import resolved_names
from churnmart.sources.tables import SOURCES, read_table

PLAN_COLUMNS = ["contract", "internet_service", "payment_method"]


def quarantine_rows_of(extracts: DataFrame, with_date_key: bool = False) -> DataFrame:
    """Quarantine reasons of raw extract rows (see ``operators.quality.quarantine``).

    With ``with_date_key`` each reason also carries the row's ``date_sk``, so
    it can be stored beside staging in the same partition.
    """
    headers = resolved_names(list(extracts.columns), CORE_ALIASES)
    resolved = resolve_extract(extracts)
    carry: tuple[str, ...] = ()
    if with_date_key:
        resolved = resolved.withColumn("date_sk", date_key("snapshot_date"))
        carry = ("date_sk",)
    numbers = {c: headers[c] or c for c in ("monthly_charges", "total_charges", "tenure_months")}
    raw = {"customer_id": TEXT_WIDTHS["customer_id"], "churn_label": TEXT_WIDTHS["churn_label"]}
    trimmed = {c: TEXT_WIDTHS[c] for c in SERVICE_COLUMNS}
    return quality.quarantine(resolved, "customer_id", numbers, raw, trimmed, carry)


def quarantine_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with a missing id, junk or negative numbers, or over-long values, with the reason."""
    return quarantine_rows_of(read_table(spark, root, SOURCES["core"]))


def _sql_number_reasons(col: str) -> str:
    t = sql_strip(col)
    return f"""
SELECT source_file, sheet_row, '{col}' AS column_name,
       CASE WHEN {col} IS NULL OR {t} = '' THEN 'missing_number'
            WHEN NOT regexp_full_match({t}, '{SQL_LITERAL}') THEN 'bad_number'
            WHEN CAST({t} AS DOUBLE) < 0 THEN 'negative_number' END AS reason
FROM churn_extracts"""


QUARANTINE_ROWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT source_file, sheet_row, 'customer_id' AS column_name, 'null_id' AS reason FROM churn_extracts
  WHERE customer_id IS NULL OR {sql_strip('customer_id')} = ''
  UNION ALL {' UNION ALL '.join(_sql_number_reasons(c) for c in ('monthly_charges', 'total_charges', 'tenure'))}
  UNION ALL SELECT source_file, sheet_row, 'customer_id', 'too_long' FROM churn_extracts WHERE length(customer_id) > 64
  UNION ALL SELECT source_file, sheet_row, 'churn_label', 'too_long' FROM churn_extracts WHERE length(churn_label) > 32
  UNION ALL {' UNION ALL '.join(f"SELECT source_file, sheet_row, '{c}', 'too_long' FROM churn_extracts WHERE length({sql_strip(c)}) > {TEXT_WIDTHS[c]}" for c in SERVICE_COLUMNS)}
) WHERE reason IS NOT NULL
"""

# The eight source tables a profile covers.
PROFILED_TABLES = [
    "churn_extracts",
    "churn_fallback",
    "demographics",
    "locations",
    "service_subscriptions",
    "customer_status",
    "city_population",
    "category_map",
]


def source_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values of every column of every source table."""
    return quality.profile({t: read_table(spark, root, t) for t in PROFILED_TABLES})


# NULL cells become a marker before unpivoting, since UNPIVOT drops NULLs.
SOURCE_PROFILE_SQL = (
    "WITH "
    + ", ".join(f"v_{t} AS (SELECT COALESCE(CAST(COLUMNS(*) AS VARCHAR), chr(1)) FROM {t})" for t in PROFILED_TABLES)
    + " "
    + " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE value = chr(1)) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE {sql_strip('value')} = '') AS BIGINT) AS blank_count,
       CAST(COUNT(DISTINCT value) FILTER (WHERE value <> chr(1)) AS BIGINT) AS distinct_count
FROM (UNPIVOT v_{t} ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name"""
        for t in PROFILED_TABLES
    )
)


def standardize_categories_report(spark: SparkSession, root: str) -> DataFrame:
    """Contract, internet service and payment method per extract row after the caller's mapping."""
    rows = read_table(spark, root, SOURCES["core"]).select("source_file", "sheet_row", *PLAN_COLUMNS).distinct()
    return standardize(rows, read_table(spark, root, "category_map"), PLAN_COLUMNS)


STANDARDIZE_CATEGORIES_SQL = f"""
SELECT DISTINCT e.source_file, e.sheet_row,
       {', '.join(f'COALESCE(m_{c}.standard_value, e.{c}) AS {c}' for c in PLAN_COLUMNS)}
FROM churn_extracts e
{' '.join(f"LEFT JOIN category_map m_{c} ON m_{c}.column_name = '{c}' AND m_{c}.raw_value = e.{c}" for c in PLAN_COLUMNS)}
"""


def conflicting_source_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose demographics or location rows disagree."""
    demo = quality.conflicting_rows("demographics", read_table(spark, root, SOURCES["demographics"]))
    loc = quality.conflicting_rows("locations", read_table(spark, root, SOURCES["location"]))
    return demo.unionByName(loc)


def _sql_conflicts(table: str, columns: str) -> str:
    return f"""SELECT '{table}' AS table_name, customer_id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS version_count
FROM (SELECT {columns}, COUNT(*) AS n FROM {table} WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY customer_id HAVING COUNT(*) > 1"""


CONFLICTING_SOURCE_ROWS_SQL = (
    _sql_conflicts("demographics", "COLUMNS(* EXCLUDE (source_file, sheet_row))")
    + " UNION ALL "
    + _sql_conflicts("locations", "COLUMNS(* EXCLUDE (source_file, sheet_row))")
)


def duplicate_deliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract files delivered more than once."""
    return quality.repeated_deliveries(read_table(spark, root, SOURCES["core"]))


DUPLICATE_DELIVERIES_SQL = """
WITH p AS (SELECT source_file, sheet_row, COUNT(*) AS n, MIN(snapshot_date) AS d FROM churn_extracts GROUP BY 1, 2)
SELECT source_file, MIN(d) AS snapshot_date, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM p GROUP BY 1 HAVING MAX(n) > 1
"""


def late_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract files that landed more than a week after their snapshot date."""
    return quality.late_deliveries(read_table(spark, root, SOURCES["core"]))


LATE_FILES_SQL = """
SELECT * FROM (
  SELECT source_file, MIN(snapshot_date) AS snapshot_date,
         CAST(timezone('UTC', MIN(received_at)) AS TIMESTAMP) AS first_received_at,
         CAST(date_diff('day', MIN(snapshot_date), CAST(timezone('UTC', MIN(received_at)) AS DATE)) AS INTEGER) AS days_late,
         CAST(COUNT(*) AS BIGINT) AS row_count
  FROM churn_extracts GROUP BY 1) WHERE days_late > 7
"""

# Side tables whose ids are compared with the core's.
COVERAGE_TABLES = ["demographics", "locations", "service_subscriptions", "customer_status"]


def source_id_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """How well each side source covers the core customers."""
    core = read_table(spark, root, SOURCES["core"]).select("customer_id")
    sides = {t: read_table(spark, root, t).select("customer_id") for t in COVERAGE_TABLES}
    return quality.id_coverage(core, sides)


SOURCE_ID_COVERAGE_SQL = f"""
WITH core AS (SELECT DISTINCT customer_id FROM churn_extracts WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, customer_id FROM {t}" for t in COVERAGE_TABLES)}) WHERE customer_id IS NOT NULL)
SELECT table_name, CAST(COUNT(*) AS BIGINT) AS source_ids, CAST(COUNT(c.customer_id) AS BIGINT) AS matched_ids,
       CAST(COUNT(*) - COUNT(c.customer_id) AS BIGINT) AS unknown_ids,
       CAST((SELECT COUNT(*) FROM core) - COUNT(c.customer_id) AS BIGINT) AS missing_core_ids
FROM d LEFT JOIN core c ON d.customer_id = c.customer_id GROUP BY table_name
"""


def status_agreement_report(spark: SparkSession, root: str) -> DataFrame:
    """Status source rows by normalised status and whether the extracts ever flag that customer."""
    flags = extract_rows(spark, root).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("churn_flag").alias("_flag")
    )
    status = read_table(spark, root, SOURCES["status"]).select("customer_id", "customer_status")
    joined = left_lookup(status, flags, "customer_id")
    return joined.groupBy(
        F.lower(strip_ws("customer_status")).alias("status"), (F.col("_flag") == 1).alias("extract_churned")
    ).agg(F.count(F.lit(1)).cast("long").alias("status_rows"))


STATUS_AGREEMENT_SQL = f"""
WITH stg AS ({CLEAN_EXTRACTS_SQL}),
f AS (SELECT customer_id, MAX(churn_flag) AS mf FROM stg WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT lower({sql_strip('s.customer_status')}) AS status, f.mf = 1 AS extract_churned, CAST(COUNT(*) AS BIGINT) AS status_rows
FROM customer_status s LEFT JOIN f ON s.customer_id = f.customer_id GROUP BY ALL
"""
