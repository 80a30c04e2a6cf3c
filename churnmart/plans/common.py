"""Inputs shared by the reports: cleaned extract rows and the side sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from churnmart.functions import strip_ws
from churnmart.operators.cleaning import clean_extract
from churnmart.schemas import SERVICE_COLUMNS
from churnmart.sources.tables import SOURCES, read_table

# Regular expression for leading/trailing Unicode white space in DuckDB (RE2)
# syntax, used by the SQL cross-checks: \s misses \v and U+0085, \p{Z} the rest.
SQL_WS = r"[\s\x0B\x{85}\p{Z}]"
SQL_LITERAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_money(expr: str, precision: int, scale: int) -> str:
    t = sql_strip(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '{SQL_LITERAL}') AND NOT starts_with({t}, '-') "
        f"THEN CAST({t} AS DECIMAL({precision},{scale})) ELSE CAST(0 AS DECIMAL({precision},{scale})) END"
    )


def sql_months(expr: str) -> str:
    t = sql_strip(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '{SQL_LITERAL}') AND NOT starts_with({t}, '-') "
        f"THEN CAST(trunc(CAST({t} AS DECIMAL(38,18))) AS INTEGER) ELSE 0 END"
    )


def sql_flag(expr: str) -> str:
    return f"CAST(CASE WHEN lower({sql_strip(expr)}) IN ('yes','true','churned','1') THEN 1 ELSE 0 END AS TINYINT)"


def clean_extracts_sql(source: str = "churn_extracts") -> str:
    """Cleaned extract rows in DuckDB, the cross-check of clean_extract over an extract table."""
    return f"""
SELECT source_file, sheet_row, snapshot_date, received_at, customer_id,
       {sql_money('monthly_charges', 10, 2)} AS monthly_charges,
       {sql_money('total_charges', 12, 2)} AS total_charges,
       {sql_months('tenure')} AS tenure_months,
       {sql_flag('churn_label')} AS churn_flag,
       churn_label,
       CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS date_sk,
       {', '.join(sql_strip(c) + ' AS ' + c for c in SERVICE_COLUMNS)}
FROM {source}
"""


CLEAN_EXTRACTS_SQL = clean_extracts_sql()


def sql_pct(part: str, whole: str) -> str:
    """Exact 100 * part / whole rounded half up to 2 places, for non-negative integers."""
    return f"CASE WHEN {whole} = 0 THEN NULL ELSE CAST((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100.0 END"


def sql_mean_cents(total: str, rows: str) -> str:
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return f"CASE WHEN {rows} = 0 THEN NULL ELSE CAST((2 * {cents} + {rows}) // (2 * CAST({rows} AS HUGEINT)) AS DOUBLE) / 100.0 END"


def extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned core extract rows: address, snapshot, cleaned measures, date key and raw services."""
    return clean_extract(read_table(spark, root, SOURCES["core"]))


def extract_rows_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned extract rows whose service values are stripped of edge white space."""
    rows = extract_rows(spark, root)
    return rows.withColumns({c: strip_ws(c) for c in SERVICE_COLUMNS})


def side(spark: SparkSession, root: str, source: str) -> DataFrame:
    """A side source by its source name (demographics, location, population, services, status)."""
    return read_table(spark, root, SOURCES[source])


def sql_first(table: str, key: str, where: str | None = None) -> str:
    """The first row (smallest source_file, sheet_row) per key of a source, in DuckDB."""
    cond = f"WHERE {where}" if where else ""
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY source_file, sheet_row) AS _rn FROM {table} {cond}) WHERE _rn = 1"
    )


def sql_token(expr: str) -> str:
    return (
        f"CAST(CASE WHEN lower({expr}) IN ('yes','y','true','1') THEN 1 "
        f"WHEN lower({expr}) IN ('no','n','false','0') THEN 0 END AS TINYINT)"
    )


# dim_customer members and attributes in DuckDB (without keys).
DIM_CUSTOMER_SQL = f"""
SELECT i.customer_id, d.gender, {sql_token('d.senior_citizen')} AS senior_citizen,
       CAST({sql_token('d.partner')} AS VARCHAR) AS partner,
       CAST({sql_token('d.dependents')} AS VARCHAR) AS dependents, d.age_group
FROM (SELECT DISTINCT customer_id FROM churn_extracts WHERE customer_id IS NOT NULL) i
LEFT JOIN ({sql_first('demographics', 'customer_id', 'customer_id IS NOT NULL')}) d USING (customer_id)
"""

# The first location row per customer id, in DuckDB.
FIRST_LOCATION_SQL = sql_first("locations", "customer_id", "customer_id IS NOT NULL")

# The first population row per (state, city), in DuckDB.
FIRST_POPULATION_SQL = sql_first("city_population", "state, city")

_SVC = ", ".join(SERVICE_COLUMNS)

# Cleaned extract rows with their linked service tuple and its source, in DuckDB.
LINKED_SERVICES_SQL = f"""
SELECT e.* EXCLUDE ({_SVC}),
       CASE WHEN s.customer_id IS NULL THEN 'core' ELSE 'services' END AS service_source,
       {', '.join(f'CASE WHEN s.customer_id IS NULL THEN e.{c} ELSE {sql_strip("s." + c)} END AS {c}' for c in SERVICE_COLUMNS)}
FROM ({CLEAN_EXTRACTS_SQL}) e
LEFT JOIN ({sql_first('service_subscriptions', 'customer_id', 'customer_id IS NOT NULL')}) s
  ON e.customer_id = s.customer_id
"""
