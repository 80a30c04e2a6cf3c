"""From raw extract rows to clean staging rows, one row out per row in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions import churn_flag, date_key, parse_money, parse_whole_months, strip_ws
from churnmart.schemas import CORE_ALIASES, SERVICE_ALIASES, SERVICE_COLUMNS, STAGING_COLUMNS, UNKNOWN_LABEL
from churnmart.sources.columns import project, resolve, resolved_names

# Columns a workbook scan adds to every row; kept when present.
ROW_ADDRESS = ("source_file", "sheet_row", "snapshot_date", "received_at")


def core_mapping(df: DataFrame) -> dict[str, str | None]:
    """The header each core field resolved to, for reporting."""
    return resolved_names(list(df.columns), CORE_ALIASES)


def resolve_extract(df: DataFrame, with_services: bool = True) -> DataFrame:
    """Canonical raw text fields of a core or fallback extract.

    Absent fields get defaults: NULL id, measures that parse to 0 and the label
    ``Unknown``. A frame with no recognisable field raises ``ValueError``.
    """
    aliases = dict(CORE_ALIASES)
    if with_services:
        aliases.update(SERVICE_ALIASES)
    defaults = {"churn_label": F.lit(UNKNOWN_LABEL)}
    return project(df, aliases, defaults, carry=ROW_ADDRESS, require_any=True)


def clean_columns(resolved: DataFrame) -> DataFrame:
    """Replace the raw measures and label by their cleaned values; other columns pass through."""
    return resolved.withColumns(
        {
            "monthly_charges": parse_money("monthly_charges", 10, 2),
            "total_charges": parse_money("total_charges", 12, 2),
            "tenure_months": parse_whole_months("tenure_months"),
            "churn_flag": churn_flag("churn_label"),
        }
    )


def has_snapshot_date(df: DataFrame) -> bool:
    """Whether the rows carry their snapshot date, under any spelling of the header."""
    return resolve(list(df.columns), {"snapshot_date": ["snapshot_date"]})["snapshot_date"] is not None


def clean_extract(df: DataFrame, snapshot_date: dt.date | str | Column | None = None) -> DataFrame:
    """Resolve and clean an extract, adding ``date_sk``.

    The snapshot date comes from the rows' ``snapshot_date`` column, or from
    ``snapshot_date`` when given (a fixed date for a flat extract).
    """
    cleaned = clean_columns(resolve_extract(df))
    if snapshot_date is not None:
        d = snapshot_date if isinstance(snapshot_date, Column) else F.lit(snapshot_date).cast("date")
        cleaned = cleaned.withColumn("snapshot_date", d)
    if "snapshot_date" not in cleaned.columns:
        raise ValueError("extract rows need a snapshot_date column or a snapshot date")
    return cleaned.withColumn("date_sk", date_key("snapshot_date"))


def staging_rows(cleaned: DataFrame) -> DataFrame:
    """The seven staging columns of cleaned extract rows."""
    return cleaned.select(*STAGING_COLUMNS)


def trimmed_services(df: DataFrame, prefix: str = "") -> list[Column]:
    """The twelve service values stripped of edge white space, NULL kept."""
    return [strip_ws(F.col(prefix + c)).alias(c) for c in SERVICE_COLUMNS]
