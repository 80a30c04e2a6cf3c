"""Calendar keys and parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd (2024-12-31 gives 20241231)."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_parts(d: Column | str) -> list[Column]:
    """date_sk, d_date, year, quarter, month and day of a date column."""
    c = F.col(d) if isinstance(d, str) else d
    return [
        date_key(c).alias("date_sk"),
        c.alias("d_date"),
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
    ]


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
