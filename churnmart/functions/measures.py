"""Exact, rounded report measures.

Rates and means are computed on exact integers (row counts, cents) and rounded
once, half away from zero, to two places; only the final value becomes a
double. Floating-point division would round 23 of 160 to 14.37, not 14.38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _div_half_up(n: Column, d: Column) -> Column:
    """Integer n / d rounded half up, for n >= 0 and d > 0; NULL when d is 0 or NULL."""
    n = n.cast(_WIDE)
    d = d.cast(_WIDE)
    m = n * 2 + d
    dd = d * 2
    # (m - m % dd) is a multiple of dd, so the decimal quotient is an exact integer.
    return F.when(d != 0, ((m - m % dd) / dd).cast(_WIDE))


def _hundredths_to_double(q: Column) -> Column:
    # IEEE division is correctly rounded, so q / 100.0 is the double nearest q/100.
    return q.cast("double") / F.lit(100.0)


def exact_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole for counts, rounded to 2 places, as double; NULL when whole is 0."""
    return _hundredths_to_double(_div_half_up(part.cast(_WIDE) * 10000, whole))


def mean_money(total: Column, rows: Column) -> Column:
    """Exact mean of scale-2 money values, rounded to 2 places, as double."""
    cents = (total * 100).cast(_WIDE)
    return _hundredths_to_double(_div_half_up(cents, rows))


def pct_of_money(part: Column, whole: Column) -> Column:
    """100 * part / whole for non-negative money sums, rounded to 2 places; NULL when whole is 0."""
    part_cents = (part * 100).cast(_WIDE)
    whole_cents = (whole * 100).cast(_WIDE)
    return _hundredths_to_double(_div_half_up(part_cents * 10000, whole_cents))


def money_diff(current: Column, previous: Column) -> Column:
    """Difference of two 2-place doubles, rounded to 2 places."""
    return F.round(current.cast("decimal(20,2)") - previous.cast("decimal(20,2)"), 2).cast("double")
