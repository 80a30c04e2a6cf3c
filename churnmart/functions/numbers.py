"""Tolerant number parsing for text cells.

A cell is a number only when, after stripping white space, it is a plain
decimal literal: optional sign, digits, optional point and fraction, optional
exponent (``12``, ``-0.5``, ``3e2``). Anything else (``n/a``, ``$45``,
``1,200``, ``NaN``, ``inf``, ``12d``, blank, NULL) counts as 0, and so do
negative values. Parsing goes straight from text to an exact decimal, so no
binary floating point is involved and a value too large for its column makes
the job fail instead of silently turning into 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnmart.functions.text import strip_ws

DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Scale used to read whole-month counts before truncation: 27 fractional digits
# leave 11 integer digits, more than an int can hold, so overflow still fails.
_MONTHS_READ = T.DecimalType(38, 27)


def is_decimal_literal(col: Column | str) -> Column:
    """True when the stripped text is a decimal literal; NULL for NULL."""
    return strip_ws(col).rlike(DECIMAL_LITERAL)


def _positive_literal(col: Column | str):
    text = strip_ws(col)
    ok = text.rlike(DECIMAL_LITERAL) & ~text.startswith("-")
    return text, F.coalesce(ok, F.lit(False))


def parse_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    Junk and negatives give 0. The cast is a strict (ANSI) cast of a valid
    literal, so the only way it can fail is a value too large for the type.
    """
    dtype = T.DecimalType(precision, scale)
    text, ok = _positive_literal(col)
    return F.when(ok, text.cast(dtype)).otherwise(F.lit(0).cast(dtype))


def parse_whole_months(col: Column | str) -> Column:
    """Text to an int count, truncated toward zero (12.7 gives 12); junk and negatives give 0."""
    text, ok = _positive_literal(col)
    return F.when(ok, text.cast(_MONTHS_READ).cast("int")).otherwise(F.lit(0))
