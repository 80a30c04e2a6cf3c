"""Column expressions: every cleaning and measuring rule as a built-in Spark expression.

All of them compile to JVM code (whole-stage codegen); none runs Python per row.
"""

from churnmart.functions.calendar import date_key, date_parts, month_start
from churnmart.functions.flags import boolean_token, churn_flag
from churnmart.functions.measures import exact_pct, mean_money, money_diff, pct_of_money
from churnmart.functions.numbers import (
    DECIMAL_LITERAL,
    is_decimal_literal,
    parse_money,
    parse_whole_months,
)
from churnmart.functions.text import is_blank, strip_ws

__all__ = [
    "DECIMAL_LITERAL",
    "boolean_token",
    "churn_flag",
    "date_key",
    "date_parts",
    "exact_pct",
    "is_blank",
    "is_decimal_literal",
    "mean_money",
    "money_diff",
    "month_start",
    "parse_money",
    "parse_whole_months",
    "pct_of_money",
    "strip_ws",
]
