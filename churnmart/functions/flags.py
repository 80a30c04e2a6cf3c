"""Yes/no tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnmart.functions.text import strip_ws
from churnmart.schemas import CHURN_TOKENS, FALSE_TOKENS, TRUE_TOKENS


def churn_flag(label: Column | str) -> Column:
    """1 when the stripped, lower-cased label is a churn token, else 0 (NULL gives 0)."""
    token = F.lower(strip_ws(label))
    return F.when(token.isin(CHURN_TOKENS), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def boolean_token(value: Column | str) -> Column:
    """1 or 0 for a yes/no token, lower-cased but deliberately not stripped; else NULL."""
    c = F.col(value) if isinstance(value, str) else value
    token = F.lower(c)
    return (
        F.when(token.isin(TRUE_TOKENS), F.lit(1))
        .when(token.isin(FALSE_TOKENS), F.lit(0))
        .cast("tinyint")
    )
