"""Property checks: the number rule against a plain Python statement of it, and plan shapes."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnmart.functions import parse_money, parse_whole_months
from churnmart.operators.dedup import anti_join_null_safe
from churnmart.plans import quality, star

LITERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"


def expected(text: str | None) -> tuple[Decimal, int]:
    """The rule in plain Python: strip, accept only plain decimal literals, clip negatives, round or truncate."""
    if text is None:
        return Decimal("0.00"), 0
    t = text.strip(WHITE)
    if not LITERAL.fullmatch(t) or t.startswith("-"):
        return Decimal("0.00"), 0
    value = Decimal(t)
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), int(value)


cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+eE $,na\t ", max_size=9),
    st.decimals(min_value=-99999, max_value=99999, places=3, allow_nan=False).map(str),
    st.builds(lambda m, e: f"{m}e{e}", st.integers(0, 999), st.integers(-3, 3)),
)


def too_large(text: str | None) -> bool:
    """Literals that overflow decimal(10,2) fail the job by design (tested separately)."""
    if text is None:
        return False
    t = text.strip(WHITE)
    return bool(LITERAL.fullmatch(t)) and not t.startswith("-") and Decimal(t) >= Decimal("99999999.995")


@settings(max_examples=25, deadline=None)
@given(st.lists(cells.filter(lambda v: not too_large(v)), min_size=1, max_size=40))
def test_number_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.m, r.t) for r in df.select(parse_money("v").alias("m"), parse_whole_months("v").alias("t")).collect()]
    assert got == [expected(v) for v in values]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_reads_prune_date_partitions(spark, tiny):
    wh = star.loaded_warehouse(spark, tiny)
    plan = _plan(wh.table("fact_churn").where(F.col("date_sk") == 20240630).select("customer_sk"))
    assert "PartitionFilters: [isnotnull(date_sk" in plan and "20240630" in plan
    assert "ReadSchema: struct<customer_sk:bigint>" in plan


def test_quarantine_shuffles_one_number_per_sheet_row(spark):
    # Made-up rows: one sheet row breaks several rules, and its copy breaks another one.
    rows = spark.createDataFrame(
        [("f", 2, None, "n/a", "-1", "12", "Yes"), ("f", 2, "a", " ", "-1", "12", "Yes"), ("f", 3, "a", "1", " 2 ", "1e1", "No")],
        "source_file string, sheet_row int, customer_id string, monthly_charges string, total_charges string, tenure string, churn_label string",
    )
    found = quality.quarantine_rows_of(rows)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        ("customer_id", "null_id"),
        ("monthly_charges", "bad_number"),
        ("monthly_charges", "missing_number"),
        ("total_charges", "negative_number"),
    ]
    grouped = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line)
    assert "reason" not in grouped and "bit_or" in grouped


def test_new_members_are_found_without_a_broadcast(spark):
    # Made-up members; stored keys must not pass through the driver, and only distinct candidates are joined.
    new = spark.createDataFrame([("a", None), ("a", None), ("b", "x"), (None, None)], "p string, q string").distinct()
    found = anti_join_null_safe(new, spark.createDataFrame([("a", None), ("a", None)], "p string, q string"), ["p", "q"])
    assert sorted(map(tuple, found.collect()), key=str) == [("b", "x"), (None, None)]
    plan = _plan(found)
    assert "Broadcast" not in plan and plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_quarantine_builds_no_list_per_row(spark, tiny):
    plan = quality.quarantine_rows_report(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" in plan and "lambda" not in plan
