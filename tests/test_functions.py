"""Cleaning rules on hand-made values, including the awkward ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from churnmart.functions import (
    boolean_token,
    churn_flag,
    date_key,
    date_parts,
    exact_pct,
    mean_money,
    parse_money,
    parse_whole_months,
    strip_ws,
)
from churnmart.sources.columns import project, resolve

NUMBER_CASES = [
    ("29.85", Decimal("29.85"), 29),
    (" 12.7 ", Decimal("12.70"), 12),
    ("2.675", Decimal("2.68"), 2),
    ("1e3", Decimal("1000.00"), 1000),
    ("3E+2", Decimal("300.00"), 300),
    ("-5", Decimal("0.00"), 0),
    ("-0.5", Decimal("0.00"), 0),
    ("12.0", Decimal("12.00"), 12),
    ("\t7 ", Decimal("7.00"), 7),
    (None, Decimal("0.00"), 0),
    ("", Decimal("0.00"), 0),
    (" ", Decimal("0.00"), 0),
    ("n/a", Decimal("0.00"), 0),
    ("$5", Decimal("0.00"), 0),
    ("1,200", Decimal("0.00"), 0),
    ("12d", Decimal("0.00"), 0),
    ("NaN", Decimal("0.00"), 0),
    ("inf", Decimal("0.00"), 0),
    ("0x1p3", Decimal("0.00"), 0),
    ("12.", Decimal("0.00"), 0),
]


def test_numbers(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in NUMBER_CASES], "v string")
    got = df.select("v", parse_money("v").alias("m"), parse_whole_months("v").alias("t")).collect()
    assert [(r.m, r.t) for r in got] == [(m, t) for _, m, t in NUMBER_CASES]


def test_number_overflow_fails(spark):
    df = spark.createDataFrame([("1e12",)], "v string")
    with pytest.raises(ArithmeticException):
        df.select(parse_money("v")).collect()
    with pytest.raises(ArithmeticException):
        df.select(parse_whole_months("v")).collect()


FLAG_CASES = [
    ("Yes", 1, 1),
    ("TRUE", 1, 1),
    ("1", 1, 1),
    (" yes ", 1, None),
    ("Churned", 1, None),
    ("y", 0, 1),
    ("No", 0, 0),
    ("n", 0, 0),
    ("false", 0, 0),
    ("0", 0, 0),
    (None, 0, None),
    ("maybe", 0, None),
    ("1.0", 0, None),
    ("Stayed", 0, None),
]


def test_flags(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in FLAG_CASES], "v string")
    got = df.select(churn_flag("v").alias("f"), boolean_token("v").alias("b")).collect()
    assert [(r.f, r.b) for r in got] == [(f, b) for _, f, b in FLAG_CASES]


def test_strip_keeps_null_and_inner_spaces(spark):
    df = spark.createDataFrame([(" a b\t",), (None,), (" x ",)], "v string")
    assert [r[0] for r in df.select(strip_ws("v")).collect()] == ["a b", None, "x"]


def test_strip_trims_only_texts_with_white_space_at_an_edge(spark):
    cells = ["ab", "a\u00a0b", "a\n", "a\nb ", "\u3000a", "é\u0085", "x\u2003", "\t", "", "a"]
    df = spark.createDataFrame([(v,) for v in cells], "v string").select(strip_ws("v"))
    assert [r[0] for r in df.collect()] == ["ab", "a\u00a0b", "a", "a\nb", "a", "é", "x", "", "", "a"]
    assert "CASE WHEN" in df._jdf.queryExecution().analyzed().toString()


def test_calendar(spark):
    df = spark.createDataFrame([("2024-12-30",)], "d string").select(F.to_date("d").alias("d"))
    row = df.select(*date_parts("d")).first()
    assert (row.date_sk, row.year, row.quarter, row.month, row.day) == (20241230, 2024, 4, 12, 30)
    assert df.select(date_key("d")).first()[0] == 20241230


def test_exact_rates(spark):
    df = spark.createDataFrame([(23, 160, Decimal("10.01"), 3), (0, 0, Decimal("0"), 0), (1, 3, Decimal("0.05"), 2)], "c long, n long, s decimal(20,2), k long")
    got = df.select(exact_pct(F.col("c"), F.col("n")).alias("p"), mean_money(F.col("s"), F.col("k")).alias("m")).collect()
    assert [(r.p, r.m) for r in got] == [(14.38, 3.34), (None, None), (33.33, 0.03)]


def test_header_resolution_rules():
    # The later of two headers matching one alias wins; the first alias that matches wins.
    cols = ["Total Charges", "TotalCharges", "Churn", "Churn Label", "Monthly Charge"]
    aliases = {
        "total_charges": ["TotalCharges", "Total Charges", "total_charges"],
        "churn_label": ["Churn Label", "Churn", "ChurnLabel", "churn_label"],
        "monthly_charges": ["MonthlyCharges", "Monthly Charges", "monthly_charges"],
    }
    assert resolve(cols, aliases) == {"total_charges": 1, "churn_label": 3, "monthly_charges": None}
    assert resolve(["Total_Charges"], aliases)["total_charges"] == 0
    assert resolve(["Total__Charges"], aliases)["total_charges"] is None
    assert resolve([" customer id "], {"customer_id": ["CustomerID"]})["customer_id"] == 0


def test_project_handles_duplicate_and_dotted_headers(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string").toDF("Senior Citizen", "a.b", "Senior Citizen")
    out = project(df, {"senior_citizen": ["SeniorCitizen"], "ab": ["a.b"]})
    assert out.first().asDict() == {"senior_citizen": "c", "ab": "b"}
