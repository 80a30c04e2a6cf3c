"""Plan versions in the stored star: late files, kept keys and loads that stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnmart.plans import jobs, versions
from churnmart.session import scratch_path
from churnmart.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, rows_of

SCHEMA = "source_file string, sheet_row int, snapshot_date date, customer_id string, monthly_charges string, churn_label string, contract string, internet_service string, payment_method string"


@pytest.fixture
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "test-versions"), versioned=True)


def extract(spark, rows):
    """Made-up extract rows from (customer, month, contract)."""
    data = [(f"{m}-{c}", i, dt.date(2024, m, 28), c, "10", "No", plan, None, " card ") for i, (c, m, plan) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def state(wh):
    found = wh.table("fact_churn").join(wh.table("dim_customer"), "customer_sk", "left")
    month = lambda c: F.month(c).alias(c)
    rows = found.select("customer_id", (F.expr("date_sk div 100 % 100")).alias("month"), month("effective_from"), "contract").collect()
    return sorted(map(tuple, rows), key=str)


def test_report_matches_its_sql(spark, odd):
    assert_same_rows(versions.customer_versions_report(spark, odd), versions.CUSTOMER_VERSIONS_SQL, odd)


def test_late_files_split_join_and_move_versions(spark, wh):
    first = [("split", 1, "a"), ("split", 3, "a"), ("join", 1, "a"), ("join", 3, "b"), ("moved", 3, "a"), (None, 1, "a"), ("same", 3, "a")]
    versions.load_delivery(wh, extract(spark, first), "first")
    keys = {(r.customer_id, r.effective_from): r.customer_sk for r in wh.table("dim_customer").collect()}
    assert len(keys) == 5
    late = [("split", 2, "b"), ("join", 2, "b"), ("moved", 2, "a")]
    versions.load_delivery(wh, extract(spark, late), "late")
    want = [
        ("split", 1, 1, "a"), ("split", 2, 2, "b"), ("split", 3, 3, "a"), ("join", 1, 1, "a"), ("join", 2, 2, "b"),
        ("join", 3, 2, "b"), ("moved", 2, 2, "a"), ("moved", 3, 2, "a"), (None, 1, None, None), ("same", 3, 3, "a"),
    ]
    assert state(wh) == sorted(want, key=str)
    now = {(r.customer_id, r.effective_from): r.customer_sk for r in wh.table("dim_customer").collect()}
    assert len(now) == 7 == len(set(now.values()))
    assert all(now[v] == sk for v, sk in keys.items() if v in now)


@pytest.mark.parametrize("stop", ["replace_table", "write_partitions", "refresh_kpis"])
def test_a_stopped_load_is_completed_by_its_repetition(spark, wh, monkeypatch, stop):
    versions.load_delivery(wh, extract(spark, [("c", 1, "a"), ("c", 3, "b"), ("d", 3, "a")]), "first")
    late = extract(spark, [("c", 2, "b")])

    def fail(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, stop, fail)
    with pytest.raises(KeyboardInterrupt):
        versions.load_delivery(wh, late, "late")
    monkeypatch.undo()
    for _ in range(2):
        versions.load_delivery(wh, late, "late")
    assert state(wh) == [("c", 1, 1, "a"), ("c", 2, 2, "b"), ("c", 3, 2, "b"), ("d", 3, 3, "a")]
    assert rows_of(wh.table("monthly_kpis").select("month", "total_customers").collect()) == [(1, 1), (2, 1), (3, 2)]
    assert wh.table("dim_customer").count() == 3


def test_erased_customers_do_not_come_back(spark, wh):
    rows = extract(spark, [("gone", 1, "a"), ("gone", 2, "b"), ("stays", 1, "a")])
    versions.load_delivery(wh, rows, "first")
    jobs.erase_customers(wh, spark.createDataFrame([(" GONE",)], "customer_id string"), rows)
    versions.load_delivery(wh, extract(spark, [("stays", 2, "a")]), "second")
    assert state(wh) == [("stays", 1, 1, "a"), ("stays", 2, 1, "a")]
    assert [r.customer_id for r in wh.table("dim_customer").collect()] == ["stays"]
