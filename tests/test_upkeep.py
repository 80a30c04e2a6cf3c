"""Deliveries, erasure and stored KPIs: what a warehouse holds after changes, stops and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from churnmart.plans import jobs, upkeep
from churnmart.plans.common import extract_rows
from churnmart.plans.star import new_warehouse
from churnmart.sources.tables import read_table
from churnmart.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, rows_of


def files(wh, table):
    root = wh.path(table).removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_reports_match_their_sql(spark, odd):
    assert_same_rows(upkeep.incremental_refresh_report(spark, odd), upkeep.INCREMENTAL_REFRESH_SQL, odd)
    assert_same_rows(upkeep.erase_customers_report(spark, odd), upkeep.ERASE_CUSTOMERS_SQL, odd)


def test_a_stopped_or_repeated_delivery_adds_nothing_twice(spark, tiny, monkeypatch):
    wh = new_warehouse(spark)
    core = read_table(spark, tiny, "churn_extracts")
    late = F.crc32(F.col("source_file").cast("binary")) % 5 == 0
    jobs.load_delivery(wh, core.where(~late), "first", tiny)
    keys = {r.customer_id: r.customer_sk for r in wh.table("dim_customer").collect()}
    before = {t: files(wh, t) for t in ("stg_churn", "fact_churn")}

    append = Warehouse.append_once

    def stop_at_facts(self, name, build, delivery):
        if name == "fact_churn":
            build()
            raise KeyboardInterrupt
        return append(self, name, build, delivery)

    monkeypatch.setattr(Warehouse, "append_once", stop_at_facts)
    with pytest.raises(KeyboardInterrupt):
        jobs.load_delivery(wh, core.where(late), "late", tiny)
    monkeypatch.undo()
    for _ in range(2):  # the restart, and the same delivery once more
        jobs.load_delivery(wh, core.where(late), "late", tiny)

    assert all(before[t] <= files(wh, t) for t in before)  # stored files stay as they are
    rows = extract_rows(spark, tiny)
    columns = ["date_sk", "monthly_charges", "total_charges", "tenure_months", "churn_flag", "churn_label"]
    assert rows_of(wh.table("stg_churn").select("customer_id", *columns).collect()) == rows_of(rows.select("customer_id", *columns).collect())
    fact = wh.table("fact_churn")
    named = fact.join(wh.table("dim_customer"), "customer_sk", "left").select("customer_id", *columns)
    assert rows_of(named.collect()) == rows_of(rows.select("customer_id", *columns).collect())
    assert fact.select("fact_sk").distinct().count() == fact.count()
    now = {r.customer_id: r.customer_sk for r in wh.table("dim_customer").collect()}
    assert keys.items() <= now.items() and len(set(now.values())) == len(now)


def test_a_delivery_is_read_once(spark, tiny):
    core = read_table(spark, tiny, "churn_extracts").limit(200).localCheckpoint()
    reads = spark.sparkContext.accumulator(0)

    def seen(day):
        reads.add(1)
        return True

    counted = core.where(F.udf(seen, "boolean")("snapshot_date"))
    wh = new_warehouse(spark)
    jobs.load_delivery(wh, counted, "counted", tiny)
    assert wh.table("fact_churn").count() == reads.value == 200
    assert counted.storageLevel == StorageLevel.NONE


def test_a_date_of_which_nothing_is_left_can_be_loaded_again(spark, tiny):
    wh = new_warehouse(spark)
    core = read_table(spark, tiny, "churn_extracts").where("trim(customer_id) != ''")
    day = core.where(F.col("snapshot_date") == core.agg(F.min("snapshot_date")).first()[0])
    jobs.load_delivery(wh, day, "one day", tiny)
    jobs.erase_customers(wh, day, core)
    assert [wh.table(t).count() for t in ("stg_churn", "fact_churn", "dim_customer", "monthly_kpis")] == [0, 0, 0, 0]
    jobs.load_delivery(wh, day, "again", tiny)
    assert wh.table("fact_churn").count() == day.count() > 0
