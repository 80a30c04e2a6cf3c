"""Laws of the stored star: dimension members, stable keys, fact rows and reloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnmart.operators import dimensions as dims
from churnmart.operators.keys import number_new_rows
from churnmart.plans import jobs, star
from churnmart.plans.common import DIM_CUSTOMER_SQL, clean_extracts_sql
from churnmart.schemas import SERVICE_COLUMNS
from churnmart.session import scratch_path
from churnmart.sources.tables import read_table
from churnmart.sources.warehouse import ForeignKeyError, Warehouse
from tests.conftest import assert_same_rows, duck, rows_of


def _keys_distinct_positive(df, key):
    stats = df.agg(F.count(key).alias("n"), F.countDistinct(key).alias("d"), F.min(key).alias("lo")).first()
    assert stats.n == stats.d == df.count()
    assert stats.lo is None or stats.lo >= 1


def test_dim_customer_members(spark, odd):
    df = star.dim_customer_report(spark, odd)
    _keys_distinct_positive(df, "customer_sk")
    assert_same_rows(df.select("customer_id", "gender", "senior_citizen", "partner", "dependents", "age_group"), DIM_CUSTOMER_SQL, odd)
    assert df.where("is_current <> 1 or effective_from is not null or effective_to is not null").count() == 0


def test_dim_services_members(spark, odd):
    df = star.dim_services_report(spark, odd)
    _keys_distinct_positive(df, "service_sk")
    strip = ", ".join(
        f"regexp_replace({c}, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g') AS {c}" for c in SERVICE_COLUMNS
    )
    sql = f"SELECT {strip} FROM service_subscriptions UNION SELECT {strip} FROM churn_extracts"
    assert_same_rows(df.select(*SERVICE_COLUMNS), sql, odd)
    standardized = star.dim_services_standardized_report(spark, odd)
    _keys_distinct_positive(standardized, "service_sk")
    assert standardized.count() <= df.count()


def test_dim_geography_and_population(spark, odd):
    geo = star.dim_geography_report(spark, odd)
    _keys_distinct_positive(geo, "geo_sk")
    first_geo = """SELECT state, city, zip_code, county, CAST(latitude AS DECIMAL(9,6)), CAST(longitude AS DECIMAL(9,6)) FROM (
        SELECT *, row_number() OVER (PARTITION BY state, city, zip_code ORDER BY source_file, sheet_row) AS rn FROM locations) WHERE rn = 1"""
    assert_same_rows(geo.drop("geo_sk"), first_geo, odd)
    pop = star.dim_population_report(spark, odd)
    _keys_distinct_positive(pop, "population_sk")
    first_pop = """SELECT city, state, CAST(round(population) AS INTEGER), CAST(population_density AS DECIMAL(12,4)),
        CAST(median_income AS DECIMAL(12,2)), CAST(unemployment_rate AS DECIMAL(5,2)) FROM (
        SELECT *, row_number() OVER (PARTITION BY state, city ORDER BY source_file, sheet_row) AS rn FROM city_population) WHERE rn = 1"""
    assert_same_rows(pop.drop("population_sk"), first_pop, odd)


def test_fact_reproduces_staging(spark, odd):
    wh = star.loaded_warehouse(spark, odd)
    fact = wh.table("fact_churn")
    _keys_distinct_positive(fact, "fact_sk")
    assert fact.where("geo_sk is not null or population_sk is not null or service_sk is not null").count() == 0
    members = wh.table("dim_customer").select("customer_sk", "customer_id")
    back = fact.join(members, "customer_sk", "left").select(
        "customer_id", "monthly_charges", "total_charges", "tenure_months", "churn_flag", "churn_label", "date_sk"
    )
    sql = f"SELECT customer_id, monthly_charges, total_charges, tenure_months, churn_flag, churn_label, date_sk FROM ({clean_extracts_sql()})"
    assert_same_rows(back, sql, odd)


def test_rerun_changes_no_key(spark, odd):
    wh = star.loaded_warehouse(spark, odd)
    before = {t: rows_of(wh.table(t).collect()) for t in ["dim_customer", "dim_services", "dim_geography", "dim_population", "dim_time"]}
    fact_before = wh.table("fact_churn").count()
    jobs.ingest(wh, odd)
    jobs.promote(wh, odd)
    for t, rows in before.items():
        assert rows_of(wh.table(t).collect()) == rows, t
    assert wh.table("fact_churn").count() == fact_before == wh.table("stg_churn").count()


def test_linked_fact_null_pattern(spark, odd):
    wh = star.loaded_warehouse(spark, odd, linked=True)
    fact = wh.table("fact_churn")
    _keys_distinct_positive(fact, "fact_sk")
    assert fact.where("service_sk is null").count() == 0
    expected_null_customer = duck(odd).execute("SELECT COUNT(*) FROM churn_extracts WHERE customer_id IS NULL").fetchone()[0]
    assert fact.where("customer_sk is null").count() == expected_null_customer
    no_location = duck(odd).execute(
        "SELECT COUNT(*) FROM churn_extracts e WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.customer_id = e.customer_id)"
    ).fetchone()[0]
    assert fact.where("geo_sk is null").count() == no_location


def test_link_geography_and_services_keys_are_consistent(spark, odd):
    geo = star.link_geography_report(spark, odd)
    assert geo.where("has_location and geo_sk is null").count() == 0
    assert geo.where("not has_location and geo_sk is not null").count() == 0
    same_tuple_keys = geo.where("has_location").groupBy("state", "city", "zip_code").agg(F.countDistinct("geo_sk").alias("k"))
    assert same_tuple_keys.where("k <> 1").count() == 0
    svc = star.link_services_report(spark, odd)
    assert svc.where("service_sk is null").count() == 0
    per_key = svc.groupBy("service_sk").agg(F.count_distinct(F.to_json(F.struct(*SERVICE_COLUMNS))).alias("t"))
    assert per_key.where("t <> 1").count() == 0
    addresses = duck(odd).execute("SELECT COUNT(*) FROM (SELECT DISTINCT source_file, sheet_row FROM churn_extracts)").fetchone()[0]
    assert svc.count() == geo.count() == addresses


def test_incremental_keys(spark, odd):
    df = star.incremental_dimensions_report(spark, odd)
    _keys_distinct_positive(df, "customer_sk")
    first = df.where("loaded_in = 1").agg(F.max("customer_sk")).first()[0]
    second = df.where("loaded_in = 2").agg(F.min("customer_sk")).first()[0]
    assert first is not None and (second is None or second > first)


def test_second_batch_keeps_stored_members(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.create()
    # Made-up customer rows for the test.
    batch1 = spark.createDataFrame([("A",), ("abc",)], "customer_id string")
    demo1 = spark.createDataFrame([("A", "F", "1", "yes", "n", "18-29")], "customer_id string, gender string, senior_citizen string, partner string, dependents string, age_group string")
    wh.insert_new_members(dims.CUSTOMER, dims.customer_members(batch1, demo1))
    stored = {r.customer_id: r for r in wh.table("dim_customer").collect()}
    batch2 = spark.createDataFrame([("A",), ("ABC",), (None,), ("A",)], "customer_id string")
    demo2 = spark.createDataFrame([("A", "M", "0", "no", "y", "65+")], demo1.schema)
    wh.insert_new_members(dims.CUSTOMER, dims.customer_members(batch2, demo2))
    after = {r.customer_id: r for r in wh.table("dim_customer").collect()}
    assert set(after) == {"A", "abc", "ABC"}
    assert after["A"] == stored["A"] and after["A"].gender == "F" and after["A"].partner == "1"
    assert after["ABC"].customer_sk == max(r.customer_sk for r in stored.values()) + 1


def test_null_key_tuples_load_once(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    wh.create()
    row = {c: None for c in SERVICE_COLUMNS} | {"contract": "One year"}
    frame = spark.createDataFrame([row, row], ", ".join(f"{c} string" for c in SERVICE_COLUMNS))
    wh.insert_new_members(dims.SERVICES, dims.services_members(frame))
    wh.insert_new_members(dims.SERVICES, dims.services_members(frame))
    assert wh.table("dim_services").count() == 1


def test_unknown_fact_key_rejects_the_load(spark, tiny):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    jobs.ingest(wh, tiny)
    jobs.promote_dimensions(wh, tiny)
    # Drop one calendar row so some staged facts point at a missing date.
    kept = wh.table("dim_time").orderBy("date_sk").limit(1)
    kept_path = scratch_path(spark, "test-dim-time")
    kept.write.parquet(kept_path)
    spark.read.parquet(kept_path).write.mode("overwrite").parquet(wh.path("dim_time"))
    with pytest.raises(ForeignKeyError):
        jobs.promote_fact(wh, tiny)
    assert wh.table("fact_churn").count() == 0


def test_empty_staging_loads_dimensions_only(spark, tiny):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    jobs.ingest(wh, tiny, extract_filter=F.lit(False))
    report = jobs.promote(wh, tiny)
    assert wh.table("stg_churn").count() == 0 and wh.table("fact_churn").count() == 0
    assert report.rows["dim_customer"] > 0


def test_reload_leaves_other_dates(spark, odd):
    wh = star.loaded_warehouse(spark, odd)
    before = {r.date_sk: r["count"] for r in wh.table("fact_churn").groupBy("date_sk").count().collect()}
    day = F.col("snapshot_date") == F.lit(star.RELOAD_SNAPSHOT)
    jobs.ingest(wh, odd, extract_filter=day)
    jobs.promote(wh, odd, dates=[20240630])
    after = {r.date_sk: r["count"] for r in wh.table("fact_churn").groupBy("date_sk").count().collect()}
    staged = {r.date_sk: r["count"] for r in wh.table("stg_churn").groupBy("date_sk").count().collect()}
    assert after == before == staged
    _keys_distinct_positive(wh.table("fact_churn"), "fact_sk")


def test_keys_do_not_depend_on_input_partitioning(spark):
    base = spark.range(0, 500).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("k"))
    a = number_new_rows(base.repartition(3), "sk", ["k"], 10)
    b = number_new_rows(base.repartition(11).orderBy(F.rand(7)), "sk", ["k"], 10)
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    assert sorted(r.sk for r in ra) == list(range(11, 511))


def test_source_fallback_marks_its_source(spark, odd):
    wh = Warehouse(spark, scratch_path(spark, "test-wh"))
    report = jobs.ingest(wh, odd, snapshot_date=dt.date(2023, 12, 31), sources={"core": "no_such_table"})
    assert report.notes["source"] == "fallback" and report.notes["statuses"]["core"] == "missing"
    with pytest.raises(ValueError):
        jobs.ingest(wh, odd, sources={"core": None, "fallback": None})


def test_ids_come_from_demographics_when_core_has_none(spark):
    # Made-up rows: a core extract without an id column.
    core = spark.createDataFrame([("10.0", "Yes")], "MonthlyCharges string, Churn string")
    demo = spark.createDataFrame([("A1", "F"), ("A1", "M"), ("B2", None)], "CustomerID string, gender string")
    members = {r.customer_id: r.gender for r in dims.customer_members(core, demo).collect()}
    assert members == {"A1": "F", "B2": None}


def test_conform_names_missing_columns(spark):
    from churnmart.schemas import STAGING
    from churnmart.sources.warehouse import conform

    with pytest.raises(ValueError, match="churn_label, date_sk"):
        conform(spark.createDataFrame([("a",)], "customer_id string").withColumns(
            {"monthly_charges": F.lit(1), "total_charges": F.lit(1), "tenure_months": F.lit(1), "churn_flag": F.lit(1)}
        ), STAGING)


def test_lookup_of_hot_keys_equals_plain_lookup(spark):
    from churnmart.operators.dedup import hot_keys, left_lookup

    # Made-up rows: one id holds most rows, some ids are NULL or unknown.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 != 0, F.lit("HOT")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("c"), (F.col("id") % 50).cast("string"))).alias("customer_id"),
        F.col("id"),
    )
    lookup = spark.createDataFrame([("HOT", 1), *[(f"c{i}", i + 2) for i in range(40)]], "customer_id string, sk long")
    hot = hot_keys(rows, "customer_id", fraction=0.5)
    assert hot == ["HOT"]
    split = rows_of(left_lookup(rows, lookup, "customer_id", hot).collect())
    plain = rows_of(left_lookup(rows, lookup, "customer_id").collect())
    assert split == plain and len(split) == 3000


def test_services_linked_by_key_equal_those_linked_by_value(spark):
    from churnmart.operators.dedup import hot_tuples
    from churnmart.operators.links import service_choice, service_keys, service_values

    # Made-up rows with NULL values, one frequent tuple, and a customer whose own services differ from the source's.
    def table(rows):
        ids = spark.createDataFrame(rows, "source_file string, sheet_row int, customer_id string, v string")
        return ids.select("source_file", "sheet_row", "customer_id", *[F.col("v").alias(c) for c in SERVICE_COLUMNS])

    services = table([("s", 2, "a", "Yes"), ("s", 3, "a", "No")])
    rows = table([("f", 1, "a", "No"), ("f", 2, "b", None), ("f", 3, None, "Yes"), *[("f", n, "c", "No") for n in range(4, 40)]])
    dim = star._dimension_report(spark, dims.SERVICES, dims.services_members(services, rows))
    hot = hot_tuples(rows, SERVICE_COLUMNS, fraction=1.0)
    columns = ["sheet_row", "customer_id", "service_source", "service_sk", *SERVICE_COLUMNS]
    by_value = service_keys(service_choice(rows, services), dim).select(*columns)
    keyed = service_keys(rows, dim, hot).drop(*SERVICE_COLUMNS)
    by_key = service_values(service_choice(keyed, services, dim_services=dim), dim, hot).select(*columns)
    assert rows_of(by_key.collect()) == rows_of(by_value.collect())


def test_frequent_values_of_all_columns_are_found_in_one_reading(spark):
    from churnmart.operators.dedup import hot_values

    rows = spark.range(1000).select(F.when(F.col("id") % 2 == 0, "x").otherwise(F.col("id").cast("string")).alias("p"), F.when(F.col("id") < 10, "y").alias("q"))
    assert hot_values(rows, ["p", "q"], fraction=1.0) == {"p": ["x"], "q": ["y"]}
    members = spark.createDataFrame([tuple(["1 year"] * 12), tuple(["One year"] * 12)], ", ".join(f"{c} string" for c in SERVICE_COLUMNS))
    fixes = spark.createDataFrame([("contract", "1 year", "One year")], "column_name string, raw_value string, standard_value string")
    found = jobs.standard_services(members, fixes)
    assert {r.contract for r in found.collect()} == {"One year"}
    assert all("/services-" in f for f in found.inputFiles()) and found.inputFiles()  # the stored members, not their sources


def test_tuple_lookup_of_hot_keys_equals_plain(spark):
    from churnmart.operators.dedup import hot_tuples, tuple_lookup

    # Made-up tuples: one holds most rows; NULL fields must match NULL fields.
    rows = spark.range(0, 2000).select(
        F.when(F.col("id") % 4 != 0, F.lit("a")).otherwise(F.lit(None)).alias("p"),
        F.when(F.col("id") % 5 == 0, (F.col("id") % 3).cast("string")).alias("q"),
        "id",
    )
    lookup = spark.createDataFrame([("a", None, 1), (None, None, 2), ("a", "0", 3), (None, "1", 4)], "p string, q string, sk long")
    hot = hot_tuples(rows, ["p", "q"], fraction=0.5)
    assert hot
    split = rows_of(tuple_lookup(rows, lookup, ["p", "q"], hot).collect())
    plain = rows_of(tuple_lookup(rows, lookup, ["p", "q"]).collect())
    assert split == plain and len(split) == 2000
    matched = {(r[0], r[1]): r[3] for r in plain}
    assert matched[("a", None)] == 1 and matched[(None, None)] == 2 and matched[("a", "0")] == 3


def test_standardized_services_members(spark, odd):
    df = star.dim_services_standardized_report(spark, odd)
    _keys_distinct_positive(df, "service_sk")
    ws = "'^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$'"
    strip = {c: f"regexp_replace({c}, {ws}, '', 'g')" for c in SERVICE_COLUMNS}
    fixed = {
        c: f"COALESCE((SELECT standard_value FROM category_map m WHERE m.column_name = '{c}' AND m.raw_value = t.{c}), t.{c})"
        for c in ("contract", "internet_service", "payment_method")
    }
    trimmed = ", ".join(f"{strip[c]} AS {c}" for c in SERVICE_COLUMNS)
    chosen = ", ".join(fixed.get(c, c) + f" AS {c}" for c in SERVICE_COLUMNS)
    sql = f"""SELECT DISTINCT {chosen} FROM (
        SELECT {trimmed} FROM service_subscriptions UNION ALL SELECT {trimmed} FROM churn_extracts) t"""
    assert_same_rows(df.select(*SERVICE_COLUMNS), sql, odd)


def test_link_geography_values_match_first_location(spark, odd):
    df = star.link_geography_report(spark, odd).drop("geo_sk")
    sql = """
    WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, sheet_row) AS rn
               FROM locations WHERE customer_id IS NOT NULL) WHERE rn = 1)
    SELECT e.source_file, e.sheet_row, e.customer_id, f.customer_id IS NOT NULL AS has_location, f.state, f.city, f.zip_code
    FROM (SELECT DISTINCT source_file, sheet_row, customer_id FROM churn_extracts) e
    LEFT JOIN f ON e.customer_id = f.customer_id"""
    assert_same_rows(df, sql, odd)


def test_link_services_values_match_sql(spark, odd):
    from churnmart.plans.common import LINKED_SERVICES_SQL

    df = star.link_services_report(spark, odd).drop("service_sk")
    sql = f"SELECT DISTINCT source_file, sheet_row, service_source, {', '.join(SERVICE_COLUMNS)} FROM ({LINKED_SERVICES_SQL})"
    assert_same_rows(df, sql, odd)


def test_linked_fact_keys_point_at_the_right_members(spark, odd):
    from churnmart.plans.common import LINKED_SERVICES_SQL

    wh = star.loaded_warehouse(spark, odd, linked=True)
    fact = wh.table("fact_churn")
    cust = wh.table("dim_customer").select("customer_sk", "customer_id")
    geo = wh.table("dim_geography").select("geo_sk", "state", "city", "zip_code")
    pop = wh.table("dim_population").select("population_sk", F.col("state").alias("p_state"), F.col("city").alias("p_city"))
    svc = wh.table("dim_services").select("service_sk", *SERVICE_COLUMNS)
    back = (
        fact.join(cust, "customer_sk", "left")
        .join(geo, "geo_sk", "left")
        .join(pop, "population_sk", "left")
        .join(svc, "service_sk", "left")
        .select("customer_id", "state", "city", "zip_code", "p_state", "p_city", "contract", "payment_method", "date_sk")
    )
    sql = f"""
    WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, sheet_row) AS rn
               FROM locations WHERE customer_id IS NOT NULL) WHERE rn = 1),
    p AS (SELECT DISTINCT state, city FROM city_population)
    SELECT l.customer_id, f.state, f.city, f.zip_code, p.state, p.city, l.contract, l.payment_method, l.date_sk
    FROM ({LINKED_SERVICES_SQL}) l LEFT JOIN f ON l.customer_id = f.customer_id
    LEFT JOIN p ON f.state = p.state AND f.city = p.city"""
    assert_same_rows(back, sql, odd)


def _core(spark, rows):
    """Made-up extract rows: (customer_id, charge, snapshot date)."""
    schema = "sheet_row int, customer_id string, monthly_charges string, snapshot_date string"
    core = spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 2)], schema)
    return core.withColumns({"snapshot_date": F.to_date("snapshot_date"), "source_file": F.lit("f")})


def test_fact_keys_stay_distinct_and_complete_over_two_deliveries_and_changed_splits(spark, tiny):
    import os
    import shutil

    from churnmart.plans import jobs
    from churnmart.session import scratch_path
    from churnmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_path(spark, "test-deliveries"))
    for month, split in (("2024-01-31", "64k"), ("2024-02-29", "128m")):
        folder = scratch_path(spark, "test-delivery").removeprefix("file:")
        os.makedirs(folder)
        for table in os.listdir(tiny):
            shutil.copyfile(f"{tiny}/{table}", f"{folder}/{table}")
        core = spark.read.parquet(f"{tiny}/churn_extracts.parquet").where(F.col("snapshot_date") == month)
        core.repartition(5).write.mode("overwrite").parquet(f"{folder}/month")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        sources = {"core": "month"}
        shutil.copytree(f"{folder}/month", f"{folder}/month.parquet")
        jobs.ingest(wh, folder, sources=sources)
        jobs.promote(wh, folder, linked=True, sources=sources)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    fact = wh.table("fact_churn")
    assert fact.count() == wh.table("stg_churn").count() == fact.select("fact_sk").distinct().count() > 0
    assert fact.select("date_sk").distinct().count() == 2


def test_a_clean_reload_clears_the_date_s_quarantine(spark):
    from churnmart.plans import jobs
    from churnmart.session import scratch_path
    from churnmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_path(spark, "test-quarantine"))
    bad = [(None, "x", "2024-01-31"), ("a", "-1", "2024-02-29")]
    jobs.load_staging(wh, _core(spark, bad))
    assert {r.date_sk for r in wh.table("quarantine").collect()} == {20240131, 20240229}
    whole = _core(spark, [("a", "1", "2024-01-31")]).withColumns({"total_charges": F.lit("1"), "tenure": F.lit("1"), "churn_label": F.lit("No")})
    jobs.load_staging(wh, whole)
    assert {r.date_sk for r in wh.table("quarantine").collect()} == {20240229}


def test_without_the_core_everything_is_built_from_the_fallback(spark, tiny):
    from churnmart.plans import jobs
    from churnmart.session import scratch_path
    from churnmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_path(spark, "test-fallback"))
    report = jobs.ingest(wh, tiny, sources={"core": None})
    assert report.notes["source"] == "fallback" and len(report.notes["dates"]) == 1
    for linked in (False, True):
        jobs.promote(wh, tiny, linked=linked, sources={"core": None})
        assert wh.table("fact_churn").count() == wh.table("stg_churn").count() > 0


def test_one_mapping_serves_service_members_and_facts(spark, tiny):
    from churnmart.plans import jobs
    from churnmart.session import scratch_path
    from churnmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_path(spark, "test-mapping"))
    jobs.ingest(wh, tiny)
    jobs.promote(wh, tiny, linked=True, category_map=spark.read.parquet(f"{tiny}/category_map.parquet"))
    assert wh.table("fact_churn").where("service_sk IS NULL").count() == 0


def test_sources_without_key_or_service_columns(spark, odd):
    locations = read_table(spark, odd, "locations").drop("zip_code")
    members = dims.geography_members(locations)
    stored = members.select("state", "city", "county", "latitude", "longitude")
    assert members.count() == stored.distinct().count() > locations.select("state", "city").distinct().count()
    wh = Warehouse(spark, scratch_path(spark, "test-keyless"))
    wh.create()
    assert wh.insert_new_members(dims.geography_spec(locations), members) == members.count()
    assert wh.insert_new_members(dims.geography_spec(locations), members) == 0
    assert dims.services_members(read_table(spark, odd, "churn_fallback")) is None
