"""The warehouse jobs: ingest (sources to staging) and promote (sources and staging to the star).

Ingest reads the core extract (or the fallback when the core is missing,
unreadable or empty), cleans it and replaces the loaded snapshot dates in
staging. Promote inserts new dimension members first, then rebuilds the fact
for the loaded dates, rejecting it if a non-NULL key has no dimension row.
Both can be rerun: dimension keys never change, and a date's staging and
fact rows are replaced, never doubled.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmart.functions import date_key, date_parts, strip_ws
from churnmart.operators import dimensions as dims
from churnmart.operators.cleaning import clean_extract, core_mapping, has_snapshot_date, staging_rows
from churnmart.operators.dedup import hot_keys, hot_tuples, left_lookup
from churnmart.operators.facts import MEASURES, attach_customer_keys, fact_columns
from churnmart.operators.keys import assign_keys, stored_max, tag_positions
from churnmart.operators.quality import profile
from churnmart.operators.standardize import standardize
from churnmart.operators.links import (
    GEO_KEY,
    PLACE_KEY,
    customer_geography,
    customer_population,
    hot_addresses,
    service_choice,
    service_keys,
)
from churnmart.plans.quality import quarantine_rows_of
from churnmart.schemas import SERVICE_COLUMNS
from churnmart.session import scratch_path
from churnmart.sources.tables import SOURCES, SourceRead, choose_core, read_table, read_tolerant, read_undamaged
from churnmart.sources.workbooks import ERROR, list_names, readable_rows, scan_extracts, snapshot_from_folder
from churnmart.sources.warehouse import (
    PARTITION,
    ForeignKeyError,
    LoadReport,
    Warehouse,
    dimension_tables,
    foreign_key_report,
)

# Files named in the report of a workbook load; all of them are counted.
LISTED_FILES = 1_000
# Service columns whose spellings a category mapping makes alike.
STANDARD_COLUMNS = ["contract", "internet_service", "payment_method"]

STAR_TABLES = ["dim_customer", "dim_geography", "dim_population", "dim_services", "dim_time", "fact_churn"]


def ingest(
    wh: Warehouse,
    source_root: str,
    snapshot_date: dt.date | str | None = None,
    sources: dict[str, str | None] | None = None,
    extract_filter=None,
    quarantine: bool = True,
) -> LoadReport:
    """Load the core extract (else the fallback) into staging, replacing the loaded dates.

    ``sources`` overrides source tables by name (None marks a source as
    absent); ``extract_filter`` restricts the rows loaded (for a backfill);
    ``snapshot_date`` stamps a flat extract that has no snapshot column (today's
    date unless given).
    Quarantined rows are written beside staging; staging rows are unaffected.
    Damaged files of an extract are left out and named in the report's notes; the
    fallback is used if the core's other files have no rows. Pages are only
    searched for damage once a read has failed, so sound extracts are read no more often.
    """
    spark = wh.spark
    names = {**SOURCES, **(sources or {})}
    wh.create()

    def load(chosen: SourceRead) -> LoadReport:
        raw = chosen.frame if extract_filter is None else chosen.frame.where(extract_filter)
        flat = snapshot_date is None and not has_snapshot_date(raw)
        return load_staging(wh, raw, dt.date.today() if flat else snapshot_date, quarantine)

    reads = {}
    for role in ("core", "fallback"):
        table = names.get(role)
        if table is not None:
            reads[role] = read_tolerant(spark, source_root, role, table)
            if reads[role].status == "unreadable":
                reads[role] = read_undamaged(spark, source_root, role, table)
    if (chosen := choose_core(reads)) is None:
        raise ValueError("neither the core nor the fallback extract has rows")
    try:
        report = load(chosen)
    except Exception:
        reads = {role: read_undamaged(spark, source_root, role, names[role]) for role in reads}
        if not reads[chosen.source].damaged_files or (chosen := choose_core(reads)) is None:
            raise
        report = load(chosen)
    report.notes.update({"source": chosen.source, "table": chosen.table_name})
    report.notes["statuses"] = {r: v.status for r, v in reads.items()}
    report.notes["damaged_files"] = {r: v.damaged_files for r, v in reads.items() if v.damaged_files}
    return report


def load_staging(
    wh: Warehouse,
    raw: DataFrame,
    snapshot_date: dt.date | str | None = None,
    quarantine: bool = True,
) -> LoadReport:
    """Clean raw extract rows and replace their snapshot dates in staging.

    Reports the header each field resolved to and the rows written (counted
    during the write). Quarantine reasons, when the rows carry their file and
    sheet row, are written beside staging.
    """
    wh.create()
    report = LoadReport(notes={"mapping": core_mapping(raw)})
    cleaned = clean_extract(raw, snapshot_date)
    dates = [r[0] for r in cleaned.select(PARTITION).distinct().collect()]
    report.notes["dates"] = sorted(dates)
    report.rows["stg_churn"] = wh.write_partitions("stg_churn", staging_rows(cleaned), dates)
    if quarantine and dates and "source_file" in raw.columns and "sheet_row" in raw.columns:
        stamped = raw if snapshot_date is None else raw.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
        report.rows["quarantine"] = wh.write_quarantine(quarantine_rows_of(stamped, with_date_key=True), dates)
    wh.register_views()
    return report


def load_workbooks(wh: Warehouse, folder: str, quarantine: bool = True) -> LoadReport:
    """Read a folder of extract workbooks in parallel and load them into staging.

    Each file's headers are resolved on their own, and each file is decoded
    once. Its snapshot date is the last day of the month named by its YYYY-MM
    folder. Files that cannot be read to the end, have no known header or lie
    outside such a folder are listed in the report's notes with the reason;
    none of their rows is staged and the others are loaded. The note ``files`` is a
    DataFrame that says what each workbook brought (see ``workbook_accounts``).
    """
    spark = wh.spark
    path = scratch_path(spark, "workbooks")
    scan = scan_extracts(spark, folder)
    scan.withColumn("snapshot_date", snapshot_from_folder(F.col("source_file"))).write.parquet(path)
    read = spark.read.parquet(path)
    dated = F.col("snapshot_date").isNotNull()
    reason = F.coalesce(F.col(ERROR), F.when(~dated, "not in a folder named YYYY-MM"))
    failed = read.select("source_file", reason.alias("reason")).where("reason IS NOT NULL").distinct()
    report = load_staging(wh, readable_rows(read).where(dated), quarantine=quarantine)
    report.notes["unreadable"] = [tuple(r) for r in failed.orderBy("source_file").limit(LISTED_FILES).collect()]
    report.notes["unreadable_files"] = failed.count()
    report.notes["files"] = workbook_accounts(list_names(spark, folder), read)
    return report


def workbook_accounts(names: DataFrame, scan: DataFrame) -> DataFrame:
    """One row per workbook: its status, snapshot date and the sums of the rows it brought to staging.

    A workbook is ``unreadable``, has ``no_month`` in its path or is ``loaded``, also
    if it has no rows. ``scan`` holds the stored rows of the scan, so no file is decoded again.
    """
    failed = scan.where(F.col(ERROR).isNotNull()).select("source_file", F.lit(True).alias("failed")).distinct()
    sums = clean_extract(readable_rows(scan).where("snapshot_date IS NOT NULL")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count("customer_id").alias("filled_ids"),
        F.sum(F.col("churn_flag").cast("long")).alias("churned_rows"),
        F.sum("monthly_charges").cast("decimal(20,2)").alias("monthly_charges"),
    )
    month = snapshot_from_folder(F.col("source_file"))
    status = F.when(F.col("failed"), "unreadable").when(month.isNull(), "no_month").otherwise("loaded")
    found = names.join(failed, "source_file", "left").join(sums, "source_file", "left")
    figures = ["loaded_rows", "filled_ids", "churned_rows", "monthly_charges"]
    found = found.select("source_file", status.alias("status"), F.when(status == "loaded", date_key(month)).alias(PARTITION), *figures)
    return found.fillna(0, figures)


def standard_services(members: DataFrame, category_map: DataFrame) -> DataFrame:
    """Service members under standard spellings.

    The members are stored first, so that looking for frequent spellings does not find them again.
    """
    path = scratch_path(members.sparkSession, "services")
    members.write.parquet(path)
    stored = members.sparkSession.read.schema(members.schema).parquet(path)
    return standardize(stored, category_map, STANDARD_COLUMNS).distinct()


def promote_dimensions(
    wh: Warehouse,
    source_root: str,
    sources: dict[str, str | None] | None = None,
    extract_filter=None,
    category_map: DataFrame | None = None,
    collation: str | None = None,
    core: DataFrame | None = None,
) -> LoadReport:
    """Insert new members of the five dimensions; stored members keep their keys and values.

    ``core`` gives the extract rows to take members from instead of the source's.

    ``collation`` (such as UNICODE_CI_AI) makes customer ids equal under it one member.
    """
    spark = wh.spark
    names = {**SOURCES, **(sources or {})}

    def opt(role):
        table = names.get(role)
        if table is None:
            return None
        r = read_tolerant(spark, source_root, role, table)
        return r.frame if r.status == "ok" else None

    if core is None:
        core = opt("core") or opt("fallback")
    if core is not None and extract_filter is not None:
        core = core.where(extract_filter)
    report = LoadReport()
    staged_dates = wh.table("stg_churn").select(PARTITION).distinct()
    calendar = staged_dates.select(F.to_date(F.col(PARTITION).cast("string"), "yyyyMMdd").alias("_d")).select(*date_parts("_d"))
    loads = {"dim_time": lambda: wh.insert_new_members(dims.TIME, calendar)}
    if core is not None:
        members = dims.customer_members(core, opt("demographics"), collation)
        loads["dim_customer"] = lambda: wh.insert_new_members(dims.CUSTOMER, members, collation)
    location = opt("location")
    if location is not None:
        loads["dim_geography"] = lambda: wh.insert_new_members(dims.geography_spec(location), dims.geography_members(location))
    population = opt("population")
    if population is not None:
        loads["dim_population"] = lambda: wh.insert_new_members(dims.POPULATION, dims.population_members(population))
    services = dims.services_members(opt("services"), core)
    if services is not None and category_map is not None:
        services = standard_services(services, category_map)
    if services is not None:
        loads["dim_services"] = lambda: wh.insert_new_members(dims.SERVICES, services)
    # The five dimensions are independent: their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = {name: pool.submit(load) for name, load in loads.items()}
        report.rows.update({name: f.result() for name, f in futures.items()})
    wh.register_views()
    return report


def _link_keys(
    wh: Warehouse,
    source_root: str,
    names: dict[str, str | None],
    hot: list | None = None,
    hot_services: list | None = None,
    category_map: DataFrame | None = None,
):
    """A function adding geo_sk, population_sk and service_sk to tagged extract rows."""
    spark = wh.spark
    locations = read_table(spark, source_root, names["location"])
    cust_geo = customer_geography(locations, wh.table("dim_geography"), hot_addresses(locations, GEO_KEY))
    cust_geo = cust_geo.select("customer_id", "geo_sk")
    cust_pop = customer_population(locations, wh.table("dim_population"), hot_addresses(locations, PLACE_KEY))
    cust_pop = cust_pop.select("customer_id", "population_sk")
    services = read_table(spark, source_root, names["services"])
    dim_services = wh.table("dim_services")

    def add(rows: DataFrame) -> DataFrame:
        rows = left_lookup(rows, cust_geo, "customer_id", hot)
        rows = left_lookup(rows, cust_pop, "customer_id", hot)
        rows = service_choice(rows, services, hot)
        if category_map is not None:
            rows = standardize(rows, category_map, STANDARD_COLUMNS)
        return service_keys(rows, dim_services, hot_services)

    return add


def checked_fact(wh: Warehouse, keyed: DataFrame) -> DataFrame:
    """Keyed fact rows stored with their place, once it is sure that every key has its member."""
    path = scratch_path(wh.spark, "fact")
    tag_positions(fact_columns(keyed).drop("fact_sk")).write.parquet(path)
    keyed = wh.spark.read.parquet(path)
    missing = foreign_key_report(keyed, dimension_tables(wh)).where(F.col("missing_rows") > 0).collect()
    if missing:
        raise ForeignKeyError(f"fact rows with unknown keys: {[(r.key_column, r.missing_rows) for r in missing]}")
    return keyed


def promote_fact(
    wh: Warehouse,
    source_root: str,
    dates: list[int] | None = None,
    linked: bool = False,
    sources: dict[str, str | None] | None = None,
    collation: str | None = None,
    category_map: DataFrame | None = None,
) -> LoadReport:
    """Rebuild the fact for the given staged dates (all staged dates by default).

    Fact rows are staging rows (or, with ``linked``, the cleaned rows of the
    extract that ingest chooses, which carry the service values needed to link
    all five keys). The joins run once: keyed rows are stored with their place,
    then checked against the dimensions, numbered above every fact row that
    stays, and written.
    """
    spark = wh.spark
    names = {**SOURCES, **(sources or {})}
    if linked:
        chosen = choose_core({r: read_tolerant(spark, source_root, r, names[r]) for r in ("core", "fallback") if names.get(r)})
        if chosen is None:
            raise ValueError("neither the core nor the fallback extract has rows")
        # A flat extract was staged under one date, the latest unless the caller names it.
        flat = not has_snapshot_date(chosen.frame)
        day = (max(dates) if dates else stored_max(wh.table("stg_churn"), PARTITION)) if flat else None
        rows = clean_extract(chosen.frame, F.to_date(F.lit(str(day)), "yyyyMMdd") if flat else None)
        rows = rows.withColumns({c: strip_ws(c) for c in SERVICE_COLUMNS})
    else:
        rows = wh.table("stg_churn")
    if dates is not None:
        rows = rows.where(F.col(PARTITION).isin(dates))
    rows = rows.select("customer_id", PARTITION, *MEASURES, *(SERVICE_COLUMNS if linked else []))
    hot = hot_keys(rows, "customer_id")
    keyed = attach_customer_keys(rows, wh.table("dim_customer"), hot, collation)
    if linked:
        # Hot service tuples are judged on the rows' own values, before any join.
        keyed = _link_keys(wh, source_root, names, hot, hot_tuples(rows, SERVICE_COLUMNS), category_map)(keyed)
    keyed = checked_fact(wh, keyed)
    written = [r[0] for r in keyed.select(PARTITION).distinct().collect()]  # one row per snapshot date
    numbered = assign_keys(keyed, "fact_sk", wh.fact_key_start(written))
    report = LoadReport()
    report.rows["fact_churn"] = wh.write_partitions("fact_churn", numbered, written)
    wh.refresh_kpis(written)
    wh.register_views()
    return report


def load_delivery(
    wh: Warehouse, raw: DataFrame, delivery: str, source_root: str, sources: dict[str, str | None] | None = None
) -> LoadReport:
    """Add a delivery of extract rows to staging and the star; rows stored earlier for the same dates stay.

    ``delivery`` names it: one that is loaded again, or after a stop, adds nothing
    twice. New dimension members are stored before the facts that point to them.
    Only dates and months with rows in the delivery change. The delivery's rows are
    kept on the executors' disks meanwhile, as every step reads them.
    """
    wh.create()
    if raw.storageLevel != StorageLevel.NONE:  # kept by the caller already
        return _load_delivery(wh, raw, delivery, source_root, sources)
    raw = raw.persist(StorageLevel.DISK_ONLY)
    try:
        return _load_delivery(wh, raw, delivery, source_root, sources)
    finally:
        raw.unpersist()


def _load_delivery(wh: Warehouse, raw: DataFrame, delivery: str, source_root: str, sources: dict[str, str | None] | None) -> LoadReport:
    cleaned = clean_extract(raw)
    staged = wh.append_once("stg_churn", lambda: staging_rows(cleaned), delivery)
    if "source_file" in raw.columns and "sheet_row" in raw.columns:
        wh.append_once("quarantine", lambda: quarantine_rows_of(raw, with_date_key=True), delivery)
    report = LoadReport(notes={"dates": staged.dates})
    report.rows["stg_churn"] = staged.row_count

    def facts() -> DataFrame:
        report.rows.update(promote_dimensions(wh, source_root, sources, core=raw).rows)
        rows = cleaned.select("customer_id", PARTITION, *MEASURES)
        keyed = attach_customer_keys(rows, wh.table("dim_customer"), hot_keys(rows, "customer_id"))
        return assign_keys(checked_fact(wh, keyed), "fact_sk", wh.fact_key_start([]))

    report.rows["fact_churn"] = wh.append_once("fact_churn", facts, delivery).row_count
    wh.refresh_kpis(staged.dates)
    wh.register_views()
    return report


def erase_customers(wh: Warehouse, ids: DataFrame, extracts: DataFrame) -> DataFrame:
    """Remove customers from staging, quarantine, fact and dimension; a row per table says what was stored, removed and left.

    ``ids`` holds their ``customer_id`` in any spelling: letter case and white
    space around it don't matter, and a blank id names nobody. Quarantined rows
    carry no id, so ``extracts`` tells which sheet rows are theirs. Facts go before
    the members that they point to, so a stop leaves no fact without its member.
    """
    person = F.lower(strip_ws("customer_id"))
    gone = ids.select(person.alias("person")).where("person != ''").distinct()
    spelt = lambda rows, *columns: rows.withColumn("person", person).join(gone, "person", "left_semi").select(*columns).distinct()
    theirs = {
        "stg_churn": spelt(wh.table("stg_churn"), "customer_id"),
        "quarantine": spelt(extracts, "source_file", "sheet_row"),
        "fact_churn": spelt(wh.table("dim_customer"), "customer_sk"),
        "dim_customer": spelt(wh.table("dim_customer"), "customer_sk"),
    }
    if "customer_plans" in wh.tables:  # else a later load would find their versions again
        theirs["customer_plans"] = spelt(wh.table("customer_plans"), "customer_id")
    counts, dates = [], set()
    for name, rows in theirs.items():
        path = scratch_path(wh.spark, f"erased-{name}")
        rows.write.parquet(path)
        before, removed, touched = wh.delete_rows(name, wh.spark.read.schema(rows.schema).parquet(path))
        dates |= set(touched) if name == "fact_churn" else set()
        counts.append((name, before, removed, wh.table(name).count()))
    wh.refresh_kpis(sorted(dates))
    wh.register_views()
    return wh.spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long, rows_after long")


def promote(
    wh: Warehouse,
    source_root: str,
    dates: list[int] | None = None,
    linked: bool = False,
    stop_after_dimensions: bool = False,
    sources: dict[str, str | None] | None = None,
    collation: str | None = None,
    category_map: DataFrame | None = None,
) -> LoadReport:
    """Dimensions first, then the fact. ``stop_after_dimensions`` ends the run before the fact.

    ``collation`` applies one id-equality rule to the customer dimension and the
    fact lookup, ``category_map`` one spelling of service values to both sides.
    """
    report = promote_dimensions(wh, source_root, sources, category_map=category_map, collation=collation)
    if not stop_after_dimensions:
        report.rows.update(promote_fact(wh, source_root, dates, linked, sources, collation, category_map).rows)
    return report


def warehouse_profile(wh: Warehouse) -> DataFrame:
    """Rows, filled and distinct values of every column of staging, dimensions and fact, empty tables included."""
    tables = {t: wh.table(t) for t in ["stg_churn", *STAR_TABLES]}
    filled = (F.col("row_count") - F.col("null_count")).alias("filled_count")
    found = profile(tables).select("table_name", "column_name", "row_count", filled, "distinct_count")
    columns = [(t, c) for t, df in tables.items() for c in df.columns]
    grid = wh.spark.createDataFrame(columns, "table_name string, column_name string")
    return grid.join(found, ["table_name", "column_name"], "left").fillna(0)
