"""The stored star: staging, five dimensions, the churn fact and the KPI view, as Parquet tables.

Tables live under one root folder (a shared file system or object store).
Staging and the fact are partitioned by ``date_sk`` and written with dynamic
partition overwrite, so loading a snapshot date replaces exactly that date.
Deliveries that only add rows are noted in a ledger, which keeps a repeated
delivery from adding them twice. The monthly KPIs are stored by month, and only
months whose facts change are written again.
Dimensions are insert-only: new members are found with a NULL-safe anti-join
on the natural key, numbered after the stored maximum and appended, so a
stored key never changes. One writer per warehouse is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnmart.operators.dedup import anti_join_null_safe
from churnmart.operators.dimensions import DIMENSIONS, TIME, DimensionSpec
from churnmart.operators.keys import assign_keys, stable_order, stored_max, tag_positions
from churnmart.operators.kpis import KPI_COLUMNS, churn_kpis
from churnmart.schemas import CUSTOMER_PLANS, CUSTOMER_VERSIONS, DELIVERIES, FACT_CHURN, KPI_SUMS, MONTHLY_KPIS, QUARANTINE, STAGING
from churnmart.session import checkpoint_dir, scratch_path
from churnmart.sources.files import move_files

PARTITION = "date_sk"
QUARANTINE_TABLE = T.StructType([*QUARANTINE.fields, T.StructField(PARTITION, T.IntegerType(), True)])

# Stored tables: schema and partition columns.
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "stg_churn": (STAGING, [PARTITION]),
    **{d.name: (d.schema, []) for d in DIMENSIONS},
    "fact_churn": (FACT_CHURN, [PARTITION]),
    "quarantine": (QUARANTINE_TABLE, [PARTITION]),
    "monthly_kpis": (MONTHLY_KPIS, ["year", "month"]),
    "kpi_sums": (KPI_SUMS, ["delivered_month"]),
    "deliveries": (DELIVERIES, []),
}
# What differs in a warehouse that keeps a customer member per plan version.
VERSIONED_TABLES = {"dim_customer": (CUSTOMER_VERSIONS, []), "customer_plans": (CUSTOMER_PLANS, [PARTITION])}
# Rows without content mark partitions that were written empty; reads leave them out.
CONTENT = {"quarantine": "reason IS NOT NULL", "monthly_kpis": "total_customers > 0"}
KPI_VIEW = "vw_churn_kpis"

# The monthly KPI view over the stored fact and calendar. Rates and means are
# rounded once, half away from zero, from exact integer sums (see functions.measures).
KPI_VIEW_SQL = """
WITH m AS (
  SELECT t.year, t.month, SUM(CAST(f.churn_flag AS BIGINT)) AS churned, COUNT(*) AS total,
         CAST(SUM(f.monthly_charges) * 100 AS DECIMAL(38,0)) AS cents
  FROM fact_churn f JOIN dim_time t ON f.date_sk = t.date_sk
  GROUP BY t.year, t.month)
SELECT year, month, churned AS churned_customers, total AS total_customers,
       CAST((20000 * CAST(churned AS DECIMAL(38,0)) + total) DIV (2 * total) AS DOUBLE) / 100.0 AS churn_rate_pct,
       CAST((2 * cents + total) DIV (2 * total) AS DOUBLE) / 100.0 AS avg_monthly_charges
FROM m ORDER BY year, month
"""


class ForeignKeyError(ValueError):
    """A fact load whose non-NULL keys have no dimension row."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast to the stored schema, in its column order.

    Raises ``ValueError`` naming every stored column the frame lacks.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class LoadReport:
    """What a load did: rows written per table, and notes such as the chosen source and mapping."""

    rows: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class Warehouse:
    """A churn warehouse stored under ``root``.

    With ``versioned``, its customer dimension holds a member per plan version
    instead of one per customer; it is then loaded by ``plans.versions``.
    """

    def __init__(self, spark: SparkSession, root: str, versioned: bool = False):
        self.spark = spark
        self.tables = TABLES | (VERSIONED_TABLES if versioned else {})
        self.root = root.rstrip("/")
        self._created = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """A stored table, read with its declared schema (so an empty table reads fine)."""
        schema, _ = self.tables[name]
        rows = self.spark.read.schema(schema).parquet(self.path(name))
        return rows.where(CONTENT[name]) if name in CONTENT else rows

    def create(self) -> None:
        """Create every table that is absent, and (re)register the tables and the KPI view."""
        if self._created:
            return

        def make(name: str) -> None:
            schema, parts = self.tables[name]
            # "ignore" leaves an existing table untouched.
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(self.path(name))

        # The tables are independent, so their (tiny) jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(self.tables)) as pool:
            list(pool.map(make, self.tables))
        self.register_views()
        self._created = True

    def register_views(self) -> None:
        """Temporary views over the stored tables, and the KPI view over those views.

        A view over files keeps the file listing it was created with, so the
        jobs register the views again after every load; the KPI view is SQL
        text and follows the tables it names.
        """
        for name in self.tables:
            self.table(name).createOrReplaceTempView(name)
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {KPI_VIEW} AS {KPI_VIEW_SQL}")

    def write_partitions(self, name: str, df: DataFrame, dates: list[int] | None = None) -> int:
        """Replace the ``date_sk`` partitions present in ``df``; other dates stay untouched.

        Rows are gathered by date first, in as many files as their size asks for.
        Files are put in place date by date after all rows are written; if the
        job ends in between, a date can be missing until the load is repeated.
        Returns the rows now stored for those dates: the dates come from a scan
        of the date column alone (one row per date) unless the caller knows
        them, and the count from the written files' metadata.
        """
        schema, parts = self.tables[name]
        if dates is None:
            dates = [r[0] for r in df.select(PARTITION).distinct().collect()]
        if not dates:
            return 0
        (
            conform(df, schema)
            .hint("rebalance", PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(name))
        )
        return self.table(name).where(F.col(PARTITION).isin(dates)).count()

    def write_quarantine(self, df: DataFrame, dates: list[int]) -> int:
        """Replace the quarantined rows of ``dates``, also where no row breaks a rule any more.

        A row without a reason marks each date, so that its old rows are replaced
        in any case; reads of the table leave the marks out.
        """
        schema, _ = self.tables["quarantine"]
        marks = self.spark.createDataFrame([(d,) for d in dates], f"{PARTITION} int")
        marks = marks.select(*[(F.col(f.name) if f.name == PARTITION else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.write_partitions("quarantine", conform(df, schema).unionByName(marks), dates)

    def append_once(self, name: str, build: Callable[[], DataFrame], delivery: str) -> Row:
        """Add a delivery's rows to a table partitioned by date, once however often this is called.

        The rows are written beside the tables first and noted in the ledger; then
        their files are moved to their dates, where stored files stay as they are. A
        call after a stop moves the files that are left. ``build`` is only called
        for rows that are not noted yet. Returns the ledger's row.
        """
        noted = (F.col("delivery") == delivery) & (F.col("table_name") == name)
        entry = self.table("deliveries").where(noted).first()
        if entry is None:
            schema, parts = self.tables[name]
            folder = self.path(f"_delivered/{uuid.uuid4().hex}")
            seen = Observation()
            rows = conform(build(), schema).hint("rebalance", PARTITION)
            rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(PARTITION).alias("dates"))
            rows.write.partitionBy(*parts).parquet(folder)
            found = seen.get
            entry = Row(delivery=delivery, table_name=name, folder=folder, row_count=found.get("rows", 0), dates=sorted(found.get("dates", [])))
            self.spark.createDataFrame([entry], DELIVERIES).coalesce(1).write.mode("append").parquet(self.path("deliveries"))
        move_files(self.spark, entry.folder, self.path(name))
        return entry

    def delete_rows(self, name: str, gone: DataFrame) -> tuple[int, int, list[int]]:
        """Remove the rows that match ``gone`` in all its columns, and say how many were stored, how many went, and from which dates.

        Only dates that lose rows are written again; a table without dates is
        written as a whole, from a copy in the scratch folder. Every other file stays.
        """
        stored, keys = self.table(name), gone.columns
        _, parts = self.tables[name]
        before = stored.count()
        day = F.col(PARTITION) if parts else F.lit("all")
        lost = {r[0]: r[1] for r in stored.join(gone, keys, "left_semi").groupBy(day).count().collect()}  # a row per date
        dates = sorted(lost)
        if not lost:
            return before, 0, []
        touched = stored.where(F.col(PARTITION).isin(dates)) if parts else stored
        path = scratch_path(self.spark, f"kept-{name}")
        touched.join(gone, keys, "left_anti").select(*stored.columns).write.parquet(path)
        kept = self.spark.read.schema(stored.schema).parquet(path)
        if not parts:
            kept.write.mode("overwrite").parquet(self.path(name))
        elif name == "quarantine":
            self.write_quarantine(kept, dates)
        else:
            left = [r[0] for r in kept.select(PARTITION).distinct().collect()]
            self.write_partitions(name, kept, left)
            for date in set(dates) - set(left):  # dates of which nothing is left
                kept.drop(PARTITION).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{PARTITION}={date}")
        return before, sum(lost.values()), dates if parts else []

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Store ``rows``, which may come from the table itself, in place of a table without dates.

        They are written to the scratch folder first; if the job ends while the table
        is replaced, that copy is whole.
        """
        schema, _ = self.tables[name]
        path = scratch_path(self.spark, f"new-{name}")
        conform(rows, schema).write.parquet(path)
        self.spark.read.schema(schema).parquet(path).write.mode("overwrite").parquet(self.path(name))

    def refresh_kpis(self, dates: list[int]) -> None:
        """Store the monthly KPIs of the months of ``dates`` again; other months stay untouched."""
        months = sorted({d // 100 for d in dates})
        if not months:
            return
        fact = self.table("fact_churn").where(F.expr(f"{PARTITION} div 100").isin(months))  # only these months' files are read
        all_months = self.spark.createDataFrame([(m // 100, m % 100) for m in months], "year int, month int")
        values = all_months.join(churn_kpis(fact, self.table("dim_time")), ["year", "month"], "left").fillna(0, ["total_customers"])
        (
            conform(values.select(*KPI_COLUMNS, "year", "month"), MONTHLY_KPIS)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(self.path("monthly_kpis"))
        )

    def insert_new_members(self, spec: DimensionSpec, candidates: DataFrame, collation: str | None = None) -> int:
        """Append candidates whose natural key (NULL equal to NULL) is not stored yet.

        New members are numbered after the stored maximum and checkpointed
        before the append, so the append cannot re-evaluate the anti-join
        against the table it is changing. Stored members are never updated.
        """
        stored = self.table(spec.name)
        keys = list(spec.natural_key)
        new = anti_join_null_safe(candidates, stored, keys, collation)
        numbered = spec.surrogate not in keys
        if numbered:
            new = tag_positions(stable_order(new, keys))
        checkpoint_dir(self.spark)
        new = new.checkpoint(eager=True)
        count = new.count()
        if count == 0:
            return 0
        if numbered:
            new = assign_keys(new, spec.surrogate, stored_max(stored, spec.surrogate))
        conform(new, spec.schema).write.mode("append").parquet(self.path(spec.name))
        return count

    def fact_key_start(self, replaced_dates: list[int]) -> int:
        """Largest fact_sk outside the dates being replaced."""
        fact = self.table("fact_churn")
        return stored_max(fact.where(~F.col(PARTITION).isin(replaced_dates)), "fact_sk")

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table with its stored row count."""
        counts = [self.table(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count")) for n in names]
        return counts[0] if len(counts) == 1 else _union_all(counts)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def foreign_key_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: rows with a non-NULL key, and those whose key has no dimension row.

    Key values are counted per distinct value first (combined map-side), so
    only distinct keys meet the dimension keys in the join.
    """
    names = list(dims)
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).cast("long").alias("v")) for k in names])
    values = fact.select(F.explode(pairs).alias("_p")).where(F.col("_p.v").isNotNull())
    counted = values.groupBy(F.col("_p.k").alias("key_column"), F.col("_p.v").alias("v")).agg(F.count(F.lit(1)).alias("_n"))
    stored = _union_all(
        [d.select(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("v")).distinct().withColumn("_found", F.lit(True)) for k, d in dims.items()]
    )
    joined = counted.join(stored, ["key_column", "v"], "left")
    sums = joined.groupBy("key_column").agg(
        F.sum("_n").cast("long").alias("checked_rows"),
        F.sum(F.when(F.col("_found").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("missing_rows"),
    )
    all_keys = fact.sparkSession.createDataFrame([(k,) for k in names], "key_column string")
    return all_keys.join(sums, "key_column", "left").fillna(0, ["checked_rows", "missing_rows"])


def dimension_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Fact key column to the stored dimension that owns it."""
    return {
        "customer_sk": wh.table("dim_customer"),
        "geo_sk": wh.table("dim_geography"),
        "population_sk": wh.table("dim_population"),
        "service_sk": wh.table("dim_services"),
        "date_sk": wh.table(TIME.name),
    }
