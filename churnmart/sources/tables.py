"""Named source tables, read lazily and tolerantly.

A source folder holds one Parquet table per source, ``<table>.parquet``. A
missing or unreadable source never stops a job: it is reported with a status,
and the caller decides what to do without it. If only some files of a source are
damaged, the others are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven named sources and the tables that hold them.
SOURCES = {
    "core": "churn_extracts",
    "fallback": "churn_fallback",
    "demographics": "demographics",
    "location": "locations",
    "population": "city_population",
    "services": "service_subscriptions",
    "status": "customer_status",
}

# Damage that still decodes is found by the pages' checksums, where a file has them.
CHECKED = {"parquet.page.verify-checksum.enabled": "true"}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Lazily open one source table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(root, table))


@dataclass
class SourceRead:
    """Outcome of a tolerant read: status is ok, empty, missing or unreadable."""

    source: str
    table_name: str
    status: str
    frame: DataFrame | None
    row_count: int
    column_count: int
    message: str = ""
    damaged_files: tuple[str, ...] = ()


def read_tolerant(spark: SparkSession, root: str, source: str, table: str) -> SourceRead:
    """Open a source and count its rows; failures become a status, never an exception."""
    try:
        df = spark.read.options(**CHECKED).parquet(table_path(root, table))
    except AnalysisException as exc:
        missing = "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "Path does not exist" in str(exc)
        status = "missing" if missing else "unreadable"
        return SourceRead(source, table, status, None, 0, 0, str(exc).splitlines()[0])
    except Exception as exc:
        return SourceRead(source, table, "unreadable", None, 0, 0, str(exc).splitlines()[0])
    try:
        # Parquet row counts come from file footers, so this reads no data pages.
        rows = df.count()
    except Exception as exc:
        return SourceRead(source, table, "unreadable", None, 0, 0, str(exc).splitlines()[0])
    status = "ok" if rows > 0 else "empty"
    return SourceRead(source, table, status, df, rows, len(df.columns))


def _past_damage(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a Parquet table up to the first damage of each file."""
    return spark.read.options(ignoreCorruptFiles="true", **CHECKED).parquet(path)


def file_report(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``status`` and ``row_count`` (rows that can be decoded) for each file of a Parquet table.

    Every page is read. A file is ``damaged`` if it has fewer rows than its footer
    promises. It has ``no_rows`` if it is empty or its footer cannot be read; else it is ``ok``.
    """
    name = F.col("_metadata.file_path").alias("file")
    listed = spark.read.format("binaryFile").load(path).select(name)
    rows = _past_damage(spark, path)
    promised = rows.groupBy(name).agg(F.count(F.lit(1)).alias("promised"))
    filled = reduce(add, [F.col(f"`{c}`").isNotNull().cast("int") for c in rows.columns])  # needs all columns
    decoded = rows.select(name, filled.alias("filled")).where("filled >= 0").groupBy("file").agg(F.count(F.lit(1)).alias("row_count"))
    found = listed.join(promised, "file", "left").join(decoded, "file", "left").fillna(0, ["promised", "row_count"])
    status = F.when(F.col("promised") == 0, "no_rows").when(F.col("row_count") < F.col("promised"), "damaged").otherwise("ok")
    return found.select("file", status.alias("status"), "row_count")


def read_undamaged(spark: SparkSession, root: str, source: str, table: str) -> SourceRead:
    """Like ``read_tolerant``, but every page is read first and damaged files are left out.

    The source is unreadable if its other files have no rows. Where a footer
    cannot be read, empty files may be among those named as damaged.
    """
    first = read_tolerant(spark, root, source, table)
    if first.status in ("missing", "empty"):
        return first
    path = table_path(root, table)
    try:
        rows = _past_damage(spark, path)
    except AnalysisException:  # no file has a readable footer
        return first
    bad = ["damaged"] if first.status == "ok" else ["damaged", "no_rows"]
    files = file_report(spark, path).where(F.col("status").isin(bad))
    damaged = tuple(r.file for r in files.select("file").collect())  # any scan lists its files on the driver
    if not damaged:
        return first
    message = f"{len(damaged)} damaged files left out"
    frame = rows.where(~F.col("_metadata.file_path").isin(*damaged))
    count = frame.count()
    if not count:
        return SourceRead(source, table, "unreadable", None, 0, 0, message, damaged)
    return SourceRead(source, table, "ok", frame, count, len(frame.columns), message, damaged)


def read_sources(spark: SparkSession, root: str, sources: dict[str, str] | None = None) -> dict[str, SourceRead]:
    """Every named source without its damaged files."""
    return {name: read_undamaged(spark, root, name, table) for name, table in (sources or SOURCES).items()}


def choose_core(reads: dict[str, SourceRead]) -> SourceRead | None:
    """Core if it loaded with rows, else the fallback if it did; never both."""
    for name in ("core", "fallback"):
        r = reads.get(name)
        if r is not None and r.status == "ok":
            return r
    return None


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("column_count", T.IntegerType(), False),
        T.StructField("used_as_core", T.BooleanType(), False),
    ]
)


def source_status(spark: SparkSession, root: str, sources: dict[str, str] | None = None) -> DataFrame:
    """One row per named source: status, rows and columns as read, and which one serves as core."""
    reads = read_sources(spark, root, sources)
    core = choose_core(reads)
    rows = [
        (
            r.source,
            r.table_name,
            r.status,
            r.row_count,
            r.column_count,
            core is not None and r.source == core.source,
        )
        for r in reads.values()
    ]
    return spark.createDataFrame(rows, STATUS_SCHEMA)
