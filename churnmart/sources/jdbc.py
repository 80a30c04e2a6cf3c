"""Relational databases as a sink and a source, through Spark's JDBC data source.

Writes append in parallel batches from every task; reads split a numeric or
date column into ranges so several tasks read at once. The URL, table and
connection properties come from the caller; nothing here starts a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnmart.schemas import STAGING
from churnmart.sources.warehouse import conform


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to ``table``, creating it when absent; each task sends its rows in batches."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    The bounds come from one small MIN/MAX query; rows outside them still
    land in the first or last range, so none are lost.
    """
    props = properties or {}
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(partitions))
        .load()
    )


def staging_roundtrip(spark: SparkSession, staging: DataFrame, url: str, table: str, partitions: int = 8, properties=None) -> DataFrame:
    """Append staging rows to a database table and read them back in parallel, with staging types.

    Databases that fold unquoted names to upper case return upper-case
    columns; they are lower-cased before the staging schema is applied.
    """
    append_rows(staging, url, table, properties)
    back = read_ranges(spark, url, table, "date_sk", partitions, properties)
    return conform(back.toDF(*[c.lower() for c in back.columns]), STAGING)
