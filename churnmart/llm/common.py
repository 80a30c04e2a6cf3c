"""Reading, storing and numbering rows: what the text operators share."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import churnmart
from churnmart.session import scratch_path, ship_package

# Text bytes that a Python worker handles at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20
# Labelled documents that a classifier is fitted on at most.
FIT_DOCUMENTS = 20_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark, churnmart)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared scratch folder and read back, by tasks that know this package.

    Later steps then start from files that no lost executor can take along.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    ship_package(spark, churnmart)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added to those that ``df`` has a column of in any letter case."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    Its cleaner removes them once the driver's garbage is collected; asking for
    that between the steps keeps the shuffle files of only one step on disk.
    """
    for _ in range(2):  # the first round frees the plans, the second the shuffles that they held
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, by any number of tasks.

    Rows are dealt to buckets by a hash of ``order``, numbered within a bucket,
    and shifted by the rows in the group's earlier buckets. A group with most of
    the rows is thus numbered in parallel. Only rows equal in ``order`` can
    swap numbers when a task is repeated.
    """
    buckets = max(256, df.count() // 100_000)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .count()
        .select(
            F.col(group).alias("_group"),
            F.col("_bucket").alias("_from"),
            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
        )
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        dealt.withColumn(name, within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_from")))
        .withColumn(name, F.col(name).cast("long") - 1 + F.col("_start"))
        .drop("_bucket", "_group", "_from", "_start")
    )


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches so that each part holds about SLICE_BYTES of text; gives the texts as UTF-8."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        start = size = 0
        part: list[bytes | None] = []
        for i in range(len(texts)):
            value = texts[i].as_py()
            part.append(value)
            size += len(value or b"")
            if size >= SLICE_BYTES:
                yield batch.slice(start, i + 1 - start), part
                start, size, part = i + 1, 0, []
        if part:
            yield batch.slice(start), part


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """Documents to fit a classifier on: text and label of at most ``limit`` labelled rows.

    Held-out documents and null labels are left out. Beyond the limit, the rows
    are those whose ids have the smallest hashes. Repeated texts count once, with
    their largest label, so that copies add no weight.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))  # at most `limit` ids
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
