"""Surrogate keys: dense, increasing integers for new rows, without a global sort.

A window without partitioning (``row_number() over (order by ...)``) would send
every row to one task. Instead each row is tagged with its partition and its
position inside that partition, the per-partition counts (one small row per
partition) become offsets, and a broadcast join of those offsets numbers the
rows. Keys continue after the stored maximum, so stored keys never change.

The tags are stored with the rows before they are counted: in a table of the
scratch folder, or in a reliable checkpoint. Splits that change between two
jobs, or a task that runs again, then cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.session import checkpoint_dir

_PID, _POS = "_part", "_pos"


def stable_order(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition by the ordering columns and sort inside each partition.

    For a unique ordering this fixes which row lands where, whatever the input order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *order).sortWithinPartitions(*order)


def tag_positions(df: DataFrame) -> DataFrame:
    """Add the partition index and the row's position within its partition."""
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return df.withColumns({_PID: pid, _POS: pos})


def partition_offsets(tagged: DataFrame, start: int) -> DataFrame:
    """Per partition: the key before its first row's. One row per partition, so bounded by the plan."""
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("count").over(before), F.lit(0)) + F.lit(start)
    return tagged.groupBy(_PID).count().select(_PID, base.cast("long").alias("_base"))


def assign_keys(tagged: DataFrame, key: str, start: int) -> DataFrame:
    """Number tagged rows start+1, start+2, ... in (partition, position) order.

    The tags must be stored with the rows, so that counting and numbering see the same ones.
    """
    numbered = tagged.join(F.broadcast(partition_offsets(tagged, start)), _PID)
    return numbered.withColumn(key, F.col("_base") + F.col(_POS) + 1).drop(_PID, _POS, "_base")


def number_new_rows(df: DataFrame, key: str, order: list[str], start: int, checkpoint: bool = True) -> DataFrame:
    """Keys start+1.. for new members that are unique on ``order``.

    The members are placed deterministically and checkpointed to reliable
    storage (``spark.checkpoint.dir``) so that counting and numbering see the
    same rows, and a later write does not recompute them against changed tables.
    """
    tagged = tag_positions(stable_order(df, order))
    if checkpoint:
        checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    return assign_keys(tagged, key, start)


def stored_max(stored: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table."""
    value = stored.agg(F.max(key)).first()[0]
    return int(value or 0)
