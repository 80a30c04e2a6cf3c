"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: there is no
ring or table to store, and when shards are appended, only the share of rows
that the new shards need moves, all of it into them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.common import number_rows, read

SHARDS = 8


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    A key jumps ahead through the shard counts at which it would have moved,
    and stays at the last one below ``shards``.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.float64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; a null key counts as a key of its own."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy().view(np.uint64), shards), dtype="int32")

    return place(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, its place there, and its shard once one more is added.

    ``size`` is the text's UTF-8 length plus one for a separator; a null text
    counts as empty. Rows that repeat a ``doc_id`` go to the same shard and get
    places of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def shard_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    return shard_documents(read(spark, folder, "documents"))
