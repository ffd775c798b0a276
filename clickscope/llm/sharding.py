"""Stable assignment of rows to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone (Lamping and
Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014): there is no
table of shards, and one more shard takes over only its own share of the keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1_000_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards - 1``."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    jump, moving = np.zeros(len(keys), np.int64), np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key, shards: int):
    """Column with the jump-hash shard of ``key``; equal keys, null included, share a shard."""
    @F.pandas_udf("int")
    def assign(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return assign(F.xxhash64(key))


def shard_rows(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 length plus 1, ``grown_shard`` the shard if there
    were one more. ``slot`` numbers a shard's rows from 0 without gaps: rows are
    numbered inside hashed blocks of about a million rows, and blocks start where
    the earlier ones end, so no task sorts a whole shard. Null texts count as
    empty; rows with equal or null ids share a shard and get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    blocks = max(1, docs.count() // (shards * ROWS_PER_BLOCK) + 1)
    rows = rows.select("*", shard_of(F.col("doc_id"), shards).alias("shard"),
                       shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
                       F.pmod(F.xxhash64("text_crc32", "doc_id", "size"), F.lit(blocks)).alias("block"))
    counts = rows.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(inside)).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"),
                    "grown_shard"))
