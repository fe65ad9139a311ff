"""Sharding by jump consistent hashing: stable keys to shards without a ring table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import running_total, stored

# Multiplier of the 64-bit linear congruential step that jump hashing draws from.
STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: the last jump target below ``shards``.

    With one shard more, a key either stays or moves to the new shard.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    live, target = np.arange(len(state)), np.zeros(len(state), np.int64)
    while live.size:
        shard[live] = target
        state[live] = state[live] * STEP + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = target < shards
        live, target = live[stays], target[stays]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; null keys share one shard."""
    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text", overhead: int = 8) -> DataFrame:
    """One row per document: its id, size, checksum, shard and place in the shard.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; ``slot`` numbers a
    shard's documents from 0 without gaps, by id; ``grown_shard`` is the shard
    if there were one more.  Only the key decides the shard, so rows that
    repeat a key (or lack one) share a shard and get slots of their own.  A
    null text has no bytes; an empty table gives an empty result.  Other
    columns are ignored.
    """
    key, text = docs[id_col], F.coalesce(docs[text_col], F.lit(""))
    placed = stored(docs.select(
        key.alias("doc_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard")))
    return running_total(placed, ["shard"], F.lit(1), ["doc_id", "text_crc32", "size"], "slot")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id",
                 tasks_per_shard: int = 1) -> None:
    """Write documents as Parquet below ``path/shard=N``, several files a shard if asked."""
    spread = F.pmod(F.xxhash64(F.lit(1), docs[id_col]), F.lit(tasks_per_shard))
    (docs.withColumn("shard", shard_of(docs[id_col], shards))
     .repartition(shards * tasks_per_shard, "shard", spread)
     .write.partitionBy("shard").parquet(path))
