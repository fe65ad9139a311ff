"""Helpers shared by the corpus operators: stored tables, key filters, running sums, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.session import checkpoint_root, scratch_path

# bitmap_construct_agg packs this many positions into one binary value.
BITS_PER_ROW = 32768
FILTER_BITS = 1 << 23
# So many links, about 16 MB, are connected by one task.
LINKS_AT_ONCE = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table in the shared checkpoint folder.

    Unlike with ``stored``, a reader of a few columns reads only these, and Spark
    knows the table's size.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def key_filter(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """A bitmap of the hashed 64-bit ``key`` values, at most ``bits / 32768`` rows of 4 KB.

    Its size is fixed whatever the number of keys, so it may always be
    broadcast.  Once it fills up it lets more rows through; it never loses one.
    """
    position = F.pmod(F.col(key), F.lit(bits))
    return (keys.select(F.expr(f"pmod({key}, {bits}) div {BITS_PER_ROW}").alias("_bucket"),
                        (position % BITS_PER_ROW).alias("_bit"))
            .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))


def with_membership(df: DataFrame, key: str, keys: DataFrame, flag: str,
                    bits: int = FILTER_BITS) -> DataFrame:
    """Add ``flag``: false only where ``key`` is certainly not among those of ``key_filter``."""
    byte = F.expr(f"substring(_bits, int(pmod({key}, {BITS_PER_ROW}) div 8) + 1, 1)")
    bit = F.expr(f"int(pmod({key}, 8))")
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), bit) == 1
    return (df.withColumn("_bucket", F.expr(f"pmod({key}, {bits}) div {BITS_PER_ROW}"))
            .join(F.broadcast(keys), "_bucket", "left")
            .withColumn(flag, F.coalesce(is_set, F.lit(False)))
            .drop("_bucket", "_bits"))


def without_ids(df: DataFrame, id_col: str, gone: DataFrame) -> DataFrame:
    """The rows whose id is not in the first column of ``gone``; null ids stay.

    Only rows that may have to go are shuffled.
    """
    gone = gone.select(gone[gone.columns[0]].alias("_gone")).distinct()
    hashed = gone.select(F.xxhash64("_gone").alias("_key"))
    marked = with_membership(df.withColumn("_key", F.xxhash64(id_col)), "_key",
                             key_filter(hashed, "_key"), "_maybe").drop("_key")
    left = marked.where("_maybe").join(gone, F.col(id_col) == F.col("_gone"), "left_anti")
    return marked.where("not _maybe").unionByName(left).drop("_maybe")


def running_total(rows: DataFrame, keys: list[str], value: Column, order: list[str],
                  out: str, rows_per_block: int = 20_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows with the same ``keys``.

    Rows are dealt into blocks by a hash of the ``order`` columns, which must
    tell rows apart up to interchangeable ones; sums run inside each block and
    start from the totals of the blocks before it.  So a key with most of the
    rows is spread over many tasks, and the numbering depends on the data alone.
    ``rows`` is read several times and should be a stored table; key columns hold no nulls.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    rows = (rows.withColumn("_value", value.cast("long"))
            .withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks))))
    before = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "_block").agg(F.sum("_value").alias("_total"))
              .select(*keys, "_block",
                      F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)).alias("_start")))
    return (rows.withColumn("_before", F.coalesce(F.sum("_value").over(before), F.lit(0)))
            .join(starts, [*keys, "_block"])
            .withColumn(out, F.col("_start") + F.col("_before"))
            .drop("_value", "_block", "_start", "_before"))


def merge_sets(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i`` and ``j``, pairwise; ``root`` names each member's set by its least member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(above := root[root], root):
            root[:] = above


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch([[], []], ["u", "v"])])
    ends = np.concatenate([links[c].to_numpy() for c in ("u", "v")])
    if len(ends):
        ids, number = np.unique(ends, return_inverse=True)
        root = np.arange(len(ids))
        merge_sets(root, *number.reshape(2, -1))
        yield pa.record_batch([pa.array(ids), pa.array(ids[root])], ["id", "component"])


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``; component is its smallest reachable id.

    Alternating star contraction: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones, until only stars around the
    smallest ids remain.  Each step is an aggregate and a join over the links,
    so a hub with most links is no single task.  No more than ``at_once`` links
    are left to one task, which needs no further steps.
    Links with a null end or to the id itself connect nothing.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct())
    state = _fingerprint(edges)
    while state[0] > at_once:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(smallest, "u").where("v <> m")
                       .select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(smallest.select("u", F.col("m").alias("v")))
                       .distinct())
        last, state = state, _fingerprint(edges)
        if state == last:
            return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")))
                    .distinct())
    kind = dict(edges.dtypes)["u"]
    return stored(edges.coalesce(1).mapInArrow(_connect, f"id {kind}, component {kind}"))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free checksum of them."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1] or 0
