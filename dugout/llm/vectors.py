"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import connected_components, merge_sets, stored
from dugout.operators.numbering import serial_numbers

STRIP = 512


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very small or large numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sums of (1, x)(1, x)' over unit vectors, which add up over tasks."""
    sums = np.zeros((size + 1, size + 1))
    for batch in filter(len, batches):
        x = np.column_stack([np.ones(len(batch)), _matrix(batch["vector"])])
        sums += x.T @ x
    yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "value"])


def principal_axes(vectors: DataFrame, size: int, axes: int) -> np.ndarray:
    """The leading principal axes of all unit vectors, one a column."""
    sums = np.zeros((size + 1, size + 1))
    cells = vectors.select("vector").mapInArrow(lambda it: _moments(it, size), "cell long, value double")
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        sums.flat[cell] = value
    n = max(sums[0, 0], 1)
    return np.linalg.eigh(sums[1:, 1:] / n - np.outer(sums[0, 1:], sums[0, 1:]) / n**2)[1][:, ::-1][:, :axes]


def _apart(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> np.ndarray:
    """Squared distance between boxes; no two of their points are nearer."""
    return np.square(np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))).sum(-1)


def _join_blocks(batches: Iterator[pa.RecordBatch], axes: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, the vectors that have links in it: how many, and the least one linked to them.

    Strips of a block whose boxes are too far apart are skipped; in the others
    single precision finds the candidates and double precision decides.
    """
    reach = 2 - 2 * least + 1e-9
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch[name][row].values for name in ("ids", "copies", "vectors", "ids_b", "copies_b", "vectors_b")}
            same = batch["a"][row].as_py() == batch["b"][row].as_py()
            a, b = _matrix(one["vectors"]), _matrix(one["vectors_b"])
            ids = pa.concat_arrays([one["ids"], one["ids_b"]])
            copies = np.concatenate([one["copies"].to_numpy(), one["copies_b"].to_numpy()])
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            near, narrow = a.astype(np.float32), b.astype(np.float32)
            place_a, place_b = a @ axes, b @ axes
            for s in range(0, len(a), STRIP):
                for t in range(s if same else 0, len(b), STRIP):
                    p, q = place_a[s:s + STRIP], place_b[t:t + STRIP]
                    if _apart(p.min(0), p.max(0), q.min(0), q.max(0)) > reach:
                        continue
                    i, j = np.nonzero(near[s:s + STRIP] @ narrow[t:t + STRIP].T >= least - 1e-4)
                    i, j = i + s, j + t
                    if same:
                        i, j = i[i < j], j[i < j]
                    linked = np.einsum("ij,ij->i", a[i], b[j]) >= least
                    i, j = i[linked], j[linked] + (0 if same else len(a))
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    merge_sets(root, i, j)
            found = np.nonzero(links)[0]
            yield pa.record_batch([ids.take(pa.array(found)), links[found], ids.take(pa.array(root[found]))],
                                  ["id", "links", "root"])


def _pack(block: pa.Table) -> pa.Table:
    """A block as one row: its ids, numbers of copies and vectors."""
    whole = [pa.ListArray.from_arrays([0, block.num_rows], block[name].combine_chunks())
             for name in ("id", "copies", "vector")]
    return pa.table([block["block"].slice(0, 1), *whole], ["block", "ids", "copies", "vectors"])


def _near_blocks(boxes: DataFrame, blocks: int, axes: int, reach: float, fan: int = 3) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose boxes are near enough for a link.

    Starts from the whole sequence and splits both intervals of every pair
    that is near enough into eight, down to single blocks.
    """
    gap = F.aggregate(F.zip_with(
        F.zip_with("low", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x * x)
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "up_a long, up_b long")
    for level in range(math.ceil(max(blocks - 1, 1).bit_length() / fan) - 1, -1, -1):
        number = F.shiftright("block", fan * level)
        nodes = boxes.groupBy(number.alias("node")).agg(
            F.array(*[F.min(F.col("low")[i]) for i in range(axes)]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in range(axes)]).alias("high"))
        a = nodes.select(F.shiftright("node", fan).alias("up_a"), F.col("node").alias("a"), "low", "high")
        b = nodes.select(F.shiftright("node", fan).alias("up_b"), F.col("node").alias("b"),
                         F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        near = pairs.join(a, "up_a").join(b, "up_b").where((F.col("a") <= F.col("b")) & (gap <= reach))
        pairs = near.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    return pairs.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))


def _links(rows: DataFrame, size: int, least: float, axes: int, block_rows: int) -> DataFrame:
    """``id, n_links, component_id`` of stored ``rows(id, vector)`` whose vectors all have ``size`` components."""
    kind = dict(rows.dtypes)["id"]
    distinct = stored(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))

    basis, width = principal_axes(distinct, size, axes), math.sqrt(2 - 2 * least)

    @F.pandas_udf("array<double>")
    def place(vector: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(pa.array(vector, pa.list_(pa.float64()))) @ basis))

    placed = distinct.withColumn("place", place("vector"))
    cells = [F.floor(F.col("place")[i] / width) for i in range(axes)]
    laid = serial_numbers(placed, [*cells, F.col("place")[0], F.col("id")], "number").withColumn(
        "block", F.floor((F.col("number") - 1) / block_rows))
    boxes = stored(laid.groupBy("block").agg(
        F.array(*[F.min(F.col("place")[i]) for i in range(axes)]).alias("low"),
        F.array(*[F.max(F.col("place")[i]) for i in range(axes)]).alias("high")))
    last = boxes.agg(F.max("block")).first()[0]
    pairs = _near_blocks(boxes, 0 if last is None else last + 1, axes, 2 - 2 * least + 1e-9)

    number = dict(rows.dtypes)["vector"]
    packed = stored(laid.select("block", "id", "copies", "vector").groupBy("block").applyInArrow(
        _pack, f"block long, ids array<{kind}>, copies array<long>, vectors array<{number}>"))
    pairs = stored(pairs)
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    first = pairs.join(packed, F.col("a") == F.col("block")).drop("block").repartition(tasks, "a", "b")
    second = (pairs.join(packed, F.col("b") == F.col("block"))
              .select("a", "b", *[F.col(c).alias(f"{c}_b") for c in ("ids", "copies", "vectors")])
              .repartition(tasks, "a", "b"))
    both = first.join(second, ["a", "b"])
    joined = stored(both.mapInArrow(lambda it: _join_blocks(it, basis, least), f"id {kind}, links long, root {kind}"))

    counts = joined.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(joined.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (distinct.join(counts, "id", "left").join(classes, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return rows.join(known, "vector").select("id", "n_links", "component_id")


def near_vectors(table: DataFrame, least: float = 0.9, axes: int = 8, block_rows: int = 8192,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors are linked if their cosine, in double precision, is ``least`` or
    more.  ``n_links`` counts the other rows a vector is linked with;
    ``component_id`` is the smallest id that links reach.

    On unit vectors a cosine is a distance.  They are laid out in the order of
    grid cells of that width on their leading principal axes and cut into
    blocks of ``block_rows``; intervals of blocks are compared, and split,
    only while their boxes are near enough.  Equal vectors are joined as one
    and counted.  A block pair returns counts and sets, never its pairs.
    Where the principal axes don't separate the vectors, most blocks are near
    each other, and the work grows with the square of their number.

    Only vectors of equal length are compared, in a join for each length.
    Vectors link with nothing if they are null, empty or zero, hold null or
    non-finite components, or have no id.
    """
    value = table[vector_col]
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table[id_col].isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(value, lambda x: x != 0)
    rows = stored(table.select(table[id_col].alias("id"), F.when(usable, value).alias("vector"),
                               F.when(usable, F.size(value)).alias("size")))
    several = rows.where("size is not null").groupBy("size").count().where("count > 1").orderBy("size").collect()
    sizes = [row["size"] for row in several]
    alone = rows.where(~F.coalesce(F.col("size").isin(sizes), F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = [_links(rows.where(F.col("size") == size), size, least, min(axes, size), block_rows) for size in sizes]
    return (reduce(DataFrame.unionByName, linked, alone)
            .select(F.col("id").alias("vec_id"), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
