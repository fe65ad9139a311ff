"""Approximate nearest neighbours: partitions learned from a neighbour graph, and a classifier that finds them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.common import written

MOST_PARTS = 256
STRIP = 256


class Router(NamedTuple):
    """A softmax classifier from unit vectors to partitions, and to how many of them a search goes."""

    weights: np.ndarray
    probes: int

    def scores(self, units: np.ndarray) -> np.ndarray:
        return units @ self.weights[:-1] + self.weights[-1]


def unit_rows(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very small or large numbers stay finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def neighbour_graph(units: np.ndarray, others: np.ndarray, k: int, skip_self: bool) -> np.ndarray:
    """The ``k`` nearest of ``others`` for each row of ``units``."""
    near = np.empty((len(units), k), np.int64)
    for start in range(0, len(units), STRIP):
        cosine = units[start:start + STRIP] @ others.T
        if skip_self:
            cosine[np.arange(len(cosine)), start + np.arange(len(cosine))] = -np.inf
        near[start:start + STRIP] = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(near: np.ndarray, parts: int, order: np.ndarray, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` of nearly equal size with few edges between them.

    Begins with equal intervals of ``order``.  In each round every node wants to
    be where most of its neighbours are; the ones that gain most move first,
    as long as a part holds no more than ``slack`` times its share.
    """
    count = len(near)
    part = np.empty(count, np.int64)
    part[order] = np.arange(count) * parts // count
    room = int(np.ceil(slack * count / parts))
    both = np.concatenate([near.ravel(), np.repeat(np.arange(count), near.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(count), near.shape[1]), near.ravel()])
    for _ in range(rounds):
        edges = np.zeros((count, parts))
        np.add.at(edges, (ends, part[both]), 1)
        wish = edges.argmax(1)
        gain = edges[np.arange(count), wish] - edges[np.arange(count), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[wish[node]] < room:
                sizes[part[node]] -= 1
                sizes[wish[node]] += 1
                part[node] = wish[node]
                moved += 1
        if not moved:
            break
    return part


def train(units: np.ndarray, wanted: np.ndarray, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Softmax regression on the share of each row's neighbours in each partition, by Adam on all rows."""
    x = np.column_stack([units, np.ones(len(units))])
    weights = np.zeros((x.shape[1], wanted.shape[1]))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = x @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        slope = x.T @ (p / p.sum(1, keepdims=True) - wanted) / len(x)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
    return weights


def learn_partitions(units: np.ndarray, parts: int, k: int, recall: float, graph_edges: int = 10) -> Router:
    """Fit a router to a sample of unit vectors.

    The sample's neighbour graph is cut into balanced partitions and the
    classifier learns where a vector's neighbours are.  A fifth of the sample is held
    out and searched for: ``probes`` is the least number of partitions that
    together hold the share ``recall`` of its ``k`` nearest neighbours.  In the
    whole table neighbours are nearer than in a sample and found more easily.
    """
    held = max(1, len(units) // 5)
    tests, rest = units[:held], units[held:]
    edges = min(graph_edges, len(rest) - 1)
    if parts < 2 or edges < 1:
        return Router(np.zeros((units.shape[1] + 1, 1)), 1)
    near = neighbour_graph(rest, rest, edges, skip_self=True)
    main = np.linalg.eigh(rest.T @ rest)[1][:, -1]
    part = balanced_parts(near, parts, np.argsort(rest @ main, kind="stable"))
    wanted = np.zeros((len(rest), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(rest)), edges + 1), part[np.column_stack([np.arange(len(rest)), near])].ravel()),
              1 / (edges + 1))
    router = Router(train(rest, wanted), parts)
    home = router.scores(rest).argmax(1)
    order = np.argsort(-router.scores(tests), axis=1)
    found = neighbour_graph(tests, rest, min(k, len(rest)), skip_self=False)
    turn = np.argsort(order, axis=1)[np.arange(held)[:, None], home[found]]
    reached = np.cumsum(np.bincount(turn.ravel(), minlength=parts)) / turn.size
    return router._replace(probes=int(np.searchsorted(reached, recall)) + 1)


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of a block of rows for each of a block of queries; ties go to smaller ids."""
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(rows):
        return pa.table([queries["id"].slice(0, 0), queries["id"].slice(0, 0), pa.array([], pa.float64())], names)
    queries, rows = queries.combine_chunks(), rows.combine_chunks()
    asked, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    a, b = unit_rows(queries["vector"].chunk(0)), unit_rows(rows["vector"].chunk(0))
    found = []
    for start in range(0, len(a), STRIP):
        cosine = a[start:start + STRIP] @ b.T
        cosine[asked[start:start + STRIP, None] == ids] = -np.inf
        least = np.partition(cosine, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(cosine), -2.0)
        # A product of matrices may round equal vectors differently; the score is summed row by row.
        i, j = np.nonzero(cosine >= np.maximum(least - 1e-9, -2.0)[:, None])
        score = (a[start + i] * b[j]).sum(1)
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        best = place < k
        found.append((asked[start + i[best]], ids[j[best]], score[best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names)


def _nearest(rows: DataFrame, asked: Column, k: int, recall: float, sample: int, block_rows: int) -> DataFrame:
    """``query_id, vec_id, score`` among ``rows(id, vector)`` whose vectors all have ``size`` components."""
    # Of equal vectors, no more than the k + 1 smallest ids can be among the k nearest of any query.
    by_vector = Window.partitionBy("vector").orderBy("id")
    several = rows.withColumn("_turn", F.row_number().over(by_vector)).where(F.col("_turn") <= k + 1)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    parts = min(MOST_PARTS, max(1, round(rows.count() ** 0.5 / 4)))
    router = learn_partitions(unit_rows(chosen["vector"].combine_chunks()), parts, k, recall)
    parts = router.weights.shape[1]

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column("part", pa.array(router.scores(unit_rows(batch["vector"])).argmax(1)))

    kinds = dict(rows.dtypes)
    layout = f"id {kinds['id']}, vector {kinds['vector']}"
    indexed = written(several.select("id", "vector").mapInArrow(home, f"{layout}, part long"))
    sizes = np.zeros(parts, np.int64)
    for part, count in indexed.groupBy("part").count().collect():  # one row for each partition
        sizes[part] = count

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query, once for each partition to search: at least as many as hold k rows besides its own."""
        for batch in filter(len, batches):
            order = np.argsort(-router.scores(unit_rows(batch["vector"])), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            query, turn = np.nonzero((np.arange(parts) < router.probes) | (before <= k))
            yield batch.take(pa.array(query)).append_column("part", pa.array(order[query, turn]))

    queries = written(rows.where(asked).select("id", "vector").mapInArrow(route, f"{layout}, part long"))
    wanted = np.zeros(parts, np.int64)
    for part, count in queries.groupBy("part").count().collect():
        wanted[part] = count

    def blocks(counts: np.ndarray) -> Column:
        return F.get(F.lit([int(-(-n // block_rows)) or 1 for n in counts]), F.col("part").cast("int"))

    def dealt(table: DataFrame, own: str, own_counts: np.ndarray, other: str, other_counts: np.ndarray) -> DataFrame:
        """Cut each partition into blocks, and give a block to every block of the other side."""
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), blocks(own_counts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), blocks(other_counts) - 1))))

    cell = ["part", "_block", "_queries"]
    found = (dealt(queries, "_queries", wanted, "_block", sizes).groupBy(*cell)
             .cogroup(dealt(indexed, "_block", sizes, "_queries", wanted).groupBy(*cell))
             .applyInArrow(lambda a, b: _search(a, b, k), f"query_id {kinds['id']}, vec_id {kinds['id']}, score double"))
    return found


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 5, recall: float = 0.97, sample: int = 8192,
                       block_rows: int = 32_768, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows found nearest to each row for which ``queries`` holds.

    Nearness is the cosine, in double precision; a row is no neighbour of its
    own, and of equally near ones the smaller id comes first.

    The partitions are learned from a sample of ``sample`` rows, a random but
    repeatable choice: see ``learn_partitions``.  Every row is put into the
    partition that the classifier finds most probable, and each query searches
    the most probable ones exactly.  How many depends on ``recall``, the share
    of neighbours to find.  Vectors without any structure need nearly all
    partitions.  Queries and partitions meet in blocks of ``block_rows``.

    Vectors that are null, empty or zero or hold null or non-finite components
    take no part, nor do null ids.  Only vectors of equal length are compared,
    with an index for each length.  Of rows that repeat an id the one with the
    smallest vector counts.
    """
    value = table[vector_col]
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table[id_col].isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(value, lambda x: x != 0)
    rows = written(table.where(usable).select(table[id_col].alias("id"), value.alias("vector"), queries.alias("asked"))
                   .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
                   .withColumn("size", F.size("vector")))
    sizes = [r["size"] for r in rows.groupBy("size").count().where("count > 1").orderBy("size").collect()]
    found = [_nearest(rows.where(F.col("size") == size), F.col("asked"), k, recall, sample, block_rows) for size in sizes]
    nothing = rows.where("false").select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (reduce(DataFrame.unionByName, found, nothing).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
