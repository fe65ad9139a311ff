import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm.neighbours import balanced_parts, learn_partitions, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, k, every):
    """Query, rank and neighbour of usable rows with the nearest first, ties to smaller ids."""
    good = {i: np.array(v, np.float64) for i, v, *_ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    result = {}
    for i, v in good.items():
        if i % every == 0:
            near = sorted((-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 12), j)
                          for j, w in good.items() if j != i and len(w) == len(v))
            result |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(near[:k], 1)}
    return result


def search(df, every, **settings):
    found = nearest_neighbours(df, F.col("vec_id") % every == 0, **settings)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}


@pytest.mark.parametrize("clusters", [30, 1])
def test_finds_nearly_all_true_neighbours(spark, clusters):
    # Made-up vectors: in narrow clusters, and without any structure.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(clusters, 16)) * (clusters > 1)
    vectors = centres[rng.integers(clusters, size=3000)] + rng.normal(size=(3000, 16)) * (0.2 if clusters > 1 else 1)
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors.astype(np.float32))]
    got, want = search(spark.createDataFrame(rows, SCHEMA), 20, block_rows=200), brute_force(rows, 5, 20)
    assert got.keys() == want.keys()
    same = {(q, j) for (q, _), (j, _) in got.items()} & {(q, j) for (q, _), (j, _) in want.items()}
    assert len(same) / len(want) >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    # Made-up rows: many copies of one vector, null, zero and non-finite ones, another length, repeated rows.
    rows = [(i, [1.0, 2.0, 2.0], 1, None) for i in range(100, 0, -1)]
    rows += [(i, [float(i), 1.0, 0.5], 1, "x") for i in range(200, 230)]
    rows += [(300, None, None, None), (301, [0.0] * 3, 1, "x"), (302, [1.0, None, 2.0], 1, "x"), (303, [float("nan"), 1.0, 1.0], 1, "x"),
             (304, [float("inf"), 1.0, 1.0], 1, "x"), (None, [1.0, 2.0, 2.0], 1, "x"), (310, [1.0, 2.0], 1, "x"), (320, [2.0, 1.0], 1, "x"),
             (330, [], 1, "x"), (340, [5.0], 1, "x"), (200, [200.0, 1.0, 0.5], 1, "x")]
    got, want = search(spark.createDataFrame(rows, SCHEMA), 10, recall=1.0), brute_force(rows, 5, 10)
    assert {key: j for key, (j, _) in got.items()} == {key: j for key, (j, _) in want.items()}
    assert all(abs(score - want[key][1]) < 1e-9 for key, (_, score) in got.items())


def test_empty_table(spark):
    assert search(spark.createDataFrame([], SCHEMA), 10) == {}


def test_partitions_follow_the_graph_and_need_few_probes():
    # Four made-up groups, far apart.
    rng = np.random.default_rng(5)
    group = np.repeat(np.arange(4), 100)
    near = np.array([rng.choice(np.nonzero(group == g)[0], 6, replace=False) for g in group])
    part = balanced_parts(near, 4, np.arange(400))
    assert np.bincount(part).max() <= 110
    assert all(len(np.unique(part[group == g])) == 1 for g in range(4))
    units = np.eye(8)[rng.integers(8, size=2000)] + rng.normal(size=(2000, 8)) * 0.05
    assert learn_partitions(units / np.linalg.norm(units, axis=1, keepdims=True), 8, 5, 0.97).probes <= 3
