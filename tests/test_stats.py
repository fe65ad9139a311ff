import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.operators.autocorr import autocorrelation


def pearson(x, y):
    pairs = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
    if len(pairs) < 2:
        return None
    xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
    sx, sy = xs - xs.mean(), ys - ys.mean()
    den = math.sqrt((sx * sx).sum() * (sy * sy).sum())
    return None if den == 0 else float((sx * sy).sum() / den)


def brute_acf(series, max_lag):
    return {lag: pearson(series[lag:], series[:len(series) - lag]) for lag in range(max_lag + 1)}


def run_acf(spark, rows, max_lag, block_rows):
    df = spark.createDataFrame(rows, "e int, t int, x double")
    out = autocorrelation(df, "e", [F.col("t")], F.floor(F.col("t") / 5), "x", max_lag, block_rows)
    return {(r.e, r.lag): r.r for r in out.collect()}


def test_autocorrelation_example(spark):
    series = [1, 3, 2, 5, 4, 8]
    rows = [(1, t, float(v)) for t, v in enumerate(series)] + [(2, t, 4.0) for t in range(6)]
    got = run_acf(spark, rows, 30, 4096)
    assert got[(1, 1)] == pytest.approx(0.343401, abs=1e-6)
    assert got[(1, 2)] == pytest.approx(0.995418, abs=1e-6)
    assert got[(1, 0)] == pytest.approx(1.0)
    assert got[(2, 1)] is None and got[(1, 29)] is None
    assert sum(1 for k in got if k[0] == 1) == 31


def test_autocorrelation_blocks_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    series = {}
    for e in range(3):
        vals = [None if rnd.random() < 0.1 else rnd.gauss(0, 1) + 0.1 * t for t in range(57)]
        series[e] = vals
        rows += [(e, t, v) for t, v in enumerate(vals)]
    got = run_acf(spark, rows, 6, 8)
    for e, vals in series.items():
        for lag, expect in brute_acf(vals, 6).items():
            if expect is None:
                assert got[(e, lag)] is None
            else:
                assert got[(e, lag)] == pytest.approx(expect, abs=1e-9)
