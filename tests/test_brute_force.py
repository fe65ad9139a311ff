"""Jobs without expected-result SQL, checked against brute-force pandas versions on real tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from dugout import jobs
from dugout.catalog import read_table


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def panel(spark, tables):
    return jobs.engagement_panel(spark, tables).toPandas()


@pytest.fixture(scope="module")
def players(spark, tables):
    return read_table(spark, tables, "players").toPandas()


def player_means(panel):
    return panel.groupby("playerId")[["target1", "target2", "target3", "target4"]].mean()


def test_distribution_summary(spark, tables, panel, players):
    got = {(r.target, r.position): r for r in jobs.distribution_summary(spark, tables).collect()}
    means = player_means(panel).join(players.set_index("playerId")["primaryPositionName"])
    expected_groups = 0
    for target in ("target1", "target2", "target3", "target4"):
        groups = [("ALL", means[target])] + [
            (pos, g[target]) for pos, g in means.groupby("primaryPositionName")]
        for pos, series in groups:
            v = np.sort(series.dropna().to_numpy())
            if len(v) == 0:
                continue
            expected_groups += 1
            row = got[(target, pos)]
            q1, med, q3 = np.quantile(v, [.25, .5, .75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            assert row.n == len(v)
            assert row.mean == pytest.approx(v.mean())
            assert (row.q1, row.median, row.q3) == pytest.approx((q1, med, q3))
            assert row.lower_whisker == pytest.approx(v[v >= lo].min())
            assert row.upper_whisker == pytest.approx(v[v <= hi].max())
            assert row.outliers == int(((v < lo) | (v > hi)).sum())
    assert len(got) == expected_groups


def test_distribution_density(spark, tables, panel):
    got = {(r.target, r.i): (r.x, r.density) for r in jobs.distribution_density(spark, tables).collect()}
    for target, col in player_means(panel).items():
        v = col.dropna().to_numpy()
        n, sd = len(v), v.std(ddof=1)
        q1, q3 = np.quantile(v, [.25, .75])
        spread = min(sd, (q3 - q1) / 1.34) or sd
        h = 0.9 * spread * n ** -0.2
        for i in range(50):
            x = v.min() + i * (v.max() - v.min()) / 49
            dens = np.exp(-((x - v) / h) ** 2 / 2).sum() / (n * h * math.sqrt(2 * math.pi))
            assert got[(target, i)][0] == pytest.approx(x)
            assert got[(target, i)][1] == pytest.approx(dens, rel=1e-9)


def test_autocorrelation_histogram(spark, tables):
    by_lag = jobs.autocorrelation_by_lag(spark, tables).toPandas()
    got = {(r.lag, r.bin): (r.bin_low, r.bin_high, r.players)
           for r in jobs.autocorrelation_histogram(spark, tables).collect()}
    assert len(got) == 600
    edges = [-1 + k / 10 for k in range(21)]
    for lag in range(1, 31):
        rs = by_lag[(by_lag.lag == lag)].r.dropna().to_numpy()
        counts = [0] * 20
        for r in rs:
            counts[min(max(sum(1 for e in edges[1:20] if r >= e), 0), 19)] += 1
        for b in range(1, 21):
            low, high, players = got[(lag, b)]
            assert (low, high) == pytest.approx((edges[b - 1], edges[b]))
            assert players == counts[b - 1]


def test_approximate_estimates(spark, tables, panel, players):
    teams = read_table(spark, tables, "teams").toPandas().set_index("id")["teamName"]
    named = panel.assign(rosterTeamName=panel.rosterTeamId.map(teams)).dropna(
        subset=["rosterTeamName", "year"])
    exact = named.groupby(["rosterTeamName", "year"]).playerId.nunique()
    est = {(r.rosterTeamName, r.year): r.players_est
           for r in jobs.approx_players_per_team_year(spark, tables).collect()}
    assert set(est) == set(exact.index)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n
    pos = panel.merge(players[["playerId", "primaryPositionName"]], on="playerId")
    pos = pos.dropna(subset=["primaryPositionName", "targetAvg"])
    for r in jobs.approx_target_quartiles(spark, tables).collect():
        v = np.sort(pos[pos.primaryPositionName == r.primaryPositionName].targetAvg.to_numpy())
        assert r.n == len(v)
        for p, q in ((.25, r.q1), (.5, r.median), (.75, r.q3)):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) > 0
            assert min(abs(k - p * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_roster_stint_runs(spark, tables):
    rosters = jobs.unpack_rosters(spark, tables).toPandas()
    got = jobs.roster_stint_runs(spark, tables).toPandas()
    assert len(got) == len(rosters)
    expected = []
    ordered = rosters.sort_values(["playerId", "dailyDataDate", "teamId", "statusCode"],
                                  na_position="first")
    for pid, g in ordered.groupby("playerId", dropna=False):
        prev, pos = None, 0
        for team, status in zip(g.teamId, g.statusCode):
            cur = (team, status)
            same = prev is not None and not any(pd.isna(x) for x in cur + prev) and cur == prev
            pos = pos + 1 if same else 1
            expected.append(pos)
            prev = cur
    assert sorted(expected) == sorted(got.runPosition.tolist())


def test_engagement_wide_keeps_panel_rows(spark, tables, panel):
    wide = jobs.engagement_wide(spark, tables)
    team_days = jobs.team_day_stats(spark, tables).toPandas()
    per_key = team_days.groupby(["date", "teamId"]).size()
    extra = sum(per_key.get((d, t), 1) - 1 for d, t in zip(panel.date, panel.gameTeamId)
                if not pd.isna(t))
    assert wide.count() == len(panel) + extra
    assert {"playerName", "rosterTeamName", "numGames", "winsTeam", "winPctTeam", "year"} <= set(
        wide.columns)
