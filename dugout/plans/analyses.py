"""Analyses of the engagement panel.

Each function returns the table behind one finding or chart of the study:
seasonality, the game-day effect, decay after a game, rankings of players and
teams, concentration of engagement inside a team, profiles by game statistics,
player baselines and autocorrelation.  NULL group keys are left out of every
grouped profile.

All grouping is done with partial (map-side) aggregation; rankings use
``orderBy().limit()`` (a top-k per partition merged at the end) or a ranking
window partitioned by the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions.columns import (
    month_bucket, month_start, pearson_from_moments, row_mean, safe_ratio, to_date_iso,
    underscore_label, whole_years_between,
)
from dugout.operators.autocorr import autocorrelation
from dugout.operators.distribution import box_statistics, exact_quantiles, gaussian_kde, histogram

def _avg_target() -> Column:
    return F.avg("targetAvg").alias("avg_target")


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


FIVE_SERIES = (*schemas.TARGETS, "targetAvg")


# --- helpers ------------------------------------------------------------------


def grouped_profile(rows: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Aggregate per non-NULL key combination."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return rows.where(cond).groupBy(*keys).agg(*aggs)


def with_roster_team_name(panel: DataFrame, teams: DataFrame) -> DataFrame:
    names = teams.select(F.col("id").alias("rosterTeamId"), F.col("teamName").alias("rosterTeamName"))
    return panel.join(names, "rosterTeamId", "left")


def with_team_days(panel: DataFrame, team_days: DataFrame) -> DataFrame:
    """Panel rows repeated per team-day row of the player's game team (kept once if none)."""
    stats = team_days.withColumnRenamed("teamId", "gameTeamId")
    return panel.join(stats, ["date", "gameTeamId"], "left")


def game_day_rows(panel: DataFrame, day_stats: DataFrame, team_days: DataFrame) -> DataFrame:
    """Panel rows with the player's day statistics and the game team's day statistics."""
    stats = day_stats.drop("gameTeamId")
    return with_team_days(panel.join(stats, ["date", "playerId"], "left"), team_days)


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a top-k, not a full sort)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# --- daily and monthly means ---------------------------------------------------


def daily_target_means(panel: DataFrame) -> DataFrame:
    return panel.groupBy("date").agg(*[F.avg(c).alias(c) for c in FIVE_SERIES])


def monthly_seasonality(panel: DataFrame) -> DataFrame:
    return grouped_profile(panel, ["month"], *[F.avg(c).alias(c) for c in schemas.TARGETS])


def target_correlation_matrix(daily_means: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of the five daily mean series (25 rows)."""
    series = list(FIVE_SERIES)
    aggs = []
    for i, a in enumerate(series):
        for b in series[i:]:
            x, y = F.col(a), F.col(b)
            aggs += [F.regr_sxy(y, x).alias(f"sxy_{a}_{b}"), F.regr_sxx(y, x).alias(f"sxx_{a}_{b}"),
                     F.regr_syy(y, x).alias(f"syy_{a}_{b}"), F.regr_count(y, x).alias(f"n_{a}_{b}")]
    moments = daily_means.agg(*aggs)
    cells = []
    for i, a in enumerate(series):
        for j, b in enumerate(series):
            p, q = (a, b) if i <= j else (b, a)
            sxy, sxx, syy, n = (F.col(f"{m}_{p}_{q}") for m in ("sxy", "sxx", "syy", "n"))
            r = pearson_from_moments(sxy, sxx, syy, n)
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return moments.select(F.inline(F.array(*cells)))


def target_pairs(daily_means: DataFrame) -> DataFrame:
    """Daily (x, y) points for the six unordered target pairs."""
    t = list(schemas.TARGETS)
    points = [F.struct(F.lit(f"{a}_{b}").alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
              for i, a in enumerate(t) for b in t[i + 1:]]
    return daily_means.select("date", F.inline(F.array(*points)))


def player_target_means(panel: DataFrame) -> DataFrame:
    return panel.groupBy("playerId").agg(*[F.avg(c).alias(c) for c in schemas.TARGETS])


def _long_player_means(panel: DataFrame) -> DataFrame:
    means = player_target_means(panel)
    stacked = means.select("playerId", F.inline(F.array(
        *[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in schemas.TARGETS])))
    return stacked.where(F.col("value").isNotNull())


def distribution_summary(panel: DataFrame, players: DataFrame) -> DataFrame:
    """Box statistics of per-player target means, for all players and per position."""
    values = _long_player_means(panel)
    positions = players.select("playerId", "primaryPositionName")
    with_pos = values.join(positions, "playerId", "left")
    grouped = with_pos.select(
        "target", "value",
        F.explode(F.array_compact(F.array(F.lit("ALL"), F.col("primaryPositionName")))).alias("position"))
    return box_statistics(grouped, ["target", "position"], "value")


def distribution_density(panel: DataFrame, points: int = 50) -> DataFrame:
    return gaussian_kde(_long_player_means(panel), "target", "value", points)


# --- game days and rest -------------------------------------------------------


def gameday_effect(panel: DataFrame) -> DataFrame:
    return panel.groupBy("gameday").agg(_avg_target(), _rows())


def engagement_decay(panel: DataFrame) -> DataFrame:
    """Mean engagement and distinct players per number of rows since the last game."""
    return panel.groupBy("daysSinceLastGame").agg(
        _avg_target(), F.count_distinct("playerId").alias("players"))


def rest_day_counts(panel: DataFrame, max_days: int = 10) -> DataFrame:
    return (panel.where(F.col("daysSinceLastGame") <= max_days)
            .groupBy("daysSinceLastGame").agg(_rows()))


def top_inactive_players(panel: DataFrame, players: DataFrame, threshold: int = 1000,
                         k: int = 10) -> DataFrame:
    """The k player names with the highest mean engagement far from their last game."""
    names = players.select("playerId", "playerName")
    rows = (panel.where(F.col("daysSinceLastGame") >= threshold)
            .join(names, "playerId", "inner").where(F.col("playerName").isNotNull()))
    means = rows.groupBy("playerName").agg(_avg_target())
    ranked = top_k(means, k, [F.col("avg_target").desc_nulls_last(), F.col("playerName").asc()])
    return ranked.select(F.col("rank").cast("int"), "playerName", "avg_target")


def teams_per_year(panel: DataFrame, teams: DataFrame) -> DataFrame:
    named = with_roster_team_name(panel, teams)
    return named.groupBy("year").agg(F.count_distinct("rosterTeamName").alias("teams"))


# --- player rankings ------------------------------------------------------------


def _player_means(panel: DataFrame) -> DataFrame:
    return panel.groupBy("playerId").agg(_avg_target()).where(F.col("avg_target").isNotNull())


def top_players(panel: DataFrame, players: DataFrame, k: int = 100) -> DataFrame:
    """The k players with the highest mean engagement (ties: smaller id), with name and position."""
    ranked = top_k(_player_means(panel), k, [F.col("avg_target").desc(), F.col("playerId").asc()])
    attrs = players.select("playerId", "playerName", "primaryPositionName")
    return (ranked.join(attrs, "playerId", "inner")
            .select(F.col("rank").cast("int"), "playerId", "avg_target", "playerName",
                    "primaryPositionName"))


def top_players_monthly(panel: DataFrame, players: DataFrame, k: int = 3) -> DataFrame:
    """Monthly means of the k best players overall, with name, position and a year_month label."""
    best = top_k(_player_means(panel), k, [F.col("avg_target").desc(), F.col("playerId").asc()])
    rows = panel.join(best.select("playerId"), "playerId", "left_semi")
    monthly = rows.groupBy("playerId", "year", "month").agg(_avg_target())
    attrs = players.select("playerId", "playerName", "primaryPositionName")
    return monthly.join(attrs, "playerId", "inner").select(
        "playerId", "year", "month",
        underscore_label(F.col("year"), F.col("month")).alias("year_month"),
        "avg_target", "playerName", "primaryPositionName")


def top_players_position_share(top: DataFrame) -> DataFrame:
    """Each position's share of the summed mean engagement of the top players."""
    w = Window.partitionBy()
    per_pos = top.groupBy("primaryPositionName").agg(
        F.count(F.lit(1)).alias("players"), F.sum("avg_target").alias("_sum"))
    return per_pos.select("primaryPositionName", "players",
                          (F.col("_sum") / F.sum("_sum").over(w)).alias("share"))


def position_summary(panel: DataFrame, players: DataFrame) -> DataFrame:
    rows = panel.join(players.select("playerId", "primaryPositionName"), "playerId", "left")
    return grouped_profile(rows, ["primaryPositionName"], _avg_target(),
                           F.count_distinct("playerId").alias("players"))


def demographic_profiles(panel: DataFrame, players: DataFrame) -> DataFrame:
    """Mean engagement by years since debut, age, birth country and weight, each separately.

    Every row emits one (dimension, value) pair per dimension and a single
    aggregate groups them all: one shuffle instead of four.
    """
    attrs = players.select("playerId", to_date_iso(F.col("DOB")).alias("_dob"),
                           to_date_iso(F.col("mlbDebutDate")).alias("_debut"),
                           "birthCountry", "weight")
    rows = panel.select("playerId", "date", "targetAvg").join(attrs, "playerId", "inner")
    debut = F.when(F.col("_debut").isNull(), F.lit(-1)).otherwise(
        whole_years_between(F.col("date"), F.col("_debut")))
    age = whole_years_between(F.col("date"), F.col("_dob"))
    dims = F.array(
        F.struct(F.lit("yearsSinceDebut").alias("dimension"), debut.cast("string").alias("value")),
        F.struct(F.lit("age").alias("dimension"), age.cast("string").alias("value")),
        F.struct(F.lit("birthCountry").alias("dimension"), F.col("birthCountry").alias("value")),
        F.struct(F.lit("weight").alias("dimension"), F.col("weight").cast("string").alias("value")))
    long_rows = rows.select("targetAvg", F.inline(dims))
    return grouped_profile(long_rows, ["dimension", "value"], _avg_target(), _rows())


# --- teams ----------------------------------------------------------------------


def team_season_summary(panel: DataFrame, teams: DataFrame, team_days: DataFrame) -> DataFrame:
    """Per roster team name and year: mean engagement, summed wins and games, win share."""
    rows = with_roster_team_name(with_team_days(panel, team_days), teams)
    out = grouped_profile(
        rows, ["rosterTeamName", "year"], _avg_target(),
        F.coalesce(F.sum("winsTeam"), F.lit(0)).cast("bigint").alias("winsTeam"),
        F.coalesce(F.sum("numGamesTeam"), F.lit(0)).cast("bigint").alias("numGamesTeam"))
    return out.select("rosterTeamName", "year", "avg_target", "winsTeam", "numGamesTeam",
                      safe_ratio(F.col("winsTeam"), F.col("numGamesTeam")).alias("pct_wins"),
                      underscore_label(F.col("rosterTeamName"), F.col("year")).alias("team_year"))


def team_monthly_means(panel: DataFrame, teams: DataFrame) -> DataFrame:
    rows = with_roster_team_name(panel, teams)
    out = grouped_profile(rows, ["rosterTeamName", "year", "month"], _avg_target())
    return out.select("rosterTeamName", "year", "month", "avg_target",
                      underscore_label(F.col("month"), F.col("year")).alias("month_yr"),
                      month_start(F.col("year"), F.col("month")).alias("month_start"))


def team_monthly_leaderboard(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k best team names per month, as frames of a bar-chart race."""
    w = Window.partitionBy("year", "month").orderBy(F.col("avg_target").desc_nulls_last(),
                                                     F.col("rosterTeamName").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "rosterTeamName", "avg_target")


def engagement_by_standing(panel: DataFrame, standings: DataFrame) -> DataFrame:
    """Mean engagement by the game team's division rank and, separately, its league rank."""
    stand = standings.withColumnRenamed("teamId", "gameTeamId")
    rows = panel.join(stand, ["date", "gameTeamId"], "inner")
    long_rows = rows.select("targetAvg", F.inline(F.array(
        F.struct(F.lit("division").alias("rank_type"), F.col("divisionRankTeam").alias("rank")),
        F.struct(F.lit("league").alias("rank_type"), F.col("leagueRankTeam").alias("rank")))))
    return grouped_profile(long_rows, ["rank_type", "rank"], _avg_target(), _rows())


def team_top_concentration(panel: DataFrame, players: DataFrame, teams: DataFrame,
                           k: int = 10) -> DataFrame:
    """Share of a team's summed player means held by its top-k (dense-ranked) players.

    Only rows whose dense rank is exactly k are returned: a team with fewer than
    k distinct means gives none and a tie at k gives several rows.
    """
    names = players.select("playerId", "playerName")
    rows = with_roster_team_name(panel, teams).join(names, "playerId", "left")
    rows = rows.where(F.col("rosterTeamName").isNotNull())
    team_avg = rows.groupBy("rosterTeamName").agg(F.avg("targetAvg").alias("team_avg"))
    means = (rows.where(F.col("playerName").isNotNull())
             .groupBy("rosterTeamName", "playerName").agg(F.avg("targetAvg").alias("m")))
    team = Window.partitionBy("rosterTeamName")
    ranked = means.select(
        "rosterTeamName", "playerName", "m",
        F.sum("m").over(team).alias("team_sum"),
        F.dense_rank().over(team.orderBy(F.col("m").desc_nulls_last())).alias("_rank"))
    top = ranked.where(F.col("m").isNotNull() & (F.col("_rank") <= k))
    running = team.orderBy("_rank", "playerName").rowsBetween(Window.unboundedPreceding, 0)
    top = top.withColumn("top_score", F.sum("m").over(running))
    at_k = top.where(F.col("_rank") == k).join(team_avg, "rosterTeamName", "left")
    return at_k.select("rosterTeamName", "playerName", "m", "top_score", "team_sum",
                       (F.col("top_score") / F.col("team_sum")).alias("pct_top"), "team_avg")


# --- game statistics profiles -------------------------------------------------------


def engagement_by_game_type(panel: DataFrame, team_days: DataFrame) -> DataFrame:
    return grouped_profile(with_team_days(panel, team_days), ["gameType"], _avg_target(), _rows())


def engagement_by_season_phase(panel: DataFrame) -> DataFrame:
    return grouped_profile(panel, ["seasonPart"], _avg_target(), _rows())


def engagement_by_pitching_score(rows: DataFrame) -> DataFrame:
    return grouped_profile(rows, ["pitchingGameScore"], _avg_target(), _rows())


def engagement_by_runs_and_homers(rows: DataFrame) -> DataFrame:
    return grouped_profile(rows, ["runsScored", "homeRuns"], _avg_target(),
                           F.count("target1").alias("days"))


def engagement_by_team_runs(panel: DataFrame, team_days: DataFrame) -> DataFrame:
    return grouped_profile(with_team_days(panel, team_days), ["runsScoredTeam"], _avg_target(),
                           F.count("target1").alias("days"))


def engagement_by_rbi(rows: DataFrame) -> DataFrame:
    return grouped_profile(rows, ["rbi"], _avg_target())


def engagement_by_strikeouts(rows: DataFrame) -> DataFrame:
    return grouped_profile(rows, ["strikeOuts"], _avg_target(), F.count("target1").alias("num_days"))


def engagement_by_runs_allowed(rows: DataFrame) -> DataFrame:
    return grouped_profile(rows, ["runsPitching"], _avg_target(), F.count("target1").alias("num_days"))


# --- baselines and autocorrelation ------------------------------------------------------


def player_baseline_blend(panel: DataFrame, weight: float = 0.85) -> DataFrame:
    """Per player and target: weight * (mean + median) / 2 of the player's non-NULL values."""
    long_rows = panel.select("playerId", F.inline(F.array(
        *[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in schemas.TARGETS])))
    medians = exact_quantiles(long_rows, ["playerId", "target"], "value", {"median": 0.5})
    means = long_rows.groupBy("playerId", "target").agg(F.avg("value").alias("mean"))
    # Grouped rather than joined, as a record may lack the player.
    blend = (means.unionByName(medians, allowMissingColumns=True).groupBy("playerId", "target")
             .agg((F.lit(weight) * (F.max("mean") + F.max("median")) / 2).alias("v")))
    wide = blend.groupBy("playerId").agg(
        *[F.max(F.when(F.col("target") == t, F.col("v"))).alias(t) for t in schemas.TARGETS])
    return wide


def autocorrelation_by_lag(panel: DataFrame, max_lag: int = 30) -> DataFrame:
    """Per player, the autocorrelation of targetAvg at row lags 0..max_lag."""
    order = [F.col("date").asc(), F.col("rosterTeamId").asc_nulls_first(),
             *[F.col(t).asc_nulls_first() for t in schemas.TARGETS]]
    return autocorrelation(panel, "playerId", order, month_bucket(F.col("date")), "targetAvg",
                           max_lag)


def autocorrelation_histogram(spark: SparkSession, by_lag: DataFrame, max_lag: int = 30,
                              bins: int = 20) -> DataFrame:
    rows = by_lag.where((F.col("lag") >= 1) & (F.col("lag") <= max_lag))
    return histogram(rows, spark, "lag", list(range(1, max_lag + 1)), "r", -1.0, 1.0, bins)


def autocorrelation_summary(spark: SparkSession, by_lag: DataFrame, max_lag: int = 30) -> DataFrame:
    lags = spark.range(0, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    means = by_lag.groupBy("lag").agg(F.avg("r").alias("mean"))
    medians = exact_quantiles(by_lag, ["lag"], "r", {"median": 0.5}).drop("n")
    return (lags.join(means, "lag", "left").join(medians, "lag", "left")
            .select("lag", "mean", "median"))


# --- awards -----------------------------------------------------------------------------


def engagement_around_awards(engagement: DataFrame, awards: DataFrame, before: int = 7,
                             after: int = 14) -> DataFrame:
    """Mean engagement of awarded players by days from the award, against their usual level.

    ``usual`` is the mean, over the same records, of each player's own mean
    over all days.  Every offset has a row, also without records.
    """
    records = engagement.select("playerId", F.col("dailyDataDate").alias("date"),
                                row_mean([F.col(t) for t in schemas.TARGETS]).alias("targetAvg"))
    usual = records.groupBy("playerId").agg(F.avg("targetAvg").alias("_usual"))
    offsets = F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("offset")
    days = (awards.where("playerId is not null and awardDate is not null").select("playerId", "awardDate").distinct()
            .select("*", offsets).withColumn("date", F.date_add("awardDate", F.col("offset"))))
    near = days.join(records, ["playerId", "date"]).join(usual, "playerId")
    has_value = F.col("targetAvg").isNotNull()
    per_award = near.groupBy("offset", "playerId", "awardDate").agg(
        F.sum("targetAvg").alias("_sum"), F.count("targetAvg").alias("_n"),
        F.sum(F.when(has_value, F.col("_usual"))).alias("_usual"))
    means = per_award.groupBy("offset").agg(
        F.count(F.lit(1)).alias("awards"), F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_target"),
        F.try_divide(F.sum("_usual"), F.sum("_n")).alias("usual"))
    every = engagement.sparkSession.range(-before, after + 1).select(F.col("id").cast("int").alias("offset"))
    return every.join(means, "offset", "left").select(
        "offset", F.coalesce("awards", F.lit(0)).alias("awards"), "avg_target", "usual",
        F.try_divide("avg_target", "usual").alias("lift"))


# --- profiling --------------------------------------------------------------------------


def field_profile(records: DataFrame, map_col: str) -> DataFrame:
    """Per field name of map-shaped records: total records and records with a non-NULL value.

    Each record also counts once under no name, which gives the total in the
    same pass; it is then spread over the few per-field rows.
    """
    entry = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))
    fields = F.concat(F.array(entry), F.coalesce(F.map_entries(map_col), F.array()))
    counts = (records.select(F.inline(fields)).groupBy(F.col("key").alias("field"))
              .agg(F.count("value").alias("non_null"), F.count(F.lit(1)).alias("_rows")))
    total = F.max(F.when(F.col("field").isNull(), F.col("_rows"))).over(Window.partitionBy())
    return (counts.select("field", total.alias("records"), "non_null").where(F.col("field").isNotNull()))


# --- approximate dashboards ------------------------------------------------------------


def approx_players_per_team_year(panel: DataFrame, teams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct players per roster team name and year (relative sd ``rsd``)."""
    rows = with_roster_team_name(panel, teams)
    out = grouped_profile(rows, ["rosterTeamName", "year"],
                          F.approx_count_distinct("playerId", rsd).alias("_est"))
    return out.select("rosterTeamName", "year", F.col("_est").cast("double").alias("players_est"))


def approx_target_quartiles(panel: DataFrame, players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of targetAvg per position; rank error about n / accuracy."""
    rows = (panel.join(players.select("playerId", "primaryPositionName"), "playerId", "inner")
            .where(F.col("primaryPositionName").isNotNull() & F.col("targetAvg").isNotNull()))
    q = F.percentile_approx("targetAvg", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("primaryPositionName").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("primaryPositionName", F.col("n").cast("bigint"), F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
