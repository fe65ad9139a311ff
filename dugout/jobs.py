"""Runnable jobs: each takes a Spark session and the folder of input tables.

A job reads only the tables it needs, builds its whole plan lazily and returns
the result DataFrame; writing jobs also land their outputs (and rejects) in a
fresh folder below the session's checkpoint directory.

Inputs, by name in ``tables`` (a folder of Parquet tables, or a dictionary such
as ``catalog.load_csv_catalog`` returns; streams need a folder): ``daily_packed`` (the packed daily
dump), ``seasons``, ``teams``, ``players``, ``schedule_docs`` (raw schedule
documents), ``schedule_answers`` (all answers of the schedule service) and
``game_feeds`` (raw game-feed fetches).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.catalog import Tables, read_table
from dugout.functions.columns import to_date_compact
from dugout.plans import acquire, analyses, drivers, feed_schema, features, forecast, games, ingest
from dugout.session import checkpoint_root, scratch_path
from dugout.sources import files
from dugout.sources.documents import rejected_schedules
from dugout.sources.keyed import merge_into
from dugout.sources.monthly import MonthlyTable, input_checksums, month_label
from dugout.sources.packed import (
    PackedDump, days_of_months, invalid_cells, profile_records, unpack_records, write_record_tables,
)
from dugout.streaming import pipelines


log = logging.getLogger(__name__)


class EngagementStudy:
    """The packed dump and dimensions of one tables folder, with the derived tables.

    Every table is a lazy plan over the raw inputs that parses only the dump
    cells it needs.  The one costly column, rows since a player's last game, is
    added by ``panel_with_rest`` for the analyses that use it.
    """

    def __init__(self, spark: SparkSession, tables: Tables):
        checkpoint_root(spark)  # sequence scans and exact quantiles cut their lineage there
        self.dump = PackedDump(read_table(spark, tables, "daily_packed"))
        self.seasons = read_table(spark, tables, "seasons")
        self.teams = read_table(spark, tables, "teams")
        self.players = read_table(spark, tables, "players")

    def calendar(self) -> DataFrame:
        return features.season_calendar(self.dump.engagement(), self.seasons)

    def game_stats(self) -> DataFrame:
        return features.player_game_stats(self.dump.player_box_scores())

    def day_stats(self) -> DataFrame:
        return features.player_day_stats(self.game_stats())

    def team_days(self) -> DataFrame:
        return features.team_day_stats(self.dump.games(), self.dump.team_box_scores())

    def standings(self) -> DataFrame:
        return features.in_season_standings(self.dump.standings(), self.calendar())

    def panel(self) -> DataFrame:
        return features.engagement_panel(self.dump.engagement(), self.dump.rosters(),
                                         self.dump.game_teams(), self.seasons)

    def panel_with_rest(self) -> DataFrame:
        return features.with_days_since_last_game(self.panel())

    def autocorrelation(self) -> DataFrame:
        return analyses.autocorrelation_by_lag(self.panel())

    def game_day_rows(self) -> DataFrame:
        return analyses.game_day_rows(self.panel(), self.day_stats(), self.team_days())


# --- unpacking and feature tables -------------------------------------------------


def unpack_engagement(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Next-day engagement records of the packed dump, one typed row per player and day.

    Unreadable engagement cells are reported (column and dump date) in
    ``<output>/rejects`` instead of failing the job.
    """
    packed = read_table(spark, tables, "daily_packed")
    output = output or scratch_path(spark, "unpack_engagement")
    bad = invalid_cells(packed, ["nextDayPlayerEngagement"])
    bad.write.mode("overwrite").parquet(f"{output}/rejects")
    return PackedDump(packed).engagement()


def unpack_rosters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Roster records of the packed dump: one row per player roster entry and day."""
    return EngagementStudy(spark, tables).dump.rosters()


def unpack_games(spark: SparkSession, tables: Tables) -> DataFrame:
    """Game records of the packed dump: one typed row per game and day."""
    return EngagementStudy(spark, tables).dump.games()


def unpack_standings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Standings records of the packed dump, with loosely typed numbers read as numbers."""
    return EngagementStudy(spark, tables).dump.standings()


def unpack_team_box_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Team box score records of the packed dump, statistics suffixed ``Team``."""
    return EngagementStudy(spark, tables).dump.team_box_scores()


def unpack_awards(spark: SparkSession, tables: Tables) -> DataFrame:
    """Award records of the packed dump, one typed row per award and day."""
    return EngagementStudy(spark, tables).dump.awards()


def unpack_player_box_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Player box score records of the packed dump with every batting and pitching field typed."""
    return EngagementStudy(spark, tables).dump.player_box_scores()


def unpack_daily_dump(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Unpack every column of the dump, whether or not it is declared, and list the fields found.

    ``<output>/records`` holds all records, ``<output>/tables/<column>`` a table
    for each column with all its fields, and ``<output>/rejects`` the unreadable cells.
    """
    packed = read_table(spark, tables, "daily_packed")
    output = output or scratch_path(spark, "daily_dump")
    unpack_records(packed).write.mode("overwrite").partitionBy("table_name").parquet(f"{output}/records")
    schema = "dailyDataDate date, record variant, table_name string"
    records = spark.read.schema(schema).parquet(f"{output}/records")
    write_record_tables(records, f"{output}/tables")
    bad = invalid_cells(packed, [c for c in packed.columns if c != "date"])
    bad.write.mode("overwrite").parquet(f"{output}/rejects")
    return profile_records(records)


def season_calendar(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each engagement date with year, month, in-season flag and season phase."""
    return EngagementStudy(spark, tables).calendar()


def player_game_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Player box scores with game team, innings as a fraction, game score and no-hitter flag."""
    stats = EngagementStudy(spark, tables).game_stats()
    return stats.select(*features.PLAYER_GAME_STATS_COLUMNS)


def player_day_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per player and date with a box score: games, teams, lowest game team and 30 day sums."""
    return EngagementStudy(spark, tables).day_stats()


def roster_stint_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each roster day numbered within the player's run of equal team and status."""
    return features.roster_stint_runs(EngagementStudy(spark, tables).dump.rosters())


def team_game_results(spark: SparkSession, tables: Tables) -> DataFrame:
    """Two rows per scored game, one from each team's side, with opponent and winner flags."""
    return features.team_game_results(EngagementStudy(spark, tables).dump.games())


def team_day_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per team, date, game type and opponent: games, wins, losses, runs scored and allowed."""
    return EngagementStudy(spark, tables).team_days()


def in_season_standings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ranks, win share and current streak per team on in-season dates."""
    return EngagementStudy(spark, tables).standings()


def engagement_panel(spark: SparkSession, tables: Tables) -> DataFrame:
    """The player-by-day panel: targets, calendar, teams, game day and rows since the last game."""
    return EngagementStudy(spark, tables).panel_with_rest()


def column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """For each player box score field: the number of records and of records with a value."""
    records = EngagementStudy(spark, tables).dump.record_maps("playerBoxScores")
    return analyses.field_profile(records, "record")


# --- panel analyses -------------------------------------------------------------------


def daily_target_means(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean of each target and of their row mean per date, across players."""
    return analyses.daily_target_means(EngagementStudy(spark, tables).panel())


def monthly_seasonality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean of each target per calendar month, all years pooled (seasonality)."""
    return analyses.monthly_seasonality(EngagementStudy(spark, tables).panel())


def target_correlation_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pearson correlation of every pair of the five daily mean series."""
    panel = EngagementStudy(spark, tables).panel()
    return analyses.target_correlation_matrix(analyses.daily_target_means(panel))


def target_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Daily points for the six target pairs, for pairwise scatter views."""
    panel = EngagementStudy(spark, tables).panel()
    return analyses.target_pairs(analyses.daily_target_means(panel))


def player_target_means(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean of each target per player over all of the player's days."""
    return analyses.player_target_means(EngagementStudy(spark, tables).panel())


def distribution_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Box-plot statistics of per-player target means, overall and per position."""
    s = EngagementStudy(spark, tables)
    return analyses.distribution_summary(s.panel(), s.players)


def distribution_density(spark: SparkSession, tables: Tables) -> DataFrame:
    """Gaussian kernel density of per-player target means on a 50-point grid (violin outline)."""
    return analyses.distribution_density(EngagementStudy(spark, tables).panel())


def gameday_effect(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement on game days versus other days, with row counts."""
    return analyses.gameday_effect(EngagementStudy(spark, tables).panel())


def engagement_decay(spark: SparkSession, tables: Tables) -> DataFrame:
    """How engagement decays after a game: mean and distinct players per rows since the last game."""
    return analyses.engagement_decay(EngagementStudy(spark, tables).panel_with_rest())


def rest_day_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Player-days at each rows-since-last-game value from 0 to 10."""
    return analyses.rest_day_counts(EngagementStudy(spark, tables).panel_with_rest())


def top_inactive_players(spark: SparkSession, tables: Tables, threshold: int = 1000) -> DataFrame:
    """The ten player names with the highest engagement long after their last game."""
    s = EngagementStudy(spark, tables)
    return analyses.top_inactive_players(s.panel_with_rest(), s.players, threshold)


def teams_per_year(spark: SparkSession, tables: Tables) -> DataFrame:
    """Distinct roster team names per year."""
    s = EngagementStudy(spark, tables)
    return analyses.teams_per_year(s.panel(), s.teams)


def top_players_monthly(spark: SparkSession, tables: Tables) -> DataFrame:
    """Monthly engagement of the three players with the highest overall mean."""
    s = EngagementStudy(spark, tables)
    return analyses.top_players_monthly(s.panel(), s.players)


def top_players(spark: SparkSession, tables: Tables) -> DataFrame:
    """The hundred players with the highest mean engagement, with name and position."""
    s = EngagementStudy(spark, tables)
    return analyses.top_players(s.panel(), s.players)


def top_players_position_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each position's share of the summed engagement of the top hundred players."""
    s = EngagementStudy(spark, tables)
    return analyses.top_players_position_share(analyses.top_players(s.panel(), s.players))


def position_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement and distinct players per primary position."""
    s = EngagementStudy(spark, tables)
    return analyses.position_summary(s.panel(), s.players)


def demographic_profiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement by years since debut, age, birth country and weight."""
    s = EngagementStudy(spark, tables)
    return analyses.demographic_profiles(s.panel(), s.players)


def team_season_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per roster team name and year: engagement, summed wins and games, win share."""
    s = EngagementStudy(spark, tables)
    return analyses.team_season_summary(s.panel(), s.teams, s.team_days())


def team_monthly_means(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per roster team name and month, with labels for charts."""
    s = EngagementStudy(spark, tables)
    return analyses.team_monthly_means(s.panel(), s.teams)


def team_monthly_leaderboard(spark: SparkSession, tables: Tables) -> DataFrame:
    """The ten most engaged team names each month (bar-chart race frames)."""
    s = EngagementStudy(spark, tables)
    return analyses.team_monthly_leaderboard(analyses.team_monthly_means(s.panel(), s.teams))


def engagement_by_standing(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement by the game team's division rank and by its league rank."""
    s = EngagementStudy(spark, tables)
    return analyses.engagement_by_standing(s.panel(), s.standings())


def team_top10_concentration(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    """Share of a team's summed player engagement held by its top-k players."""
    s = EngagementStudy(spark, tables)
    return analyses.team_top_concentration(s.panel(), s.players, s.teams, k)


def engagement_by_game_type(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per game type of the game team's games that day."""
    s = EngagementStudy(spark, tables)
    return analyses.engagement_by_game_type(s.panel(), s.team_days())


def engagement_by_season_phase(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per season phase."""
    return analyses.engagement_by_season_phase(EngagementStudy(spark, tables).panel())


def engagement_by_pitching_score(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement and rows per daily pitching game score."""
    return analyses.engagement_by_pitching_score(EngagementStudy(spark, tables).game_day_rows())


def engagement_by_runs_and_homers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per (runs scored, home runs) of the player's day."""
    return analyses.engagement_by_runs_and_homers(EngagementStudy(spark, tables).game_day_rows())


def engagement_by_team_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per runs scored by the player's game team that day."""
    s = EngagementStudy(spark, tables)
    return analyses.engagement_by_team_runs(s.panel(), s.team_days())


def engagement_by_rbi(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per runs batted in by the player that day."""
    return analyses.engagement_by_rbi(EngagementStudy(spark, tables).game_day_rows())


def engagement_by_strikeouts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per batting strikeouts of the player that day."""
    return analyses.engagement_by_strikeouts(EngagementStudy(spark, tables).game_day_rows())


def engagement_by_runs_allowed(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean engagement per runs the player allowed as a pitcher that day."""
    return analyses.engagement_by_runs_allowed(EngagementStudy(spark, tables).game_day_rows())


def player_baseline_blend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per-player next-day baseline per target: 0.85 times the mean of mean and median."""
    return analyses.player_baseline_blend(EngagementStudy(spark, tables).panel())


def autocorrelation_by_lag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per player, the autocorrelation of daily mean engagement at row lags 0 to 30."""
    return EngagementStudy(spark, tables).autocorrelation()


def autocorrelation_histogram(spark: SparkSession, tables: Tables) -> DataFrame:
    """Histogram of players' autocorrelations per lag 1-30 over twenty bins on [-1, 1]."""
    by_lag = EngagementStudy(spark, tables).autocorrelation()
    return analyses.autocorrelation_histogram(spark, by_lag)


def autocorrelation_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mean and median of players' autocorrelation per lag 0-30."""
    by_lag = EngagementStudy(spark, tables).autocorrelation()
    return analyses.autocorrelation_summary(spark, by_lag)


def approx_players_per_team_year(spark: SparkSession, tables: Tables) -> DataFrame:
    """Approximate distinct players per roster team name and year (dashboards)."""
    s = EngagementStudy(spark, tables)
    return analyses.approx_players_per_team_year(s.panel(), s.teams)


def approx_target_quartiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Approximate quartiles of daily mean engagement per position."""
    s = EngagementStudy(spark, tables)
    return analyses.approx_target_quartiles(s.panel(), s.players)


def engagement_around_awards(spark: SparkSession, tables: Tables) -> DataFrame:
    """Engagement from a week before an award to two weeks after it, against the player's usual level."""
    dump = PackedDump(read_table(spark, tables, "daily_packed"))
    return analyses.engagement_around_awards(dump.engagement(), dump.awards())


def engagement_drivers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Which of a player's game statistics go with higher engagement, each with the others held equal."""
    s = EngagementStudy(spark, tables)
    return drivers.engagement_drivers(s.dump.engagement(), s.day_stats())


def forecast_next_day_engagement(spark: SparkSession, tables: Tables, cutoff: dt.date = dt.date(2021, 1, 1),
                                 output: str | None = None) -> DataFrame:
    """Each player's engagement from ``cutoff`` on, predicted from the days before.

    ``<output>/errors`` holds the mean absolute error of the forecast and of
    the players' baselines, per target; they are logged, too.
    """
    checkpoint_root(spark)
    dump = PackedDump(read_table(spark, tables, "daily_packed"))
    predicted = forecast.forecast_next_day_engagement(dump.engagement(), dump.game_teams(), cutoff).checkpoint()
    errors = f"{output or scratch_path(spark, 'forecast')}/errors"
    forecast.forecast_errors(predicted, dump.engagement(), cutoff).write.mode("overwrite").parquet(errors)
    for row in spark.read.parquet(errors).orderBy("target").collect():
        log.info("%s: mean absolute error %.4f, baseline %.4f", *(v if v is not None else float("nan") for v in row))
    return predicted


# --- wide table ---------------------------------------------------------------------


def engagement_wide(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Build the wide player-day table, save it as Parquet partitioned by year and read it back."""
    s = EngagementStudy(spark, tables)
    wide = features.wide_table(s.panel_with_rest(), s.players, s.teams, s.dump.rosters(), s.day_stats(),
                               s.team_days(), s.standings())
    output = output or scratch_path(spark, "engagement_wide")
    files.write_snapshot(wide, output, ["year"])
    return files.read_snapshot(spark, output)


def refresh_engagement_wide(spark: SparkSession, tables: Tables, target: str | None = None) -> DataFrame:
    """Bring the wide player-day table at ``target`` up to date and return it.

    Only months whose dump rows changed are built again (all, if a dimension
    changed).  Rows since the last game run on from month to month: a month is
    written with the count at its start, and only where an earlier month has
    changed since is it counted anew on reading, from a summary of each player's months.
    """
    checkpoint_root(spark)
    inputs = {name: read_table(spark, tables, name) for name in ("daily_packed", "seasons", "teams", "players")}
    store = MonthlyTable(spark, target or scratch_path(spark, "engagement_wide_monthly"))
    packed = inputs.pop("daily_packed")
    checksums = input_checksums(packed, month_label(to_date_compact(F.col("date"))), list(inputs.values()))
    changed = store.changed(checksums)
    kept = checksums.keys() - set(changed)
    s = EngagementStudy(spark, {**inputs, "daily_packed": days_of_months(packed, changed)})
    label = month_label(F.make_date("year", "month", F.lit(1)))
    months = features.player_months(s.panel())
    known = months.withColumn("_new", F.lit(True)).unionByName(
        store.read("player_months", months.schema, kept).withColumn("_new", F.lit(False)))
    begun = features.with_open_rows(known).where("_new").withColumn("month_label", label)
    facts = features.with_day_facts(s.panel(), s.dump.rosters(), s.day_stats(), s.team_days(), s.standings())
    placed = features.with_month_positions(facts.withColumn("month_label", month_label(F.col("date"))), begun, "month_label")
    wide = features.with_names(placed, s.players, s.teams)
    if changed:
        written = store.write("days", wide)
        ends = written.groupBy("playerId", "year", "month").agg(*[F.max(c).alias(c) for c in ("monthRow", "monthGameRow", "openRows")])
        store.write("player_months", ends, label)
    if store.months.keys() - checksums.keys() or changed:
        store.publish(checksums)

    days = wide.drop("month_label").schema
    months = store.read("player_months", months.schema.add("openRows", "long"))
    moved = (features.with_open_rows(months, "_now").where(~F.col("_now").eqNullSafe(F.col("openRows")))
             .select(label).distinct().collect()) if kept else []
    moved = {m for m, in moved}
    result = features.with_days_from_positions(store.read("days", days, checksums.keys() - moved))
    if moved:
        result = result.unionByName(features.with_days_across_months(store.read("days", days, moved), months))
    return result


# --- schedule documents and game feeds ------------------------------------------------


def build_game_index(spark: SparkSession, tables: Tables, output: str | None = None,
                     jdbc_url: str | None = None, jdbc_table: str = "game_index",
                     jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Number every scheduled game for the feed fetch; land it as one CSV file (and a table).

    Unreadable documents go to ``<output>/rejects``.  With ``jdbc_url`` the index
    also replaces the relational table ``jdbc_table``.
    """
    docs = read_table(spark, tables, "schedule_docs")
    output = output or scratch_path(spark, "game_index")
    index = ingest.game_index(docs).checkpoint()  # numbered once, whatever is done with it
    files.write_csv_single(spark, index, f"{output}/game_index.csv")
    rejected_schedules(docs).write.mode("overwrite").parquet(f"{output}/rejects")
    if jdbc_url:
        files.write_jdbc_replace(index, jdbc_url, jdbc_table, jdbc_properties)
    return index


def flatten_schedules(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Flatten every schedule document; export CSV by request year/month/day plus rejects."""
    docs = read_table(spark, tables, "schedule_docs")
    output = output or scratch_path(spark, "flat_schedules")
    checkpoint_root(spark)
    flat = ingest.flatten_schedules(docs).checkpoint()
    d = F.col("request_date")
    export = flat.select(*ingest.FLAT_SCHEDULE_COLUMNS, F.year(d).alias("year"),
                         F.month(d).alias("month"), F.dayofmonth(d).alias("day"))
    files.write_csv_partitioned(export, f"{output}/csv", ["year", "month", "day"])
    rejected_schedules(docs).write.mode("overwrite").parquet(f"{output}/rejects")
    return flat.select(*ingest.FLAT_SCHEDULE_COLUMNS)


def clean_game_feeds(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Clean every stored game feed; export CSV by game date with nulls as N/A."""
    feeds = read_table(spark, tables, "game_feeds")
    output = output or scratch_path(spark, "clean_game_feeds")
    checkpoint_root(spark)
    clean = ingest.clean_game_feeds(feeds).checkpoint()
    d = F.col("request_date")
    export = clean.select(*ingest.CLEAN_FEED_COLUMNS, F.year(d).alias("year"),
                          F.month(d).alias("month"), F.dayofmonth(d).alias("day"))
    files.write_csv_partitioned(export, f"{output}/csv", ["year", "month", "day"], null_value="N/A")
    return clean.select(*ingest.CLEAN_FEED_COLUMNS)


def fetch_schedule_documents(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Land what the schedule service answered, as recorded: the newest document of each circuit and day.

    ``plans.acquire.fetch_schedule_documents`` asks the service itself.
    """
    answers = acquire.recorded_schedule_answers(read_table(spark, tables, "schedule_answers"))
    return acquire.land_schedule_documents(answers, output or scratch_path(spark, "schedule_documents"))


def missing_schedule_days(spark: SparkSession, tables: Tables, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """The ranges of days whose schedule was never asked for or never answered well, for a backfill."""
    return acquire.missing_schedule_days(read_table(spark, tables, "schedule_answers"), start, end)


def fetch_game_feeds(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """Land the recorded answers of the feed service and add the game state the schedule gave at that time.

    ``plans.acquire.fetch_game_feeds`` asks the service itself.
    """
    landed = acquire.land_game_feeds(read_table(spark, tables, "game_feeds"), output or scratch_path(spark, "game_feeds"))
    return acquire.feed_schedule_states(landed, read_table(spark, tables, "schedule_docs"))


def stale_game_feeds(spark: SparkSession, tables: Tables) -> DataFrame:
    """The games whose feed must be fetched, because none has landed or the game's state has changed since."""
    return acquire.stale_game_feeds(read_table(spark, tables, "schedule_docs"), read_table(spark, tables, "game_feeds"))


def reconcile_game_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every game's score in each of the three sources, and whether they agree."""
    dump = PackedDump(read_table(spark, tables, "daily_packed"))
    return games.reconcile_game_scores(read_table(spark, tables, "schedule_docs"),
                                       read_table(spark, tables, "game_feeds"), dump.games())


def game_comebacks(spark: SparkSession, tables: Tables) -> DataFrame:
    """The winner's lowest chance, the greatest swing and the lead changes of each game."""
    return games.game_comebacks(read_table(spark, tables, "schedule_docs"))


def game_lineup_entries(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per listed player of each clean feed's four lineups; empty lists kept once."""
    feeds = read_table(spark, tables, "game_feeds")
    return ingest.game_lineup_entries(ingest.clean_game_feeds(feeds))


def game_feed_schema_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fields of the game feeds that appear, vanish or change type, by month."""
    checkpoint_root(spark)
    return feed_schema.game_feed_schema_changes(read_table(spark, tables, "game_feeds"))


def classify_game_fetches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each game-feed fetch labelled stored, invalid key, HTTP failure or exception."""
    return ingest.classify_game_fetches(read_table(spark, tables, "game_feeds"))


def latest_schedule_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    """The latest fetched copy of each schedule document path, with its copy count."""
    return ingest.latest_schedule_documents(read_table(spark, tables, "schedule_docs"))


def merge_game_feeds(spark: SparkSession, feeds: DataFrame, target: str) -> DataFrame:
    """Merge fetched feeds into the keyed tables at ``target`` and return the latest table.

    ``<target>/versions`` keeps each distinct stored version once and
    ``<target>/latest`` one row per object key, both by the month in the object
    key, so that all versions of a key meet.  Merging batches one by one gives
    the same tables as merging them all at once.
    """
    month = F.regexp_extract("object_key", r"(\d{4}/\d{1,2})/", 1)
    month = F.coalesce(F.nullif(F.translate(month, "/", "-"), F.lit("")), F.lit("none")).alias("object_month")
    batch = merge_into(spark, ingest.feed_versions(feeds).select("*", month), f"{target}/versions",
                       "object_month", lambda df: df.dropDuplicates())
    touched = batch.select("object_month").distinct()
    ledger = spark.read.parquet(f"{target}/versions").join(touched, "object_month", "left_semi")
    latest = ingest.latest_game_feeds(ledger.drop("object_month")).select("*", month)
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("object_month").parquet(f"{target}/latest"))
    return spark.read.parquet(f"{target}/latest").drop("object_month")


def latest_game_feeds(spark: SparkSession, tables: Tables, target: str | None = None) -> DataFrame:
    """Keep the newest stored feed per game object, merged into a keyed target table."""
    feeds = read_table(spark, tables, "game_feeds")
    return merge_game_feeds(spark, feeds, target or scratch_path(spark, "latest_game_feeds"))


def quarantine_bad_inputs(spark: SparkSession, tables: Tables, output: str | None = None) -> DataFrame:
    """List every unreadable document, feed body and packed cell; save the rejects table."""
    bad = ingest.quarantine_bad_inputs(read_table(spark, tables, "schedule_docs"),
                                       read_table(spark, tables, "game_feeds"),
                                       read_table(spark, tables, "daily_packed"))
    output = output or scratch_path(spark, "rejects")
    bad.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def merge_daily_engagement(spark: SparkSession, packed: DataFrame, target: str) -> DataFrame:
    """Merge one batch of packed dump rows into the (date, player) engagement table.

    Among distinct records of one key the greatest (target1..target4), compared
    in order with NULL lowest, is kept, so repeats and re-sent days change
    nothing.  Unreadable cells of the batch are appended to ``<target>/rejects``.
    """
    records = PackedDump(packed).engagement().select(
        "dailyDataDate", "playerId", "target1", "target2", "target3", "target4",
        F.date_format("dailyDataDate", "yyyy-MM").alias("month"))

    def best(df: DataFrame) -> DataFrame:
        t = F.struct("target1", "target2", "target3", "target4")
        out = df.groupBy("dailyDataDate", "playerId", "month").agg(F.max(t).alias("_t"))
        return out.select("dailyDataDate", "playerId", "_t.*", "month")

    merge_into(spark, records, f"{target}/table", "month", best)
    bad = invalid_cells(packed, ["nextDayPlayerEngagement"])
    bad.write.mode("append").parquet(f"{target}/rejects")
    return spark.read.parquet(f"{target}/table").drop("month")


def upsert_daily_engagement(spark: SparkSession, tables: Tables, target: str | None = None) -> DataFrame:
    """Merge the dump's engagement records into a (date, player) table without duplicates."""
    packed = read_table(spark, tables, "daily_packed")
    return merge_daily_engagement(spark, packed, target or scratch_path(spark, "daily_engagement"))


# --- streams -------------------------------------------------------------------------


def _await(queries) -> None:
    """Block until each streaming query has processed everything available."""
    for q in queries:
        q.awaitTermination()


def stream_schedule_flatten(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the schedule-flattening stream over everything that has landed, then read its output."""
    output = output or scratch_path(spark, "stream_schedule_flatten")
    like = read_table(spark, tables, "schedule_docs")
    docs = pipelines.file_stream(spark, tables, "schedule_docs.parquet", like)
    _await(pipelines.flatten_schedules_stream(docs, f"{output}/flat", f"{output}/rejects",
                                              f"{output}/_checkpoint"))
    return spark.read.parquet(f"{output}/flat").select(*pipelines.STREAM_FLAT_COLUMNS)


def stream_fetch_outcome_counts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the running fetch-outcome counts stream, then read the keyed counts table."""
    output = output or scratch_path(spark, "stream_fetch_outcome_counts")
    like = read_table(spark, tables, "game_feeds")
    feeds = pipelines.file_stream(spark, tables, "game_feeds.parquet", like)
    _await([pipelines.fetch_outcome_counts_stream(feeds, f"{output}/table", f"{output}/_checkpoint")])
    return spark.read.parquet(f"{output}/table").select("request_date", "outcome", "fetches")


def stream_latest_game_status(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the latest-game-status stream, then read the table keyed by game."""
    output = output or scratch_path(spark, "stream_latest_game_status")
    like = read_table(spark, tables, "schedule_docs")
    docs = pipelines.file_stream(spark, tables, "schedule_docs.parquet", like)
    _await([pipelines.latest_game_status_stream(docs, f"{output}/table", f"{output}/_checkpoint")])
    return spark.read.parquet(f"{output}/table").select(
        "gamePk", "date", "game_state", "detailed_state", "home_score", "away_score", "fetched_at")
