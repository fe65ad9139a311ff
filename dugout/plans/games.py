"""Studies of single games: agreement of their scores between sources, and comebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.columns import to_long
from dugout.plans import ingest


def reconcile_game_scores(docs: DataFrame, feeds: DataFrame, games: DataFrame) -> DataFrame:
    """Each game's score in the schedule documents, the game feeds and the daily dump.

    Every source gives a game its newest score.  ``sources`` counts those that
    hold the game; ``agree`` is false where two give different scores for a
    side, true where two or more give the same, and NULL where none can be
    compared.
    """
    def scores(rows: DataFrame, source: str, key: str, home, away, *newest: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).select(
            F.col(key).alias("gamePk"), F.lit(source).alias("source"),
            F.struct(*newest, home.alias("home"), away.alias("away")).alias("_score")).groupBy(
            "gamePk", "source").agg(F.max("_score").alias("_s")).select("gamePk", "source", "_s.home", "_s.away")

    runs = {side: to_long(F.get_json_object("body", f"$.boxscore.teams.{side}.teamStats.runs"))
            for side in ("home", "away")}
    latest_feeds = ingest.latest_game_feeds(ingest.feed_versions(feeds))
    everything = (
        scores(ingest.game_observations(docs), "schedule", "gamePk", F.col("home_score"), F.col("away_score"),
               "fetched_at", "doc_id", "listing")
        .unionByName(scores(latest_feeds, "feed", "game_pk", runs["home"], runs["away"], "fetched_at", "object_key"))
        .unionByName(scores(games, "dump", "gamePk", F.col("homeScore"), F.col("awayScore"), "dailyDataDate")))
    sources, sides = ("schedule", "feed", "dump"), ("home", "away")
    table = everything.groupBy("gamePk").agg(
        *[F.max(F.when(F.col("source") == source, F.col(side))).alias(f"{source}_{side}")
          for source in sources for side in sides],
        F.count(F.lit(1)).cast("int").alias("sources"),
        F.coalesce(F.max("home") != F.min("home"), F.lit(False)).alias("_home"),
        F.coalesce(F.max("away") != F.min("away"), F.lit(False)).alias("_away"),
        F.greatest(F.count("home"), F.count("away")).alias("_compared"))
    agree = F.when(F.col("_home") | F.col("_away"), False).when(F.col("_compared") >= 2, True)
    return table.withColumn("agree", agree).drop("_home", "_away", "_compared")


def game_comebacks(docs: DataFrame) -> DataFrame:
    """How the win probability of each game moved, from the latest copy of its document.

    Gives the winner's lowest chance, the greatest change by one at-bat and how
    often the lead changed; an even chance belongs to neither side.
    """
    latest = ingest.latest_schedule_documents(docs).select("doc_id")
    rows = (ingest.flatten_schedules(docs).where("gamePk is not null and atBatIndex is not null")
            .join(latest, "doc_id", "left_semi").dropDuplicates())
    chance = F.col("home_team_win_probability")
    side = F.when(chance != 50, chance > 50)
    # A game's at-bats are some dozens of rows of one document.
    earlier = (Window.partitionBy("doc_id", "gamePk").orderBy("atBatIndex", chance)
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_change", side != F.last(side, ignorenulls=True).over(earlier))
    swing = F.abs("home_team_win_probability_added")
    games = rows.groupBy("doc_id", "gamePk").agg(
        F.max("home_score").alias("home_score"), F.max("away_score").alias("away_score"),
        F.count(F.lit(1)).alias("at_bats"), F.min(chance).alias("_home_low"),
        F.min("away_team_win_probability").alias("_away_low"),
        F.max(F.when(swing.isNotNull(), F.struct(swing.alias("size"), (-F.col("atBatIndex")).alias("at")))).alias("_swing"),
        F.count(F.when(F.col("_change"), 1)).alias("lead_changes"))
    winner = (F.when(F.col("home_score") > F.col("away_score"), "home")
              .when(F.col("home_score") < F.col("away_score"), "away"))
    low = F.when(F.col("winner") == "home", F.col("_home_low")).when(F.col("winner") == "away", F.col("_away_low"))
    return games.withColumn("winner", winner).select(
        "doc_id", "gamePk", "home_score", "away_score", "winner", "at_bats", low.alias("winner_low"),
        F.col("_swing.size").alias("biggest_swing"), (-F.col("_swing.at")).alias("swing_at_bat"), "lead_changes")
