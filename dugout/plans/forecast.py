"""Forecast of each player's next-day engagement."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout import schemas
from dugout.plans.analyses import player_baseline_blend

#: Calendar days before a date over which a player's past targets are averaged.
SPANS = (3, 14, 60, 400)


def player_history(engagement: DataFrame, game_teams: DataFrame) -> DataFrame:
    """One row per player and date: the day's targets and features known before they are.

    Targets enter as log(1 + value).  ``<target>_<days>`` is their mean over so
    many days before the date, none of the date itself; ``gameday`` and
    ``played`` say whether the player has a game that day and how often lately.
    """
    logs = [F.avg(F.log1p(t)).alias(t) for t in schemas.TARGETS]
    days = (engagement.where("playerId is not null and dailyDataDate is not null")
            .groupBy(F.col("dailyDataDate").alias("date"), "playerId").agg(*logs)
            .join(game_teams.select("date", "playerId", F.lit(1.0).alias("_game")), ["date", "playerId"], "left")
            .withColumn("gameday", F.coalesce("_game", F.lit(0.0))).drop("_game")
            .withColumn("_day", F.datediff("date", F.lit(dt.date(1970, 1, 1)))))
    # A player has one row a day here, so a history is no longer than the calendar.
    player = Window.partitionBy("playerId").orderBy("_day")
    past = [F.avg(t).over(player.rangeBetween(-span, -1)).alias(f"{t}_{span}")
            for t in schemas.TARGETS for span in SPANS]
    return days.select("*", *past, F.coalesce(F.avg("gameday").over(player.rangeBetween(-7, -1)), F.lit(0.0))
                       .alias("played")).drop("_day")


def forecast_next_day_engagement(engagement: DataFrame, game_teams: DataFrame,
                                 cutoff: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Predicted targets for each player and date from ``cutoff`` on.

    One linear model for each target, on the logarithms of the player's past
    values, is fitted to the dates before ``cutoff``.  Errors of logarithms are
    about even, so its predictions lie near the median, which keeps the
    absolute error small.  Where a player has no past yet, the average one stands in.
    """
    history = player_history(engagement, game_teams).checkpoint()
    before, after = history.where(F.col("date") < F.lit(cutoff)), history.where(F.col("date") >= F.lit(cutoff))
    usual = before.agg(*[F.coalesce(F.avg(t), F.lit(0.0)).alias(t) for t in schemas.TARGETS]).first()
    result = after.select("date", "playerId", "gameday", "played", *[c for c in after.columns if "_" in c])
    for t in schemas.TARGETS:
        past = [f"{t}_{span}" for span in SPANS]
        # A shorter span without values takes the next longer one's.
        filled = {name: F.coalesce(*past[i:], F.lit(usual[t])) for i, name in enumerate(past)}
        features = VectorAssembler(inputCols=["gameday", "played", *past], outputCol="features")
        rows = before.where(F.col(t).isNotNull()).withColumns(filled).select(F.col(t).alias("label"), "gameday",
                                                                            "played", *past)
        columns = ["date", "playerId", *[c for c in schemas.TARGETS if c in result.columns]]
        others = [c for c in result.columns if c not in columns]
        if rows.isEmpty():
            result = result.withColumn(t, F.lit(0.0))
            continue
        model = LinearRegression(regParam=1e-4, solver="normal").fit(features.transform(rows))
        value = sum((F.lit(float(w)) * (filled[c] if c in filled else F.col(c))
                     for w, c in zip(model.coefficients, features.getInputCols(), strict=True)),
                    F.lit(float(model.intercept)))
        result = result.select(*columns, *others, F.least(F.greatest(F.expm1(value), F.lit(0.0)), F.lit(100.0)).alias(t))
    return result.select("date", "playerId", *schemas.TARGETS)


def forecast_errors(forecast: DataFrame, engagement: DataFrame, cutoff: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Mean absolute error per target of the forecast and of each player's baseline before ``cutoff``.

    Players without a baseline are left out of both.
    """
    records = engagement.withColumnRenamed("dailyDataDate", "date")
    baseline = player_baseline_blend(records.where(F.col("date") < F.lit(cutoff)))
    sides = [df.select(*keys, F.struct(*schemas.TARGETS).alias(name))
             for df, keys, name in ((forecast, ["date", "playerId"], "f"), (baseline, ["playerId"], "b"))]
    joined = (records.where(F.col("date") >= F.lit(cutoff)).join(sides[0], ["date", "playerId"])
              .join(sides[1], "playerId"))
    errors = F.inline(F.array(*[F.struct(
        F.lit(t).alias("target"), F.when(F.col("b")[t].isNotNull(), F.abs(F.col(t) - F.col("f")[t])).alias("forecast"),
        F.abs(F.col(t) - F.col("b")[t]).alias("baseline")) for t in schemas.TARGETS]))
    return joined.select(errors).groupBy("target").agg(
        F.avg("forecast").alias("forecast_error"), F.avg("baseline").alias("baseline_error"))
