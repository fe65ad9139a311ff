import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.functions import columns as C
from dugout.plans.features import with_season_labels


def one_col(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_innings_as_fraction(spark):
    df = spark.createDataFrame([(6.0,), (6.1,), (6.2,), (None,)], "x double")
    got = one_col(df, C.innings_as_fraction(F.col("x")))
    assert got[0] == pytest.approx(6.0)
    assert got[1] == pytest.approx(6 + 1 / 3)
    assert got[2] == pytest.approx(6 + 2 / 3)
    assert got[3] is None


def test_game_score_and_no_hitter(spark):
    df = spark.createDataFrame(
        [(27.0, 10.0, 1.0, 0.0, 0.0, 0.0, 1.0, 9.0), (27.0, 10.0, 1.0, None, 0.0, 0.0, None, 9.0)],
        "outs double, so double, bb double, h double, r double, hr double, gs double, ip double")
    got = df.select(
        C.pitching_game_score(*[F.col(c) for c in ("outs", "so", "bb", "h", "r", "hr")]).alias("s"),
        C.no_hitter_flag(F.col("gs"), F.col("ip"), F.col("h")).alias("n")).collect()
    assert got[0]["s"] == 102 and got[0]["n"] == 1
    assert got[1]["s"] is None and got[1]["n"] == 0


def test_streak_lengths(spark):
    df = spark.createDataFrame([("W3",), ("L2",), (None,), ("X",), ("W",)], "c string")
    win, loss = C.streak_lengths(F.col("c"))
    rows = df.select(win.alias("w"), loss.alias("l")).collect()
    assert [(r.w, r.l) for r in rows] == [(3.0, None), (None, 2.0), (None, None), (None, None),
                                          (None, None)]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 3.0, None), (None, None, None, None)],
                               "a double, b double, c double, d double")
    got = one_col(df, C.row_mean([F.col(c) for c in "abcd"]))
    assert got == [2.0, None]


def test_whole_years_truncate_toward_zero(spark):
    day = dt.date(2019, 1, 1)
    df = spark.createDataFrame([(day, dt.date(2017, 1, 1)), (day, dt.date(2019, 6, 1)),
                                (day, dt.date(2020, 6, 1))], "d date, debut date")
    assert one_col(df, C.whole_years_between(F.col("d"), F.col("debut"))) == [2, 0, -1]


def test_loose_numbers(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("3.5",), (".519",), ("x",), (None,)], "s string")
    longs = one_col(df, C.to_long(F.col("s")))
    assert longs == [3, 3, None, None, None, None]
    sql_longs = [r[0] for r in df.selectExpr(C.convert_sql("s", "long")).collect()]
    assert sql_longs == longs
    assert one_col(df, C.to_double(F.col("s")))[3] == pytest.approx(0.519)


def test_season_phase_bounds(spark):
    seasons = spark.createDataFrame(
        [(2019, "2019-02-22", "2019-03-28", "2019-07-07", "2019-07-11", "2019-09-29",
          "2019-10-01", "2019-10-30")],
        "seasonId int, preSeasonStartDate string, regularSeasonStartDate string, "
        "lastDate1stHalf string, firstDate2ndHalf string, regularSeasonEndDate string, "
        "postSeasonStartDate string, postSeasonEndDate string")
    cases = {
        "2019-02-21": ("Offseason", False), "2019-02-22": ("Preseason", False),
        "2019-03-27": ("Preseason", False), "2019-03-28": ("Reg Season 1st Half", True),
        "2019-07-07": ("Reg Season 1st Half", True), "2019-07-08": ("All-Star Break", True),
        "2019-07-10": ("All-Star Break", True), "2019-07-11": ("Reg Season 2nd Half", True),
        "2019-09-29": ("Reg Season 2nd Half", True), "2019-09-30": ("Between Reg and Postseason", True),
        "2019-10-01": ("Postseason", True), "2019-10-30": ("Postseason", True),
        "2019-10-31": ("Offseason", False), "2018-05-05": (None, None),
    }
    dates = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in cases], "date date")
    rows = with_season_labels(dates, "date", seasons).collect()
    got = {r.date.isoformat(): (r.seasonPart, r.inSeason) for r in rows}
    assert got == cases
