"""Access to the input tables by name.

A catalog is either a folder of Parquet tables (``<folder>/<name>.parquet``) or
a dictionary of DataFrames by table name, as ``load_csv_catalog`` returns; every
job takes both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.sources.files import scan_csv

Tables = str | Mapping[str, DataFrame]

TABLE_NAMES = ("seasons", "teams", "players", "schedule_docs", "schedule_answers", "game_feeds", "daily_packed")

# Column types of the tables that may come as CSV; CSV itself has none.
CSV_TABLES = {
    "seasons": "seasonId int, seasonStartDate string, seasonEndDate string, preSeasonStartDate string, "
               "preSeasonEndDate string, regularSeasonStartDate string, regularSeasonEndDate string, "
               "lastDate1stHalf string, allStarDate string, firstDate2ndHalf string, "
               "postSeasonStartDate string, postSeasonEndDate string",
    "teams": "id bigint, name string, teamName string, teamCode string, abbreviation string, "
             "locationName string, leagueId bigint, divisionId bigint, venueId bigint, leagueName string, "
             "divisionName string",
    "players": "playerId bigint, playerName string, DOB string, mlbDebutDate string, birthCity string, "
               "birthStateProvince string, birthCountry string, heightInches int, weight int, "
               "primaryPositionCode string, primaryPositionName string, "
               "playerForTestSetAndFuturePreds boolean",
    "daily_packed": "date bigint, " + ", ".join(f"{c} string" for c in schemas.PACKED_CELL_COLUMNS),
}


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """The table ``name``, read lazily; Catalyst prunes columns and pushes filters."""
    if isinstance(tables, Mapping):
        return tables[name]
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def load_catalog(spark: SparkSession, tables: Tables,
                 names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read the named tables and register each as a temporary view under its name."""
    loaded = {name: read_table(spark, tables, name) for name in names}
    for name, df in loaded.items():
        df.createOrReplaceTempView(name)
    return loaded


def load_csv_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The packed dump and the dimensions from headed CSV files ``<folder>/<name>.csv``.

    Columns are found by their header, in any order.
    """
    tables = {}
    for name, ddl in CSV_TABLES.items():
        text = scan_csv(spark, f"{folder.rstrip('/')}/{name}.csv")
        tables[name] = text.select(*[
            F.col(column).try_cast(kind).alias(column) for column, kind in (c.split() for c in ddl.split(", "))])
    return tables


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, values and the characters of all values.

    An empty text counts as missing.  Each table is read once.
    """
    profiles = None
    for name, df in tables.items():
        text = {c: F.nullif(F.col(c).cast("string"), F.lit("")) for c in df.columns}
        kinds = {c: {"string": "text", "boolean": "boolean"}.get(kind, "integer") for c, kind in df.dtypes}
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[
            F.struct(F.lit(c).alias("column_name"), F.lit(kinds[c]).alias("value_type"),
                     F.count(text[c]).alias("non_null"),
                     F.coalesce(F.sum(F.length(text[c])), F.lit(0)).cast("bigint").alias("chars")).alias(f"_{i}")
            for i, c in enumerate(df.columns)])
        rows = counts.select("rows", F.inline(F.array(*[f"_{i}" for i in range(len(df.columns))]))).select(
            F.lit(name).alias("table_name"), "column_name", "value_type", "rows", "non_null", "chars")
        profiles = rows if profiles is None else profiles.unionByName(rows)
    return profiles
