"""Unpacking the packed daily dump.

The dump stores one day per row (or several rows per day), with every
sub-table as a JSON array in its own text cell.  ``PackedDump`` exposes each
sub-table as a lazy, typed DataFrame; rows that were re-sent whole count once.

A query reads the whole rows, to tell repeats, but keeps, shuffles and parses
only the cells it needs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.functions.columns import convert_sql, to_date_compact
from dugout.functions.json_text import is_json
from dugout.sources.monthly import UNDATED, month_label


def record_schema(fields: Sequence[tuple[str, str]]) -> T.StructType:
    """A record whose fields are all read as text."""
    return T.StructType([T.StructField(name, T.StringType()) for name, _ in fields])


def parse_record_cell(cell: Column, record: T.DataType) -> Column:
    """The cell's elements as records, or NULL when the cell is NULL or not a JSON array.

    An element that is no object gives a NULL record; the others are kept.
    """
    # Parsing the whole array at once fails on such elements, so only then each is parsed by itself.
    whole = F.from_json(cell, T.ArrayType(record))
    each = F.transform(F.from_json(cell, "array<string>"), lambda element: F.from_json(element, record))
    return F.when(is_json(cell, "["), F.coalesce(whole, each))


def invalid_cells(packed: DataFrame,
                  columns: Sequence[str] = schemas.PACKED_CELL_COLUMNS) -> DataFrame:
    """``(item, ref)``, column and date, of every present cell that is not a JSON array.

    Every input row counts, repeated rows included.
    """
    bad = [F.when(F.col(name).isNotNull() & ~is_json(F.col(name), "["), F.lit(name)) for name in columns]
    return packed.select(F.explode(F.array_compact(F.array(*bad))).alias("item"), F.col("date").alias("ref"))


def days_of_months(packed: DataFrame, months: Sequence[str]) -> DataFrame:
    """The dump rows of some months, given as ``month_label`` names them."""
    rows = packed.where(month_label(to_date_compact(F.col("date"))).isin(list(months)))
    if months and UNDATED not in months and dict(packed.dtypes)["date"] == "bigint":
        # Bounds on the column itself let the scan skip files and row groups of other months.
        first, last = (int(m.replace("-", "")) * 100 for m in (min(months), max(months)))
        rows = rows.where(F.col("date").between(first, last + 31))
    return rows


class PackedDump:
    """Typed views over one packed daily dump."""

    def __init__(self, packed: DataFrame):
        self.packed = packed

    def cells(self, column: str) -> DataFrame:
        """``date`` and one cell of each row, rows that are equal in all columns counted once."""
        digests = [F.coalesce(F.sha2(F.col(c).cast("string"), 256), F.lit("-")) for c in self.packed.columns]
        row = F.sha2(F.concat_ws(",", *digests), 256)
        return (self.packed.select("date", column, row.alias("_row")).where(F.col(column).isNotNull())
                .dropDuplicates(["_row"]).drop("_row"))

    def records(self, column: str, fields: Sequence[tuple[str, str]],
                renames: dict[str, str] | None = None) -> DataFrame:
        """The records of ``column``, one row each; only ``fields`` are parsed."""
        renames = renames or {}
        exploded = self.cells(column).select(
            to_date_compact(F.col("date")).alias("dailyDataDate"),
            F.inline(parse_record_cell(F.col(column), record_schema(fields))))
        return exploded.selectExpr(
            "dailyDataDate",
            *[f"{convert_sql(name, kind)} AS `{renames.get(name, name)}`" for name, kind in fields])

    def engagement(self) -> DataFrame:
        return self.records("nextDayPlayerEngagement", schemas.ENGAGEMENT_FIELDS)

    def rosters(self) -> DataFrame:
        df = self.records("rosters", schemas.ROSTER_FIELDS)
        return df.select("dailyDataDate", "playerId", "teamId", "statusCode", "status")

    def games(self) -> DataFrame:
        df = self.records("games", schemas.GAME_FIELDS)
        return df.select("dailyDataDate", "gamePk", "gameType", "season", "gameNumber",
                         "doubleHeader", "isTie", "detailedGameState", "homeId", "homeName",
                         "homeScore", "homeWinner", "awayId", "awayName", "awayScore",
                         "awayWinner")

    def player_box_scores(self) -> DataFrame:
        return self.records("playerBoxScores", schemas.PLAYER_BOX_FIELDS)

    def team_box_scores(self) -> DataFrame:
        renames = {name: f"{name}Team" for name in schemas.TEAM_BOX_STATS}
        df = self.records("teamBoxScores", schemas.TEAM_BOX_FIELDS, renames)
        return df.select("dailyDataDate", "gamePk", "teamId", "home",
                         *[f"{name}Team" for name in schemas.TEAM_BOX_STATS])

    def standings(self) -> DataFrame:
        df = self.records("standings", schemas.STANDINGS_FIELDS)
        return df.select("dailyDataDate", "teamId", "divisionId", "streakCode", "divisionRank",
                         "leagueRank", "wildCardRank", "wins", "losses", "pct")

    def awards(self) -> DataFrame:
        return self.records("awards", schemas.AWARD_FIELDS)

    def game_teams(self) -> DataFrame:
        """The lowest team id among each player's box scores of a day."""
        scores = self.records("playerBoxScores", (("playerId", "long"), ("teamId", "long")))
        return (scores.groupBy(F.col("dailyDataDate").alias("date"), "playerId")
                .agg(F.min("teamId").alias("gameTeamId")))

    def record_maps(self, column: str) -> DataFrame:
        """Every record of ``column`` as a field-name to text map, for field profiling."""
        parsed = parse_record_cell(F.col(column), T.MapType(T.StringType(), T.StringType()))
        return self.cells(column).select(F.explode(parsed).alias("record"))


def unpack_records(packed: DataFrame) -> DataFrame:
    """``table_name, dailyDataDate, record`` of every column but ``date``, declared or not, from one scan.

    A record is a VARIANT holding an object, with the JSON types of its fields.
    Rows that are equal in all columns count once; a cell that is not a JSON
    array, and an element that is no object, give nothing.
    """
    names = [c for c in packed.columns if c != "date"]
    cells = F.array(*[F.struct(F.lit(c).alias("table_name"), F.col(f"`{c}`").cast("string").alias("_cell")) for c in names])
    rows = packed.dropDuplicates().select(to_date_compact(F.col("date")).alias("dailyDataDate"), F.inline(cells))
    elements = F.try_variant_get(F.when(is_json(F.col("_cell"), "["), F.try_parse_json("_cell")), "$", "array<variant>")
    return (rows.select("table_name", "dailyDataDate", F.explode(elements).alias("record"))
            .where(F.schema_of_variant("record").startswith("OBJECT")))


def profile_records(records: DataFrame) -> DataFrame:
    """Per ``table_name`` and ``field`` of unpacked records: ``records``, ``non_null`` and ``value_type``."""
    value = F.schema_of_variant("_value")
    kind = (F.when(value == "VOID", None).when(value == "STRING", "text").when(value == "BOOLEAN", "boolean")
            .when(value.startswith("ARRAY"), "list").when(value.startswith("OBJECT"), "object").otherwise("number"))
    fields = records.select("table_name", F.explode(F.try_variant_get("record", "$", "map<string,variant>")).alias("field", "_value"))
    found = (fields.select("table_name", "field", kind.alias("_kind")).groupBy("table_name", "field")
             .agg(F.count("_kind").alias("non_null"), F.min("_kind").alias("_first"), F.max("_kind").alias("_last")))
    totals = records.groupBy("table_name").agg(F.count(F.lit(1)).alias("records"))
    return found.join(totals, "table_name").select(
        "table_name", "field", "records", "non_null",
        F.when(F.col("_first") == F.col("_last"), F.col("_first")).when(F.col("non_null") > 0, "mixed").alias("value_type"))


def _column_types(merged: str) -> dict[str, str]:
    """The fields of a merged schema, as ``schema_of_variant_agg`` writes it, with types that a table can have."""
    merged = re.sub(r"\bOBJECT<>", "VARIANT", merged)
    merged = re.sub(r"(^|: |ARRAY<)OBJECT<", r"\1STRUCT<", merged)
    merged = re.sub(r"(: |ARRAY<)VOID\b", r"\1STRING", merged)
    return {f.name: f.dataType.simpleString() for f in T._parse_datatype_string(merged).fields}


def write_record_tables(records: DataFrame, folder: str) -> None:
    """Write one table per ``table_name`` below ``folder``: ``dailyDataDate`` and all fields of its records.

    Types are merged over all records; a field whose types don't fit together
    stays a VARIANT.  A name that differs from an earlier one only by case gets
    a number.  There is one job for each column of the dump.
    """
    merged = records.groupBy("table_name").agg(F.expr("schema_of_variant_agg(record)").alias("fields"))
    for name, fields in merged.collect():
        values, taken, columns = F.col("_fields"), {"dailydatadate"}, []
        for field, kind in ([] if fields == "OBJECT<>" else _column_types(fields).items()):
            alias, number = field, 1
            while alias.lower() in taken:
                number += 1
                alias = f"{field}_{number}"
            taken.add(alias.lower())
            columns.append(F.try_variant_get(values[F.lit(field)], "$", kind).alias(alias))
        (records.where(F.col("table_name") == name)
         .select("dailyDataDate", F.try_variant_get("record", "$", "map<string,variant>").alias("_fields"))
         .select("dailyDataDate", *columns).write.mode("overwrite").parquet(f"{folder}/{name}"))
