"""Which fields of the fetched game feeds appear, vanish or change type from month to month."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.sources.documents import usable_feeds

JSON_TYPES = {bool: "boolean", int: "number", float: "number", str: "text", list: "list", dict: "object"}


def json_paths(document: dict) -> set[tuple[str, str]]:
    """``(path, type)`` of every non-null value of a document; ``[]`` stands for a list's elements."""
    found, left = set(), [("", document)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, child) for name, child in value.items()]
        else:
            inner = [(f"{path}[]", child) for child in value]
        inner = [(name, child) for name, child in inner if child is not None]
        found.update((name, JSON_TYPES[type(child)]) for name, child in inner)
        left += [(name, child) for name, child in inner if isinstance(child, dict | list)]
    return found


def _months_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct months, paths and types of each batch: nesting has no bound that an expression could follow."""
    for batch in batches:
        found = {(month, *path) for month, body in zip(batch["month"].to_pylist(), batch["body"].to_pylist(), strict=True)
                 for path in json_paths(json.loads(body))}
        columns = list(zip(*found, strict=True)) or [[]] * 3
        yield pa.record_batch([pa.array(columns[0], pa.date32()), pa.array(columns[1], pa.string()),
                               pa.array(columns[2], pa.string())], ["month", "path", "type"])


def game_feed_schema_changes(feeds: DataFrame) -> DataFrame:
    """``month, path, before, now``: the types of each path that differ from those of the latest earlier month.

    Types are those of all non-null values in a month's usable feeds, in
    alphabetical order; an empty list means that the path is absent.  The first
    month has nothing to differ from.
    """
    bodies = usable_feeds(feeds).select(F.trunc("request_date", "month").alias("month"), "body")
    paths = bodies.mapInArrow(_months_paths, "month date, path string, type string")
    types = paths.groupBy("month", "path").agg(F.array_sort(F.collect_set("type")).alias("types")).checkpoint()
    # One row per month.
    in_order = Window.orderBy("month")
    months = bodies.select("month").distinct().select(
        "month", F.lag("month").over(in_order).alias("_before"), F.lead("month").over(in_order).alias("_next"))
    dated = types.join(months, "month")
    none = F.lit(None).cast("array<string>")
    now = dated.where("_before is not null").select("month", "path", none.alias("before"), F.col("types").alias("now"))
    then = dated.where("_next is not null").select(F.col("_next").alias("month"), "path", F.col("types").alias("before"),
                                                  none.alias("now"))
    nothing = F.array().cast("array<string>")
    return (now.unionByName(then).groupBy("month", "path")
            .agg(*[F.coalesce(F.max(c), nothing).alias(c) for c in ("before", "now")]).where("before <> now"))
