"""As-of join: each row meets the latest row of another table at or before its own time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
               values: Sequence[str], chunk: Callable[[Column], Column]) -> DataFrame:
    """``left`` with the ``values`` of the latest ``right`` row that has equal keys and no later time.

    Of rows with the same time the one with the greatest values counts.  A row
    without such a partner, or with a null key or time, keeps null values.

    Both tables are laid out along time and cut into chunks; ``chunk`` must not
    decrease with time (a month, say).  Rows find their partner inside their
    chunk, else the last one of the chunks before, which is taken from one row
    per key and chunk.  So a key with most of the rows is spread over many tasks.
    """
    value = F.struct(*values)
    known = right.where(F.col(right_time).isNotNull()).dropna(subset=list(keys))
    no_row = F.lit(None).cast(left.select(F.struct(*left.columns).alias("_row")).schema["_row"].dataType)
    no_value = F.lit(None).cast(known.select(value.alias("_value")).schema["_value"].dataType)
    both = (left.select(*keys, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"), no_value.alias("_value"))
            .unionByName(known.select(*keys, F.col(right_time).alias("_time"), no_row.alias("_row"), value.alias("_value"))))
    both = both.withColumn("_chunk", chunk(F.col("_time"))).checkpoint()

    cell = [*keys, "_chunk"]
    # At equal times partners come first, the greatest one last.
    order = ["_time", F.col("_row").isNotNull(), "_value"]
    here = F.last("_value", ignorenulls=True).over(
        Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    when = F.when(F.col("_value").isNotNull(), F.struct("_time", "_value"))
    before = F.last("_end", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ends = both.groupBy(*cell).agg(F.max(when)["_value"].alias("_end")).select(*cell, before.alias("_before"))
    found = both.withColumn("_here", here).where("_row is not null").join(ends, cell, "left")
    partner = F.when(F.col("_time").isNotNull(), F.coalesce("_here", "_before"))
    return found.select("_row.*", partner.alias("_found")).select(*left.columns, *[F.col("_found")[v].alias(v) for v in values])
