"""Gap-free numbering of all rows of a DataFrame in a given order.

A range-partitioned sort spreads the rows over tasks in order; each task's
rows get local numbers, and each task's offset is the sum of the row counts of
the tasks before it, taken over a table with one row per partition.  No task
ever sees more than its own range, so the numbering scales with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def serial_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 1..N without gaps in ``order``.

    A range-partitioned sort spreads the rows; each partition's offset is the
    sum of the row counts of the partitions before it, taken over a table with
    one row per partition.  ``order`` should be total for a repeatable numbering.
    """
    sorted_rows = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    sorted_rows = sorted_rows.withColumn("_part", F.shiftright(F.col("_id"), 33))
    sorted_rows = sorted_rows.withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), 33))
    sorted_rows = sorted_rows.checkpoint()
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # One row per partition of the sort.
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("bigint")).drop(
        "_id", "_part", "_local", "_off")
