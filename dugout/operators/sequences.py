"""Per-entity sequence operators that stay balanced when one entity is huge.

A plain ``Window.partitionBy(entity).orderBy(...)`` sends an entity's whole
history to one task.  These operators instead cut each entity's ordered rows
into chunks (for example one chunk per player and month), number and scan the
rows inside each chunk in parallel, and carry the running state across chunks
with a window over the small table of per-chunk summaries (one row per chunk).
The result equals a single window over the entity, but no task holds more than
one chunk of rows.

Positions count rows, not calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def null_safe_key_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; ``right`` may derive from ``left``."""
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_rk{i}" for i in range(len(keys))])


def position_scan(df: DataFrame, entity: Sequence[str], order: Sequence[Column],
                  chunk: Column, flag: Column | None = None,
                  change_of: Sequence[str] | None = None,
                  position_col: str = "_pos", last_flag_col: str = "_last_flag",
                  materialize: bool = True) -> DataFrame:
    """Add a 1-based position per entity and the position of the latest flagged row.

    ``order`` must order rows within an entity, and ``chunk`` must be
    non-decreasing along that order (a month number for a date order).

    The flag is either a row-local boolean ``flag`` or, with ``change_of``, "this
    row differs from the entity's previous row in any of these columns", where
    NULL never equals anything (so the first row, and any row with a NULL, is
    flagged).  ``last_flag_col`` is the position of the latest flagged row at or
    before each row, NULL when there is none.

    With ``materialize`` the chunk-numbered rows are checkpointed once (an
    eager step), so the rows and their chunk summaries do not each recompute
    the input.
    """
    if (flag is None) == (change_of is None):
        raise ValueError("give exactly one of flag or change_of")
    keys = [*entity, "_chunk"]
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys).orderBy(*order)
    upto = in_chunk.rowsBetween(_UNBOUNDED, 0)
    rows = rows.withColumn("_lpos", F.row_number().over(in_chunk))
    if flag is not None:
        rows = rows.withColumn("_lflag", flag)
    else:
        same = reduce(lambda a, b: a & b,
                      [F.lag(F.col(c)).over(in_chunk) == F.col(c) for c in change_of])
        # The first row of a chunk is settled later, against the previous chunk.
        rows = rows.withColumn("_lflag", F.when(F.col("_lpos") > 1,
                                                ~F.coalesce(same, F.lit(False))))
    rows = rows.withColumn("_llast", F.max(F.when(F.col("_lflag"), F.col("_lpos"))).over(upto))
    if materialize:
        # Both the rows and their chunk summaries read this; a checkpoint keeps
        # the (often join-heavy) input from being computed twice and cuts lineage.
        rows = rows.checkpoint()

    summary_aggs = [F.count(F.lit(1)).alias("_n"),
                    F.max(F.when(F.col("_lflag"), F.col("_lpos"))).alias("_clast")]
    if change_of is not None:
        values = F.struct(*[F.col(c) for c in change_of])
        summary_aggs += [F.min_by(values, F.col("_lpos")).alias("_first"),
                         F.max_by(values, F.col("_lpos")).alias("_lastv")]
    chunks = rows.groupBy(*keys).agg(*summary_aggs)

    across = Window.partitionBy(*entity).orderBy("_chunk")
    before = across.rowsBetween(_UNBOUNDED, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if change_of is not None:
        prev_last = F.lag("_lastv").over(across)
        same_as_prev = reduce(lambda a, b: a & b,
                              [prev_last[c] == F.col("_first")[c] for c in change_of])
        chunks = chunks.withColumn("_ffirst", ~F.coalesce(same_as_prev, F.lit(False)))
        chunk_last = F.coalesce(F.col("_clast"), F.when(F.col("_ffirst"), F.lit(1)))
    else:
        chunk_last = F.col("_clast")
    chunks = chunks.withColumn("_cglobal", F.col("_off") + chunk_last)
    chunks = chunks.withColumn("_prev", F.max("_cglobal").over(before))
    carry_cols = ["_off", "_prev"] + (["_ffirst"] if change_of is not None else [])
    out = null_safe_key_join(rows, chunks.select(*keys, *carry_cols), keys)

    position = F.col("_off") + F.col("_lpos")
    if change_of is not None:
        in_chunk_last = F.coalesce(F.col("_off") + F.col("_llast"),
                                   F.when(F.col("_ffirst"), F.col("_off") + 1))
    else:
        in_chunk_last = F.col("_off") + F.col("_llast")
    out = out.withColumn(position_col, position.cast("long"))
    out = out.withColumn(last_flag_col, F.coalesce(in_chunk_last, F.col("_prev")).cast("long"))
    return out.drop("_chunk", "_lpos", "_lflag", "_llast", *carry_cols)


def rows_since_flag(df: DataFrame, entity: Sequence[str], order: Sequence[Column],
                    chunk: Column, flag: Column, output_col: str) -> DataFrame:
    """Rows since the entity's latest flagged row: 0 on a flagged row.

    Before the first flagged row the count is the row's 1-based position.
    Flagged rows for ``F, F, T, T, F, F, T, F`` give ``1, 2, 0, 0, 1, 2, 0, 1``.
    """
    scanned = position_scan(df.withColumn("_flagged", flag), entity, order, chunk,
                            flag=F.coalesce(F.col("_flagged"), F.lit(False)))
    since = F.when(F.col("_flagged"), F.lit(0)).otherwise(
        F.col("_pos") - F.coalesce(F.col("_last_flag"), F.lit(0)))
    return scanned.withColumn(output_col, since.cast("int")).drop("_flagged", "_pos", "_last_flag")


def run_position(df: DataFrame, entity: Sequence[str], order: Sequence[Column], chunk: Column,
                 columns: Sequence[str], output_col: str) -> DataFrame:
    """1-based position inside runs of consecutive rows with equal ``columns`` values.

    A NULL in any of the columns never equals the previous row, so it starts a
    new run (gaps-and-islands numbering).
    """
    scanned = position_scan(df, entity, order, chunk, change_of=columns)
    pos = F.col("_pos") - F.col("_last_flag") + 1
    return scanned.withColumn(output_col, pos.cast("int")).drop("_pos", "_last_flag")


def with_positions(df: DataFrame, entity: Sequence[str], order: Sequence[Column],
                   chunk: Column, output_col: str) -> DataFrame:
    """1-based row position per entity, computed chunk-parallel."""
    scanned = position_scan(df, entity, order, chunk, flag=F.lit(False))
    return scanned.withColumnRenamed("_pos", output_col).drop("_last_flag")


def chunk_positions(df: DataFrame, entity: Sequence[str], chunk: Sequence[str], order: Sequence[Column],
                    flag: Column, position_col: str, last_flag_col: str) -> DataFrame:
    """Add each row's 1-based position in its chunk and that of the latest flagged row so far, NULL before the first.

    These depend on no other chunk, so stored rows stay right when another chunk
    changes; ``rows_since_flag_across`` counts on from chunk to chunk.
    """
    in_chunk = Window.partitionBy(*chunk, *entity).orderBy(*order)
    rows = df.withColumn(position_col, F.row_number().over(in_chunk))
    last = F.max(F.when(flag, F.col(position_col))).over(in_chunk.rowsBetween(_UNBOUNDED, 0))
    return rows.withColumn(last_flag_col, last)


def chunk_summaries(rows: DataFrame, entity: Sequence[str], chunk: Sequence[str],
                    position_col: str, last_flag_col: str) -> DataFrame:
    """The last position and last flagged position of each chunk, all that later chunks need to know of it."""
    return rows.groupBy(*entity, *chunk).agg(F.max(position_col).alias(position_col),
                                             F.max(last_flag_col).alias(last_flag_col))


def rows_open_before(summaries: DataFrame, entity: Sequence[str], chunk: Sequence[str],
                     position_col: str, last_flag_col: str, output_col: str) -> DataFrame:
    """For each chunk the rows since the entity's latest flagged row in earlier chunks (all of them, if none is flagged).

    ``chunk`` columns order an entity's chunks.
    """
    before = Window.partitionBy(*entity).orderBy(*chunk).rowsBetween(_UNBOUNDED, -1)
    return (summaries
            .withColumn("_start", F.coalesce(F.sum(position_col).over(before), F.lit(0)))
            .withColumn("_flagged", F.col("_start") + F.col(last_flag_col))
            .withColumn(output_col, F.col("_start") - F.coalesce(F.max("_flagged").over(before), F.lit(0)))
            .drop("_start", "_flagged"))


def rows_since_flag_in_chunk(position_col: str, last_flag_col: str, open_col: str) -> Column:
    """The rows since the latest flagged row, given what ``chunk_positions`` and ``rows_open_before`` add."""
    return (F.col(position_col) - F.coalesce(F.col(last_flag_col), -F.col(open_col))).cast("int")


def with_value_of_key(rows: DataFrame, values: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      column: str) -> DataFrame:
    """Add ``column`` of ``values``, which has one row without a NULL there for each key; NULL keys match.

    Both are dealt out together by ranges of ``keys``.  So wide rows are shuffled
    once: afterwards they lie in the order of ``keys`` and ``order``, ready for
    windows over ``keys`` and for files by the first key.
    """
    both = (rows.unionByName(values.select(*keys, F.col(column).alias("_value")), allowMissingColumns=True)
            .repartitionByRange(*keys))
    whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
    return both.withColumn(column, F.max("_value").over(whole)).where(F.col("_value").isNull()).drop("_value")


def rows_since_flag_across(rows: DataFrame, summaries: DataFrame, entity: Sequence[str], chunk: Sequence[str],
                           position_col: str, last_flag_col: str, output_col: str) -> DataFrame:
    """What ``rows_since_flag`` gives, from rows with ``chunk_positions`` and the summaries of all chunks.

    ``chunk`` columns order an entity's chunks.  The two position columns are dropped.
    """
    carried = rows_open_before(summaries, entity, chunk, position_col, last_flag_col, "_open")
    return (null_safe_key_join(rows, carried.select(*entity, *chunk, "_open"), [*entity, *chunk])
            .withColumn(output_col, rows_since_flag_in_chunk(position_col, last_flag_col, "_open")).drop(position_col, last_flag_col, "_open"))
