"""Per-entity autocorrelation at row lags 0..L.

Rows are first numbered per entity (chunk-parallel, see ``sequences``), then
cut into fixed-size blocks of positions.  Each block also receives a copy of
the ``max_lag`` rows just before it (a halo), so every lag can be taken inside
the block with one window sort.  Only the block's own rows emit (lag, x_t,
x_t-lag) pairs, and the correlation moments are merged per (entity, lag) with
map-side partial aggregation.  No task ever holds more than one block, however
long one entity's series is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.columns import pearson_from_moments
from dugout.operators.sequences import with_positions

DEFAULT_BLOCK_ROWS = 4096


def autocorrelation(df: DataFrame, entity: str, order: Sequence[Column], chunk: Column,
                    value: str, max_lag: int = 30, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(entity, lag, r) for lags 0..max_lag, one row per entity and lag.

    r is the Pearson correlation of the pairs (x_t, x_t+lag) where both values
    are non-NULL; NULL with fewer than two pairs or when either side is constant.
    """
    if block_rows <= max_lag:
        raise ValueError("block_rows must exceed max_lag")
    numbered = with_positions(df, [entity], order, chunk, "_t")
    numbered = numbered.select(entity, F.col(value).cast("double").alias("_x"), "_t")
    block = F.floor((F.col("_t") - 1) / F.lit(block_rows))
    offset = (F.col("_t") - 1) % F.lit(block_rows)
    # Each row belongs to its block; the last max_lag rows of a block are also
    # copied into the next block as look-back context.
    targets = F.when(offset >= F.lit(block_rows - max_lag),
                     F.array(F.struct(block.alias("b"), F.lit(True).alias("own")),
                             F.struct((block + 1).alias("b"), F.lit(False).alias("own")))
                     ).otherwise(F.array(F.struct(block.alias("b"), F.lit(True).alias("own"))))
    spread = numbered.select(entity, "_x", "_t", F.inline(targets))
    w = Window.partitionBy(entity, "b").orderBy("_t")
    with_lags = spread.select(entity, "_x", "own", "_t",
                              *[F.lag("_x", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    # A lag reaching before the entity's first row has no partner.
    pairs = F.array(
        F.struct(F.lit(0).alias("lag"), F.col("_x").alias("y")),
        *[F.struct(F.lit(k).alias("lag"),
                   F.when(F.col("_t") > k, F.col(f"_l{k}")).alias("y"))
          for k in range(1, max_lag + 1)])
    exploded = with_lags.where(F.col("own")).select(entity, "_x", F.inline(pairs))
    moments = exploded.groupBy(entity, "lag").agg(
        F.regr_sxy("_x", "y").alias("sxy"), F.regr_sxx("_x", "y").alias("sxx"),
        F.regr_syy("_x", "y").alias("syy"), F.regr_count("_x", "y").alias("n"))
    r = pearson_from_moments(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    return moments.select(entity, F.col("lag").cast("int").alias("lag"), r.alias("r"))
