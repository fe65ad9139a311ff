"""Column expressions used across the jobs.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation and never call back into Python.  Loosely typed
JSON values are read as text and converted with ``try_*`` functions, which
turn anything unreadable into NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- loose value conversion -------------------------------------------------


def to_long(c: Column) -> Column:
    """Text or number to bigint: '3' and '3.0' give 3, '3.5' and 'x' give NULL."""
    as_double = c.try_cast("double")
    integral = F.when(as_double == F.round(as_double, 0), as_double.try_cast("bigint"))
    return F.coalesce(c.try_cast("bigint"), integral)


def to_double(c: Column) -> Column:
    """Text or number to double: '.519' gives 0.519, 'x' gives NULL."""
    return c.try_cast("double")


def to_bool(c: Column) -> Column:
    """JSON true/false (or their text) to boolean; anything else NULL."""
    return c.try_cast("boolean")


def to_date_iso(c: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date, NULL when unreadable."""
    return F.call_function("try_to_date", c.cast("string"))


def to_date_compact(c: Column) -> Column:
    """A ``yyyyMMdd`` number or text to a date, NULL when unreadable."""
    return F.call_function("try_to_date", c.cast("string"), F.lit("yyyyMMdd"))


def convert_sql(name: str, kind: str) -> str:
    """SQL text converting the text column ``name`` to ``kind`` (see ``convert``).

    Projections with many fields use this form: one SQL expression per field
    is far cheaper to build than a tree of Column calls.
    """
    c = f"`{name}`"
    if kind == "long":
        return (f"coalesce(try_cast({c} as bigint), CASE WHEN try_cast({c} as double) = "
                f"round(try_cast({c} as double), 0) THEN try_cast(try_cast({c} as double) "
                f"as bigint) END)")
    if kind == "double":
        return f"try_cast({c} as double)"
    if kind == "bool":
        return f"try_cast({c} as boolean)"
    if kind == "date":
        return f"try_to_date({c})"
    if kind == "int":
        return f"try_cast(({convert_sql(name, 'long')}) as int)"
    return c


def convert(c: Column, kind: str) -> Column:
    """Convert a text column to one of the kinds used by the record schemas."""
    if kind == "long":
        return to_long(c)
    if kind == "double":
        return to_double(c)
    if kind == "bool":
        return to_bool(c)
    if kind == "date":
        return to_date_iso(c)
    if kind == "int":
        return to_long(c).try_cast("int")
    return c


# --- dates and labels -------------------------------------------------------


def month_bucket(date_col: Column) -> Column:
    """Months since year 0; a monotone chunk key for per-entity date sequences."""
    return F.year(date_col) * 12 + F.month(date_col)


def underscore_label(*parts: Column) -> Column:
    """Unpadded ``a_b`` labels such as ``2019_4`` or ``4_2019``."""
    return F.concat_ws("_", *[p.cast("string") for p in parts])


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def whole_years_between(later: Column, earlier: Column) -> Column:
    """Days between two dates divided by 365, truncated toward zero."""
    return (F.datediff(later, earlier) / F.lit(365)).cast("int")


# --- baseball measures ------------------------------------------------------


def innings_as_fraction(innings: Column) -> Column:
    """Box-score innings (6.2 means six and two thirds) as a real number."""
    whole = F.floor(innings)
    return whole + (innings - whole) * F.lit(10.0) / F.lit(3.0)


def pitching_game_score(outs: Column, strikeouts: Column, walks: Column, hits: Column,
                        runs: Column, home_runs: Column) -> Column:
    """Game score of a pitching line; NULL when any input is NULL."""
    return (F.lit(40.0) + 2 * outs + strikeouts - 2 * walks - 2 * hits - 3 * runs
            - 6 * home_runs).cast("double")


def no_hitter_flag(games_started: Column, innings: Column, hits: Column) -> Column:
    """1 for a started game of nine or more innings without a hit, else 0 (NULLs give 0)."""
    cond = (games_started == 1) & (innings >= 9) & (hits == 0)
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def streak_lengths(code: Column) -> tuple[Column, Column]:
    """('W3' -> win 3.0, loss NULL), ('L2' -> win NULL, loss 2.0); others give NULLs."""
    length = F.substring(code, 2, 1 << 20).try_cast("double")
    win = F.when(code.startswith("W"), length)
    loss = F.when(code.startswith("L"), length)
    return win, loss


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of the non-NULL values in a row of columns; NULL when all are NULL."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.when(present > 0, total / present)


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


# --- statistics -------------------------------------------------------------


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from centred co-moments, NULL for < 2 pairs or a constant side.

    Spark's ``corr`` divides by zero on a constant series (an error under ANSI
    mode); the ``regr_*`` moments are numerically stable and merge across
    partitions, so they are the building block instead.
    """
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, sxy / F.sqrt(sxx * syy))


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over rows where both values are non-NULL."""
    return pearson_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x),
                                F.regr_count(y, x))


SQRT_TWO_PI = math.sqrt(2.0 * math.pi)
