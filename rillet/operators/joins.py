"""Join helpers: size-checked broadcast and chained dimension lookups.

Broadcasting is only requested for a side whose size has been checked: the check
reads at most ``max_rows + 1`` rows, and a side over the bound is left to the
planner (sort-merge, or AQE's runtime broadcast conversion when its measured size
is small). Nothing is broadcast on trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default bound for replicating a lookup table to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven within ``max_rows``, else ``df``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_all(frames: list[DataFrame], keys: list[str], how: str = "inner") -> DataFrame:
    """Join a list of frames on the same keys (pairs present in all, for inner)."""
    return reduce(lambda a, b: a.join(b, keys, how), frames)


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """AND of null-safe equalities left[a] <=> right[b]."""
    return reduce(lambda x, y: x & y, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def side_by_side(one_row_frames: list[DataFrame]) -> DataFrame:
    """Columns of several one-row aggregates in a single row (joined on a constant key)."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in one_row_frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")
