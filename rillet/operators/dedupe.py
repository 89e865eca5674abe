"""Ordered deduplication and key merges (insert-ignore, column upsert, row upsert).

Parquet tables have no MERGE, so each merge is a new DataFrame computed from the
stored table and the new rows; callers write it to a new location. "First" and
"last" always follow an explicit order. Every merge is one aggregation per key,
which Spark runs as a partial (map-side) plus final aggregate, so a hot key is
combined before the shuffle instead of being gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.util import as_col

_BEST = "_best"


def first_by_key(df: DataFrame, key: list[str], order: list, cols: list[str] | None = None,
                 last: bool = False) -> DataFrame:
    """One row per key: the first (or last) row in ``order``; remaining ties are broken by
    the values themselves, so the choice is repeatable."""
    cols = [c for c in (cols or df.columns) if c not in key]
    order_cols = [as_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in cols])
    pick = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*key).agg(pick.alias(_BEST))
            .select(*key, *[F.col(f"{_BEST}.{c}").alias(c) for c in cols]))


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct over the whole projection; a key can still repeat."""
    return (df.select(*cols) if cols else df).distinct()


def insert_ignore(target: DataFrame, new: DataFrame, key: list[str], order: list) -> DataFrame:
    """Rows of ``target`` unchanged, plus the first new row of each key not yet stored."""
    fresh = first_by_key(new, key, order, target.columns)
    missing = fresh.join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(missing.select(*target.columns))


def upsert_columns(target: DataFrame, new: DataFrame, key: list[str], order: list,
                   keep: list[str], update: list[str]) -> DataFrame:
    """Merge by key: ``keep`` columns hold their first value (the stored row when present),
    ``update`` columns take the last value in ``order`` over stored and new rows."""
    order_cols = [as_col(c) for c in order]
    stored = target.select(*key, *keep, *update, F.lit(0).alias("_src"),
                           *[F.lit(None).cast(new.select(c).schema[0].dataType).alias(f"_o{i}")
                             for i, c in enumerate(order_cols)])
    fresh = new.select(*key, *keep, *update, F.lit(1).alias("_src"),
                       *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    both = stored.unionByName(fresh)
    okeys = [F.col("_src")] + [F.col(f"_o{i}") for i in range(len(order_cols))]
    first = F.min(F.struct(*okeys, *[F.col(c) for c in keep])).alias("_first")
    last = F.max(F.struct(*okeys, *[F.col(c) for c in update])).alias("_last")
    return (both.groupBy(*key).agg(first, last)
            .select(*key, *[F.col(f"_first.{c}").alias(c) for c in keep],
                    *[F.col(f"_last.{c}").alias(c) for c in update]))


def upsert_rows(target: DataFrame, new: DataFrame, key: list[str], order: list) -> DataFrame:
    """Inserting an existing key replaces the row: the last row in ``order`` wins, and new
    rows come after stored ones."""
    order_cols = [as_col(c) for c in order]
    stored = target.select("*", F.lit(0).alias("_src"),
                           *[F.lit(None).cast(new.select(c).schema[0].dataType).alias(f"_o{i}")
                             for i, c in enumerate(order_cols)])
    fresh = new.select(*target.columns, F.lit(1).alias("_src"),
                       *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    merged = first_by_key(stored.unionByName(fresh), key,
                          ["_src", *[f"_o{i}" for i in range(len(order_cols))]],
                          [c for c in target.columns if c not in key], last=True)
    return merged.select(*target.columns)
