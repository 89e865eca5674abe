"""Generated keys: consecutive sequences, ranks within groups, unique and hashed ids.

A consecutive id needs a total order, and the naive form (``row_number`` over a
window with no partition) pulls the whole table into one task. Here the table is
range-partitioned on the order instead, so each task numbers its own slice and a
small table of per-slice counts supplies the offsets. The same scheme ranks rows
within groups without sending a large group to a single task: a hot group simply
spans several range partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.util import as_col

_PART, _POS, _FIRST, _N, _BEFORE = "_rk_part", "_rk_pos", "_rk_first", "_rk_n", "_rk_before"


def rank_within_groups(df: DataFrame, by: list[str], order: list, name: str = "rank",
                       start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the row's position (from ``start``) within its ``by`` group in ``order``.

    ``by`` may be empty, which numbers the whole table. NULL group keys form their own
    group. Ties in ``order`` are broken by every other column, so equal positions only
    go to identical rows. The range-partitioned slice is checkpointed to the shared
    checkpoint folder, which fixes the numbering even if an executor is lost.
    """
    order_cols = [as_col(c) for c in order]
    named = set(by) | {c for c in order if isinstance(c, str)}
    tie_breakers = [F.col(c) for c in df.columns if c not in named]
    range_keys = [*(F.col(b).asc_nulls_first() for b in by), *order_cols]
    sort_keys = [*range_keys, *tie_breakers]
    # Slices are cut on the group and order keys only; rows tying on them share a slice
    # and the tie-breakers order them inside it.
    parted = (df.repartitionByRange(num_partitions, *range_keys) if num_partitions
              else df.repartitionByRange(*range_keys))
    sliced = (parted.sortWithinPartitions(*sort_keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    gkeys = [f"_rk_g{i}" for i in range(len(by))]
    stats = (sliced.groupBy(F.col(_PART).alias("_rk_p"), *[F.col(b).alias(g) for b, g in zip(by, gkeys)])
             .agg(F.min(_POS).alias(_FIRST), F.count(F.lit(1)).alias(_N)))
    w = Window.partitionBy(*gkeys).orderBy("_rk_p") if by else Window.orderBy("_rk_p")
    stats = stats.withColumn(_BEFORE, F.sum(_N).over(w) - F.col(_N)).drop(_N)
    if not by:
        # One row per slice: bounded by the partition count, safe to replicate.
        stats = F.broadcast(stats)
    cond = F.col(_PART) == F.col("_rk_p")
    for b, g in zip(by, gkeys):
        cond = cond & F.col(b).eqNullSafe(F.col(g))
    joined = sliced.join(stats, cond, "inner")
    position = (F.col(_POS) - F.col(_FIRST) + F.col(_BEFORE) + F.lit(start)).cast("long")
    return joined.select(*df.columns, position.alias(name))


def sequence_key(df: DataFrame, order: list, start: int = 1, name: str = "id") -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` in ``order`` (``SERIAL`` from 1, ``IDENTITY`` from 0)."""
    return rank_within_groups(df, [], order, name=name, start=start)


def unique_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Unique, non-consecutive ids; they may change between runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


def hash_key(*cols) -> Column:
    """Lower-case hex MD5 of the columns' text joined with no separator (NULL if any is NULL)."""
    return F.md5(F.concat(*[as_col(c).cast("string") for c in cols]))
