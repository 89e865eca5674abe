"""Aggregates and profiles: counts, means, duplicates, missing fractions, summaries,
pivots and top-k. Each is a single aggregation that Spark runs partial-then-final."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType)

from rillet.functions.text import is_missing

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def numeric_columns(df: DataFrame, types=NUMERIC_TYPES) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by(df: DataFrame, keys: list, name: str = "rows") -> DataFrame:
    """Rows per key (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_duplicates(df: DataFrame) -> DataFrame:
    """One row, ``duplicates``: the total size of all groups of identical rows (three
    copies count 3; NULLs compare equal); NULL when no row repeats.

    Rows are compared by a 128-bit hash, so only 16 bytes of each are shuffled however wide the
    table is. Two different rows among 10^13 share a hash with a chance below 10^-12."""
    # A NULL leaves a hash as it was, so where the NULLs are is hashed too.
    content = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    hashes = df.select(*[F.xxhash64(F.lit(seed), *content).alias(f"hash_{seed}") for seed in (1, 2)])
    groups = hashes.groupBy(*hashes.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.where(F.col("n") > 1).agg(F.sum("n").cast("long").alias("duplicates"))


def _unpivot_rows(df: DataFrame, per_column: dict[str, list[Column]], names: list[str],
                  key: str = "column") -> DataFrame:
    """One-row aggregate -> one row per column, built with ``inline`` (no driver round trip)."""
    structs = [F.struct(F.lit(c).alias(key), *[v.alias(n) for v, n in zip(vals, names)])
               for c, vals in per_column.items()]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def missing_fractions(df: DataFrame, threshold: float | None = 0.5,
                      table: str | None = None) -> DataFrame:
    """Per numeric column: fraction of rows NULL or NaN (0 to 1) and ``complete`` =
    fraction <= threshold (always true when threshold is None)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    per_col = {}
    for c in numeric_columns(df):
        floating = isinstance(fields[c], (FloatType, DoubleType))
        frac = F.avg(is_missing(c, floating).cast("double"))
        done = F.lit(True) if threshold is None else frac <= F.lit(threshold)
        per_col[c] = [frac, done]
    out = _unpivot_rows(df, per_col, ["fraction", "complete"])
    if table is not None:
        out = out.select(F.lit(table).alias("table"), "*")
    return out


def numeric_summary(df: DataFrame) -> DataFrame:
    """Per numeric column: count of non-NULL values, mean, sample stddev, min, max (doubles)."""
    per_col = {}
    for c in numeric_columns(df):
        v = F.col(c).cast("double")
        per_col[c] = [F.count(v), F.avg(v), F.stddev_samp(v), F.min(v), F.max(v)]
    return _unpivot_rows(df, per_col, ["count", "mean", "stddev", "min", "max"])


def min_max_mean_by(df: DataFrame, key: str, col: str) -> DataFrame:
    c = F.col(col)
    return df.groupBy(key).agg(F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("mean"))


def crosstab_long(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Counts for every (row value, column value) pair of the two domains, 0 where none;
    NULL keys are dropped. Expressed as a pivot (the column domain is small and is
    found by Spark) followed by an unpivot back to long form. Pivoted columns are
    renamed by position, so no value can clash with a column name."""
    key = "__crosstab_row__"
    base = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
            .select(F.col(row).alias(key), F.col(col)))
    col_type = base.schema[col].dataType
    wide = base.groupBy(key).pivot(col).count()
    values = wide.columns[1:]
    if not values:
        return base.select(F.col(key).alias(row), col, F.lit(0).cast("long").alias(name)).limit(0)
    wide = wide.toDF(key, *[f"_v{i}" for i in range(len(values))])
    cells = [F.struct(F.lit(v).cast(col_type).alias(col),
                      F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias(name))
             for i, v in enumerate(values)]
    return wide.select(F.col(key).alias(row), F.inline(F.array(*cells)))


def pivot_table(df: DataFrame, row: str, col: str, agg: Column, values: list) -> DataFrame:
    """Matrix of ``agg`` per (row, column value of ``values``); empty cells are NULL."""
    return df.groupBy(row).pivot(col, values).agg(agg)


def share_of_total(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value and each value's share of all rows (0 to 1)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per key value, so the total is a small window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def top_k(df: DataFrame, by: str, k: int, tie_breaker: str, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``by``; NULLs rank last, ties by
    ``tie_breaker`` ascending. Spark plans this as a distributed top-k (TakeOrdered)."""
    order = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(order, F.col(tie_breaker).asc()).limit(k)
