"""Cleaning: projections, missing values, sentinels, periods, sampling, gap fill, imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import all_of, nan_to_null, non_blank
from rillet.functions.util import as_col
from rillet.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, has_at_most


def project(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Select and rename: ``{source: target}`` or a list of names."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(s).alias(t) for s, t in mapping.items()])
    return df.select(*mapping)


def filter_key(df: DataFrame, **key) -> DataFrame:
    """AND of equalities on a whole key or a prefix of it; pushed down to the scan."""
    return df.where(all_of([F.col(k) == F.lit(v) for k, v in key.items()]))


def conform(df: DataFrame, schema, strict: bool = False) -> DataFrame:
    """Cast staged columns to the schema's types, by name. Blank text becomes NULL and
    numeric text reaches an integer through a number ('9.0' -> 9). Non-strict casts turn
    bad values into NULL; strict casts fail the job on the first bad value."""
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        target = field.dataType.simpleString()
        if dict(df.dtypes).get(field.name) == "string" and target != "string":
            c = F.when(F.trim(c) == F.lit(""), F.lit(None)).otherwise(c)
            if target in ("int", "bigint", "smallint", "tinyint"):
                c = c.cast("decimal(38,6)") if strict else c.try_cast("decimal(38,6)")
        out.append((c.cast(target) if strict else c.try_cast(target)).alias(field.name))
    return df.select(*out)


def year_range(df: DataFrame, date_col: str) -> DataFrame:
    """One row: the first and last calendar year of a date column."""
    return df.agg(F.min(F.year(date_col)).alias("first_year"), F.max(F.year(date_col)).alias("last_year"))


def union_all(*frames: DataFrame) -> DataFrame:
    """Rows of every frame, duplicates kept, columns matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def set_difference(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of ``left`` with no equal row (or key) in ``right``."""
    keys = keys or left.columns
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose column is NULL or ''."""
    return df.where(non_blank(col))


def drop_all_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row only when every listed column is NULL (or NaN)."""
    return df.dropna(how="all", subset=cols)


def fill_strings(df: DataFrame, value: str = "") -> DataFrame:
    """NULL becomes ``value`` in string columns only."""
    return df.na.fill(value)


def fill_sentinels(df: DataFrame, values: dict[str, float | int]) -> DataFrame:
    """NULL (and NaN in floating columns) becomes the column's sentinel."""
    return df.na.fill(values)


def add_period_columns(df: DataFrame, date_col: str, prefix: str = "part_") -> DataFrame:
    """Adds ``<prefix>year`` and ``<prefix>month`` of a date or timestamp column."""
    d = F.col(date_col)
    return df.withColumns({f"{prefix}year": F.year(d), f"{prefix}month": F.month(d)})


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool, seed: int) -> DataFrame:
    """Seeded Bernoulli (or Poisson, with replacement) sample; the same seed and
    partitioning give the same rows."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def _sample_size(rows: Column, fraction: float) -> Column:
    return F.bround(rows * F.lit(fraction), 0).cast("long")


def per_group_sample_size(df: DataFrame, by: list[str], fraction: float) -> DataFrame:
    """Rows per group and the exact sample size: fraction * rows, rounded half to even.
    Groups with a NULL key are dropped."""
    keep = all_of([F.col(b).isNotNull() for b in by])
    return (df.where(keep).groupBy(*by).agg(F.count(F.lit(1)).alias("group_rows"))
            .withColumn("sample_rows", _sample_size(F.col("group_rows"), fraction)))


def sample_per_group(df: DataFrame, by: list[str], fraction: float, seed: int) -> DataFrame:
    """Exactly round-half-even(fraction * n) distinct rows of each group, chosen by a seeded
    hash, without replacement; rows with a NULL group key are dropped.

    Each row draws a number. A first scan counts a histogram of each group's draws, which tells
    the bin where its sample ends. A second scan keeps the rows up to that bin, and only these are
    shuffled, bin by bin, to pick the lowest draws of the last one. No group is sorted as a whole.
    """
    keep = all_of([F.col(b).isNotNull() for b in by])
    drawn = (df.where(keep).withColumn("_draw", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
             .withColumn("_bin", F.shiftright("_draw", 48)))  # 65,536 bins in the order of the draws
    group = Window.partitionBy(*by)
    cuts = (drawn.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_n"))
            .withColumns({"_before": F.sum("_n").over(group.orderBy("_bin")) - F.col("_n"),
                          "_size": _sample_size(F.sum("_n").over(group), fraction)})
            .where((F.col("_before") < F.col("_size")) & (F.col("_before") + F.col("_n") >= F.col("_size")))
            .select(*by, F.col("_bin").alias("_last"), (F.col("_size") - F.col("_before")).alias("_left")))
    nth = F.row_number().over(Window.partitionBy(*by, "_bin").orderBy("_draw"))
    return (drawn.join(bounded_broadcast(cuts.checkpoint()), by).where(F.col("_bin") <= F.col("_last"))
            .withColumn("_nth", nth).where((F.col("_bin") < F.col("_last")) | (F.col("_nth") <= F.col("_left")))
            .select(*df.columns))


def fill_date_gaps(df: DataFrame, by: str, date_col: str, value_col: str,
                   fill: float | None = 0.0, step_days: int = 1,
                   null_cols: list[str] | None = None) -> DataFrame:
    """Adds one row per missing day of each group's series.

    The spine runs from 1 January of the table's first year to 1 January of its last
    year (inclusive), per group. New rows carry ``fill`` in ``value_col`` and NULL in
    ``null_cols``; original rows stay unchanged, including those after the spine's end.
    The spine is built from the small (group x year) table first and then exploded
    into days, so no single row expands into the whole range.
    """
    bounds = df.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
    groups = df.select(by).distinct()
    # ``bounds`` is one row; attaching it by a constant key replicates a single row.
    years = (groups.withColumn("_one", F.lit(1))
             .join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one")
             .select(by, "hi", F.explode(F.sequence("lo", "hi")).alias("_y")))
    step = F.expr(f"make_interval(0, 0, 0, {int(step_days)})")
    days = years.select(
        by,
        F.explode(F.sequence(
            F.make_date("_y", F.lit(1), F.lit(1)),
            F.when(F.col("_y") == F.col("hi"), F.make_date("_y", F.lit(1), F.lit(1)))
             .otherwise(F.date_sub(F.make_date(F.col("_y") + 1, F.lit(1), F.lit(1)), 1)),
            step)).alias(date_col))
    missing = days.join(df.select(by, date_col), [by, date_col], "left_anti")
    other = [c for c in df.columns if c not in (by, date_col, value_col)]
    null_cols = other if null_cols is None else null_cols
    fields = {f.name: f.dataType for f in df.schema.fields}
    added = missing.select(*[
        F.col(c) if c in (by, date_col)
        else F.lit(fill).cast(fields[c]).alias(c) if c == value_col
        else F.lit(None).cast(fields[c]).alias(c)
        for c in df.columns])
    return df.unionByName(added)


def impute_group_mean(df: DataFrame, by: str | list[str], col: str, out: str) -> DataFrame:
    """New column ``out``: ``col``, or its group's mean of non-missing values when NULL or NaN.

    The means come from one partial-plus-final aggregation and are joined back; with few
    groups they are broadcast, so the table itself is not shuffled on a few hot keys. NULL group keys form their own
    group (no row is lost), and a group with no values stays NULL.
    """
    by = [by] if isinstance(by, str) else list(by)
    keys = [f"_g{i}" for i in range(len(by))]
    means = (df.groupBy(*[F.col(b).alias(k) for b, k in zip(by, keys)])
             .agg(F.avg(nan_to_null(col)).alias("_mean")))
    if has_at_most(df.select(*by).distinct(), BROADCAST_MAX_ROWS):
        means = F.broadcast(means)
    cond = all_of([F.col(b).eqNullSafe(F.col(k)) for b, k in zip(by, keys)])
    joined = df.join(means, cond, "left")
    return joined.select(*df.columns,
                         F.coalesce(nan_to_null(col), F.col("_mean")).alias(out))
