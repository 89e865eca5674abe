"""Text, label and missing-value expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.util import as_col


def clean_county(col) -> Column:
    """Remove every ' County' (case-sensitive), then trim blanks: 'Lake County ' -> 'Lake'."""
    return F.trim(F.regexp_replace(as_col(col), " County", ""))


def join_label(a, b, sep: str = "-") -> Column:
    """'a-b'; NULL when either part is NULL (unlike concat_ws, which skips NULLs)."""
    return F.concat(as_col(a), F.lit(sep), as_col(b))


def is_missing(col, floating: bool = True) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = as_col(col)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def nan_to_null(col) -> Column:
    """NaN becomes NULL so that aggregates skip it."""
    c = as_col(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def row_greatest(*cols) -> Column:
    """Largest non-NULL value among the columns of one row (NULL when all are NULL)."""
    cs = [as_col(c) for c in cols]
    return F.greatest(*cs) if len(cs) > 1 else cs[0]


def non_blank(col) -> Column:
    """Neither NULL nor the empty string."""
    c = as_col(col)
    return c.isNotNull() & (c != F.lit(""))


def all_of(conditions) -> Column:
    """AND of a list of conditions."""
    return reduce(lambda a, b: a & b, conditions)
