"""Look up corpus-wide counts for the items that each document holds.

A few items, such as common words, occur in nearly every document, and most others in few. The
common ones are at most MOST_COMMON by construction and are replicated to every task; the rest
are too rare for any of them to weigh on a single task of a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_COMMON = 1_000_000


def is_common(count: Column, total: int) -> Column:
    """True for items that make up one part in MOST_COMMON of all occurrences, or more."""
    return count >= F.lit(total / MOST_COMMON)


def with_counts(items: DataFrame, counts: DataFrame, key: list[str], occurrences: str, total: int) -> list[DataFrame]:
    """``items`` joined with the columns of ``counts``, in two parts: common items and others.

    ``counts`` has one row per ``key`` with its number of ``occurrences`` among all items,
    which add up to ``total``. Items without a row in ``counts`` are left out.
    """
    common = is_common(F.col(occurrences), total)
    replicated = F.broadcast(counts.where(common))
    return [items.join(replicated, key), items.join(replicated, key, "left_anti").join(counts.where(~common), key)]
