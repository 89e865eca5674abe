"""Connected components of links, in Spark and inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a[i]`` and ``b[i]``; a group's label is its smallest member.

    ``labels[i]`` is the label of row i and is changed in place.
    """
    while len(a):
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while True:
            above = labels[labels]
            if np.array_equal(above, labels):
                break
            labels[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``, no nulls).

    The component is its smallest node. Links are turned into stars around ever smaller
    nodes: first each node's larger neighbours, then its smaller ones, point to the smallest
    node around. Every step is a grouped minimum and a join on slim rows; the number of
    steps grows with the logarithm of the longest chain.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
            .select("link.*").where("a <> b").distinct())
        now = small.checkpoint()
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
