"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first. Similar
vectors see mostly the same pivots near them, so two vectors are compared only if they share
at least SHARED of their NEAREST pivots. Vectors are posted in the inverted lists of their
pivots; a pair is counted in the list of its first common pivot alone, and its cosine is
then computed in double precision.

Pivots are a bounded sample of the vectors, thinned so that no two are near each other;
every vector is indexed. At a cosine of 0.9 about 0.1 % of pairs share too few pivots
(measured on random directions in 64 dimensions), fewer above. Long lists are dealt to cells
of bounded size, and results are sums and links per vector, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.cells import CELL, cells, whole_cells
from rillet.llm.components import connected_components, join_labels
from rillet.session import checkpoint_root

LEAST_COSINE = 0.9
NEAREST, SHARED = 12, 3
# Pivots: as many as the square root of the number of vectors, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 128, 4096
CELL_VECTORS = 4096


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale every vector to length 1 (by its largest value first, so that no square is lost)."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector")
            values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            values = values / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
            values /= np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), sizes)
            scaled = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], scaled], names=batch.schema.names)


def choose_pivots(vectors: DataFrame, count: int, total: int) -> np.ndarray:
    """At most ``count`` unit vectors from a sample of about ``4 * count`` rows, thinned."""
    draw = F.pmod(F.xxhash64(F.lit(7), "vector"), F.lit(1_000_000_000))
    sample = vectors.select("vector").where(draw < int(1e9 * min(1.0, 4 * count / total)) + 1).limit(8 * count).toArrow()
    rows = _matrix(sample.column("vector"))
    rows = rows[np.lexsort(rows.T[::-1])][np.random.default_rng(1).permutation(len(rows))]
    chosen = np.zeros((0, rows.shape[1]))
    for part in np.array_split(rows, max(1, len(rows) // 64)):
        for row in part:
            if len(chosen) < count and not (chosen @ row > 0.7).any():
                chosen = np.concatenate([chosen, row[None]])
    return chosen


def _describe(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The numbers of each vector's nearest pivots, in ascending order."""
    nearest = min(NEAREST, len(pivots))
    for batch in batches:
        if batch.num_rows:
            near = np.argpartition(-(_matrix(batch.column("vector")) @ pivots.T), nearest - 1, axis=1)[:, :nearest]
            near = np.sort(near, axis=1).astype(np.int32)
            offsets = np.arange(len(near) + 1, dtype=np.int32) * nearest
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(near.ravel()))],
                                             names=["id", "pivots"])


def _linked(batches: Iterator[pa.RecordBatch], pivot_count: int, shared: int) -> Iterator[pa.RecordBatch]:
    """Per vector of a cell: how many rows it links with, and a vector of its group."""
    for table, first in whole_cells(batches, CELL):
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        own, keys = table.column("own").to_numpy(), table.column("key").to_numpy()
        across = table.column("low").to_numpy() != table.column("high").to_numpy()
        vectors, near = _matrix(table.column("vector")), _matrix(table.column("pivots"))
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for start, end in zip(first.tolist(), [*first[1:].tolist(), len(ids)]):
            seen = np.zeros((end - start, pivot_count), np.float32)
            np.put_along_axis(seen, near[start:end], 1, axis=1)
            earlier = seen[:, :keys[start]]
            for top in range(start, end, 1024):
                rows = slice(top - start, min(top + 1024, end) - start)
                pairs = (seen[rows] @ seen.T >= shared) & (vectors[start:end][rows] @ vectors[start:end].T >= LEAST_COSINE)
                a, b = np.nonzero(pairs)
                a += rows.start
                right = a != b
                if across[start]:
                    right &= own[start + a] != own[start + b]
                a, b = a[right], b[right]
                if len(a):
                    # Only the list of the first common pivot counts a pair.
                    before = (earlier[rows] @ earlier.T)[a - rows.start, b] if keys[start] else np.zeros(len(a))
                    a, b = start + a[before == 0], start + b[before == 0]
                    links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
                    join_labels(labels, a, b)
        has = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(ids[labels[has]]), pa.array(links[has])],
                                         names=["a", "b", "links"])


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9.

    Returns ``vec_id, n_links, component_id, kept`` per row of ``embeddings`` (``vec_id,
    embedding``): the number of other rows linked directly, the smallest id reachable
    through links, and whether it is this one. Vectors that are null, empty or zero or hold
    null or non-finite values, and rows without an id, are linked with nothing. Vectors of
    different lengths are never linked. Repeated rows count one by one.
    """
    checkpoint_root(embeddings.sparkSession)
    raw = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(raw, lambda x: x != 0))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(usable, F.lit(False)).alias("usable"),
                             F.xxhash64("embedding").alias("same_a"), F.xxhash64(F.lit(1), "embedding").alias("same_b"),
                             "embedding")
    unit = (rows.where("usable").groupBy("same_a", "same_b")
            .agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("copies"))
            .select("same_a", "same_b", F.col("first.vec_id").alias("id"), "copies",
                    F.col("first.embedding").cast("array<double>").alias("vector"))
            .mapInArrow(_unit_length, "same_a long, same_b long, id long, copies long, vector array<double>").checkpoint())

    found = None
    for size, total in sorted((r[0], r[1]) for r in unit.groupBy(F.size("vector")).count().collect()):
        vectors = unit.where(F.size("vector") == size)
        part = _links_of(vectors, total)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    components = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = (unit.join(links, F.col("id") == F.col("a"), "left").join(components, F.col("id") == F.col("node"), "left")
             .select("same_a", "same_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component"), F.lit(True).alias("usable")))
    component = F.coalesce("component", "vec_id")
    return (rows.drop("embedding").join(named, ["same_a", "same_b", "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def _links_of(vectors: DataFrame, total: int) -> DataFrame:
    pivots = choose_pivots(vectors, min(MOST_PIVOTS, max(FEWEST_PIVOTS, isqrt(total))), total)
    nearest = min(NEAREST, len(pivots))
    shared = min(SHARED, max(1, nearest // 4))
    described = vectors.select("id", "vector").mapInArrow(lambda b: _describe(b, pivots), "id long, pivots array<int>").checkpoint()
    # A pair with enough common pivots has its first one among these.
    posted = described.select(F.explode(F.slice(F.col("pivots").cast("array<long>"), 1, nearest - shared + 1)).alias("key"), "id",
                              F.lit(1).alias("one"))
    met = (cells(posted, "one", CELL_VECTORS // 2).join(described, "id").join(vectors.select("id", "copies", "vector"), "id")
           .repartition(*CELL).sortWithinPartitions(*CELL))
    return met.mapInArrow(lambda b: _linked(b, len(pivots), shared), "a long, b long, links long").checkpoint()
