"""Bring rows with a common key together in cells of bounded size.

Comparing the rows of a key with one another must not put a large key into one task. A key
that is too heavy is cut into blocks, and every pair of blocks is a cell: each pair of rows
still meets in exactly one cell, and no cell holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["key", "low", "high"]


def cells(rows: DataFrame, weight: str, most: int) -> DataFrame:
    """Rows ``key long, id long`` with ``weight`` dealt to cells (``key, low, high``).

    ``own`` is the row's block: in a cell of two blocks only rows of different blocks meet.
    Keys with a single row are left out.
    """
    sizes = (rows.groupBy("key").agg(F.count("*").alias("_rows"), F.sum(weight).alias("_weight"))
             .where("_rows > 1").select("key", F.ceil(F.col("_weight") / most).cast("int").alias("_blocks")))
    blocks = F.greatest("_blocks", F.lit(1))
    dealt = (rows.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return dealt.select("key", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"), "own", "id")


def whole_cells(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches where ``columns`` change, so that no cell is torn apart.

    Yields tables of whole cells and the first row of each cell.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = _changes(batch, columns)
        if waiting and not _same_cell(waiting[-1], batch, columns):
            changes = np.concatenate([[0], changes])
        if len(changes):
            cut = int(changes[-1])
            head = [*waiting, batch.slice(0, cut)]
            if sum(b.num_rows for b in head):
                yield _table(head, columns)
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield _table(waiting, columns)


def _changes(rows, columns: list[str]) -> np.ndarray:
    """Rows whose cell differs from that of the row before."""
    differs = np.zeros(max(rows.num_rows - 1, 0), bool)
    for name in columns:
        values = rows.column(name).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(name).to_numpy()
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def _same_cell(one: pa.RecordBatch, other: pa.RecordBatch, columns: list[str]) -> bool:
    return all(one.column(c)[one.num_rows - 1] == other.column(c)[0] for c in columns)


def _table(batches: list[pa.RecordBatch], columns: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, np.concatenate([[0], _changes(table, columns)])


def fixed_lists(table: pa.Table, name: str, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` values, as a matrix."""
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
