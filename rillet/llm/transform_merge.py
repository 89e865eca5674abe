"""Remove byte strings that occurred before, found by merging Burrows-Wheeler transforms.

Texts that may share a string meet in a task, in shards. Each shard has its own transform:
the symbol before each sorted suffix. The transforms are merged without sorting all suffixes
again: the merge starts with the shards one after the other and refines how they interleave,
one symbol deeper each time, by a stable distribution on the transform's symbols. Strings
that never part on the way are repeats.

A symbol is a run of STEP bytes and a suffix continues STEP bytes further on, so four
passes compare 100 bytes. Each pass holds only the suffixes that a string of the wanted
length reaches at that depth; others never decide about a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.repeats import Windows, covered, first_in_groups, with_repeated_spans
from rillet.llm.textarrays import equal_numbers, gram_hashes, row_blocks, runs_within, stable_order, text_buffer

STRING = Windows(length=100, gram=24, words=False)
STEP = 25
SHARDS = 4


def merge_transforms(transforms: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards' sorted strings.

    ``transforms[s]`` holds, from the last symbol of the strings to the first, the symbol of
    each string of shard s in the order of what follows it. Returns, for the merged order,
    each string's shard and a number that is equal for equal strings.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t[0]) for t in transforms])
    common = np.zeros(len(shard), np.int64)
    symbols = np.empty(len(shard), np.int64)
    for columns in zip(*transforms):
        for s, column in enumerate(columns):
            symbols[shard == s] = column
        order = stable_order(symbols)
        shard, common, sorted_symbols = shard[order], common[order], symbols[order]
        parts = (sorted_symbols[1:] != sorted_symbols[:-1]) | (common[1:] != common[:-1])
        common = np.concatenate([[0], np.cumsum(parts)])
    return shard, common


def strings_by_merge(data, offsets, doc, start, length):
    """The first place of every window of some texts."""
    symbol = equal_numbers(gram_hashes(data, STEP))
    at, text = runs_within(offsets, length)
    edges = np.searchsorted(at, offsets[np.arange(SHARDS + 1) * (len(offsets) - 1) // SHARDS])
    transforms, strings = [], []
    for low, high in zip(edges, edges[1:]):
        own, columns = np.arange(low, high), []
        for step in range(length - STEP, -1, -STEP):
            columns.append(symbol[at[own] + step])
            own = own[stable_order(columns[-1])]
        transforms.append(columns)
        strings.append(own)
    shard, common = merge_transforms(transforms)
    merged = np.empty(len(at), np.int64)
    for s, own in enumerate(strings):
        merged[shard == s] = own

    of = text[merged]
    first_doc, first_place = np.empty_like(merged), np.empty_like(merged)
    first_doc[merged], first_place[merged] = first_in_groups(common, doc[of], start[of] + at[merged] - offsets[of])
    return first_doc, first_place


def _without_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        data, offsets = text_buffer(block.column("text"))
        gone = covered(block.column("spans"), offsets)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = gone[edges]
        total = np.searchsorted(np.flatnonzero(gone), offsets)
        runs = np.searchsorted(np.flatnonzero(opens), offsets)
        whole, cuts = data[~gone].tobytes(), (offsets - total).tolist()
        yield pa.RecordBatch.from_arrays(
            [block.column("doc"), pa.array(np.diff(offsets)), pa.array(np.diff(total)), pa.array(np.diff(runs)),
             pa.array([whole[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
            names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of strings of 100 bytes or more that occurred before.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` per row of ``docs`` (``doc_id,
    text``); ``kept`` are the bytes left. Before means in a document with a smaller id, or
    earlier in the same one. All strings are judged on the input. A null text is empty. Rows
    without an id come last and count as one document, as do rows that share an id.
    """
    spans = with_repeated_spans(docs, STRING, strings_by_merge, within_document=True)
    return (spans.select("doc", "text", "spans")
            .mapInArrow(_without_strings, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.nullif("doc", F.lit((1 << 63) - 1)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))
