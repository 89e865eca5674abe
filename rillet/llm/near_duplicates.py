"""Near-duplicate documents by a join over MinHash signature coordinates.

Each document's set of word shingles gets a signature of COORDINATES minimum hashes. Two
sets of similarity s agree in a coordinate with chance s, so similar documents agree in at
least MATCHES of them. Documents are posted under their coordinate values, but only under
the first ``COORDINATES - MATCHES + 1``: two documents with MATCHES common coordinates
share one of these. Within a posting list, common coordinates are counted, pairs that are
already connected are skipped, and what reaches MATCHES is a candidate link. Candidates are
confirmed on the full shingle sets.

Equal sets are one entry from the start, so exact copies cost nothing further. Long posting
lists are dealt to cells of bounded size. With 24 coordinates and 8 matches, a pair at
exactly 0.75 is missed with a chance of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.cells import CELL, cells, fixed_lists, whole_cells
from rillet.llm.components import connected_components, join_labels
from rillet.llm.textarrays import find_words, gram_hashes, mix, row_blocks, runs_within, text_buffer, word_hashes
from rillet.session import checkpoint_root

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
COORDINATES, MATCHES = 24, 8
_PREFIX = COORDINATES - MATCHES + 1
# Documents of a posting list that meet in one cell, and shingles that do.
CELL_DOCUMENTS, CELL_SHINGLES = 4096, 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their offsets."""
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    starts, _, words_at = find_words(data, offsets)
    words = word_hashes(data, starts)
    at, _ = runs_within(words_at, SHINGLE_WORDS)
    shingles = gram_hashes(words, SHINGLE_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
    counts = np.diff(words_at)
    ends = np.cumsum(np.maximum(counts - SHINGLE_WORDS + 1, 0))
    sets = []
    for row, (count, end) in enumerate(zip(counts.tolist(), ends.tolist())):
        if count >= SHINGLE_WORDS:
            own = np.sort(shingles[end - (count - SHINGLE_WORDS + 1):end])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif count:  # the whole sequence is the only shingle
            value = np.uint64([count])
            for word in words[words_at[row]:words_at[row + 1]]:
                value = mix(value ^ word)
            sets.append(value)
        else:
            sets.append(shingles[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else shingles[:0], np.concatenate([[0], np.cumsum(sizes)])


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The signature of each set (sets must not be empty)."""
    return np.stack([np.minimum.reduceat(((shingles * f) >> np.uint64(32)).astype(np.uint32), offsets[:-1])
                     for f in _FACTORS], axis=1).view(np.int32) if len(offsets) > 1 else np.zeros((0, COORDINATES), np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, max_bytes=1 << 19):
        shingles, offsets = shingle_sets(block.column("text"))
        sizes = np.diff(offsets)
        has = np.flatnonzero(sizes)
        first, second, signed = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.zeros((len(sizes), COORDINATES), np.int32)
        if len(has):
            filled = np.concatenate([offsets[has], offsets[-1:]])
            signed[has] = signatures(shingles, filled)
            for lane, key in ((first, 1), (second, 2)):
                lane[has] = np.add.reduceat(mix(shingles + np.uint64(key)), offsets[has]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text_key"), pa.array(sizes), pa.array(first), pa.array(second),
             pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES, pa.array(signed.ravel()))],
            names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "signature"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of a cell that agree in MATCHES coordinates, as far as they
    connect what was not connected yet."""
    for table, first in whole_cells(batches, CELL):
        rows = table.num_rows
        ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
        across = table.column("low").to_numpy() != table.column("high").to_numpy()
        signed = fixed_lists(table, "signature", COORDINATES)
        ends = np.repeat(np.concatenate([first[1:], [rows]]), np.diff(np.concatenate([first, [rows]])))
        labels, left, found = np.arange(rows), np.arange(rows), []
        step = 1
        while len(left):
            left = left[left + step < ends[left]]
            a = left[labels[left] != labels[left + step]]
            a = a[~across[a] | (own[a] != own[a + step])]
            if len(a):
                a = a[(signed[a] == signed[a + step]).sum(axis=1) >= MATCHES]
                join_labels(labels, a, a + step)
                found.append(np.stack([ids[a], ids[a + step]]))
            step += 1
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _sets_of_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, max_bytes=1 << 19):
        shingles, offsets = shingle_sets(block.column("text"))
        sets = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*[block.column(c) for c in (*CELL, "own", "id")], sets],
                                         names=[*CELL, "own", "id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a cell with enough common shingles, as far as they connect something new."""
    for table, first in whole_cells(batches, CELL):
        ids, own = table.column("id").to_numpy(), table.column("own").to_numpy()
        across = table.column("low").to_numpy() != table.column("high").to_numpy()
        sets = table.column("shingles").combine_chunks()
        shingles, offsets = sets.flatten().to_numpy().view(np.uint64), sets.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        sizes = np.diff(offsets)
        signed = signatures(shingles, offsets)
        found = []
        for start, end in zip(first.tolist(), [*first[1:].tolist(), table.num_rows]):
            labels = np.arange(end - start)
            for row in range(start, end - 1):
                if not labels.any():  # all connected
                    break
                later = np.arange(row + 1, end)
                small, large = np.minimum(sizes[later], sizes[row]), np.maximum(sizes[later], sizes[row])
                able = (labels[row + 1 - start:] != labels[row - start]) & (100 * small >= LEAST_PERCENT * large)
                if across[row]:
                    able &= own[later] != own[row]
                later = later[able]
                later = later[(signed[later] == signed[row]).sum(axis=1) >= MATCHES]
                if not len(later):
                    continue
                pivot = shingles[offsets[row]:offsets[row + 1]]
                common = np.empty(len(later), np.int64)
                for k, other in enumerate(later.tolist()):
                    values = shingles[offsets[other]:offsets[other + 1]]
                    place = np.searchsorted(pivot, values)
                    common[k] = (pivot[np.minimum(place, len(pivot) - 1)] == values).sum()
                linked = later[100 * common >= LEAST_PERCENT * (sizes[later] + sizes[row] - common)]
                join_labels(labels, np.full(len(linked), row - start), linked - start)
                found += [(ids[row], ids[other]) for other in linked]
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id, text_key, n_shingles, component_id``."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.withColumn("text_key", F.xxhash64("text")).select("doc_id", "text_key", "text").mapInArrow(
        _describe, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, signature array<int>").checkpoint()

    # One entry per distinct set, named by its smallest document.
    entries = (described.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
               .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "signature")).alias("entry"))
               .select("set_a", "set_b", F.col("entry.doc_id").alias("id"), "entry.text_key", "entry.n_shingles", "entry.signature")
               .checkpoint())
    posted = entries.select("id", F.posexplode(F.slice("signature", 1, _PREFIX))).select(
        F.xxhash64("pos", "col").alias("key"), "id", F.lit(1).alias("one"))
    met = (cells(posted, "one", CELL_DOCUMENTS // 2).join(entries.select("id", "signature"), "id")
           .repartition(*CELL).sortWithinPartitions(*CELL))
    candidates = connected_components(met.mapInArrow(_candidates, "a long, b long"))

    members = (entries.join(candidates, F.col("id") == F.col("node"))
               .select("id", "text_key", F.col("component").alias("key"), "n_shingles").checkpoint())
    dealt = cells(members, "n_shingles", CELL_SHINGLES // 2).join(members.select("id", "text_key"), "id")
    read = (texts.join(dealt, (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("text_key")))
            .select(*CELL, "own", "id", "text")
            .mapInArrow(_sets_of_cells, "key long, low int, high int, own int, id long, shingles array<long>")
            .repartition(*CELL).sortWithinPartitions(*CELL))
    components = connected_components(read.mapInArrow(_confirmed, "a long, b long"))

    named = (entries.join(components, F.col("id") == F.col("node"), "left")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    return (described.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by at least 75 % common shingles (five words, A-Z lowered).

    Returns ``doc_id, n_shingles, component_id, kept`` per row of ``docs`` (``doc_id,
    text``): the smallest document reachable through links, and whether it is this one.
    Texts without words are linked with nothing, nor are rows without an id. Rows that share
    an id are judged by their own texts.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id",
                                 F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; of repeated rows, one stays."""
    kept = (_grouped(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    marked = docs.withColumn("_text_key", F.xxhash64("text"))
    return (marked.join(kept, marked["doc_id"].eqNullSafe(kept["_id"]) & (F.col("_text_key") == F.col("_key")), "left_semi")
            .dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns))
