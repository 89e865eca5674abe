"""Order-independent document fingerprints that add up.

A fingerprint is a vector of sums modulo powers of two over a document's paragraphs (its
lines). The first lanes add 64-bit hashes of each paragraph: equal multisets of paragraphs
have equal sums, whatever their order, and others practically never do. The other lanes add
a sign per word triple of the paragraph, so the angle between two fingerprints tells how
much text two documents share. Because everything is a sum, a paragraph can be inserted or
deleted by adding or subtracting its own fingerprint.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.textarrays import find_words, gram_hashes, mix, row_blocks, runs_within, text_buffer, word_hashes

EQUAL_LANES = 4
LIKE_LANES = 128
_TRIPLE = 3
_LANE_KEYS = np.arange(1, EQUAL_LANES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _row_sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of 64-bit values per row (rows ascending), modulo 2**64."""
    out = np.zeros(count, np.uint64)
    if len(rows):
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        out[rows[first]] = np.add.reduceat(values, first)
    return out


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The equality lanes (n x 4, modulo 2**64) and likeness lanes (n x 128, modulo 2**32)."""
    data, offsets = text_buffer(texts)
    count = len(texts)
    breaks = np.flatnonzero(data == 0x0A) + 1
    line_edges = np.unique(np.concatenate([breaks, offsets]))
    line_rows = np.searchsorted(offsets, line_edges[:-1], side="right") - 1
    starts, _, line_words = find_words(data, line_edges)
    words = word_hashes(data, starts)

    # A paragraph's hash covers its words in order.
    sums = np.zeros(len(line_edges) - 1, np.uint64)
    has = np.flatnonzero(np.diff(line_words))
    if len(has):
        place = (np.arange(len(words)) - np.repeat(line_words[has], np.diff(line_words)[has])).astype(np.uint64)
        sums[has] = np.add.reduceat(mix(words + mix(place + np.uint64(1))), line_words[has])
    equal = np.stack([_row_sums(line_rows[has], mix(sums[has] ^ key), count) for key in _LANE_KEYS], axis=1)

    at, line = runs_within(line_words, _TRIPLE)
    triples = gram_hashes(words, _TRIPLE)[at] if len(at) else np.zeros(0, np.uint64)
    short = has[np.diff(line_words)[has] < _TRIPLE]
    features = np.concatenate([triples, mix(sums[short])])
    rows = np.concatenate([line_rows[line], line_rows[short]])
    lane = (features & np.uint64(LIKE_LANES - 1)).astype(np.int64)
    sign = np.where(features >> np.uint64(63), 1.0, -1.0)
    like = np.bincount(rows * LIKE_LANES + lane, sign, count * LIKE_LANES).reshape(count, LIKE_LANES)
    return equal, like.astype(np.int64).astype(np.int32)


def add(one: tuple, other: tuple, sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the texts' paragraphs taken together, or without ``other`` (sign -1)."""
    if sign < 0:
        return one[0] - other[0], one[1] - other[1]
    return one[0] + other[0], one[1] + other[1]


def likeness(one: tuple, other: tuple) -> np.ndarray:
    """0 (nothing shared) to 1 (same paragraphs), row by row."""
    a, b = one[1].astype(np.float64), other[1].astype(np.float64)
    norm = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    angle = np.divide((a * b).sum(axis=1), norm, out=np.zeros(len(a)), where=norm > 0)
    return np.where((one[0] == other[0]).all(axis=1), 1.0, np.clip(angle, 0.0, 1.0))


def as_text(prints: tuple) -> list[str]:
    """Fingerprints as base64 strings."""
    both = np.concatenate([prints[0].astype("<u8").view(np.uint8), prints[1].astype("<i4").view(np.uint8)], axis=1)
    return [base64.b64encode(row).decode() for row in both]


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare(doc_ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = []
    for text, after in zip(texts, following):
        cut = len(text) // 3
        edited.append(text[:len(text) - cut] + after[:cut])
    own, new, nxt = (fingerprints(pa.array(t, pa.large_string())) for t in (texts, edited, following))
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(as_text(own)), pa.array(as_text(new)), pa.array(likeness(own, new)), pa.array(likeness(own, nxt))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the row after it; a closing row only serves the one before."""
    last = None
    for block in row_blocks(batches):
        rows = list(zip(*(block.column(c).to_pylist() for c in ("bucket", "closing", "doc_id", "text"))))
        rows = [last, *rows] if last else rows
        pairs = [(a[2], a[3] or "", b[3] or "") for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
        last = rows[-1]
        if pairs:
            yield _compare(*map(list, zip(*pairs)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The edit replaces the last third of a text (in code points, rounded down) by as many
    from the start of the next document, or all it has; documents follow one another by
    descending ``doc_id`` (those without one last, rows with the same id by a hash of their
    text), and after the last comes the first. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. A null text is empty.

    Texts are shuffled once, into ranges of ids, at least as many as the input has partitions, so
    that a task's share doesn't grow with the input. Each range also gets the first document of
    the next range, found from the ids alone.
    """
    spark = docs.sparkSession
    last_partition = docs.select(F.spark_partition_id().alias("p")).agg(F.max("p")).first()[0] or 0  # reads no column
    tasks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), last_partition + 1)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    # One number per range comes to the driver.
    cuts = rows.select(F.percentile_approx("doc_id", [i / tasks for i in range(1, tasks)], 100 * tasks)).first()[0]
    bounds = -np.unique(np.array(cuts or [], np.int64))[::-1]

    @F.pandas_udf("int")
    def bucket(doc_id):
        known = doc_id.notna().to_numpy()
        place = np.full(len(doc_id), len(bounds), np.int32)
        place[known] = np.searchsorted(bounds, -doc_id[known].to_numpy().astype(np.int64), side="left")
        return doc_id.__class__(place)

    heads = (rows.select(bucket("doc_id").alias("bucket"), F.struct("doc_id", "tie").alias("head"))
             .groupBy("bucket").agg(F.max("head").alias("head")).orderBy("bucket").collect())
    if not heads:
        return spark.createDataFrame([], _RESULT)
    follow = spark.createDataFrame([(a["bucket"], *b["head"]) for a, b in zip(heads, [*heads[1:], heads[0]])],
                                   "bucket int, next_id long, next_tie long")
    closing = (rows.join(F.broadcast(follow), F.col("doc_id").eqNullSafe(F.col("next_id")) & (F.col("tie") == F.col("next_tie")))
               .select("bucket", F.lit(True).alias("closing"), "doc_id", "text", "tie"))
    ordered = (rows.select(bucket("doc_id").alias("bucket"), F.lit(False).alias("closing"), "doc_id", "text", "tie")
               .unionByName(closing).repartition(tasks, "bucket")
               .sortWithinPartitions("bucket", "closing", F.col("doc_id").desc_nulls_last(), F.col("tie").desc()))
    return ordered.drop("tie").mapInArrow(_neighbours, _RESULT)
