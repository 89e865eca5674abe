"""Compress vectors to a few bytes each: a codebook per part of the vector, trained at scale.

A vector of whole numbers is cut into equal parts, and each part is replaced by the number of
the nearest entry of its codebook. Codebooks come from Lloyd's rounds: assign every part to
its nearest entry, then move each entry to the mean of its parts.

Parts live with their entry. They are partitioned by (position, entry, salt), where the salt
spreads an entry that very many parts choose. In a round, each partition reassigns the parts
that reside in it; only those whose entry changed migrate in the next shuffle. Partitions then
sum their residents, and at most one row per entry reaches Spark's driver. All arithmetic is on
whole numbers, so results do not depend on the order of rows or on how they are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Components are stored as whole multiples of 1 / SCALE.
SCALE = 1024
# Beyond this size (as a whole number) squared distances no longer fit in 64 bits.
LARGEST = 1 << 23
SALTS = 32
# Parts compared with a codebook at once.
_ROWS = 16384


def usable_vector(vector: Column) -> Column:
    """True for a vector whose components are all finite and small enough to be coded."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE)), F.lit(False))


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), -1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and the squared distance to it; ties go to the lower number."""
    # Products of whole numbers are exact in floating point while sums stay below 2**53.
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * largest * largest * parts.shape[1] < 1 << 53 else np.int64
    entries = entries.astype(kind)
    lengths = (entries * entries).sum(axis=1)
    chosen, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), _ROWS):
        rows = parts[start:start + _ROWS].astype(kind)
        apart = lengths - 2 * (rows @ entries.T)
        best = apart.argmin(axis=1)
        chosen[start:start + _ROWS] = best
        distances[start:start + _ROWS] = apart[np.arange(len(rows)), best] + (rows * rows).sum(axis=1)
    return chosen, distances


# ---------------------------------------------------------------- training

def _member_type(width: int) -> np.dtype:
    return np.dtype([("position", "u1"), ("entry", "u2"), ("salt", "u1"), ("part", "i4", (width,))])


def _assign(members: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Copies of the members with the number of their nearest entry."""
    members = members.copy()
    for position in range(len(codebooks)):
        rows = np.flatnonzero(members["position"] == position)
        members["entry"][rows] = nearest_entries(members["part"][rows], codebooks[position])[0]
    return members


def _owners(members: np.ndarray) -> np.ndarray:
    """The number of the (position, entry, salt) that each member belongs to."""
    return (members["position"].astype(np.int64) * ENTRIES + members["entry"]) * SALTS + members["salt"]


def _as_partition(number: int) -> int:
    return number


def _grouped(members: np.ndarray, partitions: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The members of each partition."""
    order = np.argsort(partitions, kind="stable")
    numbers, first = np.unique(partitions[order], return_index=True)
    for number, rows in zip(numbers.tolist(), np.split(order, first[1:])):
        yield number, members[rows]


def _first_members(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, partitions: int) -> Iterator[pa.RecordBatch]:
    """Cut vectors into parts, assign them and pack them by the partition they belong to."""
    count, _, width = codebooks.shape
    for batch in batches:
        if batch.num_rows:
            members = np.zeros((batch.num_rows, count), _member_type(width))
            members["position"] = np.arange(count)
            members["salt"] = batch.column("salt").to_numpy()[:, None]
            members["part"] = _whole_numbers(batch.column("embedding")).reshape(batch.num_rows, count, width)
            members = _assign(members.ravel(), codebooks)
            groups = list(_grouped(members, _owners(members) % partitions))
            yield pa.RecordBatch.from_arrays([pa.array([number for number, _ in groups], pa.int32()),
                                              pa.array([rows.tobytes() for _, rows in groups], pa.binary())], names=["partition", "members"])


def _gathered(groups: Iterable[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
    """Residents of a partition, in few large arrays instead of many small ones."""
    waiting, count = [], 0
    for _, members in groups:
        waiting.append(members)
        count += len(members)
        if count >= 4 * _ROWS:
            yield np.concatenate(waiting)
            waiting, count = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _migrate(residents: RDD, codebooks: np.ndarray) -> tuple[RDD, RDD]:
    """Reassign all residents; those whose entry changed move to its partition, the others stay.

    Returns the residents afterwards and the stored intermediate result they are read from.
    """
    partitions = residents.getNumPartitions()
    books = residents.context.broadcast(codebooks)

    def reassign(own: int, groups: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        for members in _gathered(groups):
            after = _assign(members, books.value)
            changed = after["entry"] != members["entry"]
            yield own, after[~changed]
            yield from _grouped(after[changed], _owners(after[changed]) % partitions)

    assigned = residents.mapPartitionsWithIndex(reassign, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    stay = assigned.mapPartitionsWithIndex(lambda own, groups: (g for g in groups if g[0] == own), preservesPartitioning=True)
    leave = assigned.mapPartitionsWithIndex(lambda own, groups: (g for g in groups if g[0] != own))
    return stay.union(leave.partitionBy(partitions, _as_partition)), assigned


def _entry_sums(groups: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, tuple[np.ndarray, int]]]:
    """Sum and number of the parts of each entry that reside in a partition."""
    for members in _gathered(groups):
        for entry, rows in _grouped(members, members["position"].astype(np.int64) * ENTRIES + members["entry"]):
            yield entry, (rows["part"].sum(axis=0, dtype=np.int64), len(rows))


def _updated(residents: RDD, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    sums = residents.mapPartitions(_entry_sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    codebooks = codebooks.copy()
    for entry, (total, count) in sums.collect():  # at most PARTS * ENTRIES rows
        codebooks[entry // ENTRIES, entry % ENTRIES] = total // count
    return codebooks


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array (position, entry, component) for ``vec_id, embedding``.

    Entries start as the parts of the vectors with the smallest ids. Vectors must be usable
    and of one length. Without vectors the codebooks are empty.
    """
    first = (vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding")
             .toArrow().column(0).combine_chunks())
    if not len(first):
        return np.zeros((PARTS, 0, 0), np.int64)
    codebooks = _whole_numbers(first).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = _member_type(codebooks.shape[2])
    salted = vectors.select("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int").alias("salt"))
    start = codebooks
    packed = salted.mapInArrow(lambda batches: _first_members(batches, start, partitions), "partition int, members binary").rdd
    residents = (packed.map(lambda row: (row[0], np.frombuffer(bytes(row[1]), kind)))
                 .partitionBy(partitions, _as_partition))
    stored = []
    for number in range(rounds):
        codebooks = _updated(residents, codebooks)
        for earlier in stored[:-1]:  # everything read from it is stored by now
            earlier.unpersist()
        if number + 1 < rounds:
            residents, assigned = _migrate(residents, codebooks)
            stored = [*stored[-1:], assigned]
    for earlier in stored:
        earlier.unpersist()
    return codebooks


# ---------------------------------------------------------------- encoding

def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label`` of each vector with its ``code`` (two hexadecimal digits per part) and
    ``error`` (squared distance between the vector and what its code stands for)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = _whole_numbers(batch.column("embedding")).reshape(batch.num_rows, len(codebooks), -1)
                found = [nearest_entries(parts[:, position], entries) for position, entries in enumerate(codebooks)]
                digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                size = 2 * len(codebooks)
                codes = [digits[at:at + size] for at in range(0, len(digits), size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(sum(error for _, error in found))],
                    names=["vec_id", "label", "code", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, f"vec_id long, label {kind}, code string, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by position, entry and component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """Train codebooks on all usable vectors and encode them.

    Returns ``vec_id, code, error, label_error, codebooks_sha256`` per usable row of
    ``embeddings`` (``vec_id, embedding, label``). ``label_error`` is the error summed over all
    rows of the same label; rows without one count together. Left out are vectors that are null
    or empty, hold null or non-finite components or ones of 8192 and more, and vectors that
    cannot be cut into four parts or differ in length from the one with the smallest id.
    Repeated rows count one by one; other columns are ignored.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
            .where(usable_vector(F.col("embedding")) & (F.size("embedding") % PARTS == 0)))
    smallest = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    rows = rows.where(F.size("embedding") == (smallest[0] if smallest else 0))
    codebooks = train_codebooks(rows)
    coded = encode_vectors(rows, codebooks).checkpoint()
    # A label may hold a large share of all rows, so its total is joined under several salts.
    totals = (coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("slot")))
    coded = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("same")) & (F.col("salt") == F.col("slot")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
