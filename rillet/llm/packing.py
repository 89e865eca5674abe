"""Pack tokenized documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What is left of each
document, longest first, goes to the open window with the least room that still holds it;
a segment tree over room sizes finds that window. At the end the emptiest windows are
dissolved into the room that others have left, cutting documents where needed.

Every task packs the documents it reads, some thousands at a time, so nothing is shuffled
and memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.textarrays import row_blocks
from rillet.llm.token_files import with_end_ids
from rillet.llm.tokens import shared_tokenizer, tokenizer_definition

WINDOW = 1024
# Partial documents packed together.
OPEN_PIECES = 50_000
# A document is not cut to fill less room than this.
LEAST_CUT = 8

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class RoomTree:
    """Segment tree over room sizes 0 to ``largest``: which sizes have an open window."""

    def __init__(self, largest: int):
        self._leaves = 1 << largest.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        node = room + self._leaves
        while node:
            self._count[node] += 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``size``."""
        node = size + self._leaves
        if not self._count[node]:
            # Up to the first right neighbour that has windows, then down its left edge.
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        while node:
            self._count[node] -= 1
            node >>= 1
        return room, self._windows[room].pop()


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, start in the piece, length); every length is under ``window``."""
    tree, rooms, windows = RoomTree(window), [], []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[piece]
        found = tree.take_tightest(size)
        if found is None:
            found = window, len(windows)
            windows.append([])
            rooms.append(window)
        room, at = found
        windows[at].append((piece, 0, size))
        rooms[at] = room - size
        if rooms[at]:
            tree.add(rooms[at], at)
    return _dissolve(windows, rooms, window)


def _dissolve(windows: list, rooms: list[int], window: int) -> list:
    """Empty the least filled windows into the room of the others while it suffices."""
    order = sorted(range(len(windows)), key=lambda w: rooms[w])
    usable = sum(r for r in rooms if r >= LEAST_CUT)
    while order:
        last = order[-1]
        others = usable - rooms[last]
        if rooms[last] < LEAST_CUT or others < window - rooms[last]:
            break
        order.pop()
        usable = others
        rest = windows[last]
        windows[last] = []
        filled = len(order)
        while rest:  # into the largest rooms first, so that few documents are cut
            filled -= 1
            target = order[filled]
            usable -= rooms[target]
            while rest and rooms[target]:
                piece, start, size = rest.pop()
                part = min(size, rooms[target])
                windows[target].append((piece, start, part))
                rooms[target] -= part
                if part < size:
                    rest.append((piece, start + part, size - part))
            usable += rooms[target] if rooms[target] >= LEAST_CUT else 0
        order = sorted(order, key=lambda w: rooms[w])
    return [w for w in windows if w]


def _pack(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = shared_tokenizer(definition)
    sequence = TaskContext.get().partitionId() << 32
    partial: list[tuple] = []

    def flush():
        nonlocal sequence
        rows = []
        for content in pack_lengths([p[4] for p in partial]):
            offset = 0
            for piece, start, length in content:
                doc_id, doc_start, doc_tokens, ids, _ = partial[piece]
                rows.append((doc_id, doc_start + start, length, ids[start:start + length].astype("<u4").tobytes(),
                             doc_tokens, sequence, offset))
                offset += length
            sequence += 1
        partial.clear()
        for i in range(0, len(rows), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 4096]), PIECES)],
                                             schema=PIECES)

    for block in row_blocks(batches):
        ids, offsets = with_end_ids(*tokenizer.encode(block.column("text")))
        full = []
        for doc_id, start, end in zip(block.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens = end - start
            for at in range(0, tokens - WINDOW + 1, WINDOW):
                full.append((doc_id, at, WINDOW, ids[start + at:start + at + WINDOW].astype("<u4").tobytes(), tokens, sequence, 0))
                sequence += 1
            rest = tokens % WINDOW
            if rest:
                partial.append((doc_id, tokens - rest, tokens, ids[end - rest:end].copy(), rest))
        if full:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), PIECES)], schema=PIECES)
        if len(partial) >= OPEN_PIECES:
            yield from flush()
    if partial:
        yield from flush()


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 token ids.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the piece's
    place in its document and in its sequence, its ids (little-endian unsigned 32-bit) and
    the document's number of ids. Each document ends with id 0; a null or empty text is
    that id alone. Repeated rows are packed one by one.
    """
    definition = tokenizer_definition(tokenizer_path)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: _pack(batches, definition),
                        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece lies, with a CRC-32 of its ids instead of the ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
