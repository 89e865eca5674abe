"""Vectorised access to the texts of an Arrow batch: bytes, words and rolling hashes.

A text column arrives in a task as one byte buffer with offsets. These helpers find
words and hash words or runs of symbols for all texts of a block at once, so no Python
loop runs per word. A word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; those bytes never occur inside a longer UTF-8
character, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a single longer text forms a block of its own.
BLOCK_BYTES = 2 << 20

_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Base of the rolling hash and its inverse modulo 2**64; a random value per byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BYTE_VALUE = np.where(_GAP, np.uint64(0), _BYTE_VALUE)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for exponents below ``n`` (kept per process)."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Row numbers in ascending order of ``keys`` (0 to 2**31 - 1), equal keys in row order.

    Key and row number are sorted as one integer, which is several times faster than
    sorting row numbers by their key.
    """
    joined = (keys.astype(np.int64) << 32) | np.arange(len(keys))
    joined.sort()
    return joined & 0xFFFFFFFF


def equal_numbers(hashes: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the order of 64-bit hashes, the same for equal ones.

    The upper bits of a hash and its row number are sorted as one integer. Should different
    hashes agree in these bits, whole hashes are sorted instead.
    """
    bits = np.uint64(len(hashes).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    joined = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    joined.sort()
    rows = (joined & low).view(np.int64)
    ordered = hashes[rows]
    parts = ordered[1:] != ordered[:-1]
    if (parts & (joined[1:] >> bits == joined[:-1] >> bits)).any():
        return np.unique(hashes, return_inverse=True)[1]
    numbers = np.empty(len(hashes), np.int64)
    numbers[rows] = np.concatenate([[0], np.cumsum(parts)])[:len(hashes)]
    return numbers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def row_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
               max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each block hold about ``max_bytes`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_buffer(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its values (a null counts as empty)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data_buffer is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the offsets of each text's words among them."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_GAP[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers_to(len(data))
    sums = np.add.reduceat(_WORD_BYTE_VALUE[data] * power[:len(data)], starts)
    return mix(sums * inverse[starts])


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` symbols (64-bit values, or bytes)."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUE[symbols] if symbols.dtype == np.uint8 else symbols
    power, inverse = _powers_to(len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(values * power[:len(symbols)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * inverse[:n])


def runs_within(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a run of ``length`` symbols lies within one text, and its text's row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[rows], rows


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece of a gap-free cover of ``data``, white space included."""
    power, inverse = _powers_to(len(data))
    sums = np.add.reduceat(_BYTE_VALUE[data] * power[:len(data)], starts)
    return mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))


def gap_free_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of words whose last character is certainly not white space beyond ASCII."""
    two = data[np.maximum(ends - 2, 0)]
    three = data[np.maximum(ends - 3, 0)]
    last = data[ends - 1] if len(ends) else data[:0]
    wide_space = (last >= 0x80) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)))
    return ends[~wide_space]


def range_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``starts[i] .. ends[i]`` of symbols; ranges may overlap."""
    values = _BYTE_VALUE[symbols] if symbols.dtype == np.uint8 else symbols
    power, inverse = _powers_to(len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(values * power[:len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
