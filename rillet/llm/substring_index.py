"""Remove passages that repeat across documents, found with compressed FM-indexes.

Texts that may share a passage meet in a shard. Its FM-index is the Burrows-Wheeler
transform of the shard's words in a wavelet matrix (one bit vector per bit of a word's
number, with a rank directory). Documents are streamed through it from right to left:
backward search extends the match by one word at a time, which gives the matching
statistics, and matches of full length are reported with the first place they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.repeats import Windows, covered, first_in_groups, with_repeated_spans
from rillet.llm.textarrays import find_words, ragged, row_blocks, text_buffer

PASSAGE = Windows(length=50, gram=16, words=True)


class WaveletMatrix:
    """Ranks of symbols in a sequence, with one packed bit vector per bit of a symbol."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self._levels = []
        self._from = np.zeros(0)
        for level in range(bits - 1, -1, -1):
            bit = (sequence >> level) & 1
            packed = np.packbits(np.concatenate([bit, np.zeros(64 - len(bit) % 64, np.int64)]).astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = int(len(bit) - bit.sum())
            self._levels.append((level, packed, before, zeros))
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])

    def place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where ``positions`` come to lie in the block of ``symbols`` on the last level."""
        for level, packed, before, zeros in self._levels:
            word = positions >> 6
            mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            positions = np.where((symbols >> level) & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Backward search for patterns of up to ``length`` symbols in texts joined by breaks."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, length: int):
        self.length = length
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        _, numbers = np.unique(symbols, return_inverse=True)
        self.text = np.zeros(len(symbols) + len(offsets), np.int64)  # number 0 breaks texts
        self.starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self.text[np.arange(len(symbols)) + rows] = numbers + 1
        ranks = {1: self.text}
        size = 1
        while 2 * size <= length - 1:
            ranks[2 * size] = self._joined(ranks[size], size)
            size *= 2
        less = self._joined(ranks[size], length - 1 - size) if length - 1 > size else ranks[size]
        full = self._joined(less, 1)
        self.suffixes = np.argsort(full, kind="stable")
        self.matches = full[self.suffixes]  # equal for suffixes with ``length`` equal symbols
        edges = np.flatnonzero(np.diff(less[self.suffixes])) + 1
        edges = np.concatenate([[0], edges, [len(self.text)]])
        self._edges, self._block = edges, np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        last = np.bincount(self.text)
        self._bits = max(1, int(len(last) - 1).bit_length())
        before = self.text[self.suffixes - 1]
        self._wavelet = WaveletMatrix(before, self._bits)
        self._first = np.cumsum(last) - last
        self._block_start = self._wavelet.place(np.arange(len(last)), np.zeros(len(last), np.int64))

    @staticmethod
    def _joined(ranks: np.ndarray, step: int) -> np.ndarray:
        """Ranks of runs that ``step`` symbols longer than those of ``ranks``."""
        after = np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), ranks.dtype)])
        return np.unique(ranks * (int(ranks.max()) + 1) + after, return_inverse=True)[1]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the matches with ``symbols`` put before them."""
        base = self._first[symbols] - self._block_start[symbols]
        return base + self._wavelet.place(symbols, low), base + self._wavelet.place(symbols, high)

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of full matches without their last symbol."""
        block = self._block[low]
        return self._edges[block], self._edges[block + 1]


def passages_by_search(symbols, offsets, doc, start, length):
    """The first place of every window of some texts, found by streaming them through an
    FM-index of the texts."""
    index = FMIndex(symbols, offsets, length)
    text = np.searchsorted(index.starts, index.suffixes, side="right") - 1
    first_doc, first_place = first_in_groups(index.matches, doc[text], start[text] + index.suffixes - index.starts[text])
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(index.text))
    counts = sizes - length + 1
    out = np.cumsum(counts) - counts
    found = np.zeros(int(counts.sum()), np.int64)
    for step in range(1, int(sizes.max()) + 1):  # all texts at once, each from its end
        rows = order[:np.searchsorted(-sizes[order], -step, side="right")]
        if step > length:
            low[rows], high[rows] = index.shorten(low[rows])
        at = sizes[rows] - step
        low[rows], high[rows] = index.extend(index.text[index.starts[rows] + at], low[rows], high[rows])
        if step >= length:
            found[out[rows] + at] = low[rows]
    return first_doc[found], first_place[found]


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        data, offsets = text_buffer(block.column("text"))
        starts, ends, at = find_words(data, offsets)
        gone = covered(block.column("spans"), at)
        keep = np.flatnonzero(~gone)
        # Each kept word with the byte after it, which becomes the space between words.
        sizes = ends[keep] - starts[keep] + 1
        spaced = np.append(data, np.uint8(0x20))[ragged(starts[keep], sizes)]
        spaced[np.cumsum(sizes) - 1] = 0x20
        total = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(keep, at)].tolist()
        whole = spaced.tobytes()
        kept = [whole[a:max(a, b - 1)].decode() for a, b in zip(total, total[1:])]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[at])
        yield pa.RecordBatch.from_arrays([block.column("doc"), pa.array(np.diff(at)), pa.array(removed), pa.array(kept, pa.string())],
                                         names=["doc", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the passages of 50 words or more that a smaller document has.

    Returns ``doc_id, n_words, n_removed, kept`` per row of ``docs`` (``doc_id, text``);
    ``kept`` are the words left, joined by single spaces. All windows are judged on the
    input. A null text has no words. Rows without an id come last; rows that share an id are
    one document and take nothing from one another.
    """
    spans = with_repeated_spans(docs, PASSAGE, passages_by_search, within_document=False)
    return (spans.select("doc", "text", "spans").mapInArrow(_without_passages, "doc long, n_words long, n_removed long, kept string")
            .select(F.nullif("doc", F.lit((1 << 63) - 1)).alias("doc_id"), "n_words", "n_removed", "kept"))
