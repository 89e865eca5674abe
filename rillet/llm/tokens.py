"""Token ids of whole texts, with a table of the pieces already encoded.

The byte-level tokenizer never joins a character to white space that follows it, so a
text's ids are the ids of its pieces ``white space + non-space run`` one after the other.
Most pieces recur. A Python worker therefore encodes a piece once, keeps its ids under a
64-bit hash of its bytes, and finds the pieces of a whole block of texts at once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rillet.llm.textarrays import find_words, gap_free_ends, piece_hashes, ragged, text_buffer

# Distinct pieces kept per worker; when they are more, the table starts anew.
MAX_KEPT_PIECES = 2_000_000
_SLOT_BITS = 22


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; the default file lies in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class PieceTable:
    """Open-addressing table from 64-bit hashes to consecutive numbers, looked up in bulk."""

    def __init__(self, bits: int = _SLOT_BITS):
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._numbers = np.full(1 << bits, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        slots = (hashes >> self._shift).astype(np.int64)
        found = self._numbers[slots]
        open_ = np.flatnonzero((found >= 0) & (self._keys[slots] != hashes))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            found[open_] = self._numbers[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self._keys[slots[open_]] != hashes[open_])]
        return found

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Number distinct new hashes from ``first``."""
        numbers = np.arange(first, first + len(hashes), dtype=np.int32)
        slots = (hashes >> self._shift).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self._numbers[slots[left]] < 0]
            self._numbers[slots[free]] = numbers[free]  # of several, the last one stays
            self._keys[slots[free]] = hashes[free]
            left = left[self._numbers[slots[left]] != numbers[left]]
            slots[left] = (slots[left] + 1) & self._mask


class PieceTokenizer:
    """Encodes blocks of texts with a byte-level tokenizer given as its JSON definition."""

    def __init__(self, definition: str, max_pieces: int = MAX_KEPT_PIECES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._max_pieces = max_pieces
        small = self._tokenizer.get_vocab_size() <= 1 << 16
        self.id_type = np.uint16 if small else np.uint32
        self._clear()

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece by itself."""
        return [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _ends_of_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places where texts can be cut without changing their ids."""
        return gap_free_ends(data, find_words(data, offsets)[1])

    def _clear(self) -> None:
        self._table = PieceTable()
        self._ids = np.zeros(1 << 16, self.id_type)
        self._starts = np.zeros(1 << 14, np.int64)
        self._count = 0

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and append their ids to the pool."""
        encoded = self._encode_pieces(pieces)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        used, count = int(self._starts[self._count]), self._count + len(pieces)
        end = used + int(lengths.sum())
        while end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while count + 1 > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        self._ids[used:end] = np.fromiter((i for ids in encoded for i in ids), self.id_type, end - used)
        self._starts[self._count + 1:count + 1] = used + np.cumsum(lengths)
        self._table.add(hashes, self._count)
        self._count = count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the offsets of each text's ids.

        A null text has no ids.
        """
        data, offsets = text_buffer(texts)
        # A piece ends with its word; white space after the last word of a text stands alone.
        edge = np.zeros(len(data) + 1, bool)
        edge[self._ends_of_pieces(data, offsets)] = True
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        begins, stops = cuts[:-1], cuts[1:]
        if not len(begins):
            return np.zeros(0, self.id_type), np.zeros(len(offsets), np.int64)
        hashes = piece_hashes(data, begins, stops)
        number = self._table.find(hashes)
        new = np.flatnonzero(number < 0)
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            if self._count + len(distinct) > self._max_pieces:
                self._clear()
                distinct, first = np.unique(hashes, return_index=True)
                new = np.arange(len(hashes))
            whole = data.tobytes()
            pieces = [whole[a:b].decode("utf-8", "replace")
                      for a, b in zip(begins[new[first]].tolist(), stops[new[first]].tolist())]
            if len(distinct) > self._max_pieces:  # one enormous text
                encoded = self._encode_pieces(pieces)
                order = np.searchsorted(distinct, hashes)
                lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
                pool = np.fromiter((i for ids in encoded for i in ids), self.id_type)
                return self._gather(pool, np.cumsum(lengths)[order] - lengths[order], lengths[order], begins, offsets)
            self._learn(distinct, pieces)
            number = self._table.find(hashes)
        at = self._starts[number]
        return self._gather(self._ids, at, self._starts[number + 1] - at, begins, offsets)

    @staticmethod
    def _gather(pool, at, lengths, begins, offsets):
        total = np.concatenate([[0], np.cumsum(lengths)])
        return pool[ragged(at, lengths)], total[np.searchsorted(begins, offsets)]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> PieceTokenizer:
    """One tokenizer per Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTokenizer(definition)
