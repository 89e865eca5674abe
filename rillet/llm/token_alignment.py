"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes, so merging their sorted token ends tells which tokens
overlap and where both end together. The merge is divided as a merge path: every so many steps,
a binary search along a diagonal finds how far each side has come there. All pieces are then
independent and of equal length, whatever the texts look like, and advance side by side. Each
piece emits the overlaps on its way; ends that both sides share, counted across pieces, stitch
the overlaps into groups.

How often two ids go together is counted over the whole corpus, once per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.corpus_counts import with_counts
from rillet.llm.textarrays import ragged, row_blocks, text_buffer
from rillet.llm.tokens import PieceTokenizer, tokenizer_definition
from rillet.session import checkpoint_root

# Merge steps of a piece.
STEPS = 256
# Bytes of text aligned at once.
_BLOCK = 1 << 20

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<struct<a: int, b: int, n: int>>")


# ---------------------------------------------------------------- tokenizers

class BytePieces(PieceTokenizer):
    """Byte-level tokenizer for which special tokens inside a text are plain text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.encode_special_tokens = True
        # Each character of a byte-level token stands for one byte.
        bytes_of = {character: bytes([value]) for value, character in _byte_characters().items()}
        names = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self.token_bytes = [b"".join(bytes_of.get(c, c.encode()) for c in name) for name in names]


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: the byte's
    own Latin-1 character where that is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [value for value in range(256) if value not in visible]
    return {value: chr(value) for value in visible} | {value: chr(0x100 + i) for i, value in enumerate(hidden)}


class SentencePieces(PieceTokenizer):
    """SentencePiece model that puts a space before each text and never joins a character to a
    space after it, so that texts can be cut before spaces."""

    def __init__(self, model: bytes):
        self._tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._max_pieces = 2_000_000
        size = self._tokenizer.vocab_size()
        names = [self._tokenizer.id_to_piece(i) for i in range(size)]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has tokens that reach across a space")
        self.id_type = np.uint16 if size <= 1 << 16 else np.uint32
        self.token_bytes = [bytes([int(name[3:5], 16)]) if self._tokenizer.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self._space = self._tokenizer.piece_to_id("▁")
        self._clear()

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        # Every piece begins with a space, which the model adds by itself unless nothing follows.
        encoded = self._tokenizer.encode([piece[1:] for piece in pieces], num_threads=1)
        return [ids or [self._space] for ids in encoded]

    def _ends_of_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space = data == 0x20
        return np.flatnonzero(space[1:] & ~space[:-1]) + 1


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> tuple[PieceTokenizer, PieceTokenizer]:
    """Both tokenizers, once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BytePieces(definition), SentencePieces(model)


class _TokenText:
    """Texts of a tokenizer's ids: their bytes, and their numbers followed by a separator."""

    def __init__(self, token_bytes: list[bytes], between: str, last: str):
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.lengths = np.fromiter(map(len, token_bytes), np.int64, len(token_bytes))
        self._starts = np.cumsum(self.lengths) - self.lengths
        self.numbers = [f"{i}{mark}" for i in range(len(token_bytes)) for mark in (between, last)]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self._bytes[ragged(self._starts[ids], self.lengths[ids])]


# ---------------------------------------------------------------- merging

def merge_starts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of ``a`` the first ``diagonals`` steps of merging two sorted arrays take.

    Of equal values, the one in ``a`` is taken first.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        further = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonals - middle - 1, 0)])
        low, high = np.where(further, middle + 1, low), np.where(further | (low >= high), high, middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two gap-free covers of the same bytes, given by their ends.

    Returns the numbers of both tokens of each overlap, in order, and whether both end there.
    """
    total = len(a) + len(b)
    begins = np.arange(0, total, steps)
    i = merge_starts(a, b, begins)
    j = begins - i
    steps = min(steps, total)
    at_a, at_b = np.empty((steps, len(begins)), np.int64), np.empty((steps, len(begins)), np.int64)
    beyond = np.iinfo(np.int64).max
    a, b = np.append(a, beyond), np.append(b, beyond)
    for step in range(steps):  # all pieces advance together
        at_a[step], at_b[step] = i, j
        take_a = a[i] <= b[j]
        i = np.minimum(i + take_a, len(a) - 1)
        j = np.minimum(j + ~take_a, len(b) - 1)
    at_a, at_b = at_a.T.ravel()[:total], at_b.T.ravel()[:total]
    # After a shared end, the step that takes it from b as well is no overlap.
    overlap = np.ones(total, bool)
    overlap[1:] = a[at_a[1:] - 1] != b[at_b[1:]]
    overlap[at_a == 0] = True
    at_a, at_b = at_a[overlap], at_b[overlap]
    return at_a, at_b, a[at_a] == b[at_b]


# ---------------------------------------------------------------- documents

def _align(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    first, second = _tokenizers(definition, model)
    text_a, text_b = _TokenText(first.token_bytes, ",", "|"), _TokenText(second.token_bytes, ",", ";")
    for block in row_blocks(batches, max_bytes=_BLOCK):
        texts, rows = block.column("text"), block.num_rows
        data, offsets = text_buffer(texts)
        ids_a, of_a = first.encode(texts)
        ids_b, of_b = second.encode(texts)
        ids_a, ids_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
        row_a, row_b = np.repeat(np.arange(rows), np.diff(of_a)), np.repeat(np.arange(rows), np.diff(of_b))
        same = _same_bytes(data, offsets, ids_a, row_a, text_a) & _same_bytes(data, offsets, ids_b, row_b, text_b)
        same &= np.diff(offsets) > 1  # more than the space before the text
        ids_a, row_a, ids_b, row_b = ids_a[same[row_a]], row_a[same[row_a]], ids_b[same[row_b]], row_b[same[row_b]]
        at_a, at_b, closes = overlaps(np.cumsum(text_a.lengths[ids_a]), np.cumsum(text_b.lengths[ids_b]))
        row = row_a[at_a]
        links = np.bincount(row, minlength=rows)
        groups = np.bincount(row[closes], minlength=rows)
        names = _group_texts(ids_a, ids_b, at_a, at_b, closes, np.cumsum(links), text_a, text_b)

        # Distinct pairs of ids per text, and how often each occurs.
        order = np.lexsort((ids_b[at_b], ids_a[at_a], row))
        pair = np.stack([row[order], ids_a[at_a][order], ids_b[at_b][order]])
        new = np.ones(pair.shape[1], bool)
        new[1:] = (pair[:, 1:] != pair[:, :-1]).any(axis=0)
        pair, counts = pair[:, new], np.diff(np.append(np.flatnonzero(new), len(new)))
        edges = np.searchsorted(pair[0], np.arange(rows + 1))
        pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair[1], pair[2], counts)], ["a", "b", "n"])
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), *[pa.array(x.astype(np.int64)) for x in (
                np.bincount(row_a, minlength=rows), np.bincount(row_b, minlength=rows), groups, links)],
             pa.array(names, pa.string()), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pairs)],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _same_bytes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, rows: np.ndarray, text: _TokenText) -> np.ndarray:
    """Which texts the bytes of their tokens spell exactly."""
    sizes = np.diff(offsets)
    same = np.bincount(rows, text.lengths[ids], len(sizes)).astype(np.int64) == sizes
    byte_rows = np.repeat(np.arange(len(sizes)), sizes)
    byte_rows, expected = byte_rows[same[byte_rows]], data[same[byte_rows]]
    same[byte_rows[text.joined(ids[same[rows]]) != expected]] = False
    return same


def _group_texts(ids_a, ids_b, at_a, at_b, closes, ends, text_a: _TokenText, text_b: _TokenText) -> list[str]:
    """Each text's groups, such as ``a1,a2|b1;a3|b2,b3``."""
    # Group of each token: the number of shared ends before it.
    group = np.cumsum(closes) - closes
    new_a, new_b = np.ones(len(at_a), bool), np.ones(len(at_b), bool)
    new_a[1:], new_b[1:] = at_a[1:] != at_a[:-1], at_b[1:] != at_b[:-1]
    group_a, group_b = group[new_a], group[new_b]
    last_a, last_b = np.ones(len(group_a), bool), np.ones(len(group_b), bool)
    last_a[:-1], last_b[:-1] = group_a[1:] != group_a[:-1], group_b[1:] != group_b[:-1]
    # A token stands after all tokens of earlier groups; b's stand after a's of the same group.
    place_a = np.arange(len(group_a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(group_b)) + np.searchsorted(group_a, group_b, side="right")
    words = np.empty(len(group_a) + len(group_b), object)
    words[place_a] = list(map(text_a.numbers.__getitem__, (2 * ids_a + last_a).tolist()))
    words[place_b] = list(map(text_b.numbers.__getitem__, (2 * ids_b + last_b).tolist()))
    words = words.tolist()
    # Tokens of both sides up to the end of each text.
    tokens = np.concatenate([[0], np.cumsum(new_a) + np.cumsum(new_b)])[ends].tolist()
    return ["".join(words[start:end])[:-1] for start, end in zip([0, *tokens[:-1]], tokens)]


def align_tokenizers(documents: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Align a byte-level tokenizer (A) with a SentencePiece model (B) on every text.

    Returns per row of ``documents`` (``doc_id, text``): ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of ``groups`` that both end together (ids as ``a1,a2|b1;a3|b2,b3``)
    and of overlapping tokens ``n_links``, and ``links``: each overlapping pair of ids with its
    number ``n``. A text counts with a space before it. Texts that are null or empty, or that a
    tokenizer does not spell byte for byte, have no tokens. Files are by default those in the
    folder TOKENIZER_DIR. Other columns are ignored.
    """
    definition = tokenizer_definition(tokenizer_path)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.lit(" "), F.col("text")).alias("text"))
    return texts.mapInArrow(lambda batches: _align(batches, definition, model), ALIGNED)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Judge each text's links by how many documents of the corpus link the same pair of ids.

    ``aligned`` has ``links`` as from ``align_tokenizers``; they give way to ``n_best``, the
    number of links whose pair is the most frequent one of its A id (ties included), and
    ``count_sum``, the pairs' counts summed over links.
    """
    checkpoint_root(aligned.sparkSession)
    stored = aligned.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    pairs = stored.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("documents")).checkpoint()
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    total = counts.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    counts = counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    sums = [part.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("best"),
                                     F.sum(F.col("n") * F.col("documents")).alias("all"))
            for part in with_counts(pairs, counts, ["a", "b"], "documents", total)]
    sums = sums[0].unionByName(sums[1]).groupBy("_row").agg(F.sum("best").alias("_best"), F.sum("all").alias("_all"))
    return (stored.drop("links").join(sums, "_row", "left")
            .withColumns({"n_best": F.coalesce("_best", F.lit(0)), "count_sum": F.coalesce("_all", F.lit(0))})
            .drop("_row", "_best", "_all"))
