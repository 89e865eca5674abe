"""Score texts with a language model that lives in a log-frequency Bloom filter.

The model is a smoothed bigram model over lower-cased words. Its counts are kept in a Bloom
filter: a count is quantised to a level (two levels per doubling), and an n-gram of level L is
entered L times, as (n-gram, 1) to (n-gram, L). Probing level after level until one is missing
gives the count back, in about a byte and a half per n-gram and without storing any n-gram.

The filter grows with the corpus, so it is built in segments of about equal size: tasks count
the n-grams of a block of texts and send each segment its share, packed in one row. A filter of up to
about MOST_BROADCAST bytes is replicated to all workers, where the texts are scored. A larger one
stays where it is built: each segment answers the blocks that sent it n-grams with their levels and
the exact counts of words, and blocks are scored with the answers. Both ways give the same results,
and neither reads the texts more often for a larger filter.

A plain unigram score with exact counts stands beside it as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.corpus_counts import is_common
from rillet.llm.textarrays import find_words, mix, row_blocks, text_buffer, word_hashes
from rillet.session import checkpoint_root

# Weight of the unigram probability, in words that follow a word.
STRENGTH = 64.0
# Bytes of text whose n-grams share a segment, on average.
SEGMENT_TEXT = 8 << 20
# Bytes of text that are asked about together, on average.
BLOCK_TEXT = 4 << 20
# A filter of pairs takes about this part of its text's bytes.
FILTER_SHARE = 0.2
MOST_BROADCAST = 10 << 20
# Bits of the filter per entry, and bits set by an entry (all in one 64-bit word).
BITS_PER_ENTRY, BITS_SET = 12, 5

_END = np.uint64(0x51E2D1F0A3C4B596)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Smallest count of each level: 1, 2, 3, 4, 6, 8, 12, 16, 24, ...
_LEVEL_COUNTS = np.array([1, *[c for k in range(1, 60) for c in (1 << k, 3 << (k - 1))]], np.int64)
# The count a level stands for: the middle of those it covers.
_MIDDLE = np.concatenate([[0.0], np.sqrt(_LEVEL_COUNTS[:-1] * (_LEVEL_COUNTS[1:] - 1.0))])


# ---------------------------------------------------------------- the filter

def _places(ngrams: np.ndarray, level: int, sizes) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram's entry for a level lies in a segment of that size: a word and bits of it."""
    spread = mix(ngrams + np.array([level], np.uint64) * _STEP)
    bits = np.zeros(len(spread), np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
    return (spread >> np.uint64(32)).astype(np.int64) % sizes, bits


def _filter_words(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter that holds the level of each n-gram's count."""
    levels = np.searchsorted(_LEVEL_COUNTS, counts, side="right")
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _places(ngrams[levels >= level], level, len(words))
        np.bitwise_or.at(words, at, bits)
    return words


def _build_segment(packed: pa.Table, segments: int) -> pa.Table:
    """One segment of the filter, and the exact counts of its single words."""
    totals = {length: _totals(packed.filter(pc.equal(packed.column("length"), length)), segments)[:2] for length in (1, 2)}
    single = pa.StructArray.from_arrays([pa.array(totals[1][0].view(np.int64)), pa.array(totals[1][1])], ["ngram", "n"])
    return pa.table({"segment": packed.column("segment").slice(0, 1), **{name: pa.array([_filter_words(*totals[length]).tobytes()], pa.binary()) for name, length in (("words", 1), ("pairs", 2))},
                     "single": pa.ListArray.from_arrays(pa.array([0, len(single)], pa.int32()), single)})


def _totals(packed: pa.Table, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams with their counts over all rows, and which of them each packed one is."""
    rows = packed.column("ngrams").to_pylist()
    ngrams, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_from_steps, rows)]), return_inverse=True)
    if rows:
        ngrams = ngrams * np.uint64(segments) + np.uint64(packed.column("segment")[0].as_py())
    counts = np.zeros(len(ngrams), np.int64)
    np.add.at(counts, which, _unpacked(packed.column("counts"), np.uint32))
    return ngrams, counts, which


def _to_steps(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, the lowest bytes of all first: the highest are
    nearly all zero, so that a shuffle compresses them away."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between each two edges as one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


class FrequencyFilter:
    """Consecutive segments from number ``first`` on, of a filter of ``segments`` in all."""

    def __init__(self, words: list[np.ndarray], first: int, segments: int):
        self._words, self._first, self._segments = np.concatenate(words), first, segments
        self._sizes = np.array([len(w) for w in words])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The levels of n-grams that belong to these segments, 0 for unknown ones."""
        own, levels = _segment_of(ngrams, self._segments) - self._first, np.zeros(len(ngrams), np.uint8)
        open_ = np.arange(len(ngrams))
        level = 0
        while len(open_):
            level += 1
            segment = own[open_]
            at, bits = _places(ngrams[open_], level, self._sizes[segment])
            open_ = open_[(self._words[self._starts[segment] + at] & bits) == bits]
            levels[open_] = level
        return levels


def _read_filter(table: DataFrame, column: str, segments: int) -> FrequencyFilter:
    """All segments; one that is missing holds nothing."""
    rows = table.select("segment", column).toArrow()
    held = dict(zip(rows.column("segment").to_pylist(), rows.column(column).to_pylist()))
    return FrequencyFilter([np.frombuffer(held.get(i, bytes(8)), np.uint64) for i in range(segments)], 0, segments)


def _segment_of(ngrams: np.ndarray, segments: int) -> np.ndarray:
    return (ngrams % np.uint64(segments)).astype(np.int64)


# ---------------------------------------------------------------- texts

def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, an end after each text, and the offsets of the texts."""
    data, offsets = text_buffer(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, _, words = find_words(data, offsets)
    at = words + np.arange(len(words))
    tokens = np.empty(at[-1], np.uint64)
    ends = np.zeros(len(tokens), bool)
    ends[at[1:] - 1] = True
    tokens[ends], tokens[~ends] = _END, word_hashes(data, starts)
    return tokens, at


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash per token of the token before it and itself; an end stands before each text."""
    return mix(np.roll(tokens, 1) * _STEP + tokens)


def _count(batches: Iterator[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    """How often each word and each pair of words occurs in a block of texts, packed by segment."""
    for block in row_blocks(batches, max_bytes=4 << 20):
        tokens, _ = _tokens(block.column("text"))
        for length, ngrams in ((1, tokens), (2, _pairs(tokens))):
            ngrams, counts = np.unique(ngrams, return_counts=True)
            yield _dealt(ngrams, counts, length, segments)


def _dealt(ngrams: np.ndarray, counts: np.ndarray, length: int, segments: int) -> pa.RecordBatch:
    """Ascending n-grams with their counts, packed in one row per segment."""
    order = _by_segment(ngrams, segments)
    own, first = np.unique(_segment_of(ngrams[order], segments), return_index=True)
    edges = np.append(first, len(ngrams))
    # Without the remainder that is the segment's number.
    rest = (ngrams // np.uint64(segments))[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(own.astype(np.int32)), pa.array(np.full(len(own), length, np.int32)),
         pa.array([_to_steps(rest[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()), _packed(counts[order].astype(np.uint32), edges)],
        names=["segment", "length", "ngrams", "counts"])


def _by_segment(ngrams: np.ndarray, segments: int) -> np.ndarray:
    return np.argsort(_segment_of(ngrams, segments), kind="stable")


def _log_probabilities(single: np.ndarray, pair: np.ndarray, size: int) -> np.ndarray:
    """The model's log10 probability of each token of a block, from the levels of words and pairs."""
    single, pair = _MIDDLE[single], _MIDDLE[pair]
    before = np.roll(single, 1)  # the last token of a block is an end, like the one before its first
    return np.log10((np.minimum(pair, before) + STRENGTH * (single + 1) / size) / (before + STRENGTH))


def _model_scores(batches: Iterator[pa.RecordBatch], vocabulary, known, size: int) -> Iterator[pa.RecordBatch]:
    """The log10 probability of each text."""
    for block in row_blocks(batches):
        tokens, offsets = _tokens(block.column("text"))
        logs = _log_probabilities(vocabulary.value.levels(tokens), known.value.levels(_pairs(tokens)), size)
        yield pa.RecordBatch.from_arrays([*block.columns[:2], pa.array(np.add.reduceat(logs, offsets[:-1]))],
                                         names=["same_a", "same_b", "score"])


def _exact_counts(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """Per text: its tokens, the common ones among them with their summed logarithms, and all others."""
    common_words, common_logs = common.value
    for block in row_blocks(batches):
        tokens, offsets = _tokens(block.column("text"))
        rows = np.repeat(np.arange(block.num_rows), np.diff(offsets))
        words, which = np.unique(tokens, return_inverse=True)
        at = np.searchsorted(common_words[:-1], words)
        found = common_words[at] == words
        logs, is_found = np.where(found, common_logs[at], 0.0), found[which]
        other, times = np.unique(rows[~is_found] * len(words) + which[~is_found], return_counts=True)
        edges = np.searchsorted(other, np.arange(block.num_rows + 1) * len(words)).astype(np.int32)
        rest = pa.StructArray.from_arrays([pa.array(words[other % len(words)].view(np.int64)), pa.array(times)], ["ngram", "times"])
        yield pa.RecordBatch.from_arrays(
            [*block.columns[:4], pa.array(np.diff(offsets)), pa.array(np.bincount(rows[is_found], minlength=block.num_rows)),
             pa.array(np.add.reduceat(logs[which], offsets[:-1])), pa.ListArray.from_arrays(pa.array(edges), rest)],
            names=["same_a", "same_b", "doc_id", "held_out", "n_tokens", "known", "logs", "rest"])


def _ask(texts: pa.Table, segments: int) -> pa.Table:
    """The n-grams of a block of texts for each segment, counted in those texts that are learned."""
    tokens, offsets = _tokens(texts.column("text").combine_chunks())
    learned = np.repeat(~texts.column("held_out").to_numpy(), np.diff(offsets))
    asked = []
    for length, ngrams in ((1, tokens), (2, _pairs(tokens))):
        ngrams, which = np.unique(ngrams, return_inverse=True)
        asked.append(_dealt(ngrams, np.bincount(which[learned], minlength=len(ngrams)), length, segments))
    asked = pa.Table.from_batches(asked)
    return asked.add_column(0, "block", pa.repeat(texts.column("block")[0], len(asked)))


def _answer(asked: pa.Table, segments: int) -> pa.Table:
    """Build a segment of the filter and look up what each block asked it, in the order of the question.

    Words also get their exact counts."""
    answers = []
    for length in (1, 2):
        rows = asked.filter(pc.equal(asked.column("length"), length))
        if not len(rows):
            continue
        ngrams, counts, which = _totals(rows, segments)
        learned = counts > 0
        part = FrequencyFilter([_filter_words(ngrams[learned], counts[learned])], rows.column("segment")[0].as_py(), segments)
        edges = np.concatenate([[0], np.cumsum(pc.binary_length(rows.column("ngrams")).to_numpy() // 8)])
        answers.append(pa.table({
            **{name: rows.column(name) for name in ("block", "segment", "length")}, "levels": _packed(part.levels(ngrams)[which], edges),
            "counts": _packed(counts[which], edges) if length == 1 else pa.nulls(len(rows), pa.binary())}))
    return pa.concat_tables(answers)


def _score_block(texts: pa.Table, answers: pa.Table, segments: int, total: int, size: int) -> pa.Table:
    """Score a block of texts with what the segments answered it."""
    tokens, offsets = _tokens(texts.column("text").combine_chunks())
    answers, levels = answers.sort_by("segment"), []
    for length, ngrams in ((1, tokens), (2, _pairs(tokens))):
        ngrams, which = np.unique(ngrams, return_inverse=True)
        rows, back = answers.filter(pc.equal(answers.column("length"), length)), np.empty(len(ngrams), np.int64)
        back[_by_segment(ngrams, segments)] = np.arange(len(ngrams))
        levels.append(_unpacked(rows.column("levels"), np.uint8)[back][which])
        if length == 1:
            counts = _unpacked(rows.column("counts"), np.int64)[back][which]
    sums = {name: np.add.reduceat(values, offsets[:-1]) for name, values in (
        ("n_known", (counts > 0).astype(np.int64)), ("base_score", np.log10(counts + 1.0)), ("score", _log_probabilities(*levels, size)))}
    n_tokens = np.diff(offsets)
    return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": n_tokens, "n_known": sums["n_known"],
                     "train_tokens": np.full(len(texts), total), "base_score": sums["base_score"] - n_tokens * np.log10(float(size)),
                     "score": sums["score"]})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        words, counts = np.unique(_tokens(block.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["ngram", "n"])


def _score_by_answers(texts: DataFrame, text_bytes: int, segments: int) -> DataFrame:
    """Score texts with a filter that is too large to be replicated."""
    words = texts.where(~F.col("held_out")).select("text").mapInArrow(_count_words, "ngram long, n long")
    total, distinct = words.groupBy("ngram").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("*")).first()
    # A row's block follows from its content, so it is the same for questions and answers; both
    # share one shuffle of the texts.
    blocks = (texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + text_bytes // BLOCK_TEXT)))
              .select("block", "doc_id", "held_out", "text").groupBy("block"))
    answers = (blocks.applyInArrow(lambda block: _ask(block, segments), "block long, segment int, length int, ngrams binary, counts binary")
               .groupBy("segment").applyInArrow(lambda asked: _answer(asked, segments),
                                                "block long, segment int, length int, levels binary, counts binary"))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, found: _score_block(block, found, segments, total, total + distinct + 1),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed seventh of all documents that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_texts(documents: DataFrame, most_broadcast: int = MOST_BROADCAST, segment_text: int = SEGMENT_TEXT) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not held out.

    Returns per row of ``documents`` (``doc_id, text``): ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (unigrams with one added to each count, exact) and ``score`` (the model's).
    A text that is null or empty holds only its end. Repeated rows count one by one; other
    columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    # Two hashes of a row tell which rows are equal, so that both passes can name the rows they score.
    texts = documents.select(*[F.xxhash64(F.lit(seed), "doc_id", "text").alias(name) for seed, name in enumerate(("same_a", "same_b"))],
                             F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                             F.coalesce("text", F.lit("")).alias("text"))
    learned = texts.where(~F.col("held_out")).select("text")
    text_bytes, learned_bytes = texts.agg(*[F.coalesce(F.sum(size), F.lit(0)) for size in (
        F.octet_length("text"), F.when(~F.col("held_out"), F.octet_length("text")))]).first()
    segments = 1 + learned_bytes // segment_text
    if learned_bytes * FILTER_SHARE > most_broadcast:
        return _score_by_answers(texts, text_bytes, segments)
    table = (learned.mapInArrow(lambda batches: _count(batches, segments), "segment int, length int, ngrams binary, counts binary")
             .groupBy("segment").applyInArrow(lambda packed: _build_segment(packed, segments), "segment int, words binary, pairs binary, single array<struct<ngram: bigint, n: bigint>>")
             .checkpoint())
    words = table.select(F.explode("single").alias("word")).select("word.*")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(is_common(F.col("n"), total)).toArrow()
    hashes = frequent.column("ngram").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    common = spark.sparkContext.broadcast((np.append(hashes[order], np.uint64(0)),
                                           np.append(np.log10(frequent.column("n").to_numpy() + 1.0)[order], 0.0)))
    counted = texts.mapInArrow(lambda batches: _exact_counts(batches, common),
                               "same_a long, same_b long, doc_id long, held_out boolean, n_tokens long, known long, logs double, "
                               "rest array<struct<ngram: bigint, times: bigint>>")
    scored = counted.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    common.destroy()

    vocabulary, known = (spark.sparkContext.broadcast(_read_filter(table, column, segments)) for column in ("words", "pairs"))
    found = texts.select("same_a", "same_b", "text").mapInArrow(
        lambda batches: _model_scores(batches, vocabulary, known, total + distinct + 1), "same_a long, same_b long, score double")
    scores = found.groupBy("same_a", "same_b").agg(F.min("score").alias("score")).checkpoint()
    vocabulary.destroy()
    known.destroy()
    rest = scored.select("_row", F.explode("rest").alias("word")).select("_row", "word.*")
    rare = rest.join(words.where(~is_common(F.col("n"), total)), "ngram")
    rare = rare.groupBy("_row").agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs"))
    base = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return (scored.join(rare, "_row", "left").join(scores, ["same_a", "same_b"])
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"))
