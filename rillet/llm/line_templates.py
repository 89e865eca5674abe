"""Drop recurring lines across documents, found with a log-template tree.

Lines are parsed like log records: the tree's first level is the number of words, the next
levels are the leading words, and a leaf holds templates. Words with a digit are variable
fields. In a leaf, a line of GENERAL_LINE words or more joins the first template with which it
shares enough words; the words that differ become variable too. In shorter lines a different
word makes a different line. A template found in many documents is boilerplate: its lines stay
in the document with the smallest id and are dropped elsewhere. A long line that is the same
word for word needs no template: it is dropped from its second document on.

Each distinct line is counted before anything is shuffled by leaf, and only leaves with
enough documents are parsed further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.cells import whole_cells
from rillet.llm.textarrays import find_words, mix, row_blocks, text_buffer, word_hashes
from rillet.session import new_work_folder

LEADING_WORDS = 4
# Share of equal words with which a line belongs to a template.
SIMILARITY = 0.75
# A template in at least so many documents is recurring.
LEAST_DOCUMENTS = 10
# Lines of so many words hardly agree by chance: word for word, two documents are enough.
LONG_LINE = 6
# Shorter ones do, the more often the larger the corpus, so they also need this share of all documents.
LEAST_SHARE = 0.001
# Only in lines of so many words may words without a digit differ within a template.
GENERAL_LINE = 12

_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1
_VARIABLE = np.uint64(0x2A)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's place in the tree: leaf, hash of the masked line, one byte per word.

    ``exact`` is the hash of the line as it is, null if nothing in it is masked.
    """
    for block in row_blocks(batches, max_bytes=1 << 19):
        data, offsets = text_buffer(block.column("text"))
        breaks = np.flatnonzero(data == 0x0A)
        # A text of n line feeds has n + 1 lines; texts without bytes have one empty line.
        rows = np.searchsorted(offsets, breaks, side="right") - 1
        counts = np.bincount(rows, minlength=block.num_rows) + 1
        doc = np.repeat(np.arange(block.num_rows), counts)
        begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        line = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends, _ = find_words(data, offsets)
        at = np.concatenate([np.searchsorted(starts, begins), [len(starts)]])
        lengths = np.diff(at)
        leaf, whole, exact = (np.zeros(len(doc), np.uint64) for _ in range(3))
        words = word_hashes(data, starts)
        if len(words):
            digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
            has = np.flatnonzero(lengths)
            place = np.arange(len(words)) - np.repeat(at[has], lengths[has])
            places = mix(place.astype(np.uint64) + np.uint64(1))
            exact[has] = np.add.reduceat(mix(words + places), at[has])
            words[digits[ends] > digits[starts]] = _VARIABLE
            placed = mix(words + places)
            whole[has] = np.add.reduceat(placed, at[has])
            leaf[has] = mix(np.add.reduceat(np.where(place < LEADING_WORDS, placed, np.uint64(0)), at[has])
                            + lengths[has].astype(np.uint64))
        profile = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(at.astype(np.int64)),
                                                   pa.py_buffer((words >> np.uint64(56)).astype(np.uint8))])
        blank = lengths == 0
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(doc)), block.column("text_key").take(pa.array(doc)), pa.array(line),
             pa.array(leaf.view(np.int64), mask=blank), pa.array(whole.view(np.int64), mask=blank),
             pa.array(exact.view(np.int64), mask=exact == whole), profile.cast(pa.binary())],
            names=["doc_id", "text_key", "line", "leaf", "whole", "exact", "profile"])


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the lines of each leaf; a template's name is its smallest line hash."""
    for table, first in whole_cells(batches, ["leaf"]):
        whole = table.column("whole").to_numpy()
        template = whole.copy()
        profiles = table.column("profile").combine_chunks()
        data, offsets = text_buffer(profiles)
        for start, end in zip(first.tolist(), [*first[1:].tolist(), table.num_rows]):
            left = np.arange(start, end)
            while len(left) > 1:
                width = int(offsets[left[0] + 1] - offsets[left[0]])
                fits = np.zeros(len(left), bool)
                for part in range(0, len(left), 1 << 16):
                    some = left[part:part + (1 << 16)]
                    same = (offsets[some + 1] - offsets[some]) == width
                    fits[part:part + len(some)][same] = (data[offsets[some[same], None] + np.arange(width)]
                                                         == data[offsets[left[0]]:offsets[left[0]] + width]).mean(axis=1) >= SIMILARITY
                template[left[fits]] = whole[left[fits]].min()
                left = left[~fits]
        yield pa.RecordBatch.from_arrays(
            [pa.array(whole), pa.array(template), table.column("documents").combine_chunks(), table.column("first").combine_chunks()],
            names=["whole", "template", "documents", "first"])


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``, and ``n_lines``, ``n_dropped``.

    All columns stay, but for earlier ones of these two names; a null text stays null. Lines
    without words are never dropped. Lines of fewer than LONG_LINE words need LEAST_SHARE of all
    documents besides ``least_documents``.
    Templates are counted in documents (rows that share an id are one document, and a
    document with two variants of a template counts for each). Lines of LONG_LINE words or
    more recur as soon as two documents have them word for word. What recurs stays in its
    smallest document; documents without an id keep it only if no other has it.
    """
    marked = _mark_lines(docs, least_documents)
    return marked.select(*[_without_marked().alias(c) if c == "text" else c for c in docs.columns if c not in ("n_lines", "n_dropped")],
                         F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"),
                         F.coalesce("_dropped", F.lit(0)).alias("n_dropped"))


def _without_marked() -> Column:
    """The text without its marked lines."""
    kept = F.filter(F.split("text", "\n", -1), lambda part, i: ~F.get("_gone", i))
    return F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))


def _mark_lines(docs: DataFrame, least_documents: int) -> DataFrame:
    """``docs`` with ``_gone`` (per line, whether it recurs) and ``_dropped`` (how many do); null
    where no line recurs."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "lines")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
     .where(F.col("text").isNotNull())
     .mapInArrow(_parse, "doc_id long, text_key long, line long, leaf long, whole long, exact long, profile binary")
     .write.parquet(folder))
    lines = spark.read.parquet(folder)
    # Documents of each distinct line: once per document, then counted.
    counted = (lines.where("whole is not null").groupBy("leaf", "whole", "doc_id").agg(F.first("profile").alias("profile"))
               .groupBy("leaf", "whole").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"),
                                             F.first("profile").alias("profile")))
    general = F.length("profile") >= GENERAL_LINE
    leaves = (lines.where(F.col("whole").isNotNull() & general).groupBy("leaf").agg(F.count("*").alias("_lines"))
              .where(F.col("_lines") >= least_documents).select("leaf"))
    templates = (counted.where(general).join(leaves, "leaf").repartition("leaf").sortWithinPartitions("leaf", F.desc("documents"), "whole")
                 .mapInArrow(_templates, "whole long, template long, documents long, first long").checkpoint())
    least = F.when(F.length("profile") < LONG_LINE, max(least_documents, LEAST_SHARE * docs.count())).otherwise(least_documents)
    alike = counted.where(~general & (F.col("documents") >= least)).select(F.col("whole").alias("key"), "first")
    recurring = (templates.groupBy("template").agg(F.sum("documents").alias("documents"), F.min("first").alias("first"))
                 .where(F.col("documents") >= least_documents).select("template", "first"))
    copied = (lines.where(F.length("profile") >= LONG_LINE).groupBy(F.coalesce("exact", "whole").alias("key"))
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max(F.col("doc_id").isNull()).alias("no_id"))
              .where((F.col("first") < F.col("last")) | (F.col("no_id") & F.col("first").isNotNull())))
    known = (templates.select(F.col("whole").alias("key"), "template").join(recurring, "template").select("key", "first")
             .unionByName(alike).unionByName(copied.select("key", "first"))
             .select("key", F.col("first").alias("_first"), F.lit(True).alias("_recurs")))
    keys = F.when(F.col("exact").isNull(), F.array("whole")).otherwise(F.array("whole", "exact"))
    dropped = F.coalesce(F.col("_recurs") & ~F.col("doc_id").eqNullSafe(F.col("_first")), F.lit(False))
    cuts = (lines.select("doc_id", "text_key", "line", F.explode(keys).alias("key")).join(known, "key", "left")
            .groupBy("doc_id", "text_key", "line").agg(F.max(dropped).alias("dropped"))
            .groupBy("doc_id", "text_key").agg(
                F.array_sort(F.collect_list(F.struct("line", "dropped"))).alias("_lines"),
                F.count_if("dropped").alias("_dropped"))
            .where("_dropped > 0")
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_dropped", F.col("_lines.dropped").alias("_gone")))
    marked = docs.withColumn("_text_key", F.xxhash64("text"))
    joined = marked.join(cuts, marked["doc_id"].eqNullSafe(cuts["_id"]) & (F.col("_text_key") == F.col("_key")), "left")
    return joined.select(*[docs[c] for c in docs.columns], "_gone", "_dropped")


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """Documents after line removal with their own columns; ``n_chars`` follows the text.

    ``whole_text`` holds what the text was where lines were removed, and null elsewhere. Whoever
    looks for copies of documents compares these: without its recurring lines, nobody could tell
    a copy. Documents without text stay as they are.
    """
    marked = _mark_lines(docs, LEAST_DOCUMENTS)
    cut = F.col("_gone").isNotNull()
    kept = marked.withColumns({"text": _without_marked(), "whole_text": F.when(cut, F.col("text"))})
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*[c for c in docs.columns if c != "whole_text"], "whole_text")
