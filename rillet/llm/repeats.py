"""Find text that repeats across documents: the distributed part shared by two indexes.

A window is a run of ``length`` symbols (words or bytes). Every window is assigned to its
anchor, the run of ``gram`` symbols in it with the smallest hash, so equal windows have
equal anchors at equal places. Neighbouring windows with the same anchor form a stretch.

* Stretches are counted by anchor; equal stretches are one entry with their first place.
* An anchor with one stretch text needs no more work. Where several texts share an anchor,
  one copy of each goes to an index that finds which windows they have in common.
* An anchor with very many texts is split further: its windows are grouped one by one, by
  hash, and the first copy of each goes to the index. What the index says of it is joined
  back to all copies. No key gathers an unbounded group in one task.

The result names the first place of each repeated window, from which every document's
repeated spans follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.cells import whole_cells
from rillet.llm.textarrays import find_words, gram_hashes, ragged, range_hashes, row_blocks, runs_within, text_buffer, word_hashes
from rillet.session import new_work_folder

# Texts of one anchor that may meet in a task; beyond it, single windows are dealt out.
MOST_TEXTS = 4000
_BLOCK = 1 << 18
_STRETCH = "doc long, tie long, anchor long, stretch long, start long, windows long"
_PIECE = "route long, anchor long, stretch long, at long, doc long, start long, symbols binary"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols, words or bytes, anchored by ``gram`` symbols."""

    length: int
    gram: int
    words: bool

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_buffer(texts)
        if not self.words:
            return data, offsets
        starts, _, at = find_words(data, offsets)
        return word_hashes(data, starts), at


# Given symbols of some texts one after the other, their offsets and the place (document,
# position) of each text: the first place of every window, in order of text and window.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def _lowest_in_runs(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if step < width else values


def _stretches(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, max_bytes=_BLOCK):
        symbols, offsets = windows.symbols(block.column("text"))
        at, row = runs_within(offsets, windows.length)
        if not len(at):
            continue
        grams = gram_hashes(symbols, windows.gram)
        anchor = _lowest_in_runs(grams, windows.length - windows.gram + 1)[at]
        # The anchor is the leftmost lowest run: once a window has passed it, a stretch ends,
        # also if the text repeats itself and the next anchor looks the same.
        passed = grams[at[:-1]] == anchor[:-1]
        first = np.flatnonzero(np.concatenate([[True], passed | (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
        count = np.diff(np.concatenate([first, [len(at)]]))
        text = range_hashes(symbols, at[first], at[first] + count + windows.length - 1)
        rows = pa.array(row[first])
        yield pa.RecordBatch.from_arrays(
            [block.column("doc").take(rows), block.column("tie").take(rows), pa.array(anchor[first].view(np.int64)),
             pa.array(text.view(np.int64)), pa.array(at[first] - offsets[row[first]]), pa.array(count)],
            names=["doc", "tie", "anchor", "stretch", "start", "windows"])


def _cut(batches: Iterator[pa.RecordBatch], windows: Windows, split: bool) -> Iterator[pa.RecordBatch]:
    """The symbols of chosen stretches, or with ``split`` of each of their windows."""
    for block in row_blocks(batches, max_bytes=_BLOCK):
        symbols, offsets = windows.symbols(block.column("text"))
        chosen = block.column("chosen")
        row = np.repeat(np.arange(block.num_rows), chosen.value_lengths().to_numpy())
        anchor, stretch, start, count = (chosen.flatten().field(n).to_numpy() for n in ("anchor", "stretch", "start", "windows"))
        doc = block.column("doc").to_numpy()[row]
        parts = count if split else np.ones_like(count)
        entry = np.repeat(np.arange(len(row)), parts)
        first = np.arange(len(entry)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = offsets[row[entry]] + start[entry] + first
        size = (np.ones_like(entry) if split else count[entry]) + windows.length - 1
        route = range_hashes(symbols, begin, begin + size).view(np.int64) if split else anchor[entry]
        for some in np.array_split(np.arange(len(entry)), len(entry) // 20_000 + 1):
            cut = symbols[ragged(begin[some], size[some])].view(np.uint8)
            width = symbols.dtype.itemsize
            ends = np.concatenate([[0], np.cumsum(size[some] * width)]).astype(np.int32)
            payload = pa.BinaryArray.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(cut))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(route[some]), pa.array(anchor[entry[some]]), pa.array(stretch[entry[some]]), pa.array(first[some]),
                 pa.array(doc[entry[some]]), pa.array(start[entry[some]] + first[some]), payload],
                names=["route", "anchor", "stretch", "at", "doc", "start", "symbols"])


def _resolve(batches: Iterator[pa.RecordBatch], windows: Windows, index: Index) -> Iterator[pa.RecordBatch]:
    """Runs of windows of each stretch with the same first place."""
    for table, _ in whole_cells(batches, ["route"]):
        data, ends = text_buffer(table.column("symbols").combine_chunks())
        width = 8 if windows.words else 1
        symbols = data.view(np.uint64) if windows.words else data
        offsets = ends // width
        doc, start = table.column("doc").to_numpy(), table.column("start").to_numpy()
        first_doc, first_place = index(symbols, offsets, doc, start, windows.length)
        counts = np.diff(offsets) - windows.length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        window = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        base = first_place - window
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (first_doc[1:] != first_doc[:-1]) | (base[1:] != base[:-1])])
        run = np.flatnonzero(new)
        at = table.column("at").to_numpy()[row[run]]
        yield pa.RecordBatch.from_arrays(
            [table.column("anchor").combine_chunks().take(pa.array(row[run])), table.column("stretch").combine_chunks().take(pa.array(row[run])),
             pa.array(at + window[run]), pa.array(np.diff(np.concatenate([run, [len(row)]]))),
             pa.array(first_doc[run]), pa.array(base[run] - at)],
            names=["anchor", "stretch", "at", "count", "first_doc", "first_start"])


def first_in_groups(group: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows in ascending ``group``: the smallest (document, place) of the row's group."""
    if not len(group):
        return doc, place
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(group)]]))
    least = np.repeat(np.minimum.reduceat(doc, starts), sizes)
    places = np.where(doc == least, place, np.iinfo(np.int64).max)
    return least, np.repeat(np.minimum.reduceat(places, starts), sizes)


def numbered(docs: DataFrame) -> DataFrame:
    """``doc, tie, text``: rows without an id come last; ``tie`` tells texts under one id apart."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                       F.xxhash64("text").alias("tie"), "text")


def _placed(stretches: DataFrame) -> DataFrame:
    """Stretches whose anchor recurs: the first place of their text, which ``copy`` of it they
    are, and how many ``texts`` their anchor has. One shuffle and one pass over the anchors."""
    anchor = Window.partitionBy("anchor")
    copies = (Window.partitionBy("anchor", "stretch").orderBy("doc", "start", "tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (stretches.repartition("anchor").withColumn("times", F.count("*").over(anchor)).where("times > 1").drop("times")
            .select("*", F.row_number().over(copies).alias("copy"), F.first("doc").over(copies).alias("first_doc"),
                    F.first("start").over(copies).alias("first_start"))
            .withColumn("texts", F.count_if(F.col("copy") == 1).over(anchor)))


def with_repeated_spans(docs: DataFrame, windows: Windows, index: Index, within_document: bool) -> DataFrame:
    """``doc, tie, text, spans``: where each text repeats windows that occur earlier.

    Earlier means in a document with a smaller id or, if ``within_document``, also at an
    earlier place of the same one. ``spans`` are structs (start, end) in symbols, in no
    order and overlapping; null if nothing repeats.
    """
    spark = docs.sparkSession
    places = new_work_folder(spark, "stretches")
    texts = numbered(docs)
    earlier = F.col("first_doc") < F.col("doc")
    if within_document:
        earlier = earlier | ((F.col("first_doc") == F.col("doc")) & (F.col("first_start") < F.col("start")))
    # Written, because it is read for each kind of anchor.
    (_placed(texts.mapInArrow(lambda b: _stretches(b, windows), _STRETCH)).where((F.col("texts") > 1) | earlier)
     .write.parquet(places))
    repeated = spark.read.parquet(places)
    chosen = (repeated.where("texts > 1 and copy = 1").groupBy("doc", "tie")
              .agg(F.collect_list(F.struct("anchor", "stretch", "start", "windows",
                                           (F.col("texts") > MOST_TEXTS).alias("split"))).alias("chosen")))

    def pieces(split: bool) -> DataFrame:
        some = F.filter("chosen", lambda c: c["split"] == F.lit(split))
        return (texts.join(chosen, ["doc", "tie"]).select("doc", "text", some.alias("chosen")).where(F.size("chosen") > 0)
                .mapInArrow(lambda b: _cut(b, windows, split), _PIECE))

    def resolved(rows: DataFrame) -> DataFrame:
        return (rows.repartition("route").sortWithinPartitions("route")
                .mapInArrow(lambda b: _resolve(b, windows, index),
                            "anchor long, stretch long, at long, count long, first_doc long, first_start long"))

    firsts = resolved(pieces(split=False))
    if not repeated.where(F.col("texts") > MOST_TEXTS).isEmpty():
        single = pieces(split=True)
        # All symbols under a route are equal here, so any copy of them will do.
        once = (single.groupBy("route").agg(F.min(F.struct("doc", "start")).alias("first"), F.first("symbols").alias("symbols"))
                .select("route", F.col("route").alias("anchor"), F.col("route").alias("stretch"), F.lit(0).cast("long").alias("at"),
                        "first.doc", "first.start", "symbols"))
        windows_of = single.select(F.col("route").alias("window"), "anchor", "stretch", "at")
        singly = (windows_of.join(resolved(once).select(F.col("anchor").alias("window"), "count", "first_doc", "first_start"), "window")
                  .select("anchor", "stretch", "at", "count", "first_doc", (F.col("first_start") - F.col("at")).alias("first_start")))
        firsts = firsts.unionByName(singly)

    alone = repeated.where("texts = 1").select("doc", "tie", "start", F.col("windows").alias("count"))
    shared = (repeated.where("texts > 1").drop("first_doc", "first_start").join(firsts, ["anchor", "stretch"]).where(earlier)
              .select("doc", "tie", (F.col("start") + F.col("at")).alias("start"), "count"))
    spans = alone.unionByName(shared).groupBy("doc", "tie").agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("count") + (windows.length - 1)).alias("end"))).alias("spans"))
    return texts.join(spans, ["doc", "tie"], "left")


def covered(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Which symbols of a block lie in a span of their text."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy()
    base, end = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    flat = spans.flatten()
    depth = np.zeros(int(offsets[-1]) + 1, np.int32)
    np.add.at(depth, np.minimum(base + flat.field("start").to_numpy(), end), 1)
    np.add.at(depth, np.minimum(base + flat.field("end").to_numpy(), end), -1)
    return np.cumsum(depth[:-1], dtype=np.int32) > 0
