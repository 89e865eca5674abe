"""Binary token files: one id array per file with Elias-Fano document boundaries.

A file holds the ids of its documents one after the other (2 or 4 bytes each), then three
sections and a fixed tail::

    ids | boundaries | document ids | tail: smallest document id, documents without an
    id, section sizes, bytes per token id, magic

Boundaries and document ids are ascending, so both are Elias-Fano coded. Files are written
by Spark tasks over ranges of document ids: file order is document order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.elias_fano import EliasFano
from rillet.llm.textarrays import row_blocks
from rillet.llm.tokens import shared_tokenizer, tokenizer_definition
from rillet.session import checkpoint_root, new_work_folder

END_ID = 0
MAGIC = b"TOKENS01"
_TAIL = struct.Struct("<qqqqB8s")
# Token ids read from a file at once, about.
_READ_IDS = 1 << 20

_FILE_SCHEMA = "part int, path string, documents long, tokens long"


def with_end_ids(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with the end id after each document."""
    return np.insert(ids, offsets[1:], END_ID), offsets + np.arange(len(offsets))


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = shared_tokenizer(definition)
    blocks = row_blocks(batches)
    block = next(blocks, None)
    if block is None:
        return
    part = TaskContext.get().partitionId()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    # A repeated attempt writes its own file and then takes the final name.
    unfinished, path = f"{root}/_{part:06d}-{uuid.uuid4().hex}", f"{root}/part-{part:06d}.tokens"
    lengths, doc_ids = [np.zeros(1, np.int64)], []
    with store.open_output_stream(unfinished) as out:
        while block is not None:
            ids, offsets = with_end_ids(*tokenizer.encode(block.column("text")))
            out.write(ids.tobytes())
            lengths.append(np.diff(offsets))
            doc_ids.append(block.column("doc_id"))
            block = next(blocks, None)
        boundaries = np.cumsum(np.concatenate(lengths))
        named = pa.chunked_array(doc_ids).drop_null().to_numpy()
        least = int(named[0]) if len(named) else 0
        sections = [EliasFano.encode(boundaries).to_bytes(), EliasFano.encode(named - least).to_bytes()]
        for section in sections:
            out.write(section)
        unnamed = len(boundaries) - 1 - len(named)
        out.write(_TAIL.pack(least, unnamed, *map(len, sections), np.dtype(tokenizer.id_type).itemsize, MAGIC))
    store.move(unfinished, path)
    yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": len(boundaries) - 1,
                                       "tokens": int(boundaries[-1])}],
                                     schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                       ("documents", pa.int64()), ("tokens", pa.int64())]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) and write token files into ``folder``.

    ``folder`` is a path or URI that every executor can write to. Returns one row per file:
    ``part, path, documents, tokens`` and ``start``, the number of ids in earlier files.
    Documents lie in ascending ``doc_id`` order, those without one last; rows with the same
    id are ordered by a hash of their text. A null or empty text is its end id alone.
    """
    checkpoint_root(docs.sparkSession)
    definition = tokenizer_definition(tokenizer_path)
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    files = ordered.mapInArrow(lambda batches: _write(batches, folder, definition), _FILE_SCHEMA).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, path: str, store: fs.FileSystem):
        self._file = store.open_input_file(path)
        size = self._file.size()
        tail = self._file.read_at(_TAIL.size, size - _TAIL.size)
        self._least, unnamed, bounds_size, names_size, width, magic = _TAIL.unpack(tail)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.id_type = np.dtype(f"<u{width}")
        names_at = size - _TAIL.size - names_size
        self.boundaries = EliasFano.from_bytes(self._file.read_at(bounds_size, names_at - bounds_size))
        self._names = EliasFano.from_bytes(self._file.read_at(names_size, names_at))
        self.documents = self._names.count + unnamed

    def doc_ids(self, start: int, end: int) -> list[int | None]:
        named = self._names.take(np.arange(min(start, self._names.count), min(end, self._names.count))) + self._least
        return named.tolist() + [None] * (end - start - len(named))

    def ids(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of documents ``start .. end`` and their boundaries in the whole file."""
        bounds = self.boundaries.take(np.arange(start, end + 1))
        width = self.id_type.itemsize
        data = self._file.read_at(int(bounds[-1] - bounds[0]) * width, int(bounds[0]) * width)
        return np.frombuffer(data, self.id_type), bounds


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            file, at = TokenFile(row["path"], store), 0
            step = max(1, file.documents * _READ_IDS // max(1, row["tokens"]))
            while at < file.documents:
                end = min(at + step, file.documents)
                ids, bounds = file.ids(at, end)
                data, cuts = ids.astype("<u4").tobytes(), ((bounds - bounds[0]) * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids(at, end), pa.int64()), pa.array(bounds[:-1] + row["start"]),
                     pa.array(np.diff(bounds)), pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
                at = end


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids``.

    ``files`` is the result of ``write_token_files``; ``start`` counts the ids of all
    documents before this one, ``ids`` are little-endian unsigned 32-bit integers.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "part").mapInArrow(
        lambda batches: _read(batches, folder), "doc_id long, start long, n_tokens long, ids binary")


def token_offsets(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new work folder and read back, per document, its
    ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32``."""
    folder = new_work_folder(docs.sparkSession, "tokens")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    files = write_token_files(docs, folder, tokenizer_path)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
