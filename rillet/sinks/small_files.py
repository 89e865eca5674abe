"""Write very many small files straight from the tasks that hold their rows.

Spark's writer moves each finished folder on the driver, and on a mounted file system without
Hadoop's native library it starts processes to set the mode of every file. With a folder for
each artist that takes far longer than writing the rows. Here every task puts its files in
place itself, each under a temporary name first, so that no reader sees half a file and a
repeated task replaces what an earlier attempt wrote.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as every machine's own file functions take it; None on HDFS or an object store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return folder.toUri().getPath() if files.getUri().getScheme() == "file" else None


def put_file(path: str, content: bytes | pa.Buffer) -> None:
    """Write a whole file, replacing one of that name at once."""
    folder, name = os.path.split(path)
    os.makedirs(folder, exist_ok=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with open(unfinished, "wb") as f:
        f.write(content)
    os.replace(unfinished, path)


def _folder(by: list[str], values: tuple) -> str:
    return "/".join(f"{c}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', v) if v else _NO_VALUE}" for c, v in zip(by, values))


def _write_folders(batches: Iterator[pa.RecordBatch], root: str, by: list[str]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for k, batch in enumerate(b for b in batches if b.num_rows):
        names, rows = batch.select([f"_{c}" for c in by]), pa.Table.from_batches([batch]).drop([f"_{c}" for c in by])
        keys = list(zip(*(c.to_pylist() for c in names.columns)))
        starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        for begin, end in zip(starts, [*starts[1:], len(keys)]):
            out = pa.BufferOutputStream()
            pq.write_table(rows.slice(begin, end - begin), out, store_schema=False)
            put_file(f"{root}/{_folder(by, keys[begin])}/part-{task:05}-{k:05}.parquet", out.getvalue())
        yield pa.RecordBatch.from_arrays([pa.array(np.array([len(starts)]))], names=["files"])


def write_small_folders(df: DataFrame, path: str, by: list[str], tasks: int) -> None:
    """Replace the Parquet dataset at ``path`` by ``df`` in ``key=value`` folders, for layouts
    with very many folders of few rows each. ``path`` must be on a mounted file system that all
    tasks share. All columns must be sortable, so that a repeated task writes the same files."""
    root = mounted_path(df.sparkSession, path)
    nothing = df.limit(0).write.partitionBy(*by)
    # Spark's writer clears the old dataset first and marks the new one complete at the end.
    (nothing.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
    rows = [c for c in df.columns if c not in by]
    keys = [F.col(c).cast("string").alias(f"_{c}") for c in by]
    (df.repartition(tasks, *by).select(*keys, *rows).sortWithinPartitions(*[f"_{c}" for c in by], *rows)
     .mapInArrow(lambda b: _write_folders(b, root, by), "files long")
     .write.format("noop").mode("overwrite").save())
    df.limit(0).write.partitionBy(*by).mode("append").parquet(path)


def write_text_files(files: DataFrame, path: str) -> None:
    """Add one text file for each row of ``files`` (``name, text``; names are unique and relative
    to ``path``, which must be on a mounted file system that all tasks share)."""
    root = mounted_path(files.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                put_file(f"{root}/{name}", f"{text}\n".encode())
            yield pa.RecordBatch.from_arrays([pa.array(np.array([batch.num_rows]))], names=["files"])

    files.select("name", "text").mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
