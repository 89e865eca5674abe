"""Typed readers for JSON, CSV, Parquet and database tables.

Every reader takes a declared schema: text sources are never inferred, so a
changed input shows up as NULLs or quarantined lines rather than a silently
different table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillet.schemas import SOURCE_SCHEMAS
from rillet.sources.staging import stage_json_paths


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One named source table stored as ``<source_dir>/<name>.parquet``, read with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_json_tree(spark: SparkSession, root: str, schema: StructType,
                   with_file: str | None = None, glob: str = "*.json") -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``, one JSON object per line.

    ``with_file`` names an extra column holding each row's source file path.
    """
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob)
          .json(root))
    return _with_file(df, with_file)


def read_json_glob(spark: SparkSession, pattern: str, schema: StructType, with_file: str | None = None) -> DataFrame:
    """Typed JSON scan of a glob on any Hadoop-compatible file system; ``*`` stays within one
    folder. ``with_file`` names an extra column holding each row's source file path."""
    return _with_file(spark.read.schema(schema).json(pattern), with_file)


def read_csv_typed(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """The CSV files that match a glob, bound to the declared schema by position whatever
    their header says. Doubled quotes are one literal quote; empty text reads as NULL."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("escape", '"')
            .csv(pattern))


def read_csv_folder(spark: SparkSession, root: str, schema: StructType,
                    with_file: str | None = None, glob: str = "*.csv",
                    multi_line: bool = False) -> DataFrame:
    """A folder tree of UTF-8 CSV files with headers; quoted fields may hold commas and
    doubled quotes (``""`` is one literal quote), and an empty field reads as NULL.
    Large files are split over tasks; ``multi_line`` allows line breaks inside fields, which
    takes one task per file."""
    df = (spark.read.schema(schema)
          .option("header", "true")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob)
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", str(multi_line).lower())
          .option("encoding", "UTF-8")
          .csv(root))
    return _with_file(df, with_file)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; partition folders (``key=value``) come back as columns."""
    return spark.read.parquet(path)


def read_db_table(spark: SparkSession, url: str, table: str, columns: list[str],
                  split_column: str, lower: int, upper: int, num_partitions: int,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel extract of selected columns of a database table.

    The table is read by ``num_partitions`` concurrent range queries on the
    numeric ``split_column``; only ``columns`` are fetched (the projection is
    pushed into each query).
    """
    df = spark.read.jdbc(url, table, column=split_column, lowerBound=lower,
                         upperBound=upper, numPartitions=num_partitions,
                         properties=dict(properties or {}))
    return df.select(*columns)


def _with_file(df: DataFrame, name: str | None) -> DataFrame:
    if not name:
        return df
    return df.withColumn(name, df["_metadata.file_path"])


def stage_files(spark: SparkSession, template: str, run_date, schema: StructType,
                data_format: str = "json", json_paths: list[str] | None = None,
                delimiter: str = ",", ignore_header: bool = True) -> DataFrame:
    """The files of one run period: ``template`` is formatted with the run's ``year``,
    ``month`` and ``day`` (the template decides zero padding, e.g. ``{month:02d}``), then
    read as JSON lines (by key, or by ordered ``json_paths``) or as CSV."""
    path = template.format(year=run_date.year, month=run_date.month, day=run_date.day)
    if data_format == "csv":
        return (spark.read.schema(schema).option("header", str(ignore_header).lower())
                .option("sep", delimiter).option("escape", '"').csv(path))
    if data_format != "json":
        raise ValueError(f"unsupported format {data_format!r}")
    if json_paths is None:
        return spark.read.schema(schema).json(path)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return stage_json_paths(lines, json_paths, schema)


def sql_on_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query``, in which ``{name}`` stands for the frame given under that keyword. No view
    stays in the session, and none of the user's is replaced."""
    return spark.sql(query, **frames)
