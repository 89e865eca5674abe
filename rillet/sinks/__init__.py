"""Writers and table loads.

Writers replace the dataset at the path they are given (``overwrite``) unless a
mode says otherwise; partitioned writes can replace only the partitions present
in the new data (dynamic partition overwrite). Loads of facts and dimensions publish
their rows as a whole, so that readers never see a table half written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Table property that lists the columns which may not be NULL.
_REQUIRED = "rillet.required"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      only_written_partitions: bool = False,
                      num_partitions: int | None = None) -> str:
    """Parquet split into ``key=value`` folders. Rows are first rebalanced on the
    partition keys (AQE splits a skewed key) so each folder gets a few large files.
    ``only_written_partitions`` replaces just the partitions present in ``df``.

    ``num_partitions`` instead hash-partitions on the keys into that many tasks: for
    layouts with very many folders whose groups are each small (for example songs by
    year and artist), so folder creation is spread over all tasks."""
    spread = df.repartition(num_partitions, *by) if num_partitions else df.hint("rebalance", *by)
    writer = (spread.write.mode(mode).partitionBy(*by)
              .option("partitionOverwriteMode", "dynamic" if only_written_partitions else "static"))
    writer.parquet(path)
    return path


def write_json(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> str:
    """JSON lines keeping NULL fields as null keys. ``single_file`` funnels every row
    through one task; use it only for extracts known to be small."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def write_csv_quoted(df: DataFrame, path: str, quote_all: bool = True, single_file: bool = False,
                     mode: str = "overwrite") -> str:
    """CSV with a header in every part file; every field quoted (or only where needed),
    inner quotes doubled. ``single_file`` funnels every row through one task; use it only
    for extracts known to be small."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", "true").option("quoteAll", str(quote_all).lower())
     .option("quote", '"').option("escape", '"').csv(path))
    return path


def write_keyed_table(df: DataFrame, table: str, path: str, key: list[str], sort: list[str],
                      buckets: int | None = None, rows_per_bucket: int = 1_000_000) -> str:
    """Table laid out by key: rows hashed into ``buckets`` files by ``key`` and sorted by
    ``sort`` inside each, registered in the catalog at ``path``. A lookup on the key
    prunes to one bucket; a join or aggregation on the key needs no shuffle.

    Rows are dealt to one task per bucket first, so a bucket is a single sorted file.
    Without ``buckets`` their number follows the table's size."""
    buckets = buckets or 1 + df.count() // rows_per_bucket
    (df.repartition(buckets, *key).write.mode("overwrite").bucketBy(buckets, *key).sortBy(*sort)
     .option("path", path).saveAsTable(table))
    return table


def write_ordered_table(df: DataFrame, table: str, path: str, key: list[str], lookups: tuple[str, ...] = (),
                        files: int | None = None) -> str:
    """Table laid out in the order of its key, registered in the catalog at ``path``.

    Each file holds a range of keys in order, so a lookup by the whole key or by its first columns
    reads only the row groups whose value range covers it, and a very common key spans several files.
    Columns of ``lookups`` get Bloom filters, for lookups that leave out the key's first columns."""
    ranges = df.repartitionByRange(files, *key) if files else df.repartitionByRange(*key)
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in lookups}
    (ranges.sortWithinPartitions(*key).write.mode("overwrite").options(**filters)
     .option("parquet.bloom.filter.adaptive.enabled", "true").option("path", path).saveAsTable(table))
    return table


def reset_tables(spark: SparkSession, namespace: str, tables: dict[str, StructType],
                 location: str, mode: str = "create") -> list[str]:
    """Create, truncate or drop a namespace's tables so a run starts clean.

    ``create``: create the namespace and any missing table; ``truncate``: empty every table;
    ``drop``: drop the tables with their data, and the namespace. The catalog manages the
    tables in the namespace's own folder ``<location>/<namespace>.db``, so nothing else in
    ``location`` is touched. A field's metadata may name the SQL ``default`` that its column
    takes when an insert leaves it out; fields that are not nullable are kept so by
    ``insert_rows``. Returns the tables of the namespace afterwards.
    """
    if mode == "drop":
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.sql(f"DROP DATABASE IF EXISTS `{namespace}`")
        return []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location.rstrip('/')}/{namespace}.db'")
    for name, schema in tables.items():
        required = ",".join(f.name for f in schema.fields if not f.nullable)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({', '.join(map(_column, schema.fields))}) USING parquet "
                  f"TBLPROPERTIES ('{_REQUIRED}' = '{required}')")
        if mode == "truncate":
            spark.sql(f"TRUNCATE TABLE `{namespace}`.`{name}`")
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def _column(field: StructField) -> str:
    default = field.metadata.get("default")
    return f"`{field.name}` {field.dataType.simpleString()}" + (f" DEFAULT {default}" if default is not None else "")


def insert_rows(df: DataFrame, table: str) -> None:
    """Insert rows into a catalog table by column name. Columns that ``df`` lacks take the table's
    defaults; a NULL in a column that may not be NULL fails the insert, which then adds nothing."""
    spark = df.sparkSession
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    required = [c for c in properties.get(_REQUIRED, "").split(",") if c in df.columns]
    checked = df.withColumns({c: F.coalesce(c, F.raise_error(F.lit(f"{table}.{c} may not be NULL")).cast(df.schema[c].dataType))
                              for c in required})
    names = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {{rows}}", rows=checked)
