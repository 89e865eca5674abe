"""Loads after a damaged write, strict JSON lines, neighbours of dropped tables, key layout."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rillet import sinks
from rillet.jobs import environment, music_loads
from rillet.operators.cleaning import conform, impute_group_mean, sample_per_group
from rillet.sources import read_source_table


def _local(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:")


def test_users_are_whole_after_a_damaged_write(spark, small_dir, scratch):
    catalog, log = (read_source_table(spark, small_dir, t) for t in ("song_catalog", "listen_log"))
    months = [dt.date(2018, 10, 1), dt.date(2018, 11, 1)]
    for month in months:
        music_loads.load_music_month(spark, catalog, log, month, f"{scratch}/sound")
    music_loads.load_music_month(spark, catalog, log, months[0], f"{scratch}/hurt")
    # A write that died: the folder is there, its files are not.
    shutil.rmtree(_local(f"{scratch}/hurt/users"))
    os.makedirs(_local(f"{scratch}/hurt/users"))
    music_loads.load_music_month(spark, catalog, log, months[1], f"{scratch}/hurt", strict=True)
    sound, hurt = (music_loads.users_table(spark, f"{scratch}/{n}") for n in ("sound", "hurt"))
    assert sound.count() == hurt.count() and sound.exceptAll(hurt).count() == 0
    shutil.rmtree(_local(f"{scratch}/hurt/songs"))
    os.makedirs(_local(f"{scratch}/hurt/songs"))
    with pytest.raises(Exception, match="INFER|schema"):
        music_loads.load_music_month(spark, catalog, log, months[1], f"{scratch}/hurt")


def test_dropping_tables_spares_the_neighbours(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/other")
    schema = StructType([StructField("id", LongType())])
    sinks.reset_tables(spark, "reset_test", {"t": schema}, scratch)
    spark.range(3).write.insertInto("reset_test.t")
    assert spark.table("reset_test.t").count() == 3
    sinks.reset_tables(spark, "reset_test", {"t": schema}, scratch, "drop")
    assert spark.read.parquet(f"{scratch}/other").count() == 5
    sinks.reset_tables(spark, "reset_test", {"t": schema}, scratch)
    assert spark.table("reset_test.t").count() == 0
    sinks.reset_tables(spark, "reset_test", {"t": schema}, scratch, "drop")
    assert not spark.catalog.databaseExists("reset_test")


def test_long_ids_keep_their_digits(spark):
    schema = StructType([StructField("id", LongType()), StructField("n", IntegerType())])
    rows = spark.createDataFrame([("123456789012345678", "9.0"), (" ", "x")], "id string, n string")
    assert [tuple(r) for r in conform(rows, schema).collect()] == [(123456789012345678, 9), (None, None)]


def test_each_key_lies_in_one_sorted_file(spark, scratch):
    rows = spark.range(2000).select((F.col("id") % 50).alias("session"), (2000 - F.col("id")).alias("item")).repartition(6)
    sinks.write_keyed_table(rows, "one_file_test", f"{scratch}/keyed", ["session"], ["session", "item"], 4)
    back = spark.read.parquet(f"{scratch}/keyed").withColumn("file", F.input_file_name())
    assert back.groupBy("session").agg(F.count_distinct("file").alias("files")).where("files > 1").count() == 0
    for (file,) in back.select("file").distinct().collect():
        items = [tuple(r) for r in spark.read.parquet(file).collect()]
        assert items == sorted(items)
    spark.sql("DROP TABLE one_file_test")


def test_means_are_joined_without_shuffling_the_table(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 5 > 0, F.col("id") * 1.0).alias("v"))
    plan = impute_group_mean(rows, "g", "v", "w")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_group_sample_is_exact_with_equal_rows(spark):
    rows = spark.createDataFrame([("a", i // 4) for i in range(100)] + [("b", 1)] * 30 + [(None, 2)] * 9, "g string, v int")
    got = {r.g: r["count"] for r in sample_per_group(rows, ["g"], 0.1, 3).groupBy("g").count().collect()}
    assert got == {"a": 10, "b": 3}


def test_warehouse_switches_reach_the_temperatures(spark, small_dir, scratch):
    def table(name, **switches):
        built = environment.build_environment(spark, small_dir, f"{scratch}/{name}", **switches)
        return spark.read.parquet(built.tables["temperatures"])

    usual, filled, raw = table("usual"), table("filled", gap_fill=True), table("raw", impute=False)
    assert filled.count() > usual.count() == raw.count()
    missing = [df.where("average_temperature is null").count() for df in (usual, raw)]
    assert missing[0] < missing[1]


def test_catalog_listing_leaves_no_database(spark, small_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    assert environment.catalog_columns(spark, small_dir).count() > 8
    assert {d.name for d in spark.catalog.listDatabases()} == before
