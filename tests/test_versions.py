"""Loads that take effect as a whole: failures, repeats, untouched files, withdrawn months,
column defaults and staging of new files only."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rillet import sinks
from rillet.jobs import environment_reports, music_loads
from rillet.plans import music as M
from test_loads import event, frames


def numbers(table):
    return sorted(r["id"] for r in table.read().collect())


def failing(spark, count):
    """Rows of which one fails while the others are being written."""
    return spark.range(count, numPartitions=4).select(
        F.when(F.col("id") == count - 1, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id"))


def test_a_month_loaded_again_withdraws_its_times_and_users(spark, scratch):
    catalog, log = frames(spark)
    wrong = spark.createDataFrame([event("log_data/2018/11/2018-11-05-events.json", 1541403600000, "free", first="Eve", user="2"),
                                   event("log_data/2018/11/2018-11-05-events.json", 1538700000000, "free", first="Ann")], log.schema)
    october, november = dt.date(2018, 10, 1), dt.date(2018, 11, 1)
    music_loads.load_music_month(spark, catalog, wrong, november, scratch)
    music_loads.load_music_month(spark, catalog, log, october, scratch)
    assert {r["user_id"] for r in music_loads.users_table(spark, scratch).collect()} == {1, 2}
    music_loads.load_music_month(spark, catalog, log, november, scratch, strict=True)
    expected = M.time_dim(M.plays(log))
    found = music_loads.time_table(spark, scratch)
    assert sorted(found.collect()) == sorted(expected.collect())
    assert [(r["user_id"], r["first_name"]) for r in music_loads.users_table(spark, scratch).collect()] == [(1, "Ann")]


def test_defaults_belong_to_the_table(spark, scratch):
    schema = StructType([StructField("name", StringType()), StructField("year", IntegerType(), False, {"default": "0"})])
    try:
        assert sinks.reset_tables(spark, "defaults_test", {"t": schema}, scratch) == ["t"]
        spark.sql("INSERT INTO defaults_test.t (name) VALUES ('a')")
        sinks.insert_rows(spark.createDataFrame([("b",)], "name string"), "defaults_test.t")
        sinks.insert_rows(spark.createDataFrame([(5, "c")], "year int, name string"), "defaults_test.t")
        with pytest.raises(PySparkException, match="may not be NULL"):
            sinks.insert_rows(spark.createDataFrame([("d", 1), ("e", None)], "name string, year int"), "defaults_test.t")
        assert sorted(map(tuple, spark.table("defaults_test.t").collect())) == [("a", 0), ("b", 0), ("c", 5)]
    finally:
        sinks.reset_tables(spark, "defaults_test", {"t": schema}, scratch, "drop")


def test_later_fires_change_no_forecast(spark):
    days = [(state, dt.date(year, month, 3)) for state, most in (("A", 9), ("B", 2), (None, 1)) for year in range(2000, 2016)
            for month in range(1, 13) for _ in range(most if month in (6, 7) else 1)]
    fires = spark.createDataFrame(days, "state string, day date")
    with_later = environment_reports.forecast_fires(fires, 2015)
    without = environment_reports.forecast_fires(fires.where("day < '2015-01-01'"), 2015)
    found = {(r["state"], r["month"]): r["forecast"] for r in with_later.collect()}
    assert found == {(r["state"], r["month"]): r["forecast"] for r in without.collect()}
    assert len(found) == 36 and 6 < found["A", 6] < 10 and found["A", 1] < 3 and min(found.values()) >= 0
