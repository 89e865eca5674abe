import datetime as dt

from pyspark.sql import functions as F

from rillet.functions import (calendar_parts, clean_county, day_of_week, from_epoch_millis,
                              from_epoch_whole_seconds, from_julian_day,
                              join_label, row_greatest)
from rillet.operators.keys import hash_key


def one(spark, ddl, rows, *cols):
    return spark.createDataFrame(rows, ddl).select(*cols).collect()


def test_epoch_millis_and_whole_seconds(spark):
    r = one(spark, "ts bigint", [(1541106106796,), (None,)],
            from_epoch_millis("ts").alias("ms"), from_epoch_whole_seconds("ts").alias("s"))
    assert r[0]["ms"] == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert r[0]["s"] == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert r[1]["ms"] is None and r[1]["s"] is None


def test_epoch_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = one(spark, "ts bigint", [(0,)], from_epoch_millis("ts").alias("ms"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r[0]["ms"] == dt.datetime(1970, 1, 1)


def test_julian_day(spark):
    r = one(spark, "d double", [(2453403.5,), (None,), (2440587.4,)], from_julian_day("d").alias("x"))
    assert [x["x"] for x in r] == [dt.date(2005, 2, 2), None, dt.date(1969, 12, 31)]


def test_calendar_parts_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5),)], "t timestamp_ntz")
    parts = calendar_parts("t")
    r = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (r["week"], r["year"], r["month"], r["day"], r["hour"]) == (1, 2018, 12, 31, 5)


def test_weekday_monday_and_sunday_first(spark):
    df = spark.createDataFrame([(dt.date(2018, 11, 25),)], "d date")  # a Sunday
    r = df.select(day_of_week("d", "monday").alias("m"), day_of_week("d", "sunday").alias("s")).first()
    assert (r["m"], r["s"]) == (6, 0)


def test_clean_county_and_labels(spark):
    rows = [("Lake County ", "XX"), ("Acadia Parish", "YY"), ("Lake X County ", None)]
    r = one(spark, "c string, s string", rows, clean_county("c").alias("k"), join_label("c", "s").alias("l"))
    assert [x["k"] for x in r] == ["Lake", "Acadia Parish", "Lake X"]
    assert [x["l"] for x in r] == ["Lake County -XX", "Acadia Parish-YY", None]


def test_hash_key_matches_md5_of_session_and_time(spark):
    df = spark.createDataFrame([(139, dt.datetime(2018, 11, 1, 21, 1, 46))], "s bigint, t timestamp_ntz")
    r = df.select(hash_key(F.col("s"), F.date_format("t", "yyyy-MM-dd HH:mm:ss")).alias("h")).first()
    assert r["h"] == "e30eb65b5ce5534fed9764a7996916ec"


def test_row_greatest_skips_nulls(spark):
    r = one(spark, "a double, b double, c double", [(1.0, None, 3.0), (None, None, None)],
            row_greatest("a", "b", "c").alias("g"))
    assert [x["g"] for x in r] == [3.0, None]
