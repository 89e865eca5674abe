import os

from pyspark.sql import functions as F

from rillet import sinks
from rillet.operators.cleaning import filter_key
from rillet.schemas import EVENT_CSV
from rillet.sinks import small_files
from rillet.sources.files import read_csv_folder


def test_quoted_csv_round_trip(spark, scratch):
    # Rows made up for the test: commas, doubled quotes and non-ASCII text.
    rows = [("Band, The", "Logged In", "Zoë", "F", 0, "O'Neil", 1.5, "free", "City, AA", "PUT",
             "NextSong", 1.0, 3, 'Song "Live"', 200, 1.54111e12, 7),
            (None, "Logged Out", None, None, 1, None, None, "free", None, "GET", "Home", None, 3,
             None, 200, 1.54112e12, None)]
    df = spark.createDataFrame(rows, EVENT_CSV)
    sinks.write_csv_quoted(df, scratch, quote_all=True, single_file=True)
    back = read_csv_folder(spark, scratch, EVENT_CSV)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_round_trip_keeps_null_keys(spark, scratch):
    df = spark.createDataFrame([(1, None, 2.5), (2, "x", None)], "a int, b string, c double")
    sinks.write_json(df, scratch, single_file=True)
    text = spark.read.text(scratch).collect()
    assert all('"b":' in r["value"] and '"c":' in r["value"] for r in text)
    back = spark.read.schema(df.schema).json(scratch)
    assert sorted(back.collect()) == sorted(df.collect())


def test_partitioned_write_replaces_only_written_partitions(spark, scratch):
    df = spark.createDataFrame([(1, 2018, 10), (2, 2018, 11)], "v int, year int, month int")
    sinks.write_partitioned(df, scratch, ["year", "month"])
    update = spark.createDataFrame([(3, 2018, 11)], "v int, year int, month int")
    sinks.write_partitioned(update, scratch, ["year", "month"], only_written_partitions=True)
    got = sorted((r["v"], r["month"]) for r in spark.read.parquet(scratch).collect())
    assert got == [(1, 10), (3, 11)]


def test_small_folders_keep_all_values_and_replace_old_rows(spark, scratch):
    # Artist ids made up for the test: characters that folder names cannot hold, empty and NULL.
    rows = [(1, 2000, "a/b=c"), (2, 2000, "a/b=c"), (3, None, "100%"), (4, 2001, ""), (5, 2001, None), (None, 2001, "x:*?")]
    small_files.write_small_folders(spark.createDataFrame([(9, 1999, "old")], "v int, year int, artist string"), scratch, ["year", "artist"], 3)
    small_files.write_small_folders(spark.createDataFrame(rows, "v int, year int, artist string"), scratch, ["year", "artist"], 3)
    back = spark.read.parquet(scratch).select("v", "year", "artist").collect()
    assert sorted(map(tuple, back), key=str) == sorted(((v, y, a or None) for v, y, a in rows), key=str)
    assert os.path.exists(f"{scratch}/_SUCCESS")


def test_keyed_table_lookup_reads_one_bucket(spark, scratch, capsys):
    from rillet.plans import keyed_plays as K
    df = spark.createDataFrame([(s, i, "a", "b", 1.0) for s in range(40) for i in range(3)],
                               "session_id bigint, item_in_session bigint, artist string, song string, length double")
    sinks.write_keyed_table(df, "keyed_lookup_test", scratch, ["session_id"], ["session_id", "item_in_session"], 8)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        lookup = K.session_item(spark.table("keyed_lookup_test"), 7, 2)
        capsys.readouterr()
        lookup.explain()
        plan = capsys.readouterr().out
        rows = lookup.collect()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert [(r["session_id"], r["item_in_session"]) for r in rows] == [(7, 2)]


def test_lookup_by_part_of_a_key_reads_few_rows(spark, scratch):
    """Rows that the scan hands on are those of the row groups it could not skip."""
    sessions = spark.range(40_000).select((F.col("id") % 400).alias("user_id"), F.xxhash64(F.col("id") % 8000).alias("session_id"),
                                          F.floor(F.col("id") / 8000).alias("item_in_session"))
    hot = spark.range(20_000).select(F.lit(400).cast("bigint").alias("user_id"), F.xxhash64(F.col("id") + 9000).alias("session_id"),
                                     F.lit(0).cast("bigint").alias("item_in_session"))
    sinks.write_ordered_table(sessions.unionByName(hot), "ordered_lookup_test", scratch, ["user_id", "session_id", "item_in_session"],
                              lookups=("session_id",), files=20)

    def lookup(**key):
        found = filter_key(spark.table("ordered_lookup_test"), **key)
        rows = found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().get("numOutputRows").get().value()

    session = sessions.where("user_id = 7").first()["session_id"]
    for key, expected in (({"user_id": 7}, 100), ({"user_id": 7, "session_id": session}, 5), ({"session_id": session}, 5)):
        found, read = lookup(**key)
        assert found == expected and read <= 12_000  # of 60,000
    files = spark.table("ordered_lookup_test").where("user_id = 400").select(F.input_file_name()).distinct().count()
    assert files > 3  # a third of all rows belong to one user
    spark.sql("DROP TABLE ordered_lookup_test")
