from pyspark.sql import functions as F

from rillet.schemas import LISTEN_LOG, LOG_EVENT_FIELDS, SONG_CATALOG
from rillet.streaming.songplays import read_songplays, start_songplays_stream

# Catalog and log rows made up for the test.
CATALOG = [("S1", 1, "A1", None, None, "", "Artist One", "Song X", 200.5, 0, "song_data/A/a.json")]


def day_rows(day, n, start_ts):
    f = f"log_data/2018/11/2018-11-{day:02d}-events.json"
    return [(f, "Artist One", "Logged In", "Ann", "F", i, "Lee", 200.5 if i % 2 else 1.0, "free",
             "Town, AA", "PUT", "NextSong" if i % 3 else "Home", 1.0, day, "Song X", 200,
             start_ts + i, "agent", "1") for i in range(n)]


def write_day(spark, landing, rows):
    df = spark.createDataFrame(rows, LISTEN_LOG)
    day = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1)
    df.withColumn("day", day).select("day", *LOG_EVENT_FIELDS).write.mode("append").partitionBy("day").json(landing)


def test_stream_restart_is_exactly_once(spark, scratch):
    catalog = spark.createDataFrame(CATALOG, SONG_CATALOG)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    days = [day_rows(d, 12, 1541000000000 + d * 100000) for d in (1, 2, 3)]
    write_day(spark, landing, days[0])
    start_songplays_stream(spark, landing, catalog, out, ckpt).awaitTermination()
    first = read_songplays(spark, out).count()
    # Restart with nothing new: nothing is repeated.
    start_songplays_stream(spark, landing, catalog, out, ckpt).awaitTermination()
    assert read_songplays(spark, out).count() == first == 8
    for rows in days[1:]:
        write_day(spark, landing, rows)
    start_songplays_stream(spark, landing, catalog, out, ckpt).awaitTermination()
    result = read_songplays(spark, out)
    assert result.count() == 24
    assert result.select("songplay_id").distinct().count() == 24
    assert result.where(F.col("song_id") == "S1").count() == 12
