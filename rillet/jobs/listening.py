"""Listening reports over the activity log: charts, listening times, songs heard together,
listener retention, plays the catalog misses, and text too long for the warehouse.

Each function takes the session and the folder holding ``song_catalog.parquet`` and
``listen_log.parquet``. The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.time import from_epoch_millis
from rillet.operators import quality
from rillet.operators.keys import sequence_key
from rillet.plans import music as M
from rillet.sources.files import read_source_table

CHART_LENGTH = 10

# Longest text, in bytes, that each text column of the warehouse takes.
TEXT_LIMITS = {
    "listen_log": {"gender": 2, "level": 5, "method": 10, "auth": 100, "page": 100, "artist": 256, "firstName": 256,
                   "lastName": 256, "location": 256, "song": 256, "userAgent": 256},
    "song_catalog": {"song_id": 18, "artist_id": 256, "artist_location": 256, "artist_name": 256, "title": 256},
}


def _plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.plays(read_source_table(spark, source_dir, "listen_log"))


def monthly_song_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most played songs of each UTC month with their plays and listeners.

    A song is its title and artist as logged. Songs with equal plays share a rank, so a
    month can have more than ten rows."""
    played_at = from_epoch_millis("ts")
    songs = (_plays(spark, source_dir)
             .groupBy(F.year(played_at).alias("year"), F.month(played_at).alias("month"), "song", "artist")
             .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")))
    # A filtered rank is cut to the chart's length in every task before songs are shuffled.
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("plays")))
    return (songs.withColumn("rank", rank).where(F.col("rank") <= CHART_LENGTH)
            .select("year", "month", "rank", "song", "artist", "plays", "listeners"))


MONTHLY_SONG_CHART_SQL = """
WITH s AS (SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
                  song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
           FROM listen_log WHERE page = 'NextSong' GROUP BY ALL)
SELECT year, month, (SELECT count(*) + 1 FROM s o WHERE o.year = s.year AND o.month = s.month AND o.plays > s.plays) AS rank,
       song, artist, plays, listeners FROM s WHERE rank <= 10"""


def plays_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per weekday (Monday = 0) and hour in UTC, read from the time
    dimension."""
    plays = _plays(spark, source_dir)
    timed = M.join_time(plays.select(from_epoch_millis("ts").alias("start_time"), "userId"), M.time_dim(plays),
                        ["weekday", "hour"])
    return timed.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))


PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY ALL"""


def unmatched_song_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every played (song, artist, length) that the exact match finds no song for, with its
    plays and the reason.

    The reason is the first that holds: 'duration' (title and artist are in the catalog),
    'case' (they are, in other letter case), 'title' (only the artist is), 'artist'."""
    catalog = read_source_table(spark, source_dir, "song_catalog")
    songs, artists = M.songs_dim(catalog), M.artists_dim(catalog)
    played = (_plays(spark, source_dir).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays")))
    missed = M.match_exact(played, songs, artists).where(F.col("song_id").isNull()).drop("song_id", "artist_id")

    view = M.catalog_with_artists(songs, artists)
    same = view.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.lit(True).alias("_same")).distinct()
    lower = view.select(F.lower("title").alias("_song"), F.lower("artist_name").alias("_artist"), F.lit(True).alias("_lower")).distinct()
    names = view.select(F.col("artist_name").alias("artist"), F.lit(True).alias("_artist_known")).distinct()
    judged = (missed.join(same, ["song", "artist"], "left")
              .join(lower, (F.lower(missed["song"]) == F.col("_song")) & (F.lower(missed["artist"]) == F.col("_artist")), "left")
              .join(names, "artist", "left"))
    reason = (F.when(F.col("_same"), "duration").when(F.col("_lower"), "case").when(F.col("_artist_known"), "title")
              .otherwise("artist"))
    return judged.select("song", "artist", "length", "plays", reason.alias("reason"))


UNMATCHED_SONG_REPORT_SQL = """
WITH s AS (SELECT * FROM song_catalog QUALIFY row_number() OVER (PARTITION BY song_id
             ORDER BY file_path, title, artist_id, year, duration) = 1),
a AS (SELECT * FROM song_catalog QUALIFY row_number() OVER (PARTITION BY artist_id
        ORDER BY file_path, artist_name, artist_location, artist_latitude, artist_longitude) = 1),
c AS (SELECT s.title, a.artist_name, s.duration FROM s JOIN a USING (artist_id)),
p AS (SELECT song, artist, length, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY ALL)
SELECT song, artist, length, plays,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE title = song AND artist_name = artist) THEN 'duration'
            WHEN EXISTS (SELECT 1 FROM c WHERE lower(title) = lower(song) AND lower(artist_name) = lower(artist)) THEN 'case'
            WHEN EXISTS (SELECT 1 FROM c WHERE artist_name = artist) THEN 'title' ELSE 'artist' END AS reason
FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE title = song AND artist_name = artist AND duration = length)"""


def text_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column of the log and the catalog: its longest text and how many rows exceed
    the warehouse's limit, in UTF-8 bytes."""
    log, catalog = (quality.text_lengths(read_source_table(spark, source_dir, table), limits, table)
                    for table, limits in TEXT_LIMITS.items())
    return log.unionByName(catalog)


TEXT_LENGTH_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS "table", '{column}' AS "column", {limit} AS max_length,
       CAST(max(strlen({column})) AS INTEGER) AS longest, count_if(strlen({column}) > {limit}) AS violations FROM {table}"""
    for table, limits in TEXT_LIMITS.items() for column, limit in limits.items())


COMPANIONS = 5


def songs_heard_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every played song, the five songs that share the most sessions with it.

    A song is its title and artist as logged. Songs are numbered in their own order first, so
    that pairs are two numbers each and ties go to the smaller one."""
    plays = (_plays(spark, source_dir).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select("userId", "sessionId", "song", "artist").distinct())
    songs = sequence_key(plays.select("song", "artist").distinct(), ["song", "artist"], name="id").checkpoint()
    heard = plays.join(songs, ["song", "artist"]).select("userId", "sessionId", "id").checkpoint()
    pairs = (heard.join(heard.withColumnRenamed("id", "companion"), ["userId", "sessionId"]).where("id <> companion")
             .groupBy("id", "companion").agg(F.count("*").alias("sessions")))
    # A filtered row number is cut to the first few in every task before pairs are shuffled.
    order = Window.partitionBy("id").orderBy(F.desc("sessions"), "companion")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMPANIONS)
    other = songs.select(F.col("id").alias("companion"), F.col("song").alias("companion_song"), F.col("artist").alias("companion_artist"))
    return (best.join(songs, "id").join(other, "companion")
            .select("song", "artist", "rank", "companion_song", "companion_artist", "sessions"))


SONGS_HEARD_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT userId, sessionId, song, artist FROM listen_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
p AS (SELECT a.song, a.artist, b.song AS companion_song, b.artist AS companion_artist, count(*) AS sessions
      FROM h a JOIN h b ON a.userId = b.userId AND a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
      GROUP BY ALL)
SELECT song, artist, CAST(rank AS INTEGER) AS rank, companion_song, companion_artist, sessions
FROM (SELECT *, row_number() OVER (PARTITION BY song, artist
                                   ORDER BY sessions DESC, companion_song, companion_artist) AS rank FROM p)
WHERE rank <= 5"""


def listener_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts of listeners by their first play, and how many of them play in each later
    week. Weeks begin on Monday, UTC."""
    week = F.date_trunc("week", from_epoch_millis("ts")).cast("date")
    active = _plays(spark, source_dir).where("userId <> ''").select("userId", week.alias("week")).distinct()
    first = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.join(first, "userId").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    last = active.agg(F.max("week").alias("last_week"))  # one row
    weeks = F.sequence(F.lit(0), (F.date_diff("last_week", "cohort_week") / 7).cast("int"))
    grid = sizes.join(F.broadcast(last), F.col("cohort_week") <= F.col("last_week")).withColumn("weeks_later", F.explode(weeks))
    users = F.coalesce("active_users", F.lit(0))
    return (grid.join(counts, ["cohort_week", "weeks_later"], "left")
            .select("cohort_week", "weeks_later", "cohort_size", users.alias("active_users"), (users / F.col("cohort_size")).alias("retention")))


LISTENER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
           FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_size, unnest(range(CAST((SELECT max(week) FROM a) - cohort_week AS BIGINT) // 7 + 1)) AS n FROM s)
SELECT *, active_users / cohort_size AS retention FROM (
  SELECT g.cohort_week, CAST(g.n AS INTEGER) AS weeks_later, g.cohort_size, count(a.userId) AS active_users
  FROM g JOIN f USING (cohort_week) LEFT JOIN a ON a.userId = f.userId AND a.week = g.cohort_week + CAST(7 * g.n AS INTEGER)
  GROUP BY ALL)"""
