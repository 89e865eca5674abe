"""Music reports and dimension builds over a folder of source tables.

Each function takes the session and the folder holding ``song_catalog.parquet``
and ``listen_log.parquet`` and returns a DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over tables of the same names; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import from_epoch_millis, from_epoch_whole_seconds
from rillet.operators import dedupe, profiling, quality
from rillet.operators.joins import side_by_side
from rillet.operators.keys import rank_within_groups
from rillet.plans import music as M
from rillet.sources.files import read_source_table


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, "song_catalog")


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, "listen_log")


# Shared SQL building blocks (DuckDB dialect) for the SQL statements below.
_SONGS_SQL = """
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id
                                 ORDER BY file_path, title, artist_id, year, duration) AS rn
    FROM song_catalog) WHERE rn = 1),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id
                                 ORDER BY file_path, artist_name, artist_location,
                                          artist_latitude, artist_longitude) AS rn
    FROM song_catalog) WHERE rn = 1)"""

_PLAYS_SQL = "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')"

# Plays with equal (ts, sessionId, itemInSession, log_file) are numbered by the other
# columns the fact is built from, NULL first, as the Spark plan does.
_TIE_BREAK = ", ".join(f"{c} NULLS FIRST" for c in [
    "userId", "level", "song", "artist", "length", "location", "userAgent", "song_id", "artist_id"])

_EXACT_CTES = f"""
WITH {_SONGS_SQL},
cat AS (SELECT s.song_id, s.title, s.duration, s.artist_id, a.name AS artist_name
        FROM songs s JOIN artists a USING (artist_id)),
lk AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM cat GROUP BY ALL),
lk2 AS (SELECT lk.*, c.artist_id FROM lk JOIN cat c ON c.song_id = lk.song_id),
{_PLAYS_SQL},
m AS (SELECT p.*, lk2.song_id, lk2.artist_id FROM plays p LEFT JOIN lk2
      ON p.song = lk2.title AND p.artist = lk2.artist_name AND p.length = lk2.duration)"""

_EXACT_SQL = _EXACT_CTES + f"""
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, log_file, {_TIE_BREAK}) AS songplay_id,
       epoch_ms(ts) AS start_time, try_cast(userId AS INTEGER) AS user_id, level, song_id,
       artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM m"""


def songs_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs dimension: one row per song id, the first record (smallest file_path) winning."""
    return M.songs_dim(_catalog(spark, source_dir))


SONGS_DIM_SQL = f"WITH {_SONGS_SQL} SELECT * FROM songs"


def artists_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists dimension: one row per artist id, the first record winning."""
    return M.artists_dim(_catalog(spark, source_dir))


ARTISTS_DIM_SQL = f"WITH {_SONGS_SQL} SELECT * FROM artists"


def catalog_with_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs joined to their artists: the view plays are matched against."""
    catalog = _catalog(spark, source_dir)
    return M.catalog_with_artists(M.songs_dim(catalog), M.artists_dim(catalog))


CATALOG_WITH_ARTISTS_SQL = f"""WITH {_SONGS_SQL}
SELECT s.song_id, s.title, s.duration, s.year, s.artist_id, a.name AS artist_name,
       a.location AS artist_location
FROM songs s JOIN artists a USING (artist_id)"""


def users_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user: first-seen name and gender, latest level."""
    return M.users_latest_level(M.plays(_log(spark, source_dir)))


USERS_LATEST_LEVEL_SQL = f"""WITH {_PLAYS_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY try_cast(userId AS INTEGER)
                                   ORDER BY ts, sessionId, itemInSession, log_file) AS a,
              row_number() OVER (PARTITION BY try_cast(userId AS INTEGER)
                                 ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                          log_file DESC) AS z FROM plays)
SELECT f.uid AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM (SELECT try_cast(userId AS INTEGER) AS uid, * FROM o WHERE a = 1) f
JOIN (SELECT try_cast(userId AS INTEGER) AS uid, level FROM o WHERE z = 1) l
  ON f.uid IS NOT DISTINCT FROM l.uid"""


def users_per_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users as distinct rows: a user who changed level appears once per level."""
    return M.users_per_level(M.plays(_log(spark, source_dir)))


USERS_PER_LEVEL_SQL = f"""WITH {_PLAYS_SQL}
SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM plays"""


def time_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct play times (milliseconds kept) with calendar parts, Monday = 0."""
    return M.time_dim(M.plays(_log(spark, source_dir)), "ms", "monday")


TIME_DIM_SQL = f"""WITH {_PLAYS_SQL}, t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM plays)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM t"""


def time_dim_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct play times truncated to whole seconds, Sunday = 0."""
    return M.time_dim(M.plays(_log(spark, source_dir)), "s", "sunday")


TIME_DIM_SECONDS_SQL = f"""WITH {_PLAYS_SQL},
t AS (SELECT DISTINCT to_timestamp(CAST(trunc(ts / 1000) AS BIGINT))::TIMESTAMP AS start_time FROM plays)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t"""


def songplays_exact_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songplays fact: one row per play, song and artist ids on an exact match."""
    catalog = _catalog(spark, source_dir)
    return M.songplays_exact(_log(spark, source_dir), M.songs_dim(catalog), M.artists_dim(catalog))


SONGPLAYS_EXACT_MATCH_SQL = _EXACT_SQL


def songplays_title_artist_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake variant of the fact: inner match on title and artist name only."""
    catalog = _catalog(spark, source_dir)
    return M.songplays_title_artist(_log(spark, source_dir), M.songs_dim(catalog), M.artists_dim(catalog))


SONGPLAYS_TITLE_ARTIST_WITHOUT_IDS_SQL = _EXACT_CTES + """
SELECT epoch_ms(p.ts) AS start_time, try_cast(p.userId AS INTEGER) AS user_id, p.level, c.song_id,
       c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM plays p JOIN cat c ON p.song = c.title AND p.artist = c.artist_name"""


def songplays_whole_seconds_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled-load variant: whole-second matching against raw records, MD5 ids."""
    return M.songplays_whole_seconds(_log(spark, source_dir), _catalog(spark, source_dir))


SONGPLAYS_WHOLE_SECONDS_MATCH_SQL = f"""WITH {_PLAYS_SQL},
m AS (SELECT p.*, c.song_id, c.artist_id FROM plays p LEFT JOIN song_catalog c
      ON p.song = c.title AND p.artist = c.artist_name
     AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(c.duration) AS BIGINT)),
s AS (SELECT *, to_timestamp(CAST(trunc(ts / 1000) AS BIGINT))::TIMESTAMP AS st FROM m)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       st AS start_time, try_cast(userId AS INTEGER) AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
FROM s"""


def play_counts_by_artist_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four matching rules side by side."""
    log, catalog = _log(spark, source_dir), _catalog(spark, source_dir)
    songs, artists = M.songs_dim(catalog), M.artists_dim(catalog)
    n_plays = M.plays(log).agg(F.count(F.lit(1)).alias("plays"))
    exact = (M.match_exact(M.plays(log), songs, artists)
             .agg(F.count(F.lit(1)).alias("exact_rows"),
                  F.count("song_id").alias("exact_matched")))
    pairs = M.artist_pair_count(log, catalog)
    title_artist = (M.match_title_artist(M.plays(log), songs, artists)
                    .agg(F.count(F.lit(1)).alias("title_artist_rows")))
    whole = (M.match_whole_seconds(M.plays(log), catalog)
             .agg(F.count(F.lit(1)).alias("whole_seconds_rows")))
    return (side_by_side([n_plays, exact, pairs, title_artist, whole])
            .select(*[F.col(c).cast("long").alias(c) for c in
                      ["plays", "exact_rows", "exact_matched", "artist_pairs",
                       "title_artist_rows", "whole_seconds_rows"]]))


PLAY_COUNTS_BY_ARTIST_MATCH_SQL = f"""
WITH {_SONGS_SQL},
cat AS (SELECT s.song_id, s.title, s.duration, s.artist_id, a.name AS artist_name
        FROM songs s JOIN artists a USING (artist_id)),
lk AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM cat GROUP BY ALL),
{_PLAYS_SQL},
ex AS (SELECT p.*, lk.song_id FROM plays p LEFT JOIN lk
       ON p.song = lk.title AND p.artist = lk.artist_name AND p.length = lk.duration)
SELECT (SELECT count(*) FROM plays) AS plays,
       (SELECT count(*) FROM ex) AS exact_rows,
       (SELECT count(song_id) FROM ex) AS exact_matched,
       (SELECT count(*) FROM plays p JOIN song_catalog c ON p.artist = c.artist_name) AS artist_pairs,
       (SELECT count(*) FROM plays p JOIN cat ON p.song = cat.title AND p.artist = cat.artist_name)
         AS title_artist_rows,
       (SELECT count(*) FROM plays p LEFT JOIN song_catalog c ON p.song = c.title
          AND p.artist = c.artist_name
          AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(c.duration) AS BIGINT)) AS whole_seconds_rows"""


def gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each gender's share (0 to 1) of the per-level users table."""
    users = M.users_per_level(M.plays(_log(spark, source_dir)))
    return profiling.share_of_total(users, "gender").select("gender", "n", "share")


GENDER_SHARE_SQL = f"""WITH {_PLAYS_SQL},
u AS (SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName, lastName, gender, level FROM plays)
SELECT gender, count(*) AS n, count(*) / (SELECT count(*) FROM u) AS share FROM u GROUP BY gender"""


def epoch_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct event time decoded at millisecond and at whole-second precision."""
    ts = _log(spark, source_dir).select("ts").distinct()
    return ts.select("ts", from_epoch_millis("ts").alias("at_ms"),
                     from_epoch_whole_seconds("ts").alias("at_s"))


EPOCH_TIME_PARTS_SQL = """SELECT DISTINCT ts, epoch_ms(ts) AS at_ms,
       to_timestamp(CAST(trunc(ts / 1000) AS BIGINT))::TIMESTAMP AS at_s FROM listen_log"""


def unique_row_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays with a unique, non-consecutive id that may change between runs."""
    p = M.plays(_log(spark, source_dir)).select("sessionId", "itemInSession", "ts")
    return p.withColumn("id", F.monotonically_increasing_id())


def upsert_user_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users merged from plays before 2018-12-01 (stored) and plays from then on (new):
    names and gender keep the stored value, level takes the newest play."""
    p = M.plays(_log(spark, source_dir))
    cutoff = F.lit(1543622400000)  # 2018-12-01 00:00:00 UTC in epoch milliseconds
    stored = M.users_latest_level(p.where(F.col("ts") < cutoff))
    new = p.where(F.col("ts") >= cutoff).select(
        M.user_id().alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", *M.PLAY_ORDER)
    return dedupe.upsert_columns(stored, new, ["user_id"], M.PLAY_ORDER,
                                 keep=["first_name", "last_name", "gender"], update=["level"])


UPSERT_USER_LEVELS_SQL = USERS_LATEST_LEVEL_SQL


def insert_ignore_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs table built from files before 'song_data/N', then extended with the first
    new record of each song id not yet stored; stored rows never change."""
    catalog = _catalog(spark, source_dir)
    before = catalog.where(F.col("file_path") < F.lit("song_data/N"))
    after = catalog.where(F.col("file_path") >= F.lit("song_data/N"))
    target = M.songs_dim(before)
    return dedupe.insert_ignore(target, after.select(*M.SONG_COLUMNS, "file_path"),
                                ["song_id"], ["file_path"])


INSERT_IGNORE_SONGS_SQL = SONGS_DIM_SQL.replace(
    "FROM song_catalog) WHERE rn = 1)",
    "FROM song_catalog WHERE file_path < 'song_data/N') WHERE rn = 1)", 1) + """
UNION ALL
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
                               ORDER BY file_path, title, artist_id, year, duration) AS rn
  FROM song_catalog WHERE file_path >= 'song_data/N'
   AND song_id NOT IN (SELECT song_id FROM song_catalog WHERE file_path < 'song_data/N'))
WHERE rn = 1"""


CONSTRAINT_VIOLATIONS_SQL = _EXACT_CTES + """,
fact AS (SELECT try_cast(userId AS INTEGER) AS user_id, song_id, artist_id, epoch_ms(ts) AS start_time FROM m),
users AS (SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id, firstName, lastName, gender, level FROM plays),
times AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM plays)
SELECT 'users_pk' AS rule,
       (SELECT count(*) FROM (SELECT user_id FROM users GROUP BY user_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'songplays_song_fk', count(*) FROM fact f WHERE f.song_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = f.song_id)
UNION ALL SELECT 'songplays_artist_fk', count(*) FROM fact f WHERE f.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = f.artist_id)
UNION ALL SELECT 'songplays_user_fk', count(*) FROM fact f WHERE f.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.user_id)
UNION ALL SELECT 'songplays_time_fk', count(*) FROM fact f WHERE f.start_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM times t WHERE t.start_time = f.start_time)
UNION ALL SELECT 'songs_title_not_null', count_if(title IS NULL) FROM songs
UNION ALL SELECT 'artists_name_not_null', count_if(name IS NULL) FROM artists"""


def check_no_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the log's session, time, user and item columns ('' is not NULL)."""
    log = _log(spark, source_dir)
    cols = ["sessionId", "ts", "userId", "itemInSession"]
    counts = log.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls")) for c in cols])))
    return rows.withColumn("passed", F.col("nulls") == 0)


CHECK_NO_NULL_KEYS_SQL = """
SELECT 'sessionId' AS "column", count_if(sessionId IS NULL) AS nulls, count_if(sessionId IS NULL) = 0 AS passed FROM listen_log
UNION ALL SELECT 'ts', count_if(ts IS NULL), count_if(ts IS NULL) = 0 FROM listen_log
UNION ALL SELECT 'userId', count_if(userId IS NULL), count_if(userId IS NULL) = 0 FROM listen_log
UNION ALL SELECT 'itemInSession', count_if(itemInSession IS NULL), count_if(itemInSession IS NULL) = 0 FROM listen_log"""


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key, foreign-key and NOT NULL violations of the star built from the raw data."""
    log, catalog = _log(spark, source_dir), _catalog(spark, source_dir)
    songs, artists = M.songs_dim(catalog), M.artists_dim(catalog)
    # The keys checked here do not involve songplay_id, so the fact is not numbered.
    fact = (M.match_exact(M.plays(log).select(*M.PLAY_FACT_INPUT), songs, artists)
            .select(M.user_id().alias("user_id"), "song_id", "artist_id",
                    from_epoch_millis("ts").alias("start_time")))
    users = M.users_per_level(M.plays(log))
    times = M.time_dim(M.plays(log))
    parts = [
        ("users_pk", quality.key_violations(users, ["user_id"])),
        ("songplays_song_fk", quality.foreign_key_violations(fact, "song_id", songs, "song_id")),
        ("songplays_artist_fk", quality.foreign_key_violations(fact, "artist_id", artists, "artist_id")),
        ("songplays_user_fk", quality.foreign_key_violations(fact, "user_id", users, "user_id")),
        ("songplays_time_fk", quality.foreign_key_violations(fact, "start_time", times, "start_time")),
        ("songs_title_not_null", quality.not_null_violations(songs, "title")),
        ("artists_name_not_null", quality.not_null_violations(artists, "name")),
    ]
    out = None
    for rule, df in parts:
        one = df.select(F.lit(rule).alias("rule"), "violations")
        out = one if out is None else out.unionByName(one)
    return out


def late_plays_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of the log files: plays, and plays whose file is dated after the play's
    UTC day (late rows). A month reload replaces the rows of that month's files, so late
    rows stay with their file's month; this sizes how many cross a month boundary."""
    p = M.plays(_log(spark, source_dir))
    file_day = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})-events", 1))
    play_day = F.to_date(from_epoch_millis("ts"))
    return (p.select(F.year(file_day).alias("year"), F.month(file_day).alias("month"),
                     (file_day > play_day).alias("late"),
                     (F.trunc(file_day, "month") > F.trunc(play_day, "month")).alias("other_month"))
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if("late").alias("late_plays"),
                 F.count_if("other_month").alias("from_earlier_month")))


LATE_PLAYS_BY_MONTH_SQL = """
WITH p AS (SELECT CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS fd,
                  CAST(epoch_ms(ts) AS DATE) AS pd FROM listen_log WHERE page = 'NextSong')
SELECT CAST(year(fd) AS INTEGER) AS year, CAST(month(fd) AS INTEGER) AS month, count(*) AS plays,
       count_if(fd > pd) AS late_plays,
       count_if(date_trunc('month', fd) > date_trunc('month', pd)) AS from_earlier_month
FROM p GROUP BY ALL"""


def user_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a user's level between consecutive plays (in play order), with the
    time of the play that shows the new level: the history behind the latest-level merge.

    Plays are numbered within each user by range slices (a user with a large share of
    all plays is spread over many tasks), and each play is joined to the previous one by
    (user, number - 1) instead of a per-user window."""
    p = (M.plays(_log(spark, source_dir))
         .select(M.user_id().alias("user_id"), *M.PLAY_ORDER, "level")
         .where(F.col("user_id").isNotNull()))
    ranked = rank_within_groups(p, ["user_id"], M.PLAY_ORDER, name="n")
    prev = ranked.select("user_id", (F.col("n") + 1).alias("n"), F.col("level").alias("from_level"))
    return (ranked.join(prev, ["user_id", "n"], "inner")
            .where(~F.col("level").eqNullSafe(F.col("from_level")))
            .select("user_id", from_epoch_millis("ts").alias("changed_at"), "from_level",
                    F.col("level").alias("to_level")))


USER_LEVEL_CHANGES_SQL = """
WITH p AS (SELECT try_cast(userId AS INTEGER) AS user_id, ts, sessionId, itemInSession, log_file, level
           FROM listen_log WHERE page = 'NextSong' AND try_cast(userId AS INTEGER) IS NOT NULL),
r AS (SELECT *, row_number() OVER w AS n, lag(level) OVER w AS from_level FROM p
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file, level NULLS FIRST))
SELECT user_id, epoch_ms(ts) AS changed_at, from_level, level AS to_level FROM r
WHERE n > 1 AND from_level IS DISTINCT FROM level"""
