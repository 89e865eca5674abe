"""Music loading jobs: the lake-style star build, the re-runnable monthly load, the
warehouse-style staged build and the scheduled load with its checks.

Each job writes its tables under the folder it is given and replaces them when
rerun; the ``(spark, source_dir)`` functions run a job into a fresh folder under
the shared checkpoint folder and return its main table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from rillet import sinks
from rillet.functions.time import from_epoch_millis
from rillet.jobs.music import SONGPLAYS_EXACT_MATCH_SQL
from rillet.jobs.plays import stage_period
from rillet.operators import quality
from rillet.operators.dedupe import first_by_key
from rillet.plans import music as M
from rillet.session import new_work_folder
from rillet.sinks.small_files import mounted_path, write_small_folders
from rillet.sinks.versions import VersionedTable, bucket_of, load_tables, rewrite_by_key
from rillet.sources.files import read_source_table


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_source_table(spark, source_dir, "song_catalog"),
            read_source_table(spark, source_dir, "listen_log"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if it was never written. A damaged table is an error."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if files.exists(folder) else None


# ---------------------------------------------------------------- star build

def build_music_star(catalog: DataFrame, log: DataFrame, out: str,
                     song_partitions: tuple[str, ...] = ("year", "artist_id")) -> dict[str, str]:
    """Raw catalog and log -> songs, artists, users, time and songplays under ``out``.

    songs are split by ``song_partitions`` (year and artist by default; pass ("year",)
    for catalogs with very many artists), time and songplays by year and month of the
    play. Every table is overwritten, so a rerun gives the same tables.
    """
    songs, artists = M.songs_dim(catalog), M.artists_dim(catalog)
    play_rows = M.plays(log)
    paths = {name: f"{out}/{name}" for name in ("songs", "artists", "users", "time", "songplays")}
    # A (year, artist) folder holds one artist's songs of a year, a small bounded group,
    # so hashing on the keys over all tasks is safe and spreads the many folders.
    tasks = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if "artist_id" in song_partitions and mounted_path(catalog.sparkSession, out):
        write_small_folders(songs, paths["songs"], list(song_partitions), tasks)
    else:
        sinks.write_partitioned(songs, paths["songs"], list(song_partitions),
                                num_partitions=tasks if "artist_id" in song_partitions else None)
    sinks.write_parquet(artists, paths["artists"])
    sinks.write_parquet(M.users_latest_level(play_rows), paths["users"])
    sinks.write_partitioned(M.time_dim(play_rows), paths["time"], ["year", "month"])
    fact = M.songplays_exact(log, songs, artists, with_period=True)
    sinks.write_partitioned(fact, paths["songplays"], ["year", "month"])
    return paths


def music_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the star from the raw inputs and returns the written songplays."""
    catalog, log = _inputs(spark, source_dir)
    paths = build_music_star(catalog, log, new_work_folder(spark, "music-star"))
    return spark.read.parquet(paths["songplays"]).select(*M.SONGPLAY_COLUMNS, "year", "month")


MUSIC_STAR_BUILD_SQL = f"""SELECT *, CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month FROM ({SONGPLAYS_EXACT_MATCH_SQL})"""


STAR_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id",
             "artists": "artist_id", "time": "start_time"}


def star_checks(spark: SparkSession, paths: dict[str, str], strict: bool = False) -> DataFrame:
    """Emptiness and NULL-key checks of the five star tables as written."""
    # Keys lie in the files: deriving columns from very many folder names would only take time.
    files = spark.read.option("recursiveFileLookup", "true")
    tables = {name: files.parquet(paths[name]) for name in STAR_KEYS}
    checks = [quality.not_empty(t) for t in STAR_KEYS]
    checks += [quality.no_nulls(t, key, check="no_null_key") for t, key in STAR_KEYS.items()]
    return quality.run_checks(tables, checks, strict=strict)


def music_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the star and reports its checks (strict mode raises on a failure)."""
    catalog, log = _inputs(spark, source_dir)
    paths = build_music_star(catalog, log, new_work_folder(spark, "music-star"))
    return star_checks(spark, paths)


MUSIC_QUALITY_REPORT_SQL = """
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
u AS (SELECT DISTINCT try_cast(userId AS INTEGER) AS user_id FROM plays),
t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM plays),
s AS (SELECT DISTINCT song_id FROM song_catalog),
a AS (SELECT DISTINCT artist_id FROM song_catalog)
SELECT 'songplays' AS "table", 'not_empty' AS "check", count(*) AS observed, count(*) <> 0 AS passed FROM plays
UNION ALL SELECT 'users', 'not_empty', count(*), count(*) <> 0 FROM u
UNION ALL SELECT 'songs', 'not_empty', count(*), count(*) <> 0 FROM s
UNION ALL SELECT 'artists', 'not_empty', count(*), count(*) <> 0 FROM a
UNION ALL SELECT 'time', 'not_empty', count(*), count(*) <> 0 FROM t
UNION ALL SELECT 'songplays', 'no_null_key', 0, true
UNION ALL SELECT 'users', 'no_null_key', count_if(user_id IS NULL), count_if(user_id IS NULL) = 0 FROM u
UNION ALL SELECT 'songs', 'no_null_key', count_if(song_id IS NULL), count_if(song_id IS NULL) = 0 FROM s
UNION ALL SELECT 'artists', 'no_null_key', count_if(artist_id IS NULL), count_if(artist_id IS NULL) = 0 FROM a
UNION ALL SELECT 'time', 'no_null_key', count_if(start_time IS NULL), count_if(start_time IS NULL) = 0 FROM t"""


def songplays_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songplays written in year=/month= folders and read back; rows per folder."""
    catalog, log = _inputs(spark, source_dir)
    fact = M.songplays_exact(log, M.songs_dim(catalog), M.artists_dim(catalog), with_period=True)
    path = f"{new_work_folder(spark, 'songplays')}/songplays"
    sinks.write_partitioned(fact, path, ["year", "month"])
    back = spark.read.parquet(path)
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


SONGPLAYS_PARTITIONED_WRITE_SQL = """SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month, count(*) AS rows
FROM listen_log WHERE page = 'NextSong' GROUP BY ALL"""


# ---------------------------------------------------------------- monthly load

# Users merge state: the natural order of the first and the last play seen so far.
_FIRST = ["first_ts", "first_session_id", "first_item", "first_log_file"]
_LAST = ["last_ts", "last_session_id", "last_item", "last_log_file"]
USER_STATE_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", *_FIRST, *_LAST]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "last_seen"]


def _user_state(play_rows: DataFrame) -> DataFrame:
    order = [F.col(c) for c in M.PLAY_ORDER]
    first = F.min(F.struct(*[o.alias(n) for o, n in zip(order, _FIRST)],
                           F.col("firstName").alias("first_name"),
                           F.col("lastName").alias("last_name"), "gender"))
    last = F.max(F.struct(*[o.alias(n) for o, n in zip(order, _LAST)], "level"))
    return (play_rows.groupBy(M.user_id().alias("user_id")).agg(first.alias("f"), last.alias("l"))
            .select("user_id", "f.first_name", "f.last_name", "f.gender", "l.level",
                    *[f"f.{c}" for c in _FIRST], *[f"l.{c}" for c in _LAST]))


def merge_users(months: DataFrame) -> DataFrame:
    """Users from the first and last plays of every loaded month: name and gender of the
    earliest play ever loaded, level of the latest, in whatever order months arrive."""
    first = F.min(F.struct(*_FIRST, "first_name", "last_name", "gender"))
    last = F.max(F.struct(*_LAST, "level"))
    return (months.groupBy("user_id").agg(first.alias("f"), last.alias("l"))
            .select("user_id", "f.first_name", "f.last_name", "f.gender", "l.level",
                    *[f"f.{c}" for c in _FIRST], *[f"l.{c}" for c in _LAST]))


def _insert_new_keys(spark: SparkSession, path: str, first_rows: DataFrame, key: list[str]) -> DataFrame:
    """Insert-ignore by appending: the first row of each key not yet stored is appended,
    stored rows never change. ``first_rows`` holds one row per key already."""
    stored = _read_or_none(spark, path)
    if stored is None:
        sinks.write_parquet(first_rows, path)
    else:
        missing = first_rows.join(stored.select(*key).distinct(), key, "left_anti")
        sinks.write_parquet(missing.select(*stored.columns), path, mode="append")
    return spark.read.parquet(path)


# Buckets of the users tables; a load rewrites only those that hold its users.
USER_BUCKETS = 8


def load_music_month(spark: SparkSession, catalog: DataFrame, log: DataFrame, run_month: dt.date,
                     out: str, strict: bool = False, user_buckets: int = USER_BUCKETS) -> DataFrame:
    """Load one month of the log into the star under ``out``; returns the check report.

    Stages only the month's files, and insert-ignores songs and artists. Songplays and play times
    are parts named by the month of their files, so late rows stay with their file and a month that
    is loaded again withdraws what its earlier delivery had (read them with ``songplays_table`` and
    ``time_table``). Each month's first and last play per user is kept; users are derived from those
    of all months, in the buckets whose users the month has or had. Rerunning a month changes nothing.
    """
    staged = stage_period(log, run_month)
    sinks.write_parquet(staged, f"{out}/staging_events")
    staged = spark.read.parquet(f"{out}/staging_events")
    play_rows = M.plays(staged)

    songs = _insert_new_keys(spark, f"{out}/songs", M.songs_dim(catalog), ["song_id"])
    artists = _insert_new_keys(spark, f"{out}/artists", M.artists_dim(catalog), ["artist_id"])

    month, month_tag = f"{run_month:%Y-%m}", run_month.year * 100 + run_month.month
    fact = M.songplays_exact(staged, songs, artists, start=0)
    fact = fact.withColumns({
        "songplay_id": F.lit(month_tag).cast("long") * F.lit(1 << 44) + F.col("songplay_id"),
        "log_year": F.lit(run_month.year), "log_month": F.lit(run_month.month)})
    keys = {"songplays": "songplay_id", "time": "start_time", "users": "user_id", "songs": "song_id", "artists": "artist_id"}
    checks = {table: [quality.not_empty(table), quality.no_nulls(table, key)] for table, key in keys.items()}
    month_checks = quality.WriteChecks(checks["songplays"] + checks["time"])
    for table, rows in (("songplays", fact), ("time", M.time_dim(play_rows))):
        VersionedTable(spark, f"{out}/{table}").replace_part(month, month_checks.watch(table, rows))
    users = _update_users(spark, play_rows, month_tag, out, user_buckets)

    # The month's own rows were checked as they were written; a dimension is checked as a whole.
    merged = {"users": users, "songs": songs, "artists": artists}
    report = month_checks.report(spark, ["songplays", "time"]).unionByName(
        quality.run_checks(merged, [check for table in merged for check in checks[table]]))
    sinks.write_parquet(report.withColumn("run_month", F.lit(run_month)),
                        f"{out}/check_reports/run_month={run_month.isoformat()}")
    if strict:
        quality.enforce(spark.read.parquet(f"{out}/check_reports/run_month={run_month.isoformat()}"))
    return report


def _update_users(spark: SparkSession, play_rows: DataFrame, month_tag: int, out: str, buckets: int) -> DataFrame:
    """Replace a month's first and last plays per user, and derive its users anew."""
    months, users = VersionedTable(spark, f"{out}/user_months"), VersionedTable(spark, f"{out}/users")
    state = _user_state(play_rows).withColumn("month_tag", F.lit(month_tag)).checkpoint()
    keys, known = state.select("user_id"), months.read()
    if known is not None:  # users whom only an earlier delivery of the month had
        keys = keys.unionByName(known.where(F.col("month_tag") == month_tag).select("user_id"))

    def with_month(stored: DataFrame | None) -> DataFrame:
        return state if stored is None else stored.where(F.col("month_tag") != month_tag).unionByName(state)

    touched = rewrite_by_key(months, keys, with_month, buckets)
    if users.version().number == 0:  # new or lost: derive all of them
        touched = list(range(buckets))
    merged = merge_users(months.read([str(bucket) for bucket in touched]))
    users.replace_buckets(merged.withColumn("_bucket", bucket_of(["user_id"], buckets)), "_bucket", touched)
    return users.read()


def users_table(spark: SparkSession, out: str) -> DataFrame:
    """The merged users with the time of their latest play."""
    return (sinks.read_table(spark, f"{out}/users")
            .select("user_id", "first_name", "last_name", "gender", "level",
                    from_epoch_millis("last_ts").alias("last_seen")))


def songplays_table(spark: SparkSession, out: str) -> DataFrame:
    """The songplays of all loaded months."""
    return sinks.read_table(spark, f"{out}/songplays")


def time_table(spark: SparkSession, out: str) -> DataFrame:
    """The time dimension: every play time of the loaded months once."""
    return sinks.read_table(spark, f"{out}/time").distinct()


MONTH_LOAD_ORDER = (dt.date(2018, 12, 1), dt.date(2018, 10, 1), dt.date(2018, 11, 1), dt.date(2018, 11, 1))


def music_month_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads months 2018-12, 2018-10, 2018-11 and 2018-11 again; returns the users table,
    which equals a single load of the three months."""
    catalog, log = _inputs(spark, source_dir)
    out = new_work_folder(spark, "music-months")
    for month in MONTH_LOAD_ORDER:
        load_music_month(spark, catalog, log, month, out)
    return users_table(spark, out)


MUSIC_MONTH_LOAD_SQL = """
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'
               AND (starts_with(log_file, 'log_data/2018/10/') OR starts_with(log_file, 'log_data/2018/11/')
                    OR starts_with(log_file, 'log_data/2018/12/'))),
o AS (SELECT *, try_cast(userId AS INTEGER) AS uid,
             row_number() OVER (PARTITION BY try_cast(userId AS INTEGER)
                                ORDER BY ts, sessionId, itemInSession, log_file) AS a,
             row_number() OVER (PARTITION BY try_cast(userId AS INTEGER)
                                ORDER BY ts DESC, sessionId DESC, itemInSession DESC, log_file DESC) AS z
      FROM plays)
SELECT f.uid AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level,
       epoch_ms(l.ts) AS last_seen
FROM (SELECT * FROM o WHERE a = 1) f JOIN (SELECT * FROM o WHERE z = 1) l
  ON f.uid IS NOT DISTINCT FROM l.uid"""


# ---------------------------------------------------------------- staged (warehouse) build

def build_music_staged(catalog: DataFrame, log: DataFrame, out: str) -> dict[str, str]:
    """Stage both inputs unchanged, then fill the star with distinct rows and artist-name
    matching (the warehouse rules)."""
    paths = {n: f"{out}/{n}" for n in ("staging_events", "staging_songs", "songs", "artists",
                                       "users", "time", "songplays")}
    sinks.write_parquet(log, paths["staging_events"])
    sinks.write_parquet(catalog, paths["staging_songs"])
    spark = log.sparkSession
    events = spark.read.parquet(paths["staging_events"])
    records = spark.read.parquet(paths["staging_songs"])
    sinks.load_dimension(M.songs_distinct(records), paths["songs"])
    sinks.load_dimension(M.artists_distinct(records), paths["artists"])
    sinks.load_dimension(M.users_per_level(M.plays(events)), paths["users"])
    sinks.load_dimension(M.time_dim(M.plays(events), "s", "monday"), paths["time"])
    sinks.load_fact(M.songplays_by_artist(events, records), paths["songplays"], truncate=True)
    return paths


def music_star_staged_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse-style build; returns its songplays."""
    catalog, log = _inputs(spark, source_dir)
    paths = build_music_staged(catalog, log, new_work_folder(spark, "music-staged"))
    return sinks.read_table(spark, paths["songplays"])


STAGED_SONGPLAYS_WITHOUT_IDS_SQL = """
SELECT DISTINCT to_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT))::TIMESTAMP AS start_time,
       try_cast(p.userId AS INTEGER) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_log p JOIN song_catalog c ON p.artist = c.artist_name WHERE p.page = 'NextSong'"""


# ---------------------------------------------------------------- scheduled load

HOURLY_CHECKS = [
    ("staging_events", "not_empty", None), ("staging_songs", "not_empty", None),
    ("time", "no_nulls", "start_time"), ("songs", "no_nulls", "song_id"),
    ("artists", "no_nulls", "artist_id"), ("songplays", "no_nulls", "songplay_id"),
]


def load_music_scheduled(catalog: DataFrame, log: DataFrame, out: str, strict: bool = False,
                         run_id: str | None = None) -> DataFrame:
    """Stage events and songs, append hashed-key songplays, truncate and reload the
    dimensions, then run the six checks; ``users`` has no check and is flagged.

    The checks are made while the rows are written, so a load costs the same however large the
    fact has grown. Tables that a load with the same ``run_id`` has already finished are left alone,
    so a scheduler may repeat a run that failed halfway; these are checked as they are stored."""
    spark = log.sparkSession
    wanted = [quality.not_empty(t) if c == "not_empty" else quality.no_nulls(t, col) for t, c, col in HOURLY_CHECKS]
    checks = quality.WriteChecks(wanted)
    sinks.write_parquet(checks.watch("staging_events", log), f"{out}/staging_events")
    sinks.write_parquet(checks.watch("staging_songs", catalog), f"{out}/staging_songs")
    events = spark.read.parquet(f"{out}/staging_events")
    records = spark.read.parquet(f"{out}/staging_songs")
    songplays = checks.watch("songplays", M.songplays_whole_seconds(events, records))
    written = {"staging_events": True, "staging_songs": True,
               "songplays": sinks.load_fact(songplays, f"{out}/songplays", run_id=run_id)}
    play_rows = M.plays(events)
    for name, rows in (("users", M.users_per_level(play_rows)), ("songs", M.songs_distinct(records)),
                       ("artists", M.artists_distinct(records)), ("time", M.time_dim(play_rows, "s", "sunday"))):
        written[name] = sinks.load_dimension(checks.watch(name, rows), f"{out}/{name}", run_id=run_id)
    report = checks.report(spark, [name for name, loaded in written.items() if loaded])
    earlier = {name: sinks.read_table(spark, f"{out}/{name}") for name, loaded in written.items() if not loaded}
    if earlier:
        report = report.unionByName(quality.run_checks(earlier, [check for check in wanted if check.table in earlier]))
    sinks.write_parquet(report, f"{out}/check_report")
    report = spark.read.parquet(f"{out}/check_report")
    quality.log_report(report)
    if strict:
        quality.enforce(report)
    return report


def music_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scheduled load of every month of the log; returns the check report."""
    catalog, log = _inputs(spark, source_dir)
    return load_music_scheduled(catalog, log, new_work_folder(spark, "music-scheduled"))


MUSIC_HOURLY_LOAD_SQL = """
WITH plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
sp AS (SELECT md5(CAST(p.sessionId AS VARCHAR) ||
                  strftime(to_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT))::TIMESTAMP, '%Y-%m-%d %H:%M:%S')) AS id
       FROM plays p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
        AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(c.duration) AS BIGINT))
SELECT 'staging_events' AS "table", 'not_empty' AS "check", count(*) AS observed, count(*) <> 0 AS passed FROM listen_log
UNION ALL SELECT 'staging_songs', 'not_empty', count(*), count(*) <> 0 FROM song_catalog
UNION ALL SELECT 'time', 'no_nulls', count_if(ts IS NULL), count_if(ts IS NULL) = 0 FROM plays
UNION ALL SELECT 'songs', 'no_nulls', count_if(song_id IS NULL), count_if(song_id IS NULL) = 0
          FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', 'no_nulls', count_if(artist_id IS NULL), count_if(artist_id IS NULL) = 0
          FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'songplays', 'no_nulls', count_if(id IS NULL), count_if(id IS NULL) = 0 FROM sp
UNION ALL SELECT 'users', 'unchecked', NULL, NULL"""


def load_music_run(songplays: DataFrame, songs: DataFrame, out: str, run_id: str) -> dict[str, str]:
    """Append a run's songplays and replace the songs, each exactly once however often the run is
    started. Returns per table 'loaded', 'skipped' (already finished) or 'failed'; a failed table
    keeps the rows it had."""
    return load_tables({"songplays": lambda: sinks.load_fact(songplays, f"{out}/songplays", run_id=run_id),
                        "songs": lambda: sinks.load_dimension(songs, f"{out}/songs", run_id=run_id)})


# ---------------------------------------------------------------- load modes

def fact_append_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact-match fact loaded twice into an empty table, appending and truncating."""
    catalog, log = _inputs(spark, source_dir)
    out = new_work_folder(spark, "fact-load")
    # Written first, so that the four loads do not match the plays four times.
    fact = spark.read.parquet(sinks.write_parquet(
        M.songplays_exact(log, M.songs_dim(catalog), M.artists_dim(catalog)), f"{out}/fact"))
    rows = []
    for mode, truncate in (("append", False), ("truncate", True)):
        path = f"{out}/{mode}"
        sinks.load_fact(fact, path, truncate=truncate)
        sinks.load_fact(fact, path, truncate=truncate)
        rows.append(sinks.read_table(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(mode).alias("mode"), "rows"))
    return rows[0].unionByName(rows[1])


FACT_APPEND_LOAD_SQL = """SELECT 'append' AS mode, 2 * count(*) AS rows FROM listen_log WHERE page = 'NextSong'
UNION ALL SELECT 'truncate', count(*) FROM listen_log WHERE page = 'NextSong'"""


def dimension_truncate_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songs dimension loaded twice into an empty table, truncating (the default) and not."""
    catalog, _ = _inputs(spark, source_dir)
    songs = M.songs_dim(catalog)
    out = new_work_folder(spark, "dimension-load")
    rows = []
    for mode, truncate in (("truncate", True), ("append", False)):
        path = f"{out}/{mode}"
        sinks.load_dimension(songs, path, truncate=truncate)
        sinks.load_dimension(songs, path, truncate=truncate)
        rows.append(sinks.read_table(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(mode).alias("mode"), "rows"))
    return rows[0].unionByName(rows[1])


DIMENSION_TRUNCATE_LOAD_SQL = """SELECT 'truncate' AS mode, count(DISTINCT song_id) AS rows FROM song_catalog
UNION ALL SELECT 'append', 2 * count(DISTINCT song_id) FROM song_catalog"""


# ---------------------------------------------------------------- songs with a default year

# Songs without a known year have year 0, also when a delivery lacks the column.
SONGS_TABLE = StructType([StructField("song_id", StringType(), False), StructField("title", StringType()),
                          StructField("artist_id", StringType()), StructField("year", IntegerType(), False, {"default": "0"}),
                          StructField("duration", DoubleType())])


def add_new_songs(records: DataFrame, table: str) -> None:
    """Add the songs of a catalog delivery that the catalog table ``table`` doesn't hold yet, each
    from its first record. Columns that the delivery lacks take the table's defaults."""
    columns = [c for c in M.SONG_COLUMNS if c in records.columns]
    first = first_by_key(records, ["song_id"], ["file_path"], columns[1:])
    stored = records.sparkSession.table(table).select("song_id")
    sinks.insert_rows(first.join(stored, "song_id", "left_anti").select(*columns), table)
