"""Keyed play tables from the daily event files, and log staging jobs.

Functions take the session and the folder holding ``daily_events.parquet``,
``log_lines.parquet`` and ``listen_log.parquet``. The ``*_SQL`` constants state the
same results in plain SQL over tables of the same names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import sinks
from rillet.plans import keyed_plays as K
from rillet.schemas import LOG_EVENT, LOG_EVENT_FIELDS
from rillet.session import new_work_folder
from rillet.sources.files import read_source_table
from rillet.sources.staging import stage_json_auto, stage_json_paths, stage_with_quarantine


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, "daily_events")


def play_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with an artist, 11 columns, written as one CSV dataset (part files written in
    parallel, each with a header and every field quoted); returns the extract."""
    extract = K.play_extract(_events(spark, source_dir))
    sinks.write_csv_quoted(extract, new_work_folder(spark, "play-extract"), quote_all=True)
    return extract


PLAY_EXTRACT_SQL = """SELECT artist, firstName, gender, itemInSession, lastName, length, level, location,
       sessionId, song, userId FROM daily_events WHERE artist IS NOT NULL AND artist <> ''"""


def session_item_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist, song and length for every (session, item) key of the extract."""
    return K.session_items(K.play_extract(_events(spark, source_dir), keep_order=True))


SESSION_ITEM_LOOKUP_SQL = """SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                                   ORDER BY file_name DESC, line_no DESC) AS rn
      FROM daily_events WHERE artist IS NOT NULL AND artist <> '') WHERE rn = 1"""


def session_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (user, session) playlist in item order, with the user's name."""
    table = K.user_plays(K.play_extract(_events(spark, source_dir), keep_order=True))
    return table.orderBy("user_id", "session_id", "item_in_session")


SESSION_PLAYLIST_SQL = """SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       artist, song, firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                                   ORDER BY file_name DESC, line_no DESC) AS rn
      FROM daily_events WHERE artist IS NOT NULL AND artist <> '') WHERE rn = 1"""


def song_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user who played each song, once, with their name; by user id within a song."""
    table = K.users_played_song(K.play_extract(_events(spark, source_dir), keep_order=True))
    return table.orderBy("song", "user_id")


SONG_LISTENERS_SQL = """SELECT song, userId AS user_id, firstName AS first_name, lastName AS last_name
FROM (SELECT *, row_number() OVER (PARTITION BY song, userId ORDER BY file_name DESC, line_no DESC) AS rn
      FROM daily_events WHERE artist IS NOT NULL AND artist <> '' AND userId IS NOT NULL) WHERE rn = 1"""


def keyed_session_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session-item table stored bucketed by session id and sorted by item, read back."""
    folder = new_work_folder(spark, "session-items")
    name = "session_items_" + folder.rsplit("-", 1)[-1]
    table = K.session_items(K.play_extract(_events(spark, source_dir), keep_order=True))
    sinks.write_keyed_table(table, name, folder, ["session_id"], ["session_id", "item_in_session"])
    return spark.table(name)


def play_lookup_tables_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the quoted extract CSV and the three keyed play tables; returns session_items."""
    out = new_work_folder(spark, "play-tables")
    tag = out.rsplit("-", 1)[-1]
    extract = K.play_extract(_events(spark, source_dir), keep_order=True)
    sinks.write_csv_quoted(extract.select(*K.EXTRACT_COLUMNS), f"{out}/extract", quote_all=True)
    sinks.write_keyed_table(K.session_items(extract), f"session_items_{tag}", f"{out}/session_items",
                            ["session_id", "item_in_session"], ["session_id", "item_in_session"])
    # Asked for by user and session, by user alone and by session alone.
    sinks.write_ordered_table(K.user_plays(extract), f"user_plays_{tag}", f"{out}/user_plays",
                              ["user_id", "session_id", "item_in_session"], lookups=("session_id",))
    sinks.write_keyed_table(K.users_played_song(extract), f"users_played_song_{tag}",
                            f"{out}/users_played_song", ["song"], ["song", "user_id"])
    return spark.table(f"session_items_{tag}")


PLAY_LOOKUP_TABLES_BUILD_SQL = SESSION_ITEM_LOOKUP_SQL


# ---------------------------------------------------------------- log staging

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, "log_lines")


def stage_log_json_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log lines staged into the 18 columns by an ordered list of top-level paths;
    staging is replaced, and lines that fail are written to a report next to it."""
    out = new_work_folder(spark, "stage-events")
    lines = _lines(spark, source_dir)
    paths = [f"$['{f}']" for f in LOG_EVENT_FIELDS]
    staged = stage_json_paths(lines, paths, LOG_EVENT)
    sinks.write_parquet(staged, f"{out}/staging_events")
    _, rejected = stage_with_quarantine(lines)
    sinks.write_parquet(rejected.where(F.col("reason") != "bad_type"), f"{out}/load_errors")
    return spark.read.parquet(f"{out}/staging_events")


def _json_field_sql(field: str, type_name: str) -> str:
    value = f"json_extract_string(line, '$.\"{field}\"')"
    return value if type_name == "string" else f"TRY_CAST({value} AS {type_name.upper()})"


_GOOD_LINE_SQL = ("trim(line) <> '' AND json_valid(line) "
                  "AND json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT' "
                  "AND starts_with(trim(line), '{') AND ends_with(trim(line), '}')")

STAGE_LOG_JSON_PATHS_SQL = "SELECT " + ", ".join(
    f"{_json_field_sql(f.name, f.dataType.simpleString())} AS {f.name}" for f in LOG_EVENT.fields
) + f" FROM log_lines WHERE {_GOOD_LINE_SQL}"


AUTO_STAGE_COLUMNS = ["firstName", "lastName", "userId", "sessionId", "itemInSession", "ts", "page"]


def stage_json_auto_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log lines staged by matching keys to column names case-insensitively."""
    schema = LOG_EVENT.__class__([LOG_EVENT[c] for c in AUTO_STAGE_COLUMNS])
    out = new_work_folder(spark, "stage-auto")
    sinks.write_parquet(stage_json_auto(_lines(spark, source_dir), schema), out)
    return spark.read.parquet(out)


def _auto_field_sql(field: str, type_name: str) -> str:
    key = f"list_filter(json_keys(line), lambda k: lower(k) = '{field.lower()}')[1]"
    value = f"json_extract_string(line, '$.\"' || {key} || '\"')"
    return value if type_name == "string" else f"TRY_CAST({value} AS {type_name.upper()})"


STAGE_JSON_AUTO_SQL = "SELECT " + ", ".join(
    f"{_auto_field_sql(c, LOG_EVENT[c].dataType.simpleString())} AS {c}" for c in AUTO_STAGE_COLUMNS
) + f" FROM log_lines WHERE {_GOOD_LINE_SQL}"


def log_stage_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed events of all good lines are staged; every other line is quarantined with its
    file, line number and reason ('empty', 'malformed', 'bad_type'). Returns the quarantine."""
    out = new_work_folder(spark, "stage-quarantine")
    good, bad = stage_with_quarantine(_lines(spark, source_dir))
    sinks.write_parquet(good, f"{out}/staging_events")
    sinks.write_parquet(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


LOG_STAGE_WITH_QUARANTINE_SQL = f"""
SELECT file_path, line_no, line, reason FROM (
  SELECT *, CASE
    WHEN line IS NULL OR trim(line) = '' THEN 'empty'
    WHEN NOT ({_GOOD_LINE_SQL}) THEN 'malformed'
    WHEN json_type(CASE WHEN json_valid(line) THEN line ELSE '{{}}' END, '$.sessionId') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'bad_type'
  END AS reason FROM log_lines) WHERE reason IS NOT NULL"""


def log_period_stage(spark: SparkSession, source_dir: str, run_date: dt.date = dt.date(2018, 11, 15),
                     ) -> DataFrame:
    """The log files of the run's month only, chosen by the year and zero-padded month in
    their path (late rows stay with their file); replaces the staging table."""
    out = new_work_folder(spark, "stage-period")
    staged = stage_period(read_source_table(spark, source_dir, "listen_log"), run_date)
    sinks.write_parquet(staged, out)
    return spark.read.parquet(out)


def stage_period(log: DataFrame, run_date: dt.date,
                 template: str = "log_data/{year:04d}/{month:02d}/") -> DataFrame:
    """Rows whose ``log_file`` lies under the run month's folder."""
    prefix = template.format(year=run_date.year, month=run_date.month)
    return log.where(F.col("log_file").startswith(prefix))


LOG_PERIOD_STAGE_SQL = "SELECT * FROM listen_log WHERE starts_with(log_file, 'log_data/2018/11/')"
