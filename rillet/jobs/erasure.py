"""Erasure of long-inactive users from the activity log and the tables derived from it.

Log, songplays and time are kept in parts by month, users in buckets, so that an erasure
rewrites only the parts that hold an erased user. Readers see a table before or after its
erasure, never in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import from_epoch_millis
from rillet.operators.joins import bounded_broadcast
from rillet.plans import music as M
from rillet.session import new_work_folder
from rillet.sinks.versions import VersionedTable, bucket_of, delete_by_key
from rillet.sources.files import read_source_table

USER_BUCKETS = 8


def _month(time: str | Column) -> Column:
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def _parts() -> dict[str, Column]:
    """The part of each row, for the tables that an erasure changes."""
    return {"log": _month(from_epoch_millis("ts")), "songplays": _month("start_time"), "time": _month("start_time"),
            "users": bucket_of(["user_id"], USER_BUCKETS)}


def store_listening(catalog: DataFrame, log: DataFrame, out: str) -> dict[str, VersionedTable]:
    """Write the log and its star (songs, artists, users, time, songplays) as tables under ``out``."""
    songs, artists, plays = M.songs_dim(catalog), M.artists_dim(catalog), M.plays(log)
    rows = {"log": log, "songs": songs, "artists": artists, "users": M.users_latest_level(plays), "time": M.time_dim(plays),
            "songplays": M.songplays_exact(log, songs, artists)}
    tables = {name: VersionedTable(log.sparkSession, f"{out}/{name}") for name in rows}
    parts = _parts()
    for name, table in tables.items():
        if name in parts:
            table.replace_buckets(rows[name].withColumn("_bucket", parts[name]), "_bucket", [])
        else:
            table.replace(rows[name])
    return tables


def erase_inactive_users(tables: dict[str, VersionedTable], cutoff: dt.datetime) -> list[str]:
    """Erase every user whose latest play was before ``cutoff`` (UTC) from the tables of ``store_listening``.

    The log loses all their rows, also those that are no plays. Rows whose user id is no integer stay.
    The log comes last, since it tells who is inactive: an erasure that failed halfway is completed by
    the next one, and one that finds nobody changes nothing. Files that held the erased rows are deleted
    if these table objects wrote them; returned are those of other runs, which are still to be deleted.
    """
    cutoff_ms = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    users = (M.plays(tables["log"].read()).groupBy(M.user_id().alias("user_id")).agg(F.max("ts").alias("last_ts"))
             .where(F.col("user_id").isNotNull() & (F.col("last_ts") < cutoff_ms)).select("user_id").persist())
    plays, erased = tables["songplays"].read(), bounded_broadcast(users)
    times = (plays.join(erased, "user_id", "left_semi").select("start_time").distinct()
             .join(plays.join(erased, "user_id", "left_anti").select("start_time"), "start_time", "left_anti").persist())
    parts = _parts()
    for name, keys, key in (("time", times, F.col("start_time")), ("songplays", users, F.col("user_id")),
                            ("users", users, F.col("user_id")), ("log", users, M.user_id())):
        delete_by_key(tables[name], keys, key, parts[name])
    times.unpersist()
    users.unpersist()
    return [folder for name in parts for folder in tables[name].remove_replaced()]


def _row_counts(tables: dict[str, VersionedTable]) -> dict[str, int]:
    return {name: table.read().agg(F.count("user_id" if name == "users" else F.lit(1))).first()[0] for name, table in tables.items()}


def inactive_user_erasure(spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2018, 12, 25)) -> DataFrame:
    """Rows of the log and each table of its star before and after inactive users are erased."""
    tables = store_listening(read_source_table(spark, source_dir, "song_catalog"), read_source_table(spark, source_dir, "listen_log"),
                             new_work_folder(spark, "erasure"))
    before = _row_counts(tables)
    erase_inactive_users(tables, cutoff)
    after = _row_counts(tables)
    return spark.createDataFrame([(name, before[name], after[name]) for name in tables],
                                 "table string, rows_before bigint, rows_after bigint")


INACTIVE_USER_ERASURE_SQL = """
WITH log AS (SELECT *, TRY_CAST(userId AS INTEGER) AS uid, page = 'NextSong' AS play FROM listen_log),
gone AS (SELECT uid FROM log WHERE play AND uid IS NOT NULL GROUP BY uid HAVING max(ts) < epoch_ms(TIMESTAMP '2018-12-25')),
l AS (SELECT *, uid IS NULL OR uid NOT IN (FROM gone) AS stays FROM log)
SELECT 'log' AS "table", count(*) AS rows_before, count_if(stays) AS rows_after FROM l
UNION ALL SELECT 'songplays', count(*), count_if(stays) FROM l WHERE play
UNION ALL SELECT 'users', count(DISTINCT uid), count(DISTINCT uid) FILTER (stays) FROM l WHERE play
UNION ALL SELECT 'time', count(DISTINCT ts), count(DISTINCT ts) FILTER (stays) FROM l WHERE play
UNION ALL SELECT 'songs', count(DISTINCT song_id), count(DISTINCT song_id) FROM song_catalog
UNION ALL SELECT 'artists', count(DISTINCT artist_id), count(DISTINCT artist_id) FROM song_catalog"""
