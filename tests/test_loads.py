import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet.jobs import music_loads
from rillet.plans import music as M
from rillet.schemas import LISTEN_LOG, SONG_CATALOG

# Catalog and log rows made up for the test.
CATALOG = [("S1", 1, "A1", None, None, "", "Artist One", "Song X", 200.5, 0, "song_data/A/a.json"),
           ("S2", 1, "A1", None, None, "", "Artist One", "Song Y", 100.0, 2001, "song_data/A/b.json")]


def event(log_file, ts, level, first="Ann", song="Song X", length=200.5, item=0, user="1"):
    return (log_file, "Artist One", "Logged In", first, "F", item, "Lee", length, level, "Town, AA",
            "PUT", "NextSong", 1.0, 11, song, 200, ts, "agent", user)


def frames(spark):
    log = spark.createDataFrame([
        event("log_data/2018/10/2018-10-05-events.json", 1538700000000, "free", first="Ann"),
        event("log_data/2018/11/2018-11-05-events.json", 1541400000000, "paid", first="Anne", item=1),
        event("log_data/2018/11/2018-11-06-events.json", 1541500000000, "paid", song="Song Z", item=2),
    ], LISTEN_LOG)
    return spark.createDataFrame(CATALOG, SONG_CATALOG), log


def test_month_load_is_idempotent_and_keeps_latest_level(spark, scratch):
    catalog, log = frames(spark)
    for month in (dt.date(2018, 11, 1), dt.date(2018, 11, 1), dt.date(2018, 10, 1)):
        music_loads.load_music_month(spark, catalog, log, month, scratch, strict=True)
    users = music_loads.users_table(spark, scratch).collect()
    assert [(r["user_id"], r["first_name"], r["level"]) for r in users] == [(1, "Ann", "paid")]
    plays = music_loads.songplays_table(spark, scratch)
    assert plays.count() == 3
    assert plays.select("songplay_id").distinct().count() == 3
    assert plays.where(F.col("song_id").isNotNull()).count() == 2


def test_star_build_rerun_gives_same_tables(spark, scratch):
    catalog, log = frames(spark)
    first = music_loads.build_music_star(catalog, log, scratch)
    a = sorted(spark.read.parquet(first["songplays"]).collect())
    music_loads.build_music_star(catalog, log, scratch)
    b = sorted(spark.read.parquet(first["songplays"]).collect())
    assert a == b and [r["songplay_id"] for r in a] == [1, 2, 3]


def test_star_build_makes_one_file_for_each_year_and_artist(spark, scratch):
    catalog, log = frames(spark)
    songs = music_loads.build_music_star(catalog, log, scratch)["songs"]
    folders = [files for folder, _, files in os.walk(songs) if "artist_id=" in folder]
    assert len(folders) == catalog.select("year", "artist_id").distinct().count()
    assert all(len(files) == 1 for files in folders)


def test_artist_matching_pairs_each_play_and_song_once(spark):
    columns = "artist string, page string, ts long, userId string, level string, sessionId long, location string, userAgent string"
    log = spark.createDataFrame([(artist, "NextSong", 1000 + i % 2, "1", "free", 7, None, "x")
                                 for i, artist in enumerate(["Ann", "Ann", "Ann B", None])] + [("Ann", "Home", 1000, "1", "free", 7, None, "x")], columns)
    # Song s1 stands under two names, both of which are played at the same time.
    records = spark.createDataFrame([("Ann", "s1", "a1"), ("Ann", "s1", "a1"), ("Ann B", "s1", "a1"), ("Ann", "s2", "a1"), (None, "s3", "a2")],
                                    "artist_name string, song_id string, artist_id string")
    fact = M.songplays_by_artist(log, records)
    rows = fact.collect()
    assert sorted(r.song_id for r in rows) == ["s1", "s2"] and len({r.songplay_id for r in rows}) == 2
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    # Pairs are only made distinct where a song has several names.
    assert plan.index("Union") < plan.index("Aggregate")


def test_repeated_fact_loads_match_the_plays_once(spark, scratch, monkeypatch):
    catalog, log = frames(spark)
    monkeypatch.setattr(music_loads, "_inputs", lambda *_: (catalog, log))
    loaded = []
    monkeypatch.setattr(music_loads.sinks, "load_fact", lambda rows, path, truncate: (loaded.append(rows), rows.write.mode(
        "overwrite" if truncate else "append").parquet(path)))
    monkeypatch.setattr(music_loads.sinks, "read_table", lambda session, path: session.read.parquet(path))
    counts = {r["mode"]: r["rows"] for r in music_loads.fact_append_load(spark, scratch).collect()}
    plays = log.where("page = 'NextSong'").count()
    assert counts == {"append": 2 * plays, "truncate": plays}
    assert len(loaded) == 4 and not any("Join" in rows._jdf.queryExecution().optimizedPlan().toString() for rows in loaded)
