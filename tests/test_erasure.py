"""Erasure of inactive users: what goes, what stays, and which files are left."""

from __future__ import annotations

import datetime as dt
import glob

from rillet.jobs.erasure import erase_inactive_users, store_listening
from rillet.schemas import LISTEN_LOG, SONG_CATALOG
from test_loads import CATALOG, event

CUTOFF = dt.datetime(2018, 11, 6)
OCTOBER, NOVEMBER, LATER = 1538700000000, 1541400000000, 1541500000000  # the last is after the cutoff


def stored(spark, scratch):
    """User 1 is active, user 2 inactive; both played at the same time once. Made up for the test."""
    log = [event("a", OCTOBER, "free"), event("a", OCTOBER, "free", user="2"), event("a", NOVEMBER, "free", user="2", item=1),
           event("a", LATER, "paid", item=2), event("a", NOVEMBER + 5, "free", user=""), event("a", LATER, "free", user="x")]
    page = list(event("a", LATER, "free", user="2"))
    page[11] = "Home"  # a later visit without a play
    return store_listening(spark.createDataFrame(CATALOG, SONG_CATALOG), spark.createDataFrame([*log, tuple(page)], LISTEN_LOG), scratch)


def contents(tables):
    return {name: sorted(map(str, table.read().collect())) for name, table in tables.items()}


def test_inactive_users_leave_every_table_and_file(spark, scratch):
    tables = stored(spark, scratch)
    before = contents(tables)
    assert erase_inactive_users(tables, CUTOFF) == []
    after = contents(tables)
    assert {name: len(before[name]) - len(rows) for name, rows in after.items()} == {
        "log": 3, "songplays": 2, "users": 1, "time": 1, "songs": 0, "artists": 0}
    assert all(set(after[name]) <= set(before[name]) for name in tables)
    for name, column in (("log", "userId"), ("songplays", "user_id"), ("users", "user_id")):
        files = glob.glob(f"{scratch}/{name}/data/**/*.parquet", recursive=True)
        assert files and spark.read.parquet(*files).where(f"{column} = '2'").count() == 0
    versions = {name: table.version() for name, table in tables.items()}
    assert erase_inactive_users(tables, CUTOFF) == []
    assert {name: table.version() for name, table in tables.items()} == versions
