"""Query-first keyed play tables built from the daily event files.

Each table answers one lookup and is stored laid out by that lookup's key: rows are
hashed into buckets by the key and sorted by the key inside each bucket, so a one-key
lookup reads a single bucket (with ``spark.sql.sources.bucketing.autoBucketedScan.enabled``
set to false, which lets a plain filter prune buckets) and Parquet statistics skip the
row groups of other keys; a key's rows come out in order. Plays of a user are stored in
key order instead, because they are also looked up by the user alone. A later row for an existing key
replaces the earlier one (file name, then line number, decides "later"), which
makes repeated rows collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import non_blank
from rillet.operators.dedupe import first_by_key

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId"]
ARRIVAL_ORDER = ["file_name", "line_no"]


def play_extract(events: DataFrame, keep_order: bool = False) -> DataFrame:
    """Rows with an artist (neither NULL nor ''), 11 of the 17 columns; repeats stay.
    ``keep_order`` also keeps the file name and line number for last-write-wins."""
    extra = ARRIVAL_ORDER if keep_order else []
    return events.where(non_blank("artist")).select(*EXTRACT_COLUMNS, *extra)


def session_items(extract: DataFrame) -> DataFrame:
    """Artist, song and length per (session, item), the last row for a key winning."""
    last = first_by_key(extract, ["sessionId", "itemInSession"], ARRIVAL_ORDER,
                        ["artist", "song", "length"], last=True)
    return last.select(F.col("sessionId").alias("session_id"),
                       F.col("itemInSession").alias("item_in_session"), "artist", "song", "length")


def user_plays(extract: DataFrame) -> DataFrame:
    """Items of each (user, session) with the user's name, the last row per key winning."""
    last = first_by_key(extract, ["userId", "sessionId", "itemInSession"], ARRIVAL_ORDER,
                        ["artist", "song", "firstName", "lastName"], last=True)
    return last.select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                       F.col("itemInSession").alias("item_in_session"), "artist", "song",
                       F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))


def users_played_song(extract: DataFrame) -> DataFrame:
    """Each (song, user) once, with the name from the user's last row for that song."""
    known = extract.where(F.col("userId").isNotNull())
    last = first_by_key(known, ["song", "userId"], ARRIVAL_ORDER, ["firstName", "lastName"], last=True)
    return last.select("song", F.col("userId").alias("user_id"),
                       F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))


def session_item(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """Lookup: artist, song and length at one session and item position."""
    return table.where((F.col("session_id") == session_id) & (F.col("item_in_session") == item))


def session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Lookup: one user's session in item order."""
    return (table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
            .orderBy("item_in_session"))


def song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Lookup: every user who played the song, by user id."""
    return table.where(F.col("song") == song).orderBy("user_id")
