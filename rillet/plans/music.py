"""Music star schema: songs, artists, users and time dimensions and the songplays fact.

Inputs are the song catalog (one record per song file, with ``file_path``) and the
activity log (one event per row, with ``log_file``). A play is an event whose page
is exactly 'NextSong'. "First" and "last" always follow an explicit order:
catalog records by ``file_path``; plays by ``PLAY_ORDER``.

Four ways of matching plays to songs are offered, because the warehouse, lake and
scheduled loads each used a different rule and the choice changes the fact:

* exact (default): title, artist name and duration equal; one row per play, the
  lowest song id among matches, unmatched plays kept with NULL ids;
* artist name only: every song of the play's artist, then distinct rows;
* title and artist name: inner join, unmatched plays dropped;
* whole seconds: title, artist name and truncated durations, against raw catalog
  records (repeats included), unmatched plays kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import calendar_parts, from_epoch_millis, from_epoch_whole_seconds
from rillet.operators.dedupe import first_by_key
from rillet.operators.keys import hash_key, sequence_key, unique_key

PLAY_ORDER = ["ts", "sessionId", "itemInSession", "log_file"]
# Log columns the fact is built from; numbering breaks ties in PLAY_ORDER by the rest
# of these, so only they are read from the log.
PLAY_FACT_INPUT = [*PLAY_ORDER, "userId", "level", "song", "artist", "length", "location", "userAgent"]

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def plays(log: DataFrame) -> DataFrame:
    """Events that are song plays (page exactly 'NextSong'); repeated rows stay."""
    return log.where(F.col("page") == F.lit("NextSong"))


def user_id(col: str = "userId") -> Column:
    """The log's text user id as int ('' for logged-out users becomes NULL)."""
    return F.col(col).try_cast("int")


# ---------------------------------------------------------------- dimensions

def songs_dim(catalog: DataFrame) -> DataFrame:
    """One row per song id from its first record (smallest file_path)."""
    return first_by_key(catalog, ["song_id"], ["file_path"], SONG_COLUMNS[1:]).select(*SONG_COLUMNS)


def artists_dim(catalog: DataFrame) -> DataFrame:
    """One row per artist id from the artist's first record (smallest file_path)."""
    renamed = catalog.select("artist_id", F.col("artist_name").alias("name"),
                             F.col("artist_location").alias("location"),
                             F.col("artist_latitude").alias("latitude"),
                             F.col("artist_longitude").alias("longitude"), "file_path")
    return first_by_key(renamed, ["artist_id"], ["file_path"], ARTIST_COLUMNS[1:]).select(*ARTIST_COLUMNS)


def songs_distinct(catalog: DataFrame) -> DataFrame:
    """Warehouse-style songs: distinct rows of the song columns (an id may repeat)."""
    return catalog.select(*SONG_COLUMNS).distinct()


def artists_distinct(catalog: DataFrame) -> DataFrame:
    """Warehouse-style artists: distinct rows of the artist columns (an id may repeat)."""
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude")).distinct()


def catalog_with_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artists: the catalog view plays are matched against."""
    a = artists.select("artist_id", F.col("name").alias("artist_name"),
                       F.col("location").alias("artist_location"))
    return (songs.join(a, "artist_id", "inner")
            .select("song_id", "title", "duration", "year", "artist_id", "artist_name",
                    "artist_location"))


def users_latest_level(play_rows: DataFrame) -> DataFrame:
    """One row per user: name and gender from the earliest play, level from the latest.

    Both picks happen in one aggregation (partial then final), so a user with a
    large share of all plays is combined map-side before the shuffle.
    """
    order = [F.col(c) for c in PLAY_ORDER]
    first = F.min(F.struct(*order, F.col("firstName"), F.col("lastName"), F.col("gender")))
    last = F.max(F.struct(*order, F.col("level")))
    return (play_rows.groupBy(user_id().alias("user_id"))
            .agg(first.alias("_f"), last.alias("_l"))
            .select("user_id", F.col("_f.firstName").alias("first_name"),
                    F.col("_f.lastName").alias("last_name"), F.col("_f.gender").alias("gender"),
                    F.col("_l.level").alias("level")))


def users_per_level(play_rows: DataFrame) -> DataFrame:
    """Distinct (user, name, gender, level) rows: a user who changed level appears twice."""
    return play_rows.select(user_id().alias("user_id"), F.col("firstName").alias("first_name"),
                            F.col("lastName").alias("last_name"), "gender", "level").distinct()


def time_dim(play_rows: DataFrame, precision: str = "ms", first_weekday: str = "monday") -> DataFrame:
    """Distinct play times with hour, day, ISO week, month, calendar year and weekday.

    ``precision`` 'ms' keeps milliseconds; 's' drops them (whole seconds).
    """
    start = from_epoch_millis("ts") if precision == "ms" else from_epoch_whole_seconds("ts")
    times = play_rows.select(start.alias("start_time")).distinct()
    parts = calendar_parts("start_time", first_weekday)
    return times.select("start_time", *[c.alias(n) for n, c in parts.items()])


# ---------------------------------------------------------------- matching rules

def exact_match_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, artist name, duration) -> lowest song id with that triple, and its artist."""
    view = catalog_with_artists(songs, artists)
    return (view.groupBy("title", "artist_name", "duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
            .select("title", "artist_name", "duration",
                    F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id")))


def match_exact(play_rows: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play, with song and artist ids when title, artist and duration match
    exactly (case and blanks count); at most one match per play."""
    lookup = exact_match_lookup(songs, artists)
    cond = ((play_rows["song"] == lookup["title"]) & (play_rows["artist"] == lookup["artist_name"])
            & (play_rows["length"] == lookup["duration"]))
    return play_rows.join(lookup, cond, "left").select(play_rows["*"], lookup["song_id"], lookup["artist_id"])


def match_artist(play_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of a play and a catalog record with the same artist name (inner join)."""
    r = records.select(F.col("artist_name").alias("_artist"), "song_id", "artist_id")
    return play_rows.join(r, play_rows["artist"] == r["_artist"], "inner").drop("_artist")


def match_title_artist(play_rows: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Pairs of a play and a song with equal title and artist name; duration ignored."""
    view = catalog_with_artists(songs, artists).select("title", "artist_name", "song_id", "artist_id")
    cond = (play_rows["song"] == view["title"]) & (play_rows["artist"] == view["artist_name"])
    return play_rows.join(view, cond, "inner").select(play_rows["*"], view["song_id"], view["artist_id"])


def match_whole_seconds(play_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Left join to raw catalog records on title, artist name and durations truncated to
    whole seconds; a play may match several records (one row each)."""
    r = records.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                       F.col("duration").cast("long").alias("_secs"), "song_id", "artist_id")
    cond = ((play_rows["song"] == r["_title"]) & (play_rows["artist"] == r["_artist"])
            & (play_rows["length"].cast("long") == r["_secs"]))
    return play_rows.join(r, cond, "left").select(play_rows["*"], r["song_id"], r["artist_id"])


# ---------------------------------------------------------------- facts

def _fact_columns(df: DataFrame, start_time: Column, songplay_id: Column) -> DataFrame:
    return df.select(songplay_id.alias("songplay_id"), start_time.alias("start_time"),
                     user_id().alias("user_id"), "level", "song_id", "artist_id",
                     F.col("sessionId").alias("session_id"), "location",
                     F.col("userAgent").alias("user_agent"))


def songplays_exact(log: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1,
                    with_period: bool = False) -> DataFrame:
    """The default fact: one row per play, exact matching, ids ``start..`` numbered by
    ``PLAY_ORDER`` (ts, sessionId, itemInSession, log_file)."""
    # Numbered before they are matched: numbering reads its input twice.
    numbered = sequence_key(plays(log).select(*PLAY_FACT_INPUT), PLAY_ORDER, start=start, name="_seq")
    fact = _fact_columns(match_exact(numbered, songs, artists), from_epoch_millis("ts"), F.col("_seq"))
    return add_play_period(fact) if with_period else fact


def songplays_title_artist(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Lake variant: inner match on title and artist name; unique, non-consecutive ids;
    with year and month of the play."""
    matched = match_title_artist(plays(log), songs, artists)
    fact = _fact_columns(matched, from_epoch_millis("ts"), F.lit(0).cast("long"))
    return add_play_period(unique_key(fact.drop("songplay_id"), "songplay_id")
                           .select(*SONGPLAY_COLUMNS))


def songplays_whole_seconds(log: DataFrame, records: DataFrame) -> DataFrame:
    """Scheduled-load variant: whole-second matching against raw records, start time
    truncated to seconds, id = MD5 of session id followed by 'yyyy-MM-dd HH:mm:ss'."""
    matched = match_whole_seconds(plays(log), records)
    start = from_epoch_whole_seconds("ts")
    key = hash_key(F.col("sessionId"), start.cast("string"))
    return _fact_columns(matched, start, key)


def songplays_by_artist(log: DataFrame, records: DataFrame) -> DataFrame:
    """Warehouse variant: distinct fact rows over every (play, record) pair sharing an
    artist name, start time in whole seconds, unique non-consecutive ids.

    Plays and records are each made distinct before they are paired, so a pair repeats only
    if its song stands under several artist names. Only such pairs are compared; the others,
    far more numerous than plays and records, are never shuffled.
    """
    names = F.count(F.lit(1)).over(Window.partitionBy("song_id", "artist_id"))
    slim = records.select("artist_name", "song_id", "artist_id").distinct().withColumn("_names", names).checkpoint()
    play_rows = plays(log).select("artist", from_epoch_whole_seconds("ts").alias("start_time"), user_id().alias("user_id"), "level",
                                  F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent")).distinct()
    once = match_artist(play_rows, slim.where("_names = 1")).drop("artist")
    repeated = match_artist(play_rows, slim.where("_names > 1")).drop("artist").distinct()
    return unique_key(once.unionByName(repeated), "songplay_id").select(*SONGPLAY_COLUMNS)


def artist_pair_count(log: DataFrame, records: DataFrame) -> DataFrame:
    """Number of (play, record) pairs with equal artist name, counted from per-artist
    totals so no pair is materialised."""
    p = plays(log).groupBy(F.col("artist").alias("a")).agg(F.count(F.lit(1)).alias("np"))
    r = records.groupBy(F.col("artist_name").alias("a")).agg(F.count(F.lit(1)).alias("nr"))
    return (p.join(r, "a", "inner")
            .agg(F.coalesce(F.sum(F.col("np") * F.col("nr")), F.lit(0)).cast("long").alias("artist_pairs")))


def join_time(fact: DataFrame, time: DataFrame, parts: list[str]) -> DataFrame:
    """Calendar parts of each fact row taken from the time dimension (inner join on
    start_time, which only drops rows whose time is NULL)."""
    return fact.join(time.select("start_time", *parts), "start_time", "inner")


def add_play_period(fact: DataFrame) -> DataFrame:
    return fact.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
