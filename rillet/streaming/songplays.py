"""Songplays maintained continuously from daily log files arriving in a landing folder.

The log is read as a file stream (JSON lines, one file per day, in arrival order);
the song catalog is static. Each micro-batch keeps the plays, matches them exactly
against the catalog and writes them to its own folder ``batch_id=N`` under the
output. Progress is checkpointed: after a stop the query resumes with the first
unfinished batch, and a batch that is replayed (same id, same files) overwrites its
own folder, so every play lands exactly once.

A play's id is ``batch_id * 2**40`` plus its position in the batch, which makes ids
unique across batches and stable when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet import sinks
from rillet.functions.time import from_epoch_millis
from rillet.operators.keys import sequence_key
from rillet.plans import music as M
from rillet.schemas import LOG_EVENT

BATCH_ID_SHIFT = 1 << 40
STREAM_ORDER = ["ts", "sessionId", "itemInSession"]


def exact_lookup(catalog: DataFrame) -> DataFrame:
    """The static (title, artist name, duration) -> song lookup, materialised once in the
    checkpoint folder so that batches do not recompute it from the catalog."""
    return M.exact_match_lookup(M.songs_dim(catalog), M.artists_dim(catalog)).checkpoint(eager=True)


def songplays_batch(events: DataFrame, lookup: DataFrame, batch_id: int) -> DataFrame:
    """The songplays rows of one micro-batch of log events."""
    play_rows = M.plays(events).select(*M.PLAY_FACT_INPUT[:3], *M.PLAY_FACT_INPUT[4:])
    cond = ((play_rows["song"] == lookup["title"]) & (play_rows["artist"] == lookup["artist_name"])
            & (play_rows["length"] == lookup["duration"]))
    matched = play_rows.join(lookup, cond, "left").select(play_rows["*"], lookup["song_id"],
                                                          lookup["artist_id"])
    numbered = sequence_key(matched, STREAM_ORDER, start=0, name="_seq")
    return numbered.select(
        (F.lit(batch_id).cast("long") * F.lit(BATCH_ID_SHIFT) + F.col("_seq")).alias("songplay_id"),
        from_epoch_millis("ts").alias("start_time"), M.user_id().alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def start_songplays_stream(spark: SparkSession, landing: str, catalog: DataFrame, out: str,
                           checkpoint: str, max_files_per_trigger: int = 1,
                           available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``landing`` (daily JSON-lines files, possibly in
    ``key=value`` sub-folders) into ``out``; ``checkpoint`` holds its progress.

    ``available_now`` processes what has arrived and stops; otherwise the query runs
    every ``processing_time`` until stopped.
    """
    lookup = exact_lookup(catalog)
    events = (spark.readStream.schema(LOG_EVENT)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true")
              .json(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(songplays_batch(batch, lookup, batch_id), f"{out}/batch_id={batch_id}")

    writer = (events.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_songplays(spark: SparkSession, out: str) -> DataFrame:
    """All songplays written by the stream so far."""
    return spark.read.parquet(out).select(*M.SONGPLAY_COLUMNS)
