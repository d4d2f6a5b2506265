"""One notice for each delivery of an artist's songs, from a stream of metadata records.

Records arrive in order of ``loaded_at``. Spark's state store holds the open session of every
artist; a session ends when the stream has moved on by the gap, whoever's records moved it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.functions import blank_to_null
from cadence.sources.storage import SnapshotTable
from cadence.streaming.sources import METADATA_FILES, metadata_stream, run_batches

GAP_HOURS = 7 * 24
NOTICE_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
    T.StructField("songs", T.LongType()),
])


def ended_sessions(records: DataFrame) -> DataFrame:
    """Streaming rows (artist_id, session_start, session_end, rows), one for each session once it has ended."""
    # Watermarks need a time with a zone; read as UTC, no hour is skipped or doubled.
    instant = F.concat(F.col("loaded_at").cast("string"), F.lit("Z")).cast("timestamp")
    rows = records.select(blank_to_null("artist_id").alias("artist_id"), "loaded_at", instant.alias("instant"))
    # Rows without an artist move the time on too: a condition on ``instant`` is not moved ahead of the watermark.
    rows = rows.withWatermark("instant", "0 seconds").filter(F.when(F.col("artist_id").isNotNull(), F.col("instant")).isNotNull())
    return rows.groupBy("artist_id", F.session_window("instant", f"{GAP_HOURS} hours")).agg(
        F.min("loaded_at").alias("session_start"), F.max("loaded_at").alias("session_end"), F.count(F.lit(1)).alias("rows")
    ).drop("session_window")


class LoadNotices:
    """foreachBatch handler: count the songs of the sessions that ended, and write their notices.

    Songs are counted from the landed files, which must stay until their sessions have ended;
    so the state stays small even for an artist with a large share of all songs. A batch that is
    run again writes nothing new.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark, self.landed = spark, f"{landing.rstrip('/')}/{METADATA_FILES}"
        self.notices = SnapshotTable(spark, f"{root}/notices", NOTICE_SCHEMA)

    def __call__(self, ended: DataFrame, batch_id: int) -> None:
        first, last = ended.agg(F.min("session_start").cast("string"), F.max("session_end").cast("string")).first()
        if first is None:
            return
        loaded = F.col("loaded_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
        records = self.spark.read.parquet(self.landed).filter(loaded).select(
            blank_to_null("artist_id").alias("artist_id"), blank_to_null("song_id").alias("song_id"), "loaded_at"
        )
        session = ["artist_id", "session_start"]
        within = F.col("loaded_at").between(F.col("session_start"), F.col("session_end"))
        # Songs are told apart first, so an artist with very many records is not counted in one task.
        songs = records.join(ended.select(*session, "session_end"), "artist_id").filter(within & F.col("song_id").isNotNull())
        songs = songs.select(*session, "song_id").distinct().groupBy(*session).agg(F.count(F.lit(1)).alias("songs"))
        found = ended.join(songs, session, "left").withColumn("songs", F.coalesce("songs", F.lit(0)))
        self.notices.write(found, batch_id + 1)


def start_load_notices(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, LoadNotices]:
    """Notices of ended sessions over a landing folder of metadata records."""
    sink = LoadNotices(spark, landing, root)
    return run_batches(ended_sessions(metadata_stream(spark, landing, max_files_per_trigger)), sink, checkpoint, available_now), sink
