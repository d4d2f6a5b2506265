"""Warnings about catalogue songs that stay without an analysis for too long.

Both record streams arrive in order of ``loaded_at``, so a song's first metadata row fixes its
deadline, and an analysis row loaded after the deadline proves that all earlier ones were read.
A warning is therefore final when it is written, however the streams are cut or interleaved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cadence.functions import is_blank
from cadence.sources.storage import MergedTable, SnapshotTable
from cadence.streaming.sources import analysis_stream, metadata_stream, run_batches


def _schema(*times: str) -> StructType:
    return StructType([StructField("song_id", StringType()), *[StructField(t, TimestampNTZType()) for t in times]])


SEEN_SCHEMA = _schema("first_seen", "first_analysed", "last_analysed")
WARNING_SCHEMA = _schema("first_seen", "deadline")


def times_per_song(rows: DataFrame) -> DataFrame:
    """One row of ``SEEN_SCHEMA`` for each song."""
    return rows.groupBy("song_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.min("first_analysed").alias("first_analysed"),
        F.max("last_analysed").alias("last_analysed"),
    )


def overdue_songs(seen: DataFrame, days: int) -> DataFrame:
    """Songs whose deadline is over and was missed, from a row of ``SEEN_SCHEMA`` for each song."""
    now = seen.agg(F.max("last_analysed").cast("string")).first()[0]
    deadline = F.col("first_seen") + F.make_dt_interval(F.lit(days))
    late = F.col("first_analysed").isNull() | (F.col("first_analysed") > F.col("deadline"))
    songs = seen.withColumn("deadline", deadline)
    return songs.filter((F.col("deadline") < F.lit(now).cast("timestamp_ntz")) & late).select(WARNING_SCHEMA.names)


class OverdueAnalyses:
    """foreachBatch handler: add the batch's times per song, then write the warnings now due.

    Each batch writes only its own songs and its new warnings. A batch that is run again finds
    what it had written and does the rest.
    """

    def __init__(self, spark: SparkSession, root: str, days: int = 30):
        self.seen = MergedTable(spark, f"{root}/seen", SEEN_SCHEMA, times_per_song)
        self.warnings = SnapshotTable(spark, f"{root}/warnings", WARNING_SCHEMA)
        self.days = days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        analysed = F.when(F.col("analysed"), F.col("loaded_at"))
        times = batch.filter(~is_blank("song_id")).select(
            "song_id",
            F.when(~F.col("analysed"), F.col("loaded_at")).alias("first_seen"),
            analysed.alias("first_analysed"),
            analysed.alias("last_analysed"),
        )
        self.seen.write(times, batch_id + 1)
        due = overdue_songs(self.seen.read(), self.days)
        self.warnings.write(due.join(self.warnings.read_all(), "song_id", "left_anti"), batch_id + 1)


def start_overdue_analyses(
    spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, OverdueAnalyses]:
    """One query over both landing streams."""
    streams = [
        stream(spark, landing, max_files_per_trigger).select("song_id", "loaded_at", F.lit(analysed).alias("analysed"))
        for stream, analysed in ((metadata_stream, False), (analysis_stream, True))
    ]
    sink = OverdueAnalyses(spark, root)
    return run_batches(streams[0].unionByName(streams[1]), sink, checkpoint, available_now), sink
