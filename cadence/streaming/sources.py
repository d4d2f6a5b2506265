"""Streaming readers of landing folders and the common micro-batch runner.

Records land as Parquet files in a folder; the file source picks up new files in
arrival order and the checkpoint remembers which files were consumed, so a
restarted job neither skips nor repeats a file. Every sink in this package is a
``foreachBatch`` handler whose writes are keyed by the batch id, so replaying a
batch after a failure leaves the result unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.schemas import ANALYSIS_SCHEMA, METADATA_RAW_SCHEMA

ANALYSIS_FILES = "song_analysis*.parquet"
METADATA_FILES = "song_metadata*.parquet"


def landing_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over the Parquet tables in ``folder`` whose names match ``pattern``;
    a table is one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def analysis_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw analysis records as they land."""
    return landing_stream(spark, folder, ANALYSIS_FILES, ANALYSIS_SCHEMA, max_files_per_trigger)


def metadata_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw metadata records as they land."""
    return landing_stream(spark, folder, METADATA_FILES, METADATA_RAW_SCHEMA, max_files_per_trigger)


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``, checkpointing progress.

    ``available_now`` consumes what has landed and stops (for scheduled runs);
    otherwise the query keeps running with a processing-time trigger.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
