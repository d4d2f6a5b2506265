"""Continuous ingest: keep the latest record per song as records land.

Each micro-batch is cleaned, its blank-id rows go to a quarantine table, and the
rest is added to the latest-record table as version ``batch_id + 1``; only the batch is written.
The merge keeps, per song, the maximum by (analyzed_at, loaded_at) or loaded_at,
so the final table does not depend on how records were cut into batches; a
replayed batch finds its version already committed and is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.functions import is_blank
from cadence.operators.cleaning import analysis_quarantine, clean_analysis, clean_metadata
from cadence.operators.latest import latest_analysis_store, latest_metadata_store
from cadence.schemas import ANALYSIS_SCHEMA, METADATA_RAW_SCHEMA
from cadence.sources.storage import SnapshotTable
from cadence.streaming.sources import analysis_stream, metadata_stream, run_batches


class LatestAnalysisSink:
    """foreachBatch handler: quarantine blank ids, merge the rest into the latest-analysis table."""

    def __init__(self, spark: SparkSession, table_root: str, quarantine_root: str):
        self.table = latest_analysis_store(spark, table_root)
        self.quarantine = SnapshotTable(spark, quarantine_root, ANALYSIS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        self.quarantine.write(analysis_quarantine(rows), batch_id + 1)
        self.table.merge(clean_analysis(rows), batch_id + 1)
        rows.unpersist()


class LatestMetadataSink:
    """foreachBatch handler: clean metadata, quarantine rows without a song id, merge the rest."""

    def __init__(self, spark: SparkSession, table_root: str, quarantine_root: str):
        self.table = latest_metadata_store(spark, table_root)
        self.quarantine = SnapshotTable(spark, quarantine_root, METADATA_RAW_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        self.quarantine.write(rows.filter(is_blank("song_id")), batch_id + 1)
        self.table.merge(clean_metadata(rows), batch_id + 1)
        rows.unpersist()


def start_analysis_ingest(
    spark: SparkSession,
    landing: str,
    table_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream analysis records from ``landing`` into the latest-analysis table."""
    sink = LatestAnalysisSink(spark, table_root, quarantine_root)
    return run_batches(analysis_stream(spark, landing, max_files_per_trigger), sink, checkpoint, available_now)


def start_metadata_ingest(
    spark: SparkSession,
    landing: str,
    table_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream metadata records from ``landing`` into the latest-metadata table."""
    sink = LatestMetadataSink(spark, table_root, quarantine_root)
    return run_batches(metadata_stream(spark, landing, max_files_per_trigger), sink, checkpoint, available_now)
