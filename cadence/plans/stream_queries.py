"""Streaming jobs run over a folder of tables: each consumes what has landed, then stops.

The folder is read as a landing folder (files named ``song_analysis*.parquet`` and
``song_metadata*.parquet``); state, checkpoints and side outputs go to a fresh run
folder in the shared checkpoint folder. The returned DataFrame is the maintained
table once the stream has caught up. Running the same job again with the same
checkpoint folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.latest import latest_analysis_store, latest_metadata_store
from cadence.sources.storage import run_dir
from cadence.streaming import aggregates, ingest, overdue, sessions


def stream_ingest_song_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest analysis record per song, maintained by a restartable stream."""
    root = run_dir(spark, "stream_ingest_song_analysis")
    ingest.start_analysis_ingest(
        spark, data_dir, f"{root}/latest", f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return latest_analysis_store(spark, f"{root}/latest").read_or_empty()


def stream_ingest_song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest metadata record per song, maintained by a restartable stream."""
    root = run_dir(spark, "stream_ingest_song_metadata")
    ingest.start_metadata_ingest(
        spark, data_dir, f"{root}/latest", f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return latest_metadata_store(spark, f"{root}/latest").read_or_empty()


def streaming_artist_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per artist, kept current as corrected metadata records arrive."""
    root = run_dir(spark, "streaming_artist_song_counts")
    query, sink = aggregates.start_artist_song_counts(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return aggregates.artist_song_counts_view(sink.aggregate.read_or_empty())


def streaming_artist_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity mention counts, kept current as corrected metadata records arrive."""
    root = run_dir(spark, "streaming_artist_in_degree")
    query, sink = aggregates.start_artist_in_degree(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return aggregates.in_degree_view(sink.aggregate.read_or_empty())


def streaming_hourly_analysis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyses per hour of analysis time, records more than two hours behind dropped."""
    root = run_dir(spark, "streaming_hourly_analysis_counts")
    query, sink = aggregates.start_hourly_analysis_counts(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return sink.result()


def streaming_hot_song_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per song: its first record hotter than 0.95."""
    root = run_dir(spark, "streaming_hot_song_alerts")
    query, sink = aggregates.start_hot_song_alerts(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return sink.alerted.read_or_empty()


def streaming_catalog_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue answer table, rewritten after each batch of either stream."""
    root = run_dir(spark, "streaming_catalog_answers")
    query, sink = aggregates.start_catalog_answers(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return sink.answers.read_or_empty()


def streaming_overdue_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per song without an analysis 30 days after its metadata first arrived."""
    root = run_dir(spark, "streaming_overdue_analyses")
    query, sink = overdue.start_overdue_analyses(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return sink.warnings.read_all()


def streaming_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notice per delivery of an artist's songs, once seven days have passed without another."""
    root = run_dir(spark, "streaming_load_sessions")
    query, sink = sessions.start_load_notices(spark, data_dir, root, f"{root}/checkpoint")
    query.awaitTermination()
    return sink.notices.read_all()
