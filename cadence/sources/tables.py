"""Readers for the catalogue's stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import ANALYSIS_SCHEMA, FEATURES_RAW_SCHEMA, METADATA_RAW_SCHEMA

ANALYSIS_TABLE = "song_analysis"
METADATA_TABLE = "song_metadata"
FEATURES_TABLE = "song_features"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_song_analysis(spark: SparkSession, path: str) -> DataFrame:
    """The raw per-song audio analysis records (every delivered row, repeats included)."""
    return spark.read.schema(ANALYSIS_SCHEMA).parquet(path)


def read_song_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The raw per-song metadata records, artist attributes repeated on every song."""
    return spark.read.schema(METADATA_RAW_SCHEMA).parquet(path)


def read_song_features(spark: SparkSession, path: str) -> DataFrame:
    """The classifier's all-text song export, columns addressed by name."""
    return spark.read.schema(FEATURES_RAW_SCHEMA).parquet(path)
