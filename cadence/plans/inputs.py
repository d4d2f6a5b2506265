"""The standard inputs of every job, derived from a folder of catalogue tables.

``data_dir`` holds ``song_analysis.parquet``, ``song_metadata.parquet`` and
``song_features.parquet``. M and A are the latest record per song of the cleaned
metadata and analysis; each is one scan, a narrow cleaning step and one partial
+ final aggregate. Catalyst prunes the scan to the columns a job really uses, so
a job that needs no segment lists never reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.cleaning import clean_analysis, clean_features, clean_metadata
from cadence.operators.latest import latest_analysis, latest_metadata
from cadence.schemas import ANALYSIS_COLUMNS, SEGMENT_LIST_COLUMNS
from cadence.sources.tables import (
    ANALYSIS_TABLE,
    FEATURES_TABLE,
    METADATA_TABLE,
    read_song_analysis,
    read_song_features,
    read_song_metadata,
    table_path,
)


def raw_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_song_analysis(spark, table_path(data_dir, ANALYSIS_TABLE))


def raw_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_song_metadata(spark, table_path(data_dir, METADATA_TABLE))


def raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_song_features(spark, table_path(data_dir, FEATURES_TABLE))


def clean_analysis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_analysis(raw_analysis(spark, data_dir))


def clean_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_metadata(raw_metadata(spark, data_dir))


def clean_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_features(raw_features(spark, data_dir))


SCALAR_ANALYSIS_COLUMNS = [c for c, _ in ANALYSIS_COLUMNS if c not in SEGMENT_LIST_COLUMNS]


def latest_analysis_table(
    spark: SparkSession, data_dir: str, with_segments: bool = False
) -> DataFrame:
    """A: the latest clean analysis record of each song.

    The six segment lists are large text columns that only the segment jobs use. The
    record of a song is chosen without them; where they are asked for, they are then
    fetched by the place of the chosen rows, so they are shuffled once and never sorted.
    (Records that differ in nothing but these lists are told apart by that place.)
    """
    if not with_segments:
        return latest_analysis(clean_analysis_rows(spark, data_dir).select(SCALAR_ANALYSIS_COLUMNS))
    place = {"__file": F.col("_metadata.file_path"), "__row": F.col("_metadata.row_index")}
    clean = clean_analysis(raw_analysis(spark, data_dir).withColumns(place), keep=tuple(place))
    chosen = latest_analysis(clean.select(*SCALAR_ANALYSIS_COLUMNS, *place))
    lists = clean.select(*place, *SEGMENT_LIST_COLUMNS)
    return lists.join(chosen.hint("shuffle_hash"), list(place)).select([name for name, _ in ANALYSIS_COLUMNS])


# Artist attributes that no catalogue answer uses; left out of M unless asked for.
ARTIST_ATTRIBUTE_COLUMNS = [
    "artist_familiarity",
    "artist_hotttnesss",
    "artist_latitude",
    "artist_longitude",
    "artist_location",
]


def latest_metadata_table(
    spark: SparkSession, data_dir: str, with_artist_attributes: bool = False
) -> DataFrame:
    """M: the latest clean metadata record of each song.

    The artist attribute columns (familiarity, hotness, location, coordinates; the
    location can be very long) are not read unless asked for. (The pick among
    records tied on loaded_at and names may then differ only in those columns.)
    """
    clean = clean_metadata_rows(spark, data_dir)
    if not with_artist_attributes:
        clean = clean.drop(*ARTIST_ATTRIBUTE_COLUMNS)
    return latest_metadata(clean)


def catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(M, A) for ``data_dir``."""
    return latest_metadata_table(spark, data_dir), latest_analysis_table(spark, data_dir)
