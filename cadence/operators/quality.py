"""Data-quality views of the raw tables: value profiles, repeated deliveries, load timing.

Profiles are one wide aggregate over the table (every measure of every column in
a single pass with partial aggregation) whose single result row is then turned
into one row per column with ``stack``; the data itself is never exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import is_blank, is_bytes_literal

ANALYSIS_NUMERIC_COLUMNS = [
    "hotness",
    "danceability",
    "duration",
    "end_of_fade_in",
    "energy",
    "key",
    "key_confidence",
    "loudness",
    "mode",
    "mode_confidence",
    "start_of_fade_out",
    "tempo",
    "time_signature",
    "time_signature_confidence",
]
METADATA_TEXT_COLUMNS = [
    "song_id",
    "artist_id",
    "artist_name",
    "artist_location",
    "title",
    "similar_artists",
    "artist_terms",
]
_INF = float("inf")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _unpivot(wide: DataFrame, names: list[str], measures: list[str], name_col: str) -> DataFrame:
    """Turn a one-row table with ``<name>__<measure>`` columns into one row per name."""
    parts = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{m}`" for m in measures) for n in names
    )
    return wide.select(
        F.expr(f"stack({len(names)}, {parts}) as ({name_col}, {', '.join(measures)})")
    )


def analysis_quality_profile(raw: DataFrame) -> DataFrame:
    """Per numeric column of the raw analysis: rows, NULLs, NaNs, infinities, zeros,
    negatives and the finite range (as double)."""
    aggs = []
    for c in ANALYSIS_NUMERIC_COLUMNS:
        v = F.col(c).cast("double")
        finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(_INF))
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            _count_if(v.isNull()).cast("bigint").alias(f"{c}__nulls"),
            _count_if(F.isnan(v)).cast("bigint").alias(f"{c}__nans"),
            _count_if(F.abs(v) == F.lit(_INF)).cast("bigint").alias(f"{c}__infinities"),
            _count_if(v == 0).cast("bigint").alias(f"{c}__zeros"),
            _count_if(finite & (v < 0)).cast("bigint").alias(f"{c}__negatives"),
            F.min(F.when(finite, v)).alias(f"{c}__min_value"),
            F.max(F.when(finite, v)).alias(f"{c}__max_value"),
        ]
    measures = ["rows", "nulls", "nans", "infinities", "zeros", "negatives", "min_value", "max_value"]
    return _unpivot(raw.agg(*aggs), ANALYSIS_NUMERIC_COLUMNS, measures, "column_name")


def metadata_quality_profile(raw: DataFrame) -> DataFrame:
    """Per text column of the raw metadata: rows, NULLs, blanks, bytes-literal values and
    the longest value in code points (nothing trimmed or unwrapped)."""
    aggs = []
    for c in METADATA_TEXT_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            _count_if(v.isNull()).cast("bigint").alias(f"{c}__nulls"),
            _count_if(v.isNotNull() & is_blank(v)).cast("bigint").alias(f"{c}__blanks"),
            _count_if(is_bytes_literal(v)).cast("bigint").alias(f"{c}__wrapped"),
            F.coalesce(F.max(F.length(v)), F.lit(0)).cast("int").alias(f"{c}__max_chars"),
        ]
    measures = ["rows", "nulls", "blanks", "wrapped", "max_chars"]
    return _unpivot(raw.agg(*aggs), METADATA_TEXT_COLUMNS, measures, "column_name")


def _duplicates(raw: DataFrame, source: str) -> DataFrame:
    keyed = raw.filter(~is_blank("song_id"))
    repeated = (
        keyed.groupBy("song_id").agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > 1)
    )
    # A fingerprint stands for the whole row, so long texts are not shuffled. JSON keeps NULL,
    # written as such, apart from empty text and the word.
    texts = F.struct(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    whole = F.sha2(F.to_json(texts, {"ignoreNullFields": "false"}), 256)
    per_song = (
        keyed.select("song_id", "loaded_at", whole.alias("__row"))
        .join(repeated.select("song_id"), "song_id", "left_semi")
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("__row").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return per_song.select(
        F.lit(source).alias("source"),
        "song_id",
        F.col("rows").cast("bigint").alias("rows"),
        "versions",
        "first_loaded_at",
        "last_loaded_at",
    )


def duplicate_song_records(raw_analysis: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Songs delivered more than once per table, with row and distinct-version counts."""
    return _duplicates(raw_analysis, "song_analysis").unionByName(
        _duplicates(raw_metadata, "song_metadata")
    )


def _late() -> Column:
    return F.col("loaded_at") > F.col("analyzed_at") + F.expr("INTERVAL 24 HOURS")


def late_analysis_rows(raw_analysis: DataFrame) -> DataFrame:
    """Analysis rows that landed more than 24 hours after they were computed, with the lag."""
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("analyzed_at"), F.col("loaded_at"))
    return raw_analysis.filter(_late()).select(
        "song_id", "analyzed_at", "loaded_at", (lag_micros / F.lit(3.6e9)).alias("lag_hours")
    )


def daily_load_counts(raw_analysis: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Rows landed per table and calendar day of loaded_at; late analysis rows counted."""
    analysis = raw_analysis.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_late()).cast("bigint").alias("late_rows"),
    )
    metadata = raw_metadata.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.lit(None).cast("bigint").alias("late_rows")
    )
    cols = ["source", "load_date", "rows", "late_rows"]
    return (
        analysis.withColumn("source", F.lit("song_analysis"))
        .select(cols)
        .unionByName(metadata.withColumn("source", F.lit("song_metadata")).select(cols))
    )

