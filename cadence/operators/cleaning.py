"""Row-level cleaning of the three raw tables.

Every function here is a narrow (map-only) transformation: no shuffle, no
aggregation, so it pipelines with the Parquet scan in one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import (
    blank_to_null,
    finite_or_null,
    is_blank,
    parse_finite_double,
    space_tokens,
    trimmed_or_null,
    unwrap_bytes_literal,
)
from cadence.operators.latest import latest_analysis, latest_metadata
from cadence.schemas import (
    ANALYSIS_COLUMNS,
    ANALYSIS_DOUBLE_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_INT_COLUMNS,
    METADATA_RAW_COLUMNS,
)


def clean_analysis(raw: DataFrame, dedupe: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Analysis rows with a non-blank song id; NaN and +-infinity become NULL.

    song_id, the int columns, the segment text and both timestamps are unchanged;
    zeros stay zero. Repeated rows stay (the result is not keyed) unless ``dedupe``
    keeps only each song's latest record. Columns named in ``keep`` are carried through.
    """
    cols = [
        finite_or_null(name).alias(name) if name in ANALYSIS_DOUBLE_COLUMNS else F.col(name)
        for name, _ in ANALYSIS_COLUMNS
    ]
    clean = raw.filter(~is_blank("song_id")).select(*cols, *keep)
    return latest_analysis(clean) if dedupe else clean


def analysis_quarantine(raw: DataFrame) -> DataFrame:
    """Analysis rows that cannot be keyed (blank song id), every column as delivered."""
    return raw.filter(is_blank("song_id"))


def clean_metadata(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """Metadata with names and titles unwrapped and the two lists split into arrays.

    One row per input row: ids and location turn blank into NULL; ``b'...'`` and
    ``b"..."`` names and titles lose their wrapping (escape text stays as written);
    similar_artists and artist_terms split on single spaces with empty tokens dropped.
    ``dedupe`` keeps only the latest record of each song (rows without a song id go).
    """
    exprs = {
        "song_id": blank_to_null("song_id"),
        "artist_id": blank_to_null("artist_id"),
        "artist_location": blank_to_null("artist_location"),
        "artist_name": unwrap_bytes_literal("artist_name"),
        "title": unwrap_bytes_literal("title"),
        "similar_artists": space_tokens("similar_artists"),
        "artist_terms": space_tokens("artist_terms"),
    }
    clean = raw.select(
        [exprs.get(name, F.col(name)).alias(name) for name, _ in METADATA_RAW_COLUMNS]
    )
    return latest_metadata(clean) if dedupe else clean


def _staged_features(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the trimmed id (``__id``) and the eight parsed values (``__values``).

    The eight texts are parsed by one array transform so that each value's
    trim/validate/convert chain is evaluated once per row, however the optimizer
    later rearranges filters and projections.
    """
    parsed = F.transform(
        F.array(*[F.col(c) for c in FEATURE_COLUMNS]),
        lambda text: parse_finite_double(trimmed_or_null(text)),
    )
    return raw.select(*keep, trimmed_or_null("song_id").alias("__id"), parsed.alias("__values"))


def _typed_columns() -> list:
    cols = [F.col("__id").alias("song_id")]
    for i, name in enumerate(FEATURE_COLUMNS):
        value = F.col("__values")[i]
        if name in FEATURE_INT_COLUMNS:
            value = F.when(value == F.floor(value), value.try_cast("int"))
        cols.append(value.alias(name))
    return cols


def clean_features(raw: DataFrame) -> DataFrame:
    """The classifier export typed: trimmed id, eight parsed numbers, complete rows only, no repeats.

    energy and key_confidence are not model inputs and are dropped.
    """
    return _staged_features(raw, []).select(_typed_columns()).na.drop(how="any").distinct()


def features_quarantine(raw: DataFrame) -> DataFrame:
    """Export rows dropped by ``clean_features``: no id or a value that does not parse."""
    complete = F.lit(True)
    for typed in _typed_columns():
        complete = complete & typed.isNotNull()
    return _staged_features(raw, raw.columns).filter(~complete).select(raw.columns)
