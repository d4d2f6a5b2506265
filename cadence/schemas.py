"""Declared schemas of the catalogue tables, raw and clean.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I = T.StringType(), T.DoubleType(), T.IntegerType()
TS = T.TimestampNTZType()

SEGMENT_LIST_COLUMNS = [
    "segments_start",
    "segments_pitches",
    "segments_timbre",
    "segments_loudness_max",
    "segments_loudness_max_time",
    "segments_loudness_start",
]

ANALYSIS_DOUBLE_COLUMNS = [
    "hotness",
    "danceability",
    "duration",
    "end_of_fade_in",
    "energy",
    "key_confidence",
    "loudness",
    "mode_confidence",
    "start_of_fade_out",
    "tempo",
    "time_signature_confidence",
]
ANALYSIS_INT_COLUMNS = ["key", "mode", "time_signature"]

# Column order of the analysis table, raw and clean.
ANALYSIS_COLUMNS = [
    ("song_id", S),
    ("hotness", D),
    ("danceability", D),
    ("duration", D),
    ("end_of_fade_in", D),
    ("energy", D),
    ("key", I),
    ("key_confidence", D),
    ("loudness", D),
    ("mode", I),
    ("mode_confidence", D),
    ("start_of_fade_out", D),
    ("tempo", D),
    ("time_signature", I),
    ("time_signature_confidence", D),
    ("segments_start", S),
    ("segments_pitches", S),
    ("segments_timbre", S),
    ("segments_loudness_max", S),
    ("segments_loudness_max_time", S),
    ("segments_loudness_start", S),
    ("analyzed_at", TS),
    ("loaded_at", TS),
]

METADATA_RAW_COLUMNS = [
    ("song_id", S),
    ("artist_id", S),
    ("artist_name", S),
    ("artist_familiarity", D),
    ("artist_hotttnesss", D),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("artist_location", S),
    ("title", S),
    ("similar_artists", S),
    ("artist_terms", S),
    ("loaded_at", TS),
]

FEATURES_RAW_COLUMNS = [
    ("song_id", S),
    ("duration", S),
    ("end_of_fade_in", S),
    ("energy", S),
    ("key", S),
    ("key_confidence", S),
    ("loudness", S),
    ("mode", S),
    ("tempo", S),
    ("time_signature", S),
    ("start_of_fade_out", S),
]

# The eight model features, in the order the classifier and the LibSVM export use.
FEATURE_COLUMNS = [
    "duration",
    "end_of_fade_in",
    "key",
    "loudness",
    "mode",
    "tempo",
    "time_signature",
    "start_of_fade_out",
]
FEATURE_INT_COLUMNS = ["key", "mode", "time_signature"]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


ANALYSIS_SCHEMA = struct_of(ANALYSIS_COLUMNS)
METADATA_RAW_SCHEMA = struct_of(METADATA_RAW_COLUMNS)
FEATURES_RAW_SCHEMA = struct_of(FEATURES_RAW_COLUMNS)

METADATA_SCHEMA = struct_of(
    [
        (name, T.ArrayType(S) if name in ("similar_artists", "artist_terms") else dtype)
        for name, dtype in METADATA_RAW_COLUMNS
    ]
)
FEATURES_SCHEMA = struct_of(
    [("song_id", S)] + [(c, I if c in FEATURE_INT_COLUMNS else D) for c in FEATURE_COLUMNS]
)
