"""Joining the latest metadata (M) and latest analysis (A) of each song.

Both inputs come out of a per-song aggregate, so they are already hash-partitioned
on song_id; the equi-joins below reuse that partitioning (no extra exchange) or,
under AQE, switch to a broadcast when one side is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

META_SONG_COLUMNS = ["artist_id", "artist_name", "title"]
AUDIO_COLUMNS = [
    "hotness",
    "danceability",
    "energy",
    "duration",
    "end_of_fade_in",
    "start_of_fade_out",
    "loudness",
    "key",
    "mode",
    "tempo",
    "time_signature",
]
SONG_COLUMNS = ["song_id"] + META_SONG_COLUMNS + AUDIO_COLUMNS


def joined_songs(m: DataFrame, a: DataFrame) -> DataFrame:
    """Every song of M or A, with what catalogue answers need of both and which of them have it.

    Many answers can share this one join: functions that take M and A also take this table for M,
    without A.
    """
    meta = m.select("song_id", *META_SONG_COLUMNS, "similar_artists", "artist_terms", F.lit(True).alias("has_metadata"))
    audio = a.select("song_id", *AUDIO_COLUMNS, F.lit(True).alias("has_analysis"))
    return meta.join(audio, "song_id", "full").fillna(False, ["has_metadata", "has_analysis"])


def matched_songs(m: DataFrame, a: DataFrame | None = None) -> DataFrame:
    """Songs present in both M and A: artist and title from M, audio values from A."""
    if a is None:
        return m.filter("has_metadata and has_analysis").select(SONG_COLUMNS)
    return m.select("song_id", *META_SONG_COLUMNS).join(
        a.select("song_id", *AUDIO_COLUMNS), "song_id", "inner"
    ).select(SONG_COLUMNS)


def catalog_songs(m: DataFrame, a: DataFrame | None = None) -> DataFrame:
    """Every song of M; audio values from A, NULL for songs never analysed."""
    if a is None:
        return m.filter("has_metadata").select(SONG_COLUMNS)
    return m.select("song_id", *META_SONG_COLUMNS).join(
        a.select("song_id", *AUDIO_COLUMNS), "song_id", "left"
    ).select(SONG_COLUMNS)


def songs_without_analysis(m: DataFrame, a: DataFrame) -> DataFrame:
    """Songs with metadata but no analysis record (anti-join on song_id)."""
    return m.join(a.select("song_id"), "song_id", "left_anti").select(
        "song_id", "artist_id", "title", "loaded_at"
    )


def analysis_without_metadata(m: DataFrame, a: DataFrame) -> DataFrame:
    """Analysed songs with no metadata record, so no artist or title."""
    return a.join(m.select("song_id"), "song_id", "left_anti").select(
        "song_id", "analyzed_at", "loaded_at"
    )


def fade_columns(df: DataFrame) -> DataFrame:
    """Adds fade_in, fade_out = duration - start_of_fade_out and fade = fade_in + fade_out (seconds)."""
    fade_out = F.col("duration") - F.col("start_of_fade_out")
    return df.withColumns(
        {
            "fade_in": F.col("end_of_fade_in"),
            "fade_out": fade_out,
            "fade": F.col("end_of_fade_in") + fade_out,
        }
    )


def song_fades(a: DataFrame) -> DataFrame:
    """Per analysed song: fade-in, fade-out and total fade in seconds; negatives kept."""
    return fade_columns(a).select("song_id", "fade_in", "fade_out", "fade")
