"""Artist-level aggregates and rankings (catalogue tasks 1, 2 and 4, and artist views).

Every per-artist measure is a ``groupBy('artist_id').agg(...)`` with algebraic
aggregates (count, sum, avg, min), which Spark splits into a partial aggregate
before the shuffle; an artist owning a large share of the songs costs one
partial row per input partition, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.joins import catalog_songs, fade_columns, matched_songs
from cadence.operators.ranking import top_k
from cadence.operators.selection import rows_in_position_band


def _named():
    return F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()


def artist_song_counts(m: DataFrame) -> DataFrame:
    """Songs per artist over M rows with an artist id and a name; name = least spelling."""
    return (
        m.filter(_named())
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"), F.count(F.lit(1)).alias("songs"))
    )


def top_artists_by_song_count(m: DataFrame, k: int = 10, ties: str = "keep") -> DataFrame:
    """Task 1: artists with the most songs (ties: artist_id desc).

    ``ties='collapse'`` first keeps one artist per distinct count, the greatest id.
    """
    counts = artist_song_counts(m)
    return top_k(counts, "songs", "artist_id", k, ties=ties).select(
        "rank", "artist_id", "artist_name", "songs"
    )


def loudest_artists(m: DataFrame, a: DataFrame | None = None, k: int = 10, missing: str = "zero") -> DataFrame:
    """Task 2: artists by mean loudness (dB), loudest first.

    ``missing='zero'`` keeps unanalysed songs and NULL loudness as 0 dB;
    ``missing='skip'`` uses only analysed songs with a known, non-zero loudness.
    """
    if missing == "zero":
        rows = catalog_songs(m, a).filter(_named())
        loud = F.coalesce(F.col("loudness"), F.lit(0.0))
    elif missing == "skip":
        rows = matched_songs(m, a).filter(
            _named() & F.col("loudness").isNotNull() & (F.col("loudness") != 0)
        )
        loud = F.col("loudness")
    else:
        raise ValueError("missing must be 'zero' or 'skip'")
    means = rows.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"), F.avg(loud).alias("avg_loudness")
    )
    return top_k(means, "avg_loudness", "artist_id", k).select(
        "rank", "artist_id", "artist_name", "avg_loudness"
    )


def top_artists_by_fade(m: DataFrame, a: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Task 4: total positive fade-in plus fade-out time per named artist, in minutes."""
    rows = fade_columns(matched_songs(m, a)).filter(_named() & (F.col("fade") > 0))
    totals = rows.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"), (F.sum("fade") / 60).alias("fade_minutes")
    )
    return top_k(totals, "fade_minutes", "artist_id", k).select(
        "rank", "artist_id", "artist_name", "fade_minutes"
    )


def songs_of_frequent_artists(m: DataFrame, a: DataFrame, min_count: int = 10) -> DataFrame:
    """Matched songs whose artist has more than ``min_count`` matched songs.

    The per-artist count is an aggregate joined back on artist_id (the count table
    has one row per artist, so AQE can broadcast it) rather than a window that
    would put a dominant artist's songs into one task.
    """
    songs = matched_songs(m, a).filter(F.col("artist_id").isNotNull()).select("song_id", "artist_id")
    counts = (
        songs.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("artist_songs"))
        .filter(F.col("artist_songs") > min_count)
    )
    return songs.join(counts, "artist_id").select("song_id", "artist_id", "artist_songs")


def artist_median_duration(m: DataFrame, a: DataFrame) -> DataFrame:
    """Each artist's lower-median song duration, an actual song's value.

    Uses rank selection by duration histogram, so a prolific artist is not sorted
    in one task: only the rows of its median bucket are numbered.
    """
    pool = matched_songs(m, a).filter(
        F.col("artist_id").isNotNull() & F.col("duration").isNotNull() & (F.col("duration") != 0)
    ).select("artist_id", "song_id", "duration")
    sizes = pool.groupBy("artist_id").agg(F.count(F.lit(1)).alias("songs"))
    centre = F.floor((F.col("songs") - 1) / 2)
    bands = sizes.select("artist_id", centre.alias("__lo"), centre.alias("__hi"))
    medians = rows_in_position_band(pool, "duration", "song_id", bands, ["artist_id"])
    return medians.join(sizes, "artist_id").select(
        "artist_id", "songs", F.col("duration").alias("median_duration")
    )


def artist_name_variants(clean_m: DataFrame) -> DataFrame:
    """Artists whose rows spell the name in more than one way (exact comparison).

    ``collect_set`` is reduced per partition before the shuffle, so a prolific
    artist contributes its distinct spellings only.
    """
    named = clean_m.filter(_named())
    grouped = named.groupBy("artist_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.filter(F.size("names") >= 2).select("artist_id", "names", "rows")


def artist_profile(m: DataFrame, a: DataFrame, in_degree: DataFrame) -> DataFrame:
    """One row per artist of M: songs, analysed songs, audio means, fade total and mentions."""
    songs = fade_columns(
        m.filter(F.col("artist_id").isNotNull())
        .select("song_id", "artist_id", "artist_name")
        .join(
            a.select(
                "song_id",
                "loudness",
                "tempo",
                "duration",
                "end_of_fade_in",
                "start_of_fade_out",
                F.lit(True).alias("__analysed"),
            ),
            "song_id",
            "left",
        )
    )

    def nonzero(c: str):
        return F.when(F.col(c) != 0, F.col(c))

    profile = songs.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.count(F.lit(1)).alias("songs"),
        F.count("__analysed").alias("analysed"),
        F.avg("loudness").alias("avg_loudness"),
        F.avg(nonzero("tempo")).alias("avg_tempo"),
        F.avg(nonzero("duration")).alias("avg_duration"),
        (F.coalesce(F.sum(F.when(F.col("fade") > 0, F.col("fade"))), F.lit(0.0)) / 60).alias(
            "fade_minutes"
        ),
    )
    mentions = in_degree.select("artist_id", F.col("mentions").alias("__mentions"))
    return profile.join(mentions, "artist_id", "left").select(
        "artist_id",
        "artist_name",
        "songs",
        "analysed",
        "avg_loudness",
        "avg_tempo",
        "avg_duration",
        "fade_minutes",
        F.coalesce(F.col("__mentions"), F.lit(0).cast("bigint")).alias("mentions"),
    )
