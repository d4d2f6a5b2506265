"""Song-level rankings and distributions (catalogue tasks 3, 5 and 6, and related views)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.joins import matched_songs
from cadence.operators.ranking import top_k
from cadence.operators.selection import rows_in_position_band


def hottest_songs(m: DataFrame, a: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Task 3: titled songs with known, non-zero hotness, hottest first (ties: song_id desc)."""
    pool = matched_songs(m, a).filter(
        F.col("title").isNotNull() & F.col("hotness").isNotNull() & (F.col("hotness") != 0)
    )
    return top_k(pool.select("song_id", "title", "hotness"), "hotness", "song_id", k).select(
        "rank", "song_id", "title", "hotness"
    )


def length_population(m: DataFrame, a: DataFrame | None = None) -> DataFrame:
    """Task 5's population: titled songs with a known, non-zero duration."""
    return (
        matched_songs(m, a)
        .filter(F.col("title").isNotNull() & F.col("duration").isNotNull() & (F.col("duration") != 0))
        .select("song_id", "title", "duration")
    )


def default_list_length(n: Column) -> Column:
    """Task 5's list length for N songs: 1 up to 8, 3 for 9-14, 5 from 15."""
    return F.when(n <= 8, 1).when(n <= 14, 3).otherwise(5)


def _population_size(pop: DataFrame) -> DataFrame:
    return pop.agg(F.count(F.lit(1)).alias("__n")).withColumn("__all", F.lit(0))


def _length_list(m: DataFrame, a: DataFrame | None, k: int | None, ascending: bool) -> DataFrame:
    pop = length_population(m, a)
    ranked = top_k(pop, "duration", "song_id", k if k is not None else 5, ascending=ascending)
    if k is None:
        size = _population_size(pop)
        ranked = (
            ranked.withColumn("__all", F.lit(0))
            .join(size, "__all")
            .filter(F.col("rank") < default_list_length(F.col("__n")))
        )
    return ranked.select("rank", "song_id", "title", (F.col("duration") / 60).alias("minutes"))


def longest_songs(m: DataFrame, a: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """Task 5: longest songs (ties: song_id desc); k defaults from the population size."""
    return _length_list(m, a, k, ascending=False)


def shortest_songs(m: DataFrame, a: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """Task 5: shortest songs over the same population and list length."""
    return _length_list(m, a, k, ascending=True)


def median_length_songs(m: DataFrame, a: DataFrame | None = None, k: int | None = None) -> DataFrame:
    """Task 5: the rows centred on the lower median of (duration asc, song_id desc).

    Positions c - k div 2 .. c + k div 2 with c = (N - 1) div 2; ties stay separate rows.
    """
    pop = length_population(m, a)
    size = _population_size(pop)
    width = default_list_length(F.col("__n")) if k is None else F.lit(k)
    centre = F.floor((F.col("__n") - 1) / 2)
    half = F.floor(width / 2)
    bands = size.select(
        "__all", (centre - half).alias("__lo"), (centre + half).alias("__hi")
    ).drop("__all")
    rows = rows_in_position_band(pop, "duration", "song_id", bands)
    return rows.select(
        "position", "song_id", "title", (F.col("duration") / 60).alias("minutes")
    )


def top_dance_energy_songs(m: DataFrame, a: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Task 6: titled songs by danceability + energy; both known and not both zero."""
    d, e = F.col("danceability"), F.col("energy")
    pool = matched_songs(m, a).filter(
        F.col("title").isNotNull() & d.isNotNull() & e.isNotNull() & ~((d == 0) & (e == 0))
    )
    scored = pool.select("song_id", "title", (d + e).alias("score"))
    return top_k(scored, "score", "song_id", k).select("rank", "song_id", "title", "score")


def top_songs_per_artist(m: DataFrame, a: DataFrame, k: int = 3, salt_buckets: int = 64) -> DataFrame:
    """Each artist's k hottest songs (ties: song_id desc), ranked 0.. within the artist.

    An artist may own a large share of all songs, so the ranking is two-level:
    first the best k inside (artist, hash(song) mod salt_buckets), in parallel,
    then the best k of those at most k x salt_buckets survivors per artist.
    """
    pool = matched_songs(m, a).filter(
        F.col("artist_id").isNotNull() & F.col("hotness").isNotNull() & (F.col("hotness") != 0)
    ).select("artist_id", "song_id", "title", "hotness")
    order = [F.col("hotness").desc(), F.col("song_id").desc()]
    salted = pool.withColumn("__salt", F.pmod(F.xxhash64("song_id"), F.lit(salt_buckets)))
    local = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy("artist_id", "__salt").orderBy(*order))
    ).filter(F.col("__r") <= k)
    ranked = local.withColumn(
        "rank", (F.row_number().over(Window.partitionBy("artist_id").orderBy(*order)) - 1).cast("int")
    ).filter(F.col("rank") < k)
    return ranked.select("artist_id", "rank", "song_id", "title", "hotness")


def duration_histogram(a: DataFrame, width: float = 30.0) -> DataFrame:
    """Analysed songs with a positive duration, counted in ``width``-second buckets."""
    bucket = (F.floor(F.col("duration") / width) * width).cast("double")
    return (
        a.filter(F.col("duration") > 0)
        .groupBy(bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("songs"))
    )


def key_mode_distribution(a: DataFrame) -> DataFrame:
    """Songs per (key, mode, time_signature), NULL a value of its own, with each one's share of A."""
    counts = a.groupBy("key", "mode", "time_signature").agg(F.count(F.lit(1)).alias("songs"))
    total = F.sum("songs").over(Window.partitionBy())
    return counts.withColumn("share", F.col("songs") / total)
