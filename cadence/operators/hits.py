"""The 'hit song' profile of catalogue task 9, and artist-term statistics.

The cohort is the analysed songs hotter than a threshold. Means, modes and the
cohort size come from one aggregate pass; the term ranking is an ``explode`` plus
a partial/final count. Profiles for several thresholds are computed in one pass
by tagging each song with every threshold it clears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.ranking import top_k
from cadence.operators.selection import rows_in_position_band

PROFILE_MEASURES = ["duration", "fade_in", "loudness", "fade_out", "tempo"]
PROFILE_MODES = ["key", "mode", "time_signature"]
PROFILE_COLUMNS = ["cohort"] + PROFILE_MEASURES + PROFILE_MODES + ["top_terms"]


def hot_songs(a: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Task 9's cohort: songs of A with hotness strictly above ``threshold``, with profile measures."""
    return a.filter(F.col("hotness") > threshold).select(
        "song_id",
        "hotness",
        "duration",
        "end_of_fade_in",
        "loudness",
        (F.col("duration") - F.col("start_of_fade_out")).alias("fade_out"),
        "tempo",
        "key",
        "mode",
        "time_signature",
    )


def _nonzero_mean(c: str):
    return F.avg(F.when(F.col(c) != 0, F.col(c)))


def _profile_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("cohort"),
        _nonzero_mean("duration").alias("duration"),
        _nonzero_mean("end_of_fade_in").alias("fade_in"),
        _nonzero_mean("loudness").alias("loudness"),
        _nonzero_mean("fade_out").alias("fade_out"),
        _nonzero_mean("tempo").alias("tempo"),
    ] + [F.mode(c, deterministic=True).alias(c) for c in PROFILE_MODES]


def hot_song_means(hot: DataFrame) -> DataFrame:
    """Cohort size and mean duration, fade-in, loudness, fade-out and tempo; each skips its own NULLs and zeros."""
    return hot.agg(*_profile_aggregates()).select("cohort", *PROFILE_MEASURES)


def hot_song_modes(hot: DataFrame) -> DataFrame:
    """Most frequent key, mode and time signature of the cohort; zero is a value, ties go to the smallest."""
    return hot.agg(*[F.mode(c, deterministic=True).alias(c) for c in PROFILE_MODES])


def hot_song_terms(m: DataFrame, hot: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent artist-term tokens over cohort songs with metadata (ties: term desc)."""
    return top_terms(m.join(hot.select("song_id"), "song_id", "left_semi"), k)


def top_terms(songs: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent artist-term tokens of ``songs`` (ties: term desc)."""
    counts = (
        songs.select(F.explode("artist_terms").alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return top_k(counts, "occurrences", "term", k).select("rank", "term", "occurrences")


def hit_profile_by_threshold(
    m: DataFrame, a: DataFrame | None, thresholds: list[float], k: int = 10
) -> DataFrame:
    """The hit profile for each threshold: one row per threshold, empty cohorts included.

    Each analysed song is tagged with every threshold it exceeds and exploded, so
    all profiles come from one grouped aggregate keyed by threshold; terms likewise
    from one ``(threshold, term)`` count, then a top-k per threshold.
    """
    spark = m.sparkSession
    values = sorted(float(t) for t in thresholds)
    grid = F.array(*[F.lit(t) for t in values])
    lowest = values[0]
    cleared = F.filter(grid, lambda t: F.col("hotness") > t)
    tagged = (
        hot_songs(m.filter("has_analysis") if a is None else a, lowest)
        .withColumn("threshold", F.explode(cleared))
    )
    if a is None:
        named = m.filter("has_metadata").select("artist_terms", F.explode(cleared).alias("threshold"))
    else:
        named = m.select("song_id", "artist_terms").join(tagged.select("song_id", "threshold"), "song_id")
    profiles = tagged.groupBy("threshold").agg(*_profile_aggregates())

    terms = (
        named.select("threshold", F.explode("artist_terms").alias("term"))
        .groupBy("threshold", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    # Spark keeps the first k rows of each threshold in every task before it shuffles them.
    best = Window.partitionBy("threshold").orderBy(F.col("occurrences").desc(), F.col("term").desc())
    ranked = terms.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    top_terms = (
        ranked.groupBy("threshold")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("__ranked"))
        .select("threshold", F.transform("__ranked", lambda s: s["term"]).alias("top_terms"))
    )
    grid_rows = spark.createDataFrame([(t,) for t in values], "threshold double")
    return (
        grid_rows.join(profiles, "threshold", "left")
        .join(top_terms, "threshold", "left")
        .select(
            "threshold",
            F.coalesce(F.col("cohort"), F.lit(0).cast("bigint")).alias("cohort"),
            *PROFILE_MEASURES,
            *PROFILE_MODES,
            F.coalesce(F.col("top_terms"), F.array().cast("array<string>")).alias("top_terms"),
        )
    )


def hit_song_profile(m: DataFrame, a: DataFrame | None = None, threshold: float = 0.95, k: int = 10) -> DataFrame:
    """Task 9's answer: cohort means, modes and the top terms in rank order, as one row."""
    return hit_profile_by_threshold(m, a, [threshold], k).select(*PROFILE_COLUMNS)


def term_frequencies(m: DataFrame) -> DataFrame:
    """Per artist-term token over M: songs whose list holds it, and total occurrences.

    Each row contributes (term, its count in the row) for its distinct terms, so a
    single partial/final aggregate yields both measures.
    """
    per_row = m.select(
        F.explode(
            F.transform(
                F.array_distinct("artist_terms"),
                lambda t: F.struct(
                    t.alias("term"),
                    F.size(F.filter("artist_terms", lambda x: x == t)).alias("n"),
                ),
            )
        ).alias("__t")
    )
    return per_row.groupBy(F.col("__t.term").alias("term")).agg(
        F.count(F.lit(1)).alias("songs"), F.sum(F.col("__t.n").cast("bigint")).alias("occurrences")
    )


def term_mean_hotness(m: DataFrame, a: DataFrame) -> DataFrame:
    """Mean hotness of the matched songs carrying each term (known, non-zero hotness)."""
    rated = a.filter(F.col("hotness").isNotNull() & (F.col("hotness") != 0)).select(
        "song_id", "hotness"
    )
    songs = m.select("song_id", "artist_terms").join(rated, "song_id")
    return (
        songs.select(F.explode(F.array_distinct("artist_terms")).alias("term"), "hotness")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("songs"), F.avg("hotness").alias("mean_hotness"))
    )


def artist_hit_share(m: DataFrame, a: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per artist: analysed songs with a known hotness (0 means unknown), how many are hits
    (hotness above ``threshold``) and the hit share. One partial/final aggregate by artist."""
    rated = a.filter(F.col("hotness").isNotNull() & (F.col("hotness") != 0)).select("song_id", "hotness")
    songs = m.filter(F.col("artist_id").isNotNull()).select("song_id", "artist_id", "artist_name").join(
        rated, "song_id"
    )
    return (
        songs.groupBy("artist_id")
        .agg(
            F.min("artist_name").alias("artist_name"),
            F.count(F.lit(1)).alias("analysed"),
            F.count(F.when(F.col("hotness") > threshold, F.lit(1))).alias("hits"),
        )
        .withColumn("hit_share", F.col("hits") / F.col("analysed"))
    )


def term_duration_profile(m: DataFrame, a: DataFrame) -> DataFrame:
    """Per artist-term token: songs with a positive duration carrying it (once per song),
    their mean, lower-median and longest duration in seconds.

    The median is an actual song's duration, found by rank selection inside each
    term (a histogram of whole seconds, then numbering only the median bucket), so
    a very common term is never sorted in one task.
    """
    timed = a.filter(F.col("duration") > 0).select("song_id", "duration")
    rows = (
        m.select("song_id", F.explode(F.array_distinct("artist_terms")).alias("term"))
        .join(timed, "song_id")
    )
    stats = rows.groupBy("term").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
    )
    centre = F.floor((F.col("songs") - 1) / 2)
    bands = stats.select("term", centre.alias("__lo"), centre.alias("__hi"))
    medians = rows_in_position_band(rows, "duration", "song_id", bands, ["term"]).select(
        "term", F.col("duration").alias("median_duration")
    )
    return stats.join(medians, "term").select(
        "term", "songs", "mean_duration", "median_duration", "max_duration"
    )
