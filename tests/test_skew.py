"""A made-up catalogue where one artist owns a third of all songs: skew-aware plans
give the same answers as naive whole-group computations."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators import artists, similarity, songs


@pytest.fixture(scope="module")
def skewed(spark):
    # 9,000 made-up songs: ids 0..2999 belong to the hot artist, the rest to 600 others.
    base = spark.range(9000).select(
        F.format_string("SO%06d", "id").alias("song_id"),
        F.when(F.col("id") < 3000, F.lit("ARHOT")).otherwise(F.format_string("AR%04d", F.col("id") % 600)).alias("artist_id"),
        F.col("id"),
    )
    m = base.select(
        "song_id",
        "artist_id",
        F.concat(F.lit("Name "), F.col("artist_id")).alias("artist_name"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.format_string("Title %d", "id")).alias("title"),
        # Everyone names the hot artist; some also name an id with no songs.
        F.when(F.col("id") % 5 == 0, F.array(F.lit("ARHOT"), F.lit("ARGHOST"))).otherwise(F.array(F.lit("ARHOT"))).alias("similar_artists"),
        F.array(F.lit("rock")).alias("artist_terms"),
    )
    a = base.select(
        "song_id",
        # Many ties in hotness and duration, plus zeros and NULLs.
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise((F.col("id") * 7 % 101) / 100.0).alias("hotness"),
        F.when(F.col("id") % 17 == 0, F.lit(0.0)).otherwise(((F.col("id") * 31) % 400 + 60).cast("double")).alias("duration"),
    )
    return m, a


def _audio(a):
    return a.withColumns({
        c: F.lit(None).cast(t) for c, t in [
            ("danceability", "double"), ("energy", "double"), ("end_of_fade_in", "double"),
            ("start_of_fade_out", "double"), ("loudness", "double"), ("key", "int"), ("mode", "int"),
            ("tempo", "double"), ("time_signature", "int")]
    })


def test_top_songs_per_artist_matches_naive_window(skewed):
    m, a = skewed
    got = rows_of(songs.top_songs_per_artist(m, _audio(a)))
    joined = m.join(a, "song_id").filter("hotness IS NOT NULL AND hotness <> 0")
    naive = joined.withColumn(
        "rank", (F.row_number().over(Window.partitionBy("artist_id").orderBy(F.desc("hotness"), F.desc("song_id"))) - 1).cast("int")
    ).filter("rank < 3").select("artist_id", "rank", "song_id", "title", "hotness")
    assert_same_rows(got, rows_of(naive))


def test_artist_median_matches_naive(skewed):
    m, a = skewed
    got = rows_of(artists.artist_median_duration(m, _audio(a)))
    pool = m.join(a, "song_id").filter("duration IS NOT NULL AND duration <> 0")
    w = Window.partitionBy("artist_id").orderBy("duration")
    naive = (
        pool.withColumn("p", F.row_number().over(w) - 1)
        .withColumn("songs", F.count(F.lit(1)).over(Window.partitionBy("artist_id")))
        .filter(F.col("p") == F.floor((F.col("songs") - 1) / 2))
        .select("artist_id", "songs", F.col("duration").alias("median_duration"))
    )
    assert_same_rows(got, rows_of(naive))
    hot = [r for r in got if r[0] == "ARHOT"]
    assert hot and hot[0][1] > 2500


def test_global_median_and_mentions(skewed):
    m, a = skewed
    median = songs.median_length_songs(m, _audio(a)).collect()
    pool = sorted(
        ((r.duration, r.song_id) for r in m.join(a, "song_id").collect()
         if r.title is not None and r.duration not in (None, 0.0)),
        key=lambda t: (t[0], [-ord(ch) for ch in t[1]]),
    )
    centre = (len(pool) - 1) // 2
    assert [(r.position, r.song_id) for r in sorted(median, key=lambda r: r.position)] == [
        (p, pool[p][1]) for p in range(centre - 2, centre + 3)
    ]
    degree = {r.artist_id: r.mentions for r in similarity.artist_in_degree(m).collect()}
    assert degree["ARHOT"] == 9000 and degree["ARGHOST"] == 1800
