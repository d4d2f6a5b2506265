"""A hand-worked catalogue of six analysed songs and six metadata rows.

The expected values were worked out by hand; s6 has no metadata, s7 no analysis,
and a9 is only ever mentioned.
"""

from __future__ import annotations

import pytest

from cadence.operators import artists, hits, similarity, songs

A_ROWS = [
    # song_id, hotness, danceability, energy, duration, end_of_fade_in, start_of_fade_out, loudness, key, mode, tempo, ts
    ("s1", 1.0, 0.5, 0.25, 240.0, 2.0, 230.0, -4.0, 5, 1, 120.0, 4),
    ("s2", 1.0, 0.0, 0.0, 180.0, 0.0, 174.0, -8.0, 5, 0, 0.0, 4),
    ("s3", 0.95, 0.0, 0.5, 300.0, 5.0, 290.0, -10.0, 2, 1, 90.0, 3),
    ("s4", None, None, 0.9, 120.0, 1.0, 122.0, 0.0, 7, 1, 100.0, 4),
    ("s5", 0.0, 0.25, 0.25, 0.0, None, None, -7.0, 0, 0, 80.0, 1),
    ("s6", 0.96, 1.0, 1.0, 210.0, 4.0, 208.0, -6.0, 9, 1, 100.0, 3),
]
M_ROWS = [
    ("s1", "a1", "Ann", "One", ["a2", "a3"], ["rock", "pop"]),
    ("s2", "a1", "Ann", "Two", ["a2", "a3"], ["rock", "pop"]),
    ("s3", "a2", "Bo", "Three", ["a1", "a9"], ["jazz"]),
    ("s4", "a2", "Bo", "Four", ["a9"], ["jazz"]),
    ("s5", "a3", "Cy", "Five", ["a2"], ["folk"]),
    ("s7", "a4", "Di", "Seven", ["a2"], ["hip", "hop"]),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    a = spark.createDataFrame(
        A_ROWS,
        "song_id string, hotness double, danceability double, energy double, duration double, "
        "end_of_fade_in double, start_of_fade_out double, loudness double, key int, mode int, "
        "tempo double, time_signature int",
    )
    m = spark.createDataFrame(
        M_ROWS,
        "song_id string, artist_id string, artist_name string, title string, "
        "similar_artists array<string>, artist_terms array<string>",
    )
    return m, a


def test_song_counts(catalogue):
    m, _ = catalogue
    got = [(r.artist_id, r.songs) for r in artists.top_artists_by_song_count(m).orderBy("rank").collect()]
    assert got == [("a2", 2), ("a1", 2), ("a4", 1), ("a3", 1)]
    collapsed = artists.top_artists_by_song_count(m, ties="collapse").orderBy("rank").collect()
    assert [(r.artist_id, r.songs) for r in collapsed] == [("a2", 2), ("a4", 1)]


def test_loudness(catalogue):
    m, a = catalogue
    zero = artists.loudest_artists(m, a).orderBy("rank").collect()
    assert [(r.artist_id, r.avg_loudness) for r in zero] == [("a4", 0.0), ("a2", -5.0), ("a1", -6.0), ("a3", -7.0)]
    skip = artists.loudest_artists(m, a, missing="skip").orderBy("rank").collect()
    assert [(r.artist_id, r.avg_loudness) for r in skip] == [("a1", -6.0), ("a3", -7.0), ("a2", -10.0)]


def test_song_rankings(catalogue):
    m, a = catalogue
    assert [(r.song_id, r.hotness) for r in songs.hottest_songs(m, a).orderBy("rank").collect()] == [
        ("s2", 1.0), ("s1", 1.0), ("s3", 0.95)]
    fades = artists.top_artists_by_fade(m, a).orderBy("rank").collect()
    assert [(r.artist_id, round(r.fade_minutes, 9)) for r in fades] == [("a1", 0.3), ("a2", 0.25)]
    assert [r.song_id for r in songs.longest_songs(m, a).collect()] == ["s3"]
    assert [r.song_id for r in songs.shortest_songs(m, a).collect()] == ["s4"]
    median = songs.median_length_songs(m, a).collect()
    assert [(r.position, r.song_id) for r in median] == [(1, "s2")]
    dance = songs.top_dance_energy_songs(m, a).orderBy("rank").collect()
    assert [(r.song_id, r.score) for r in dance] == [("s1", 0.75), ("s5", 0.5), ("s3", 0.5)]


def test_similarity(catalogue):
    m, _ = catalogue
    degree = {r.artist_id: (r.mentions, r.artist_name) for r in similarity.artist_in_degree(m).collect()}
    assert degree == {"a2": (4, "Bo"), "a9": (2, None), "a3": (2, "Cy"), "a1": (1, "Ann"), "a4": (0, "Di")}
    answer = {r.kind: r.artist_id for r in similarity.generic_and_unique_artists(similarity.artist_in_degree(m)).collect()}
    assert answer == {"generic": "a2", "unique": "a4"}


def test_hit_profile(catalogue):
    m, a = catalogue
    hot = hits.hot_songs(a, 0.95)
    means = hits.hot_song_means(hot).first()
    assert (means.cohort, means.duration, means.fade_in, means.loudness, means.fade_out, means.tempo) == (
        3, 210.0, 3.0, -6.0, 6.0, 110.0)
    modes = hits.hot_song_modes(hot).first()
    assert (modes.key, modes.mode, modes.time_signature) == (5, 1, 4)
    terms = hits.hot_song_terms(m, hot).orderBy("rank").collect()
    assert [(r.term, r.occurrences) for r in terms] == [("rock", 2), ("pop", 2)]
    profile = hits.hit_song_profile(m, a).first()
    assert profile.top_terms == ["rock", "pop"] and profile.cohort == 3


def test_empty_cohort(catalogue):
    m, a = catalogue
    profile = hits.hit_song_profile(m, a, threshold=2.0).first()
    assert profile.cohort == 0 and profile.duration is None and profile.top_terms == []
    assert profile.key is None
