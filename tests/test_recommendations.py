"""Recommended artists, songs alike by timbre and the hotness model, against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from cadence.operators.neighbours import BLOCK_ROWS, forest_size, nearest_neighbours
from cadence.operators.regression import hotness_regression
from cadence.plans import queries as q
from cadence.plans.inputs import latest_analysis_table, latest_metadata_table
from cadence.schemas import FEATURE_COLUMNS


def test_recommended_artists(spark, data_root):
    folder = f"{data_root}/sf0.01"
    named = defaultdict(set)
    for r in q.similar_artist_edges(spark, folder).collect():
        named[r.artist_id].add(r.similar_id)
    owners = {r.artist_id for r in latest_metadata_table(spark, folder).collect()}
    want = {}
    for artist, direct in named.items():
        shared = Counter(c for x in direct - {artist} for c in named.get(x, set()) - {x})
        found = [(n, c) for c, n in shared.items() if c != artist and c not in direct and c in owners]
        want |= {(artist, i): (c, n) for i, (n, c) in enumerate(sorted(found, reverse=True)[:10])}
    got = q.recommended_artists(spark, folder).collect()
    assert {(r.artist_id, r.rank): (r.recommended_id, r.shared) for r in got} == want and want


def true_distances(vectors, k):
    apart = np.sqrt(((vectors[:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    return np.sort(apart, axis=1)[:, :k]


def test_nearest_songs_are_exact_in_one_block(spark, data_root):
    folder = f"{data_root}/sf0.01"
    songs = q.song_segment_summary(spark, folder).orderBy("song_id").collect()
    want = true_distances(np.array([r.mean_timbre for r in songs]), 10)
    got = q.similar_songs_by_timbre(spark, folder).orderBy("song_id", "rank").collect()
    assert [r.song_id for r in got[::10]] == [r.song_id for r in songs]
    assert np.array([r.distance for r in got]).reshape(-1, 10) == pytest.approx(want, abs=1e-6)
    assert all(r.song_id != r.similar_song_id for r in got)


def test_nearest_rows_over_many_blocks(spark):
    """Most rows differ in every dimension; a third of them are copies of one vector."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4 * BLOCK_ROWS, 12)) * np.linspace(40, 5, 12)
    vectors[: len(vectors) // 3] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "n long, v array<double>")
    got = nearest_neighbours(rows, "n", "v").orderBy("id", "rank").toPandas()
    assert len(got) == 10 * len(vectors) and (got["id"] != got["neighbour"]).all()
    assert not got.duplicated(["id", "neighbour"]).any()
    asked = np.arange(0, len(vectors), 16)
    apart = np.sqrt(((vectors[asked][:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))
    apart[np.arange(len(asked)), asked] = np.inf
    want = np.sort(apart, axis=1)[:, :10]
    found = got["distance"].to_numpy().reshape(-1, 10)[asked]
    assert (found <= 1.2 * want + 1e-6).mean() >= 0.95


@pytest.mark.parametrize("rows", [10_000, 1_000_000, 4_000_000, 50_000_000])
def test_leaves_stay_smaller_than_blocks(rows):
    trees, levels, sampled = forest_size(rows)
    assert rows / 2**levels <= BLOCK_ROWS / 4 and sampled >= 8 * 2**levels
    assert trees >= forest_size(rows // 2)[0]


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_few_rows_have_few_neighbours(spark, rows):
    df = spark.createDataFrame([(i, [0.0, 1.0]) for i in range(rows)], "n long, v array<double>")
    assert nearest_neighbours(df, "n", "v").count() == rows * (rows - 1)


def test_hotness_regression(spark, data_root):
    a = latest_analysis_table(spark, f"{data_root}/sf0.01")
    used = a.filter("hotness <> 0").select("hotness", *FEATURE_COLUMNS).na.drop().toPandas().to_numpy(float)
    inputs = np.hstack([np.ones((len(used), 1)), used[:, 1:]])
    want = np.linalg.lstsq(inputs, used[:, 0], rcond=None)[0]
    errors = ((used[:, 0] - inputs @ want) ** 2).sum()
    got = hotness_regression(a).collect()
    assert [r.feature for r in got] == ["intercept", *FEATURE_COLUMNS]
    assert [r.coefficient for r in got] == pytest.approx(want.tolist(), rel=1e-6, abs=1e-9)
    assert {r.songs for r in got} == {len(used)}
    assert got[0].r_squared == pytest.approx(1 - errors / ((used[:, 0] - used[:, 0].mean()) ** 2).sum(), abs=1e-9)


def test_hotness_regression_without_variety(spark, data_root):
    a = latest_analysis_table(spark, f"{data_root}/sf0.01")
    assert {(r.coefficient, r.songs, r.r_squared) for r in hotness_regression(a.limit(0)).collect()} == {(None, 0, None)}
    level = hotness_regression(a.selectExpr("0.5D as hotness", *FEATURE_COLUMNS)).collect()
    assert level[0].r_squared is None and level[0].coefficient == pytest.approx(0.5)
