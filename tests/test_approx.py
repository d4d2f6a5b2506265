"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from cadence.plans import queries
from cadence.plans.inputs import clean_metadata_rows, latest_analysis_table, latest_metadata_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_artists_within_two_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = queries.approx_distinct_artists(spark, data_dir).first()
    rows = clean_metadata_rows(spark, data_dir).collect()
    artists = {r.artist_id for r in rows if r.artist_id is not None}
    mentioned = {x for r in rows for x in (r.similar_artists or [])}
    assert got.artists == pytest.approx(len(artists), rel=0.02)
    assert got.mentioned_ids == pytest.approx(len(mentioned), rel=0.02)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = queries.approx_duration_quantiles(spark, data_dir).orderBy("q").collect()
    values = sorted(r.duration for r in latest_analysis_table(spark, data_dir).collect()
                    if r.duration is not None and r.duration > 0)
    n = len(values)
    assert [r.q for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.duration]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    assert [r.duration for r in got] == sorted(r.duration for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_terms_recall_and_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.term: r.approx_occurrences for r in queries.approx_top_terms(spark, data_dir).collect()}
    counts = {}
    for r in latest_metadata_table(spark, data_dir).collect():
        for t in r.artist_terms or []:
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for term, c in counts.items():
        if c >= 0.01 * total:
            assert term in got
        if c < 0.005 * total:
            assert term not in got
    for term, value in got.items():
        assert abs(value - counts[term]) <= 0.001 * total
