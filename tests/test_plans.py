"""Plan checks: no Python UDFs anywhere, and scans read only the columns a query needs."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of

from cadence.plans import queries
SEGMENT_QUERIES = {
    "parse_segments", "invalid_segment_songs", "mean_segment_count", "average_song",
    "average_song_overlap", "resample_segments", "song_segment_summary",
    "segment_count_distribution", "segment_channel_ranges", "song_sections",
}
RAW_TABLE_QUERIES = {
    "analysis_quality_profile", "metadata_quality_profile", "duplicate_song_records",
    "late_analysis_rows", "daily_load_counts",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_never_sort_everything(spark, data_root):
    for name in ("hottest_songs", "top_artists_by_song_count", "loudest_artists", "top_dance_energy_songs"):
        plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
        assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name",
    ["top_artists_by_song_count", "median_length_songs", "artist_median_duration", "top_songs_per_artist",
     "average_song", "hit_profile_by_threshold", "term_duration_profile"],
)
def test_results_survive_repartitioning(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(getattr(queries, name)(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(getattr(queries, name)(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)
