"""Ready-to-run catalogue queries: each takes a session and a folder of tables.

Every function reads the raw tables under ``data_dir``, derives what it needs
(cleaning, latest record per song, joins) and returns a lazy DataFrame; nothing is
collected. Jobs that must write (ingest, merges, exports, streams) write under a
fresh run folder inside the session's shared checkpoint folder and return the
written table read back.
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import (
    approx,
    artists,
    hits,
    joins,
    names,
    neighbours,
    quality,
    regression,
    sections,
    segments,
    similarity,
    songs,
)
from cadence.operators.latest import METADATA_ORDER, latest_analysis_store, latest_metadata, latest_metadata_store
from cadence.plans import jobs
from cadence.plans.inputs import (
    catalogue,
    clean_analysis_rows,
    clean_feature_rows,
    clean_metadata_rows,
    latest_analysis_table,
    latest_metadata_table,
    raw_analysis,
    raw_features,
    raw_metadata,
)
from cadence.sources.storage import SnapshotTable, run_dir, write_and_reload

HIT_THRESHOLD = 0.95
PROFILE_THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95]


# Joins of the latest metadata and analysis ------------------------------------------------


def matched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs present in both tables: artist and title with the audio values."""
    return joins.matched_songs(*catalogue(spark, data_dir))


def catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song with metadata, audio values NULL where never analysed."""
    return joins.catalog_songs(*catalogue(spark, data_dir))


def songs_without_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with metadata but no analysis record."""
    return joins.songs_without_analysis(*catalogue(spark, data_dir))


def analysis_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed songs with no metadata record."""
    return joins.analysis_without_metadata(*catalogue(spark, data_dir))


def song_fades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fade-in, fade-out and total fade per analysed song."""
    return joins.song_fades(latest_analysis_table(spark, data_dir))


# Artist rankings (tasks 1, 2, 4) -----------------------------------------------------------


def top_artists_by_song_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 1: the ten artists with the most songs."""
    return artists.top_artists_by_song_count(latest_metadata_table(spark, data_dir))


def top_artists_by_song_count_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 1 with one artist per distinct song count (greatest id wins)."""
    return artists.top_artists_by_song_count(latest_metadata_table(spark, data_dir), ties="collapse")


def loudest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 2: loudest artists on average, missing loudness counted as 0 dB."""
    return artists.loudest_artists(*catalogue(spark, data_dir))


def loudest_artists_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 2 over known, non-zero loudness only."""
    return artists.loudest_artists(*catalogue(spark, data_dir), missing="skip")


def top_artists_by_fade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 4: artists with the most total fade time, in minutes."""
    return artists.top_artists_by_fade(*catalogue(spark, data_dir))


def songs_of_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched songs of artists with more than ten matched songs."""
    return artists.songs_of_frequent_artists(*catalogue(spark, data_dir))


def artist_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's lower-median song duration."""
    return artists.artist_median_duration(*catalogue(spark, data_dir))


def artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist: counts, audio means, fade total and similarity mentions."""
    m, a = catalogue(spark, data_dir)
    return artists.artist_profile(m, a, similarity.artist_in_degree(m))


# Song rankings (tasks 3, 5, 6) -------------------------------------------------------------


def hottest_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 3: the ten hottest titled songs."""
    return songs.hottest_songs(*catalogue(spark, data_dir))


def longest_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5: the longest songs."""
    return songs.longest_songs(*catalogue(spark, data_dir))


def shortest_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5: the shortest songs."""
    return songs.shortest_songs(*catalogue(spark, data_dir))


def median_length_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 5: the songs around the lower median length."""
    return songs.median_length_songs(*catalogue(spark, data_dir))


def top_dance_energy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 6: the ten songs with the highest danceability + energy."""
    return songs.top_dance_energy_songs(*catalogue(spark, data_dir))


def top_songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's three hottest songs."""
    return songs.top_songs_per_artist(*catalogue(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed song lengths in 30-second buckets."""
    return songs.duration_histogram(latest_analysis_table(spark, data_dir))


def key_mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each key, mode and time signature combination."""
    return songs.key_mode_distribution(latest_analysis_table(spark, data_dir))


# Hit songs and terms (task 9) --------------------------------------------------------------


def hot_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 9's cohort of songs hotter than 0.95."""
    return hits.hot_songs(latest_analysis_table(spark, data_dir), HIT_THRESHOLD)


def hot_song_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 9: the cohort's mean measures."""
    return hits.hot_song_means(hits.hot_songs(latest_analysis_table(spark, data_dir), HIT_THRESHOLD))


def hot_song_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 9: the cohort's commonest key, mode and time signature."""
    return hits.hot_song_modes(hits.hot_songs(latest_analysis_table(spark, data_dir), HIT_THRESHOLD))


def hot_song_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 9: the cohort's ten commonest artist-term tokens."""
    m, a = catalogue(spark, data_dir)
    return hits.hot_song_terms(m, hits.hot_songs(a, HIT_THRESHOLD))


def hit_song_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 9's answer: the synthetic hit song."""
    return hits.hit_song_profile(*catalogue(spark, data_dir), threshold=HIT_THRESHOLD)


def hit_profile_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hit profile at hotness thresholds 0.5 to 0.95."""
    return hits.hit_profile_by_threshold(*catalogue(spark, data_dir), PROFILE_THRESHOLDS)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs and occurrences per artist-term token."""
    return hits.term_frequencies(latest_metadata_table(spark, data_dir))


def term_mean_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean song hotness per artist term."""
    return hits.term_mean_hotness(*catalogue(spark, data_dir))


def artist_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: analysed songs, hits above 0.95 hotness and the hit share."""
    return hits.artist_hit_share(*catalogue(spark, data_dir), threshold=HIT_THRESHOLD)


def term_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist term: song count and mean, lower-median and longest duration."""
    return hits.term_duration_profile(*catalogue(spark, data_dir))


# Similarity graph (task 8) -----------------------------------------------------------------


def artist_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 8's mention counts."""
    return similarity.artist_in_degree(latest_metadata_table(spark, data_dir))


def generic_and_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 8: the most and the least mentioned named artist."""
    return similarity.generic_and_unique_artists(
        similarity.artist_in_degree(latest_metadata_table(spark, data_dir))
    )


def similar_artist_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted directed similarity edges."""
    return similarity.similar_artist_edges(latest_metadata_table(spark, data_dir))


def mutual_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist pairs that list each other."""
    return similarity.mutual_similar_artists(
        similarity.similar_artist_edges(latest_metadata_table(spark, data_dir))
    )


def mentioned_only_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named as similar that own no song."""
    return similarity.mentioned_only_artists(latest_metadata_table(spark, data_dir))


def artist_similarity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists on the similarity graph."""
    return similarity.artist_similarity_pagerank(
        similarity.similar_artist_edges(latest_metadata_table(spark, data_dir))
    )


def similar_artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected similarity graph."""
    return similarity.similar_artist_components(
        similarity.similar_artist_edges(latest_metadata_table(spark, data_dir))
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes of the catalogue: artists linked as similar among themselves far more than to others."""
    return similarity.artist_communities(similarity.similar_artist_edges(latest_metadata_table(spark, data_dir)))


def artist_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists reachable in one and in two similarity hops."""
    return similarity.artist_two_hop_reach(
        similarity.similar_artist_edges(latest_metadata_table(spark, data_dir))
    )


def recommended_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten further artists for the listeners of each artist."""
    return similarity.recommended_artists(latest_metadata_table(spark, data_dir))


# Readable names, history, search and recordings ----------------------------------------------


def readable_song_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's artist name and title as text that people can read."""
    return names.readable_song_names(raw_metadata(spark, data_dir))


def song_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every past state of each song's artist and title, with validity times."""
    history = names.song_metadata_history(raw_metadata(spark, data_dir))
    return write_and_reload(history, f"{run_dir(spark, 'song-history')}/history")


def analysis_with_names_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis record with the artist and title that its song had when it was analysed."""
    rows = clean_analysis_rows(spark, data_dir).select("song_id", "analyzed_at", "loaded_at")
    return names.names_at(rows, song_metadata_history(spark, data_dir), "analyzed_at")


def misspelt_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists that are probably catalogued under several ids, spelt differently."""
    return names.misspelt_artist_names(names.readable_song_names(raw_metadata(spark, data_dir)))


def song_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index of titles and artist names, in word order so that a search reads few files."""
    index = names.song_search_index(readable_song_names(spark, data_dir))
    ordered = index.repartitionByRange("word", "song_id").sortWithinPartitions("word", "song_id")
    return write_and_reload(ordered, f"{run_dir(spark, 'song-search')}/index")


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings that are catalogued under several song ids."""
    return names.duplicate_recordings(readable_song_names(spark, data_dir), latest_analysis_table(spark, data_dir))


def hotness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tempo, loudness, length and the other features move a song's hotness."""
    return regression.hotness_regression(latest_analysis_table(spark, data_dir))


# Segment data and the average song (task 7) -------------------------------------------------


def _with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_analysis_table(spark, data_dir, with_segments=True)


def _valid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.valid_segments(segments.parse_segments(_with_segments(spark, data_dir)))


def parse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analysed song's segment lists as vectors and matrices, with a validity flag."""
    return segments.parse_segments(_with_segments(spark, data_dir))


def song_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections of every song, cut where its timbre changes."""
    return sections.song_sections(_valid_segments(spark, data_dir))


def invalid_segment_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose segment data is unusable, with the first reason."""
    return segments.invalid_segment_songs(_with_segments(spark, data_dir))


def mean_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 7's target length: mean segments per valid song, rounded down."""
    return segments.mean_segment_count(_valid_segments(spark, data_dir))


def average_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 7: the average song, segments tiled onto the common slots."""
    return segments.average_song(_valid_segments(spark, data_dir))


def average_song_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task 7 with overlapping (and skipping) windows."""
    return segments.average_song(_valid_segments(spark, data_dir), windows="overlap")


def resample_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-song slot weights and channel sums, the middle step of the average song."""
    return segments.resample_segments(_valid_segments(spark, data_dir))


def song_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-song segment count, mean loudness peak and mean pitch/timbre vectors."""
    return segments.song_segment_summary(_valid_segments(spark, data_dir))


def similar_songs_by_timbre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs that sound most like each song, by average timbre."""
    near = neighbours.nearest_neighbours(song_segment_summary(spark, data_dir), "song_id", "mean_timbre")
    return near.select(F.col("id").alias("song_id"), "rank", F.col("neighbour").alias("similar_song_id"), "distance")


def segment_channel_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment channel: minimum, maximum and mean over all valid segments."""
    return segments.segment_channel_ranges(_valid_segments(spark, data_dir))


def segment_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid songs per segment count."""
    return segments.segment_count_distribution(_valid_segments(spark, data_dir))


# Ingest and latest-record merges -------------------------------------------------------------


def ingest_song_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean analysis table written to a run folder (rows without a song id quarantined)."""
    out = run_dir(spark, "ingest_song_analysis")
    return jobs.ingest_analysis(raw_analysis(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def ingest_song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean metadata table (names unwrapped, lists split) written to a run folder."""
    out = run_dir(spark, "ingest_song_metadata")
    return jobs.ingest_metadata(raw_metadata(spark, data_dir), f"{out}/clean")


def ingest_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed classifier features written to a run folder (incomplete rows quarantined)."""
    out = run_dir(spark, "ingest_song_features")
    return jobs.ingest_features(raw_features(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def upsert_song_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest analysis record per song, merged into a maintained table."""
    table = latest_analysis_store(spark, run_dir(spark, "latest_song_analysis"))
    jobs.upsert_analysis(table, clean_analysis_rows(spark, data_dir))
    return table.read()


def upsert_song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest metadata record per song, merged into a maintained table."""
    table = latest_metadata_store(spark, run_dir(spark, "latest_song_metadata"))
    jobs.upsert_metadata(table, clean_metadata_rows(spark, data_dir))
    return table.read()


# Quality and load monitoring ---------------------------------------------------------------


def analysis_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN, infinity, zero and range counts per numeric analysis column."""
    return quality.analysis_quality_profile(raw_analysis(spark, data_dir))


def metadata_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank, wrapped and length counts per metadata text column."""
    return quality.metadata_quality_profile(raw_metadata(spark, data_dir))


def duplicate_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs delivered more than once, per table."""
    return quality.duplicate_song_records(raw_analysis(spark, data_dir), raw_metadata(spark, data_dir))


def late_analysis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows landed more than a day after they were computed."""
    return quality.late_analysis_rows(raw_analysis(spark, data_dir))


def daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed per table and day, with late analysis rows."""
    return quality.daily_load_counts(raw_analysis(spark, data_dir), raw_metadata(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose metadata spells the name in several ways."""
    return artists.artist_name_variants(clean_metadata_rows(spark, data_dir))


# Approximate statistics --------------------------------------------------------------------


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists and distinct mentioned ids."""
    return approx.approx_distinct_artists(clean_metadata_rows(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles of analysed songs."""
    return approx.approx_duration_quantiles(latest_analysis_table(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent artist-term tokens (at least 1% of all occurrences)."""
    return approx.approx_top_terms(latest_metadata_table(spark, data_dir))


# The artist classifier (task 10) -------------------------------------------------------------


# The catalogue job -------------------------------------------------------------------------


def catalog_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks 1-6, 8 and 9 answered in one run, as one long answer table (also writes the report)."""
    run = jobs.run_catalog_job(*catalogue(spark, data_dir), run_dir(spark, "catalog"))
    return run.answers


def catalog_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English text report of all tasks, the average song included, as (section, line_no, line)."""
    a = latest_analysis_table(spark, data_dir, with_segments=True)
    run = jobs.run_catalog_job(latest_metadata_table(spark, data_dir), a, run_dir(spark, "catalog"), with_average_song=True)
    return run.report


def build_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated song table (full outer join of M and A with fades and segment validity)."""
    catalog = jobs.build_song_catalog(
        latest_metadata_table(spark, data_dir), latest_analysis_table(spark, data_dir, with_segments=True)
    )
    table = SnapshotTable(spark, run_dir(spark, "song_catalog"), catalog.schema)
    return jobs.publish_song_catalog(catalog, table)
