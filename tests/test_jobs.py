"""Writing jobs: ingest laws, idempotent merges, the catalogue answer table and report."""

from __future__ import annotations

import tempfile

from conftest import assert_same_rows, rows_of
from pyspark.sql import functions as F

from cadence.operators import artists, hits, similarity, songs
from cadence.operators.latest import latest_analysis, latest_analysis_store, latest_metadata_store
from cadence.plans import jobs, queries
from cadence.plans.catalog import TASK_HEADINGS
from cadence.plans.inputs import catalogue, clean_analysis_rows, clean_metadata_rows, raw_analysis
from cadence.sources.storage import SnapshotTable


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="cadence-job-")


def test_ingest_analysis_keeps_every_row(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = _fresh()
    raw = raw_analysis(spark, data_dir)
    clean = jobs.ingest_analysis(raw, f"{out}/clean", f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantined.count() == raw.count()
    assert quarantined.count() > 0
    doubles = [f.name for f in clean.schema.fields if f.dataType.simpleString() == "double"]
    bad = clean.filter(F.exists(F.array(*doubles), lambda v: F.isnan(v) | (F.abs(v) == float("inf"))))
    assert bad.count() == 0


def test_merge_is_idempotent_and_order_free(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = clean_analysis_rows(spark, data_dir)
    expected = rows_of(latest_analysis(rows))

    once = latest_analysis_store(spark, f"{_fresh()}/a")
    jobs.upsert_analysis(once, rows)
    jobs.upsert_analysis(once, rows)  # the same input again changes nothing
    assert_same_rows(rows_of(once.read()), expected)

    batched = latest_analysis_store(spark, f"{_fresh()}/a")
    # Three batches, later records first: the table must not depend on arrival order.
    parts = rows.randomSplit([0.2, 0.3, 0.5], seed=7)
    for part in reversed(parts):
        jobs.upsert_analysis(batched, part)
    assert_same_rows(rows_of(batched.read()), expected)

    replayed = latest_analysis_store(spark, f"{_fresh()}/a")
    jobs.upsert_analysis(replayed, parts[0], version=1)
    jobs.upsert_analysis(replayed, parts[1], version=2)
    jobs.upsert_analysis(replayed, parts[1], version=2)  # a replayed batch is skipped
    jobs.upsert_analysis(replayed, parts[2], version=3)
    assert replayed.versions() == [1, 2, 3]
    assert_same_rows(rows_of(replayed.read()), expected)


def test_a_merge_writes_only_its_batch(spark):
    table = latest_metadata_store(spark, f"{_fresh()}/m")
    assert table.read() is None
    expected = {}
    for version in range(1, 21):
        rows = 3_000 if version == 1 else 30
        batch = spark.range(rows).selectExpr(
            f"concat('S', id * {version}) song_id", "'A' artist_id", "'n' artist_name", f"'title {version}' title",
            f"timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, {version % 7}) loaded_at",
        )
        missing = [f for f in table.schema.fields if f.name not in batch.columns]
        table.merge(batch.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]))
        for i in range(rows):
            song = f"S{i * version}"
            expected[song] = max(expected.get(song, (-1, "")), (version % 7, f"title {version}"))
    written = SnapshotTable(spark, table.root, table.schema)
    assert [written.read(v).count() for v in table.versions()] == [3_000] + [30] * 19
    assert len(table._runs()) < table.most_runs
    assert {r.song_id: r.title for r in table.read().collect()} == {song: title for song, (_, title) in expected.items()}
    assert table.read(1).filter("title = 'title 1'").count() == 3_000
    found = table.read_matching(spark.createDataFrame([("S0",), ("none",)], "song_id string"), 20)
    assert [r.title for r in found.collect()] == [expected["S0"][1]]


def test_metadata_merge_drops_rows_without_id(spark, data_root):
    data_dir = f"{data_root}/odd"
    table = latest_metadata_store(spark, f"{_fresh()}/m")
    rows = clean_metadata_rows(spark, data_dir)
    jobs.upsert_metadata(table, rows)
    merged = table.read()
    assert merged.filter(F.col("song_id").isNull()).count() == 0
    assert merged.count() == rows.filter(F.col("song_id").isNotNull()).select("song_id").distinct().count()


def test_catalog_answers_match_individual_queries(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    run = jobs.run_catalog_job(*catalogue(spark, data_dir), _fresh() + "/run")
    answers = {t: sorted((r.rank, r.item_id, r.value) for r in rows) for t, rows in _by_task(run.answers)}
    m, a = catalogue(spark, data_dir)
    top = artists.top_artists_by_song_count(m).collect()
    assert answers["songs_per_artist"] == sorted((r.rank, r.artist_id, float(r.songs)) for r in top)
    med = songs.median_length_songs(m, a).collect()
    assert answers["median"] == sorted((r.position, r.song_id, r.minutes) for r in med)
    gen = {r.kind: r.artist_id for r in similarity.generic_and_unique_artists(similarity.artist_in_degree(m)).collect()}
    assert {rank: item for rank, item, _ in answers["generic_unique"]} == {0: gen["generic"], 1: gen["unique"]}
    profile = hits.hit_song_profile(m, a).first()
    assert [item for _, item, _ in answers["hit_profile"]] == [
        "duration", "fade_in", "loudness", "fade_out", "tempo", "key", "mode", "time_signature"]
    assert answers["hit_profile"][0][2] == profile.duration
    lines = run.report.collect()
    headings = [r.line for r in lines if r.line_no == 0]
    assert sorted(headings) == sorted(TASK_HEADINGS.values())
    assert all(r.line for r in lines)


def _by_task(df):
    grouped = {}
    for r in df.collect():
        grouped.setdefault(r.task, []).append(r)
    return grouped.items()


def test_song_catalog_covers_both_sides(spark, data_root):
    data_dir = f"{data_root}/odd"
    cat = queries.build_song_catalog(spark, data_dir)
    m, a = catalogue(spark, data_dir)
    ids = {r.song_id for r in m.select("song_id").union(a.select("song_id")).distinct().collect()}
    rows = cat.collect()
    assert {r.song_id for r in rows} == ids and len(rows) == len(ids)
    for r in rows:
        assert r.has_metadata or r.has_analysis
        assert (r.segments_valid is None) == (not r.has_analysis)


def test_report_file_holds_every_line_in_order(spark, data_root):
    out = _fresh() + "/run"
    run = jobs.run_catalog_job(*catalogue(spark, f"{data_root}/odd"), out)
    written = [r.value for r in spark.read.text(f"{out}/report").collect()]
    expected = [r.line for r in run.report.orderBy("section", "line_no").collect()]
    assert written == expected
    assert written[0] == "Task 1. Artists with the most songs"
    assert any(line.startswith("Most generic: ") for line in written)
    assert not any("null" in line.lower() for line in written)
