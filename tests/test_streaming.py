"""Streaming jobs: results after many micro-batches, stops and restarts equal the batch results."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duckdb_rows, rows_of

from cadence.operators import artists, similarity
from cadence.operators.joins import joined_songs
from cadence.operators.latest import latest_analysis_store, latest_metadata_store
from cadence.plans import duckdb_sql
from cadence.plans.catalog import catalog_answers
from cadence.plans.inputs import catalogue, latest_analysis_table, latest_metadata_table
from cadence.schemas import ANALYSIS_SCHEMA
from cadence.sources.storage import SnapshotTable
from cadence.streaming import aggregates, ingest, overdue, sessions


def _chunks(path: str, parts: int):
    """The table's rows in loaded_at order, cut into ``parts`` pieces at distinct loaded_at values."""
    table = pq.read_table(path).sort_by("loaded_at")
    loaded = table.column("loaded_at").to_pylist()
    size = max(1, len(loaded) // parts)
    cuts, start = [], 0
    while start < len(loaded):
        end = min(len(loaded), start + size)
        while end < len(loaded) and loaded[end] == loaded[end - 1]:
            end += 1
        cuts.append((start, end))
        start = end
    return [table.slice(a, b - a) for a, b in cuts]


def _land(folder: str, name: str, chunks, first: int, last: int) -> None:
    """Write chunks [first, last) into the landing folder, in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = f"{folder}/{name}_{i:03d}.parquet"
        pq.write_table(chunks[i], path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def landing(data_root):
    folder = tempfile.mkdtemp(prefix="cadence-landing-")
    source = f"{data_root}/odd"
    return {
        "folder": folder,
        "analysis": _chunks(f"{source}/song_analysis.parquet", 5),
        "metadata": _chunks(f"{source}/song_metadata.parquet", 5),
        "source": source,
    }


def test_ingest_survives_restart(spark, landing):
    root = tempfile.mkdtemp(prefix="cadence-stream-")
    folder = landing["folder"]
    chunks = landing["analysis"]
    _land(folder, "song_analysis", chunks, 0, 2)
    args = (spark, folder, f"{root}/latest", f"{root}/quarantine", f"{root}/checkpoint")
    ingest.start_analysis_ingest(*args, max_files_per_trigger=1).awaitTermination()
    _land(folder, "song_analysis", chunks, 2, len(chunks))
    ingest.start_analysis_ingest(*args, max_files_per_trigger=1).awaitTermination()
    table = latest_analysis_store(spark, f"{root}/latest")
    assert table.latest_version() == len(chunks)
    expected = rows_of(latest_analysis_table(spark, landing["source"], with_segments=True))
    assert_same_rows(rows_of(table.read()), expected)
    quarantined = SnapshotTable(spark, f"{root}/quarantine", ANALYSIS_SCHEMA).read_all().count()
    blank = sum(1 for c in chunks for v in c.column("song_id").to_pylist() if v is None or not v.strip(" \t\n\r\x00"))
    assert quarantined == blank


def test_metadata_ingest_in_batches(spark, landing):
    root = tempfile.mkdtemp(prefix="cadence-stream-")
    _land(landing["folder"], "song_metadata", landing["metadata"], 0, len(landing["metadata"]))
    ingest.start_metadata_ingest(
        spark, landing["folder"], f"{root}/latest", f"{root}/q", f"{root}/cp", max_files_per_trigger=2
    ).awaitTermination()
    got = latest_metadata_store(spark, f"{root}/latest").read()
    expected = latest_metadata_table(spark, landing["source"], with_artist_attributes=True)
    assert_same_rows(rows_of(got), rows_of(expected))


def test_maintained_counts_equal_batch_counts(spark, landing):
    chunks = landing["metadata"]
    folder = landing["folder"]
    _land(folder, "song_metadata", chunks, 0, 3)
    counts_root = tempfile.mkdtemp(prefix="cadence-counts-")
    degree_root = tempfile.mkdtemp(prefix="cadence-degree-")
    for first_round in (True, False):
        if not first_round:
            _land(folder, "song_metadata", chunks, 3, len(chunks))
        q1, counts = aggregates.start_artist_song_counts(spark, folder, counts_root, f"{counts_root}/cp", 1)
        q1.awaitTermination()
        q2, degree = aggregates.start_artist_in_degree(spark, folder, degree_root, f"{degree_root}/cp", 1)
        q2.awaitTermination()
    m = latest_metadata_table(spark, landing["source"])
    expected_counts = rows_of(artists.artist_song_counts(m).select("artist_id", "artist_name", "songs"))
    assert_same_rows(rows_of(aggregates.artist_song_counts_view(counts.aggregate.read())), expected_counts)
    expected_degree = rows_of(similarity.artist_in_degree(m))
    assert_same_rows(rows_of(aggregates.in_degree_view(degree.aggregate.read())), expected_degree)


def test_replayed_batch_changes_nothing(spark, landing):
    root = tempfile.mkdtemp(prefix="cadence-replay-")
    sink = aggregates.MaintainedMetadataAggregate(
        spark, root, aggregates.artist_song_contributions, aggregates.ARTIST_SONGS_SCHEMA
    )
    raw_schema = spark.read.parquet(f"{landing['source']}/song_metadata.parquet").schema
    batches = [spark.createDataFrame(c.to_pylist(), raw_schema) for c in landing["metadata"][:3]]
    sink(batches[0], 0)
    sink(batches[1], 1)
    before = rows_of(sink.aggregate.read())
    sink(batches[1], 1)
    assert rows_of(sink.aggregate.read()) == before
    assert sink.aggregate.versions() == [1, 2]


def test_hourly_counts_and_alerts_match_sql(spark, landing):
    folder = landing["folder"]
    _land(folder, "song_analysis", landing["analysis"], 0, len(landing["analysis"]))
    root = tempfile.mkdtemp(prefix="cadence-hourly-")
    query, hourly = aggregates.start_hourly_analysis_counts(spark, folder, root, f"{root}/cp", 1)
    query.awaitTermination()
    expected = duckdb_rows(duckdb_sql.STREAMING_HOURLY_ANALYSIS_COUNTS_SQL, landing["source"])
    assert_same_rows(rows_of(hourly.result()), expected)
    late = hourly.late.read_all().count()
    kept = sum(r.rows for r in hourly.result().collect())
    non_blank = spark.read.parquet(f"{landing['source']}/song_analysis.parquet").filter(
        "song_id IS NOT NULL AND trim(song_id) <> ''"
    ).count()
    assert late + kept == non_blank

    alerts_root = tempfile.mkdtemp(prefix="cadence-alerts-")
    query, alerts = aggregates.start_hot_song_alerts(spark, folder, alerts_root, f"{alerts_root}/cp", 2)
    query.awaitTermination()
    expected = duckdb_rows(duckdb_sql.STREAMING_HOT_SONG_ALERTS_SQL, landing["source"])
    assert_same_rows(rows_of(alerts.alerted.read()), expected)
    emitted = alerts.emitted.read_all()
    assert emitted.count() == emitted.select("song_id").distinct().count() == len(expected)


def test_streaming_answers_equal_batch_answers(spark, landing):
    folder = landing["folder"]
    _land(folder, "song_metadata", landing["metadata"], 0, len(landing["metadata"]))
    _land(folder, "song_analysis", landing["analysis"], 0, len(landing["analysis"]))
    root = tempfile.mkdtemp(prefix="cadence-answers-")
    query, sink = aggregates.start_catalog_answers(spark, folder, root, f"{root}/cp", 3)
    query.awaitTermination()
    expected = rows_of(catalog_answers(joined_songs(*catalogue(spark, landing["source"]))))
    assert_same_rows(rows_of(sink.answers.read()), expected)


def test_a_table_may_be_a_folder_of_part_files(spark, data_root):
    table = spark.read.schema(ANALYSIS_SCHEMA).parquet(f"{data_root}/odd/song_analysis.parquet")
    root = tempfile.mkdtemp(prefix="cadence-folders-")
    table.repartition(3).write.parquet(f"{root}/landing/song_analysis.parquet")
    query, sink = aggregates.start_hourly_analysis_counts(spark, f"{root}/landing", f"{root}/state", f"{root}/progress")
    query.awaitTermination()
    expected = duckdb_rows(duckdb_sql.STREAMING_HOURLY_ANALYSIS_COUNTS_SQL, f"{data_root}/odd")
    assert_same_rows(rows_of(sink.result()), expected)


def test_hourly_counts_with_a_split_load_time_and_a_stop_between_writes(spark, monkeypatch):
    # Two rows landed at 12:00: the second was analysed four hours before the first.
    rows = [("a", "08:00", "09:00"), ("b", "12:00", "12:00"), ("c", "08:10", "12:00"), ("d", "08:20", "13:00")]
    batches = [
        spark.createDataFrame(part, "song_id string, a string, l string").selectExpr(
            "song_id", "cast('2024-05-01 ' || a as timestamp_ntz) analyzed_at", "cast('2024-05-01 ' || l as timestamp_ntz) loaded_at"
        )
        for part in (rows[:2], rows[2:])
    ]
    root = tempfile.mkdtemp(prefix="cadence-hours-")
    sink = aggregates.HourlyAnalysisCounts(spark, root)
    sink(batches[0], 0)
    write = SnapshotTable.write
    for stopped_at in (sink.late, sink.high_mark, sink.counts):
        def stop(self, df, version, stopped_at=stopped_at):
            if self is stopped_at:
                raise InterruptedError
            return write(self, df, version)

        monkeypatch.setattr(SnapshotTable, "write", stop)
        with pytest.raises(InterruptedError):
            sink(batches[1], 1)
    monkeypatch.setattr(SnapshotTable, "write", write)
    sink(batches[1], 1)
    assert [(r.window_start.hour, r.rows) for r in sink.result().orderBy("window_start").collect()] == [(8, 2), (12, 1)]
    assert [r.song_id for r in sink.late.read_all().collect()] == ["d"]


@pytest.mark.parametrize("ahead", ["analysis", "metadata"])
def test_overdue_warnings_do_not_depend_on_the_streams(spark, landing, ahead):
    """One stream runs ahead of the other, the job stops in between and runs one batch again."""
    seen, analysed = {}, {}
    for times, chunks in ((seen, landing["metadata"]), (analysed, landing["analysis"])):
        for row in (r for c in chunks for r in c.select(["song_id", "loaded_at"]).to_pylist()):
            if row["song_id"] and row["song_id"].strip():
                times.setdefault(row["song_id"], row["loaded_at"])
    now = max(r["loaded_at"] for c in landing["analysis"] for r in c.to_pylist() if r["song_id"] and r["song_id"].strip())
    month = timedelta(days=30)
    want = {(s, t, t + month) for s, t in seen.items() if t + month < now and not (s in analysed and analysed[s] <= t + month)}
    root, folder = tempfile.mkdtemp(prefix="cadence-stream-"), landing["folder"]
    behind = "metadata" if ahead == "analysis" else "analysis"
    _land(folder, f"song_{ahead}", landing[ahead], 0, len(landing[ahead]))
    _land(folder, f"song_{behind}", landing[behind], 0, 2)
    for last in (2, len(landing[behind])):
        _land(folder, f"song_{behind}", landing[behind], 2, last)
        query, sink = overdue.start_overdue_analyses(spark, folder, root, f"{root}/checkpoint", max_files_per_trigger=1)
        query.awaitTermination()
    found = [tuple(r) for r in sink.warnings.read_all().collect()]
    assert want and set(found) == want and len(found) == len(want)
    empty = spark.createDataFrame([], "song_id string, loaded_at timestamp_ntz, analysed boolean")
    sink(empty, sink.seen.latest_version() - 1)
    assert sink.warnings.read_all().count() == len(want)


def test_one_notice_for_each_delivery(spark, landing):
    rows = sorted(
        (r["loaded_at"], (r["artist_id"] or "").strip() and r["artist_id"], (r["song_id"] or "").strip() and r["song_id"])
        for chunk in landing["metadata"] for r in chunk.select(["loaded_at", "artist_id", "song_id"]).to_pylist()
    )
    gap, last, open_, want = timedelta(days=7), rows[-1][0], {}, []
    for at, artist, song in [*rows, *((last + 2 * gap, a, "") for a in {r[1] for r in rows})]:
        if not artist:
            continue
        session = open_.get(artist)
        if session and at - session[1] >= gap:
            if last - session[1] >= gap:
                want.append((artist, session[0], session[1], session[2], len(session[3])))
            session = None
        start, _, n, songs = session or (at, at, 0, set())
        open_[artist] = (start, at, n + 1, songs | ({song} if song else set()))
    folder, found = landing["folder"], []
    for files, stops in ((1, (2, 5)), (None, (5,))):
        root, first = tempfile.mkdtemp(prefix="cadence-notices-"), 0
        for stop in stops:
            _land(f"{folder}/{files}", "song_metadata", landing["metadata"], first, stop)
            query, sink = sessions.start_load_notices(spark, f"{folder}/{files}", root, f"{root}/cp", files)
            query.awaitTermination()
            first = stop
        found.append(sorted(map(tuple, sink.notices.read_all().collect())))
    assert want and found == [sorted(want)] * 2
