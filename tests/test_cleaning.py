"""Row-level cleaning rules on small hand-made rows, odd values included."""

from __future__ import annotations

import math

from conftest import assert_same_rows, rows_of

from cadence.operators.cleaning import (
    analysis_quarantine,
    clean_analysis,
    clean_features,
    clean_metadata,
    features_quarantine,
)
from cadence.operators.latest import latest_analysis
from cadence.plans.inputs import raw_analysis, raw_metadata
from cadence.schemas import ANALYSIS_SCHEMA, FEATURES_RAW_SCHEMA, METADATA_RAW_SCHEMA


def _metadata(spark, rows):
    full = [
        (r[0], r[1], r[2], None, None, None, None, r[3], r[4], r[5], r[6], None) for r in rows
    ]
    return spark.createDataFrame(full, METADATA_RAW_SCHEMA)


def test_metadata_unwrap_and_split(spark):
    rows = [
        ("s1", "a1", "b'A, B'", " ", 'b"It\'s, ok"', "x  y ", "rock  pop"),
        ("s2", " \t", "b''", "Home", "Plain title", "", "   "),
        ("\t", "a2", "Unwrapped", None, "b'", None, None),
        ("s3", "a3", "b'Caf\\xc3\\xa9'", "x", "b'x\"", "a1 a1", "Hip Hop"),
    ]
    got = {r.title: r for r in clean_metadata(_metadata(spark, rows)).collect()}
    first = got["It's, ok"]
    assert first.artist_name == "A, B" and first.artist_location is None
    assert first.similar_artists == ["x", "y"] and first.artist_terms == ["rock", "pop"]
    second = got["Plain title"]
    assert second.artist_id is None and second.artist_name is None
    assert second.similar_artists == [] and second.artist_terms == []
    third = got["b'"]
    assert third.song_id is None and third.artist_name == "Unwrapped"
    assert third.similar_artists is None
    fourth = got["b'x\""]
    assert fourth.artist_name == "Caf\\xc3\\xa9"
    assert fourth.similar_artists == ["a1", "a1"] and fourth.artist_terms == ["Hip", "Hop"]
    assert clean_metadata(_metadata(spark, rows)).count() == len(rows)


def test_analysis_nonfinite_to_null_and_quarantine(spark):
    nan, inf = float("nan"), float("inf")
    base = [None] * 23
    rows = []
    for sid, hot, dur in [("s1", nan, 1.0), ("s2", inf, -inf), (" ", 0.5, 2.0), (None, 0.1, 0.0), ("s3", 0.0, 0.0)]:
        row = list(base)
        row[0], row[1], row[3] = sid, hot, dur
        rows.append(tuple(row))
    raw = spark.createDataFrame(rows, ANALYSIS_SCHEMA)
    clean = {r.song_id: r for r in clean_analysis(raw).collect()}
    assert set(clean) == {"s1", "s2", "s3"}
    assert clean["s1"].hotness is None and clean["s1"].duration == 1.0
    assert clean["s2"].hotness is None and clean["s2"].duration is None
    assert clean["s3"].hotness == 0.0 and clean["s3"].duration == 0.0
    assert analysis_quarantine(raw).count() == 2
    assert clean_analysis(raw).count() + analysis_quarantine(raw).count() == raw.count()


def test_features_parse_and_quarantine(spark):
    good = ["SO1", " 358.2 ", "1.9", "0.0", "3", "0.2", "-19.3", "0", "108.3", "4.0", "358.1"]
    rows = [
        tuple(good),
        tuple(good),  # an exact repeat, kept once
        ("SO2", "1e2", "\t2.5\t", None, "4.5", None, "-1", "1", "90", "3", "98"),  # key 4.5 is not whole
        ("SO3", "nan", "1", None, "1", None, "-1", "1", "90", "3", "98"),
        ("SO4", "1e999", "1", None, "1", None, "-1", "1", "90", "3", "98"),
        ("   ", "1", "1", None, "1", None, "-1", "1", "90", "3", "98"),
        ("SO5", "1", "1", "x", "7", "y", "-1", "1.0", "1E1", "7", ".5"),
    ]
    raw = spark.createDataFrame(rows, FEATURES_RAW_SCHEMA)
    got = {r.song_id: r for r in clean_features(raw).collect()}
    assert set(got) == {"SO1", "SO5"}
    assert got["SO1"].duration == 358.2 and got["SO1"].time_signature == 4 and got["SO1"].key == 3
    assert got["SO5"].tempo == 10.0 and got["SO5"].start_of_fade_out == 0.5 and got["SO5"].mode == 1
    assert clean_features(raw).count() == 2
    assert features_quarantine(raw).count() == 4
    assert all(not math.isnan(v) for r in got.values() for v in r[1:])


def test_dedupe_keeps_latest_record(spark, data_root):
    raw = raw_analysis(spark, f"{data_root}/odd")
    deduped = clean_analysis(raw, dedupe=True)
    assert deduped.count() == deduped.select("song_id").distinct().count()
    assert_same_rows(rows_of(deduped), rows_of(latest_analysis(clean_analysis(raw))))
    meta = clean_metadata(raw_metadata(spark, f"{data_root}/odd"), dedupe=True)
    assert meta.filter("song_id IS NULL").count() == 0
    assert meta.count() == meta.select("song_id").distinct().count()
