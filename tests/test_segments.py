"""Segment parsing and the average song against a plain-Python version on small tables."""

from __future__ import annotations

import math
import re

import pytest

from cadence.operators import segments
from cadence.plans import queries
from cadence.plans.inputs import latest_analysis_table

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
LISTS = segments.LIST_COLUMNS


def _parse_list(text):
    if text is None:
        return None
    tokens = [t for t in text.split(" ") if t != ""]
    values = []
    for t in tokens:
        if not DECIMAL.match(t):
            return None
        v = float(t)
        if math.isinf(v) or math.isnan(v):
            return None
        values.append(v)
    return values


def _brute_parse(row):
    lists = {c: _parse_list(row[c]) for c in LISTS}
    for c in ("segments_pitches", "segments_timbre"):
        if lists[c] is not None:
            flat = lists[c]
            lists[c] = [flat[12 * i : 12 * i + 12] for i in range(len(flat) // 12)]
    n = None if lists["segments_start"] is None else len(lists["segments_start"])
    valid = all(v is not None for v in lists.values()) and n > 0 and all(len(v) == n for v in lists.values())
    return n, valid, lists


@pytest.fixture(scope="module")
def odd_latest(spark, data_root):
    return latest_analysis_table(spark, f"{data_root}/odd", with_segments=True)


def test_parse_matches_brute_force(odd_latest):
    raw = {r.song_id: r for r in odd_latest.collect()}
    parsed = {r.song_id: r for r in segments.parse_segments(odd_latest).collect()}
    assert set(raw) == set(parsed)
    for song, row in raw.items():
        n, valid, lists = _brute_parse(row.asDict())
        got = parsed[song]
        assert got.valid == valid, song
        assert got.n == n, song
        for c in LISTS:
            assert got[c] == lists[c], (song, c)


def test_invalid_reasons_cover_all_invalid_songs(odd_latest):
    parsed = segments.parse_segments(odd_latest)
    invalid = {r.song_id: r.reason for r in segments.invalid_segment_songs(odd_latest).collect()}
    expected_invalid = {r.song_id for r in parsed.filter("NOT valid").collect()}
    assert set(invalid) == expected_invalid
    raw = {r.song_id: r for r in odd_latest.collect()}
    for song, reason in invalid.items():
        row = raw[song]
        if any(row[c] is None for c in LISTS):
            assert reason == "missing"
        elif any(_parse_list(row[c]) is None for c in LISTS):
            assert reason == "bad_number"
        elif not [t for t in row["segments_start"].split(" ") if t]:
            assert reason == "empty"
        else:
            assert reason == "length_mismatch"
    assert {"missing", "bad_number", "length_mismatch"} <= set(invalid.values())


def _brute_average(songs, length, windows):
    """songs: list of per-song channel lists (each a list of n values)."""
    sums = [[0.0] * len(songs[0]) for _ in range(length)]
    counts = [0] * length
    for channels in songs:
        n = len(channels[0])
        for slot in range(length):
            if windows == "tiled":
                members = [j for j in range(n) if (j * length) // n == slot]
            else:
                w, r = n // length, n % length
                begin = (slot * n) // length
                count = w + (1 if (slot * r) % length < r else 0)
                members = [j for j in range(begin, min(begin + count, n))]
            for j in members:
                counts[slot] += 1
                for c, values in enumerate(channels):
                    sums[slot][c] += values[j]
    return counts, [[s / counts[i] if counts[i] else None for s in sums[i]] for i in range(length)]


def _channels(row):
    out = [row["segments_start"], row["segments_loudness_max"], row["segments_loudness_max_time"],
           row["segments_loudness_start"]]
    for m in ("segments_pitches", "segments_timbre"):
        out += [[seg[c] for seg in row[m]] for c in range(12)]
    return out


def _valid_rows(spark, values):
    # Two made-up songs whose every channel holds the given values.
    rows = []
    for i, ints in enumerate(values):
        vals = [float(v) for v in ints]
        n = len(vals)
        rows.append((f"s{i}", True, n, list(vals), [[v] * 12 for v in vals], [[v] * 12 for v in vals],
                     list(vals), list(vals), list(vals)))
    schema = ("song_id string, valid boolean, n int, segments_start array<double>, "
              "segments_pitches array<array<double>>, segments_timbre array<array<double>>, "
              "segments_loudness_max array<double>, segments_loudness_max_time array<double>, "
              "segments_loudness_start array<double>")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("windows, expected", [("tiled", [13 / 3, 9, 5]), ("overlap", [13 / 3, 2, 29 / 3])])
def test_hand_worked_average(spark, windows, expected):
    valid = _valid_rows(spark, [[1, 2, 3, 4, 5], [10, 20]])
    assert segments.target_length(valid) == 3
    got = segments.average_song(valid, windows=windows).orderBy("slot").collect()
    assert [r.start for r in got] == pytest.approx(expected)
    assert [r.pitch_11 for r in got] == pytest.approx(expected)


@pytest.mark.parametrize("windows", ["tiled", "overlap"])
def test_average_song_matches_brute_force(spark, odd_latest, windows):
    valid = segments.valid_segments(segments.parse_segments(odd_latest))
    rows = [r.asDict() for r in valid.collect()]
    length = sum(r["n"] for r in rows) // len(rows)
    counts, means = _brute_average([_channels(r) for r in rows], length, windows)
    got = segments.average_song(valid, windows=windows).orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(length))
    for r in got:
        assert r.segments == counts[r.slot]
        values = [r[c] for c in segments.CHANNELS]
        assert values == pytest.approx(means[r.slot], rel=1e-9)


def test_resample_sums_to_average(spark, odd_latest):
    valid = segments.valid_segments(segments.parse_segments(odd_latest))
    parts = segments.resample_segments(valid).collect()
    by_song = {}
    for p in parts:
        by_song.setdefault(p.song_id, 0)
        by_song[p.song_id] += p.weight
    assert by_song == {r.song_id: r.n for r in valid.collect()}
    average = {r.slot: r for r in segments.average_song(valid).collect()}
    totals = {}
    for p in parts:
        w, s = totals.get(p.slot, (0, [0.0] * 28))
        totals[p.slot] = (w + p.weight, [a + b for a, b in zip(s, p.sums)])
    for slot, (w, s) in totals.items():
        assert average[slot].segments == w
        assert [x / w for x in s] == pytest.approx([average[slot][c] for c in segments.CHANNELS])


def test_summary_and_distribution(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    summary = queries.song_segment_summary(spark, data_dir).collect()
    valid = {r.song_id: r for r in queries.parse_segments(spark, data_dir).filter("valid").collect()}
    assert {r.song_id for r in summary} == set(valid)
    for r in summary:
        v = valid[r.song_id]
        assert r.n == v.n
        assert r.mean_loudness_max == pytest.approx(sum(v.segments_loudness_max) / v.n)
        assert r.mean_pitches == pytest.approx([sum(row[c] for row in v.segments_pitches) / v.n for c in range(12)])
        assert r.last_start == v.segments_start[-1]
    dist = queries.segment_count_distribution(spark, data_dir).collect()
    counts = queries.mean_segment_count(spark, data_dir).first()
    assert sum(r.n * r.songs for r in dist) == counts.segments
    assert sum(r.songs for r in dist) == counts.songs
    assert counts.length == counts.segments // counts.songs


def test_overlap_resample_sums_to_overlap_average(spark, odd_latest):
    valid = segments.valid_segments(segments.parse_segments(odd_latest))
    parts = segments.resample_segments(valid, windows="overlap").collect()
    average = {r.slot: r for r in segments.average_song(valid, windows="overlap").collect()}
    totals = {}
    for p in parts:
        w, s = totals.get(p.slot, (0, [0.0] * 28))
        totals[p.slot] = (w + p.weight, [a + b for a, b in zip(s, p.sums)])
    for slot, (w, s) in totals.items():
        assert average[slot].segments == w
        assert [x / w for x in s] == pytest.approx([average[slot][c] for c in segments.CHANNELS])


def test_a_list_that_ends_in_a_line_break_is_not_numbers(spark):
    row = {c: "1 2" for c in segments.VECTOR_LISTS} | {c: " ".join(["1"] * 24) for c in segments.MATRIX_LISTS}
    rows = [{"song_id": "good", **row}, {"song_id": "bad", **row, "segments_start": "1 2\n"}]
    assert {r.song_id: r.valid for r in segments.parse_segments(spark.createDataFrame(rows)).collect()} == {"good": True, "bad": False}


def test_only_unusual_numbers_are_parsed_to_check_a_list(spark):
    long = "9" * 300
    lists = {
        "1 -2.5 +.5 3.": True, "": True, "  1  2 ": True, long: True, "9" + long: True, "9" * 309: False, "1 1e5": True,
        "1 1e400": False, "1 nan": False, "1,5": False, "1 -": False, None: False,
    }
    frame = spark.createDataFrame([(text,) for text in lists], "c string").select("c", segments._usable("c").alias("usable"))
    assert {r.c: r.usable for r in frame.collect()} == lists
    plain, _, unusual = frame._jdf.queryExecution().analyzed().toString().partition("ELSE")
    assert "cast(" not in plain and "cast(" in unusual
