"""Positional and named CSV sources: dirty text files and round trips through CSV."""

from __future__ import annotations

import math
import os
import tempfile

from cadence.operators.cleaning import clean_metadata
from cadence.plans.inputs import raw_analysis, raw_metadata
from cadence.sources.csv import (
    ANALYSIS_POSITIONS,
    METADATA_POSITIONS,
    read_analysis_csv,
    read_metadata_csv,
    read_named_csv,
    write_analysis_csv,
    write_metadata_csv,
)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _blank_none(row) -> tuple:
    return tuple(None if v == "" else v for v in row)


def test_dirty_positional_analysis(spark):
    folder = tempfile.mkdtemp(prefix="cadence-csv-")
    header = ",song_id," + ",".join(f"f{i}" for i in range(2, 25)) + "\n"

    def line(sid, hot, key, dur="200.5", start="0 1.5  3"):
        fields = [""] * 25
        fields[1], fields[2], fields[5], fields[8], fields[18] = sid, hot, dur, key, start
        return ",".join(fields) + "\n"

    _write(f"{folder}/a/part-1.csv", header + line("S1", "0.5", "4.0") + line("S2", "nan", "x"))
    _write(f"{folder}/a/b/part-2.csv", line("S3", "inf", "7") + header + line("S4", "0.9", "3", dur="oops"))
    _write(f"{folder}/short.csv", "0,S5,0.1\n")
    rows = {r.song_id: r for r in read_analysis_csv(spark, folder).collect()}
    assert set(rows) == {"S1", "S2", "S3", "S4", "S5"}
    assert rows["S1"].key == 4 and rows["S1"].hotness == 0.5 and rows["S1"].segments_start == "0 1.5  3"
    assert math.isnan(rows["S2"].hotness) and rows["S2"].key is None
    assert math.isinf(rows["S3"].hotness) and rows["S3"].key == 7
    assert rows["S4"].duration is None
    assert rows["S5"].hotness == 0.1 and rows["S5"].duration is None


def test_dirty_positional_metadata(spark):
    folder = tempfile.mkdtemp(prefix="cadence-csv-")
    header = "x,fam,hot,artist_id,lat,lon,loc,artist_name,song_id,title,similar,terms\n"
    text = (
        header
        + "0,0.1,0.2,A1,,,\"Paris, TX\",\"b'A, B'\",S1,\"b\"\"It's, ok\"\"\",A2  A3,rock pop\n"
        + "1,,,A2,,,,b'',S2,Plain,,\n"
    )
    _write(f"{folder}/m.csv", text)
    raw = read_metadata_csv(spark, folder)
    clean = {r.song_id: r for r in clean_metadata(raw).collect()}
    assert clean["S1"].artist_name == "A, B" and clean["S1"].title == "It's, ok"
    assert clean["S1"].artist_location == "Paris, TX" and clean["S1"].similar_artists == ["A2", "A3"]
    assert clean["S2"].artist_name is None and clean["S2"].similar_artists is None


def test_positional_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="cadence-csv-") + "/x"
    analysis = raw_analysis(spark, data_dir)
    write_analysis_csv(analysis, f"{out}/analysis")
    back = read_analysis_csv(spark, f"{out}/analysis")
    cols = list(ANALYSIS_POSITIONS.values())
    # CSV cannot tell an empty text from a missing one; compare with empty text as NULL.
    want = sorted((_blank_none(r) for r in analysis.select(cols).collect()), key=repr)
    got = sorted((_blank_none(r) for r in back.select(cols).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        diff = [(a, b) for a, b in zip(g, w) if not _same(a, b)]
        assert not diff, diff

    metadata = raw_metadata(spark, data_dir)
    write_metadata_csv(metadata, f"{out}/metadata")
    back = read_metadata_csv(spark, f"{out}/metadata")
    cols = [c for c in METADATA_POSITIONS.values()]
    want = sorted((_blank_none(r) for r in metadata.select(cols).collect()), key=repr)
    got = sorted((_blank_none(r) for r in back.select(cols).collect()), key=repr)
    assert got == want


def test_named_csv_any_order(spark):
    folder = tempfile.mkdtemp(prefix="cadence-csv-")
    _write(f"{folder}/songs1.csv", ",tempo,song_id,duration\n0,120.5,S1, 200 \n1,,S2,nan\n")
    _write(f"{folder}/notes.txt", "not a csv\n")
    rows = read_named_csv(spark, folder, ["song_id", "duration", "tempo"]).collect()
    assert sorted(map(tuple, rows)) == [("S1", " 200 ", "120.5"), ("S2", "nan", None)]
