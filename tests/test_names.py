"""Readable names and what is built on them, against plain Python over the same rows."""

from __future__ import annotations

import ast
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
import regex

from cadence.functions import readable_text
from cadence.operators import names
from cadence.plans import queries as q
from cadence.plans.inputs import clean_analysis_rows, latest_analysis_table, raw_metadata


def decoded(text):
    if text is None:
        return None
    if len(text) >= 3 and text[:2] in ("b'", 'b"') and text[-1] == text[1]:
        ascii_only = "".join(c if ord(c) < 128 else "".join(f"\\x{b:02x}" for b in c.encode()) for c in text)
        text = ast.literal_eval(ascii_only).decode("utf-8", "replace")
    return text if text.strip("".join(map(chr, range(33)))) else None


@pytest.mark.parametrize(
    "stored, shown",
    [
        (r"b'Caf\xc3\xa9'", "Café"),
        (r'b"I\'m \"in\" \\ here"', 'I\'m "in" \\ here'),
        (r"b'a\tb\nc\qd\x1'", "a\tb\nc\\qd\\x1"),
        ("b'déjà'", "déjà"),
        (r"Caf\xc3", r"Caf\xc3"),
        (r"b'\xc3'", "�"),
        (r"b' \n'", None),
        ("b''", None),
        ("b'", "b'"),
        (None, None),
    ],
)
def test_readable_text(spark, stored, shown):
    assert spark.createDataFrame([(stored,)], "t string").select(readable_text("t")).first()[0] == shown


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    """Per song its deliveries (loaded_at, artist_id, artist_name, title) in order of time."""
    found = defaultdict(set)
    for r in raw_metadata(spark, f"{data_root}/sf0.01").collect():
        if r.song_id and r.song_id.strip():
            found[r.song_id].add((r.loaded_at, r.artist_id or None, decoded(r.artist_name), decoded(r.title)))
    return {song: sorted(rows, key=lambda row: row[0]) for song, rows in found.items()}


def test_names_of_the_latest_delivery(spark, data_root, deliveries):
    got = {r.song_id: tuple(r)[1:] for r in q.readable_song_names(spark, f"{data_root}/sf0.01").collect()}
    assert got == {song: rows[-1][1:] for song, rows in deliveries.items()}


def test_history(spark, data_root, deliveries):
    want = []
    for song, rows in deliveries.items():
        changes = [r for before, r in zip([None, *rows], rows) if before is None or before[1:] != r[1:]]
        ends = [*[r[0] for r in changes[1:]], None]
        want += [(song, i, *r[1:], r[0], end) for i, (r, end) in enumerate(zip(changes, ends))]
    got = [tuple(r) for r in q.song_metadata_history(spark, f"{data_root}/sf0.01").collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_history_ignores_order_and_repeats(spark, data_root):
    raw = raw_metadata(spark, f"{data_root}/odd")
    once = {tuple(r) for r in names.song_metadata_history(raw).collect()}
    again = names.song_metadata_history(raw.unionByName(raw).repartition(5)).collect()
    assert {tuple(r) for r in again} == once and len(again) == len(once)
    last = {r[0]: r[2:5] for r in once if r[6] is None}
    assert last == {r[0]: tuple(r)[1:] for r in names.readable_song_names(raw).collect() if r[0] is not None}


def test_search_index(spark, data_root, deliveries):
    want = {}
    for song, rows in deliveries.items():
        title, artist = (
            Counter(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")) for text in (rows[-1][3], rows[-1][2])
        )
        want |= {(w, song): (title[w], artist[w]) for w in title | artist}
    got = q.song_search_index(spark, f"{data_root}/sf0.01").collect()
    assert {(r.word, r.song_id): (r.title_hits, r.artist_hits) for r in got} == want and len(got) == len(want)


def recordings(songs, tolerance=2.0):
    """(song_id, recording_id, copies) of made-up or stored (song_id, artist_id, title, duration) rows."""
    titles = defaultdict(list)
    for song, artist, title, duration in songs:
        if artist is not None and title is not None and duration is not None and duration > 0:
            titles[artist, title.lower().replace(" ", "")].append((duration, song))
    found = set()
    for rows in titles.values():
        rows.sort()
        groups = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > tolerance:
                groups.append([])
            groups[-1].append(row)
        for group in groups:
            if len(group) > 1:
                found |= {(song, min(s for _, s in group), len(group)) for _, song in group}
    return found


def test_duplicate_recordings(spark, data_root):
    rows = [
        ("s1", "a", "One Song", 100.0), ("s2", "a", "one song", 101.5), ("s0", "a", "ONESONG", 103.0),
        ("s3", "a", "One Song", 105.1), ("s4", "b", "One Song", 100.0), ("s5", "a", None, 100.0),
        ("s6", None, "One Song", 100.0), ("s7", "a", "One Song", 0.0), ("s8", "a", "One Song", None),
    ] + [(f"t{i:03}", "hot", "Intro", 1.0 + (i * 37 % 500) * 1.7) for i in range(300)]
    made = spark.createDataFrame(rows, "song_id string, artist_id string, title string, duration double")
    found = names.duplicate_recordings(made.drop("duration"), made.select("song_id", "duration")).collect()
    assert {tuple(r)[:3] for r in found} == recordings(rows) and ("s1", "s0", 3) in {tuple(r)[:3] for r in found}
    folder = f"{data_root}/sf0.01"
    stored = q.readable_song_names(spark, folder).join(latest_analysis_table(spark, folder), "song_id")
    stored = stored.select("song_id", "artist_id", "title", "duration").collect()
    assert {tuple(r)[:3] for r in q.duplicate_recordings(spark, folder).collect()} == recordings(stored)


def test_versions_of_one_made_up_song(spark, data_root):
    """NULL equals NULL, and a name that comes back opens a version of its own."""
    columns = raw_metadata(spark, f"{data_root}/odd").schema
    states = [("a", None), ("a", None), ("a", "b'x'"), ("a", "x"), ("a", None)]
    rows = [
        tuple({"song_id": "s", "artist_id": a, "title": t, "loaded_at": datetime(2024, 1, day)}.get(c) for c in columns.names)
        for day, (a, t) in enumerate(states, 1)
    ]
    got = names.song_metadata_history(spark.createDataFrame(rows, columns)).orderBy("version").collect()
    assert [(r.version, r.title, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (0, None, 1, 3), (1, "x", 3, 5), (2, None, 5, None),
    ]


def test_names_when_analysed(spark, data_root, deliveries):
    want = Counter()
    for r in clean_analysis_rows(spark, f"{data_root}/sf0.01").select("song_id", "analyzed_at", "loaded_at").collect():
        rows = deliveries.get(r.song_id, [])
        changes = [row for before, row in zip([None, *rows], rows) if before is None or before[1:] != row[1:]]
        held = [(i, *row[1:]) for i, row in enumerate(changes) if row[0] <= r.analyzed_at]
        want[(*r, *(held[-1] if held else [None] * 4))] += 1
    assert Counter(map(tuple, q.analysis_with_names_at_the_time(spark, f"{data_root}/sf0.01").collect())) == want


def test_names_of_a_song_with_many_versions_and_rows(spark):
    day = datetime(2024, 3, 1)
    versions = [("S", i, "A", f"n{i}", "t", day + i * timedelta(hours=7)) for i in range(40)]
    history = spark.createDataFrame(versions, "song_id string, version int, artist_id string, artist_name string, title string, valid_from timestamp_ntz")
    times = [day + i * timedelta(minutes=35) - timedelta(hours=9) for i in range(600)] * 2
    rows = spark.createDataFrame([("S", t, "kept") for t in times], "song_id string, at timestamp_ntz, title_at string")
    got = Counter((r.at, r.version, r.artist_name, r.title_at) for r in names.names_at(rows, history, "at").collect())
    held = {t: max((v[1] for v in versions if v[5] <= t), default=None) for t in times}
    assert got == Counter((t, held[t], None if held[t] is None else f"n{held[t]}", "kept") for t in times)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names(spark):
    rng = random.Random(4)
    base = ["ab", "Abcde", "the éclairs", "Nine Letters", "ten letters x", "a longer name of a band", ""]
    rows = [("A0", "Abcde"), ("A0", "x"), ("A1", None), (None, "Abcde")]
    for i in range(90):
        name = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(2)] = rng.choice(["", "é", "a", " "])
        rows.append((f"A{rng.randrange(60)}", "".join(name).upper() if i % 5 == 0 else "".join(name)))
    best = {}
    key = [(a, n.lower().replace(" ", "")) for a, n in rows if a is not None and n is not None]
    for a, x in key:
        for b, y in key:
            n = edits(x, y)
            if a < b and n <= min(2, min(len(x), len(y)) // 5):
                best[a, b] = min(n, best.get((a, b), 9))
    got = names.misspelt_artist_names(spark.createDataFrame(rows, "artist_id string, artist_name string")).collect()
    assert {(r.artist_a, r.artist_b): r.edits for r in got} == best and len(got) == len(best)
    assert all(edits(*(n.lower().replace(" ", "") for n in (r.name_a, r.name_b))) == r.edits for r in got)
    assert all((r.artist_a, r.name_a) in rows and (r.artist_b, r.name_b) in rows for r in got)
