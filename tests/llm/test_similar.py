"""Near copies, repeated strings, sketches and leaks against plain loops over all texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadence.llm import decontamination, repeats, simhash, sketches

from .conftest import sentence


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("largest", [10_000, 1])
def test_simhash_groups(docs, no_docs, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    rows = [(r.doc_id, plain_simhash(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = sorted((str(d), f"{f:016x}", least[g]) for (d, f), g in zip(rows, group))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()) == want
    kept = simhash.one_of_each_group(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted({c for d, _, c in want if c is not None and d == str(c)})
    assert simhash.near_copies(no_docs).count() == 0


def test_links_connect_all_close_fingerprints():
    rng = random.Random(3)
    prints = [0]
    while len(prints) < 300:
        prints.append(rng.choice(prints) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = np.array(sorted(set(prints)), np.uint64)
    a, b = simhash.join_buckets(np.arange(len(prints)), prints, np.zeros(len(prints), np.int64), 3)
    assert len(a) == len(prints) - 1 and (np.bitwise_count(prints[a] ^ prints[b]) <= 3).all()


def plain_removal(texts: list[bytes], length: int) -> list[bytes]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    kept = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        kept.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return kept


@pytest.mark.parametrize("together", [50_000, 2])
def test_repeated_strings_go(spark, no_docs, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    rng = random.Random(8)
    base = ["".join(rng.choice("abé \n") for _ in range(200)) for _ in range(4)]
    texts = [None, "", "ab" * 100, "a" * 150, base[0], base[0]]
    for _ in range(80):
        cuts = [(rng.choice(base), rng.randrange(150)) for _ in range(rng.randrange(4))]
        texts.append("-".join(b[a:a + rng.randrange(10, 200)] for b, a in cuts))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(frame, 40).collect()}
    want = plain_removal([(t or "").encode() for t in texts], 40)
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    assert all(sum(r.ends) - sum(r.starts) == r.n_bytes - len(r.kept) for r in got.values())
    assert repeats.remove_repeats(no_docs, 40).count() == 0


def plain_removal_of_later(rows: list[tuple[int | None, bytes]], length: int) -> tuple[list[bytes], set[bytes]]:
    """What is left if each repeated string stays where it occurs first, and these strings."""
    places: dict[bytes, list[tuple[int, int]]] = {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0)):
        for j in range(len(rows[i][1]) - length + 1):
            places.setdefault(rows[i][1][j:j + length], []).append((i, j))
    repeated = {string: at for string, at in places.items() if len(at) > 1}
    gone = {(i, b) for _, *later in repeated.values() for i, j in later for b in range(j, j + length)}
    gone -= {(i, b) for (i, j), *_ in repeated.values() for b in range(j, j + length)}
    kept = []
    for i, (_, text) in enumerate(rows):
        ends = np.cumsum([0] + [len(c.encode()) for c in text.decode()]).tolist()
        whole = [text[a:b] for a, b in zip(ends, ends[1:]) if any((i, byte) not in gone for byte in range(a, b))]
        kept.append(b"".join(whole))
    return kept, set(repeated)


@pytest.mark.parametrize("together", [50_000, 2])
def test_the_first_of_repeated_strings_stays(spark, no_docs, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    rng = random.Random(9)
    base = ["".join(rng.choice("abé \n") for _ in range(200)) for _ in range(4)]
    texts = [None, "", "ab" * 100, "a" * 150, base[0], base[0]]
    for _ in range(80):
        cuts = [(rng.choice(base), rng.randrange(150)) for _ in range(rng.randrange(4))]
        texts.append("-".join(b[a:a + rng.randrange(10, 200)] for b, a in cuts))
    ids = rng.sample(range(1000), len(texts))
    alone = "".join(rng.choice("xyz") for _ in range(90))
    rows = [*zip(ids, texts), (None, alone), (None, alone)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.remove_repeats(frame, 40, keep_first=True).collect()
    want, repeated = plain_removal_of_later([(i, (t or "").encode()) for i, t in rows], 40)
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted((str(i), k) for (i, _), k in zip(rows, want))
    assert repeated and all(any(string in r.kept for r in got) for string in repeated)
    assert repeats.remove_repeats(no_docs, 40, keep_first=True).count() == 0


def test_edited_texts(docs, no_docs):
    named = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [r.text or "" for r in named.orderBy("doc_id").collect()]
    got = sketches.edited_likeness(named).orderBy("doc_id").collect()
    for i, (text, row) in enumerate(zip(texts, got, strict=True)):
        n = len(text) // 4
        edited = text[: len(text) - n] + texts[(i + 1) % len(texts)][:n]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if len(text) > 5_000:
            words = [text.split(), edited.split()]
            runs = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in words]
            if runs[0]:
                assert abs(row.near_edited - len(runs[0] & runs[1]) / len(runs[0] | runs[1])) < 0.05
    prints = {}
    assert all(prints.setdefault(t, r.fingerprint) == r.fingerprint for t, r in zip(texts, got))
    assert sketches.edited_likeness(docs).count() == docs.count() and sketches.edited_likeness(no_docs).count() == 0


def test_leaks_are_found_in_any_order(spark, no_docs):
    rng = random.Random(4)
    items = [sentence(rng, 40) for _ in range(5)] + [None, "", "too short"]
    halves = items[1].split()
    texts = [
        f"{sentence(rng, 50)} {items[0].upper()}. {sentence(rng, 50)}",
        " ".join([*halves[20:], sentence(rng, 10), *halves[:20]]),
        " ".join(items[2].split()[:20]),
        sentence(rng, 100), None, "", "too short",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found.collect()) == [(0, 0, 1.0, 1), (1, 1, 1.0, 2), (6, 7, 1.0, 1)]
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_merged_sketches_equal_that_of_all_runs(spark):
    """Also where one or both texts have only their least hash; texts are made up for the test."""
    rng = random.Random(9)
    texts = [sentence(rng, rng.choice((1, 5, 6, 7, 60))) for _ in range(60)] + [""]
    pairs = spark.createDataFrame(list(zip(texts, texts[1:] + texts[:1])), "a string, b string")

    def runs(text):
        words = text.split()
        return [" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))]

    alone = {r.run: r["hash"] for r in spark.createDataFrame(
        [(run, run.split()) for run in {run for text in texts for run in runs(text)}], "run string, words array<string>"
    ).selectExpr("run", "hash(words) as hash").collect()}
    limit = -(1 << 31) + (1 << 30)
    kept = 0
    for row in pairs.select("a", "b", sketches.merged(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("both")).collect():
        hashes = {alone[run] for text in (row.a, row.b) for run in runs(text)}
        low = sorted(h for h in hashes if h < limit)
        kept += not low
        assert row.both == (low or [min(hashes)])
    assert 0 < kept < len(texts)
    missing = spark.range(1).select(sketches.merged(F.array(F.lit(5)), F.lit(None).cast("array<int>")).alias("both"))
    assert missing.first().both == [5]
