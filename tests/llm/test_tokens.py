"""Token jobs against the tokenizer applied to one text at a time."""

from __future__ import annotations

import tempfile
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cadence.llm import packing, records, sharding, token_counts
from cadence.llm.tokens import TextEncoder, default_tokenizer


@pytest.fixture(scope="module")
def encoded(docs):
    """(doc_id, ids) of each row."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_special_tokens_in_texts_are_single_ids():
    texts = ["end <|endoftext|> next", "a<|endoftext|>b c", "x <|endoftext|>, y\n<|endoftext|>\nz w", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    ids, sizes = TextEncoder(default_tokenizer()).encode(pa.array(texts))
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(w) for w in want] and len(want[0]) == 4


def test_counts_for_every_limit(docs, no_docs, encoded):
    lengths = [len(ids) for _, ids in encoded]
    for r in token_counts.context_limits(token_counts.length_histogram(docs, default_tokenizer())).collect():
        assert r.documents == lengths.count(r.n_tokens) and r.total_tokens == sum(lengths)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert token_counts.context_limits(token_counts.length_histogram(no_docs, default_tokenizer())).count() == 0


def test_records_round_trip(spark, docs, no_docs, encoded):
    folder = tempfile.mkdtemp(prefix="cadence-records-")
    index = records.write_records(docs, folder, default_tokenizer(), end_id=2)
    got = sorted((r.start, r.n_tokens, r.ids_crc32, r.doc_id) for r in records.read_records(index.orderBy("n_tokens"), folder).collect())
    assert sorted((d is not None, d or 0, checksum(ids + [2])) for d, ids in encoded) == sorted(
        (d is not None, d or 0, c) for _, _, c, d in got
    )
    assert [g[0] for g in got] == np.cumsum([0] + [g[1] for g in got])[:-1].tolist()
    assert [g[3] for g in got if g[3] is not None] == sorted(g[3] for g in got if g[3] is not None)
    empty = tempfile.mkdtemp(prefix="cadence-records-")
    assert records.read_records(records.write_records(no_docs, empty, default_tokenizer(), 2), empty).count() == 0


def test_a_damaged_record_is_noticed():
    payload, sizes = np.arange(90, dtype=np.uint8), np.array([0, 20, 70])
    data = records.frame(payload, sizes)
    assert (records.unframe(data, sizes) == payload).all()
    with pytest.raises(ValueError):
        records.unframe(data[:40] + bytes([data[40] ^ 1]) + data[41:], sizes)


def test_checksum_of_a_known_string():
    crc = 0xE3069283  # CRC-32C of the digits 1 to 9
    masked = (((crc >> 15) | (crc << 17)) + records.MASK) & 0xFFFFFFFF
    assert records.masked_crc32c(np.frombuffer(b"123456789", np.uint8), np.array([9])).tolist() == [masked]


def test_every_token_is_packed_once(docs, no_docs, encoded):
    rows = packing.pack_documents(docs, default_tokenizer(), capacity=64, separator=0).collect()
    whole = {(d, checksum(ids + [0])) for d, ids in encoded if len(ids) < 64}
    assert whole == {(r.doc_id, r.ids_crc32) for r in rows if r.piece == 0 and r.length < 64 and (r.doc_id, r.ids_crc32) in whole}
    assert sum(r.length for r in rows) == sum(len(ids) + 1 for _, ids in encoded)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1
    assert packing.pack_documents(no_docs, default_tokenizer()).count() == 0


def fewest(sizes: list[int], capacity: int) -> int:
    """The fewest bins, by trying every set that the first item can share one with."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    return 1 + min(
        fewest([s for i, s in enumerate(rest) if i not in chosen], capacity)
        for n in range(len(rest) + 1) for chosen in combinations(range(len(rest)), n)
        if first + sum(rest[i] for i in chosen) <= capacity
    )


def test_dominance_never_costs_a_sequence():
    rng = np.random.default_rng(5)
    for _ in range(60):
        capacity = int(rng.integers(5, 25))
        sizes = rng.integers(1, capacity + 1, int(rng.integers(1, 8))).tolist()
        left = np.bincount(sizes, minlength=capacity + 1)
        fixed = sum(times for _, times in packing.reduce_by_dominance(left, capacity))
        assert fixed + fewest(np.repeat(np.arange(capacity + 1), left).tolist(), capacity) == fewest(sizes, capacity)


@pytest.mark.parametrize("limit", [2_000, 10**9])
def test_shards_keep_their_limit(docs, no_docs, limit):
    rows = sharding.shard_documents(docs, limit).collect()
    assert len(rows) == docs.count()
    sizes, members = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
        members[r.shard] = members.get(r.shard, 0) + (r.n_bytes > 0)
    assert all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert all(n <= limit or members[shard] == 1 for shard, n in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.shard_documents(no_docs, limit).count() == 0


def test_rows_that_share_an_id_are_parted_when_too_large(spark):
    same = spark.createDataFrame([(7, "x" * 100)] * 50, "doc_id long, text string")
    assert max(r.shard_bytes for r in sharding.shard_documents(same, 1_000).collect()) <= 1_000
