"""Near copies by SimHash fingerprints that differ in a few bits.

Fingerprints within ``bits`` of each other agree on two of any ``bits + 2`` blocks, so only
fingerprints that share two blocks meet. There, a table of Hamming distances to reference
fingerprints discards pairs: by the triangle inequality two close fingerprints are about as
far from every reference. What survives is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.groups import whole_groups
from cadence.operators.components import connected_components
from cadence.sources.storage import run_dir, write_and_reload

#: Reference fingerprints, any fixed random ones.
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)
#: Fingerprints in a bucket above which it is split into buckets of at most 2**12.
LARGEST_BUCKET = 10_000
FINE_BLOCKS = 16


def simhash(text: str | None, words: int = 3) -> int:
    """The 64-bit fingerprint of a whole text over all its runs of ``words`` words.

    ASCII letters are lowered, ASCII white space parts words; a shorter text is one run, and
    a text without words has fingerprint 0. A bit is set if it is in more than half the
    runs' XXH64 hashes (seed 42).
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()][: max(1, len(parts) - words + 1)]
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[words - 1:] - 1).tolist() or [len(joined)])], "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for each row of ``docs`` (doc_id, text); the 64 bits as a long."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, fingerprint long"
    )


def agreeing_masks(blocks: int, agreeing: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of every choice of ``agreeing`` out of ``blocks`` blocks of bits."""
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(block, agreeing))]


def _bucketed(rows: DataFrame, masks: list[int]) -> DataFrame:
    """Each (node, fingerprint) once for every mask, with its masked bits as ``key``."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(masks)]))
    return rows.select("node", "fingerprint", keys.alias("at")).select("node", "fingerprint", "at.mask", "at.key")


def join_buckets(node: np.ndarray, prints: np.ndarray, bucket: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``bits`` inside each bucket: a spanning forest, not all pairs."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    node, prints, bucket, table = node[order], prints[order], bucket[order], table[order]
    root, links = np.arange(len(node)), []
    i, shift = np.arange(len(node)), 0
    while len(i):
        # In a bucket rows follow their distance to the first reference: once it is too far, all later ones are.
        shift += 1
        i = i[i + shift < len(node)]
        i = i[(bucket[i] == bucket[i + shift]) & (table[i + shift, 0] - table[i, 0] <= bits)]
        a = i[root[i] != root[i + shift]]
        a = a[np.abs(table[a] - table[a + shift]).max(axis=1, initial=0) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + shift]) <= bits]
        for x in a.tolist():
            r, s = root[x], root[x + shift]
            while r != root[r]:
                r = root[r]
            while s != root[s]:
                s = root[s]
            if r != s:
                root[max(r, s)] = min(r, s)
                links.append((x, x + shift))
        while len(a) and (root != root[root]).any():
            root = root[root]
    found = np.array(links, np.int64).reshape(-1, 2)
    return node[found[:, 0]], node[found[:, 1]]


def close_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) between nodes of ``prints`` (node, fingerprint), each fingerprint once.

    Linked nodes are within ``bits``, and all that are within ``bits`` are connected by links.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["mask", "key"]):
            mask, key, node, value = (rows.column(n).to_numpy() for n in ("mask", "key", "node", "fingerprint"))
            bucket = np.cumsum(np.r_[0, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])])
            a, b = join_buckets(node, value.view(np.uint64), bucket, bits)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def within(bucketed: DataFrame) -> DataFrame:
        together = bucketed.repartition("mask", "key").sortWithinPartitions("mask", "key")
        return together.mapInArrow(join, "a long, b long")

    bucketed = _bucketed(prints, agreeing_masks(bits + 2, 2))
    sizes = bucketed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"))
    crowded = write_and_reload(
        sizes.filter(F.col("n") > LARGEST_BUCKET).select("mask", "key"), f"{run_dir(prints.sparkSession, 'simhash')}/crowded"
    )
    if not crowded.head(1):
        return within(bucketed)
    # What lies in a crowded bucket meets again in buckets too fine to hold many fingerprints.
    members = bucketed.join(crowded, ["mask", "key"], "left_semi").select("node", "fingerprint").distinct()
    fine = _bucketed(members, agreeing_masks(FINE_BLOCKS, FINE_BLOCKS - bits))
    return within(bucketed.join(crowded, ["mask", "key"], "left_anti")).unionByName(within(fine))


def near_copies(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Group ``docs`` (doc_id, text) by fingerprints that are at most ``bits`` apart, step by step.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hexadecimal digits and
    the smallest doc_id that is reachable. Texts without words have fingerprint 0 and are
    linked like any other. Repeated rows stay; a NULL doc_id never names a group, and a group
    of such rows alone has a NULL component. An empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "near-copies")
    signed = write_and_reload(fingerprints(docs, words), f"{folder}/fingerprints")
    # Equal fingerprints are one node, however many documents share it.
    nodes = write_and_reload(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), f"{folder}/nodes")
    groups = connected_components(close_links(nodes.filter("node is not null"), bits))
    named = nodes.join(groups, F.col("node") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    named = write_and_reload(named, f"{folder}/groups")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id, NULL last.

    Rows are told apart by doc_id and text, so different texts that share a doc_id, or have
    none, all stay. Texts without words, NULL among them, are one group.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_copies(rows.select(F.col(key).alias("doc_id"), "text"), words, bits).select("doc_id", "component_id")
    named = rows.select(F.col(key).alias("row"), F.col("doc_id").alias("named")).distinct()
    first = F.min(F.struct(F.col("named").isNull().alias("unnamed"), "named", "row")).alias("first")
    chosen = groups.distinct().join(named, F.col("doc_id") == F.col("row")).groupBy("component_id").agg(first)
    chosen = chosen.select(F.col("first.row").alias("chosen"))
    return rows.join(chosen, rows[key] == chosen["chosen"], "left_semi").dropDuplicates([key]).drop(key)
