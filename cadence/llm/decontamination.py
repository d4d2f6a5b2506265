"""Finding benchmark items inside training documents by greedy string tiling.

Documents and items are sequences of words. Where they share a seed of a few words, the
longest unmarked common run of the two is marked again and again, so an item counts as
covered even if its passages stand in another order or apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.rolling import run_hashes
from cadence.llm.tokens import slices

#: Benchmark text that one task holds at once; larger benchmarks are searched for in blocks.
BLOCK_BYTES = 16 << 20


def words_of(texts: pa.Array) -> pa.LargeListArray:
    """The words of each text: runs of letters and digits, in small letters."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    return pc.split_pattern_regex(lowered, r"[^\pL\pN]+")


def longest_run(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray, least: int, most: int):
    """The longest common run of unmarked words, as (length, place in doc, place in item), or None.

    If two share a run they share its shorter parts, so the length is found by halving.
    """
    best, low, high = None, least, most
    while low <= high:
        n = (low + high) // 2
        found = None
        if n <= min(len(doc), len(item)):
            open_doc = np.flatnonzero(np.convolve(free_doc, np.ones(n, int), "valid") == n)
            open_item = np.flatnonzero(np.convolve(free_item, np.ones(n, int), "valid") == n)
            a, b = run_hashes(doc, n)[open_doc], run_hashes(item, n)[open_item]
            _, i, j = np.intersect1d(a, b, return_indices=True)
            same = [(x, y) for x, y in zip(open_doc[i], open_item[j]) if (doc[x:x + n] == item[y:y + n]).all()]
            found = (n, *min(same)) if same else None
        best, low, high = (found, n + 1, high) if found else (best, low, n - 1)
    return best


def tile(doc: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Longest common runs first, none overlapping, none under ``least`` words."""
    free_doc, free_item, tiles, most = np.ones(len(doc), int), np.ones(len(item), int), [], len(item)
    while found := longest_run(doc, item, free_doc, free_item, least, most):
        most, x, y = found
        free_doc[x:x + most] = free_item[y:y + most] = 0
        tiles.append(tuple(map(int, found)))
    return tiles


class Benchmark:
    """A block of benchmark items, indexed by the ``seed`` words that each run of them starts with.

    Items of 2 to ``seed - 1`` words are indexed as a whole.
    """

    def __init__(self, item_ids: list[int], texts: list[str | None], seed: int):
        words = [[w for w in ws if w] for ws in words_of(pa.array(texts, pa.string())).to_pylist()]
        self.vocabulary = pa.array(sorted({w for ws in words for w in ws}), pa.large_string())
        number = {w: i for i, w in enumerate(self.vocabulary.to_pylist())}
        self.item_ids, self.seed = item_ids, seed
        self.items = [np.array([number[w] for w in ws], np.int64) for ws in words]
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in range(2, seed + 1):
            owners = [i for i, item in enumerate(self.items) if min(len(item), seed) == n]
            if owners:
                hashes = [run_hashes(self.items[i], n) for i in owners]
                every, owner = np.concatenate(hashes), np.repeat(owners, list(map(len, hashes)))
                order = np.argsort(every, kind="stable")
                self.seeds[n] = every[order], owner[order]

    def search(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(row, item_id, covered share, tiles) for each item that ``texts`` cover enough."""
        words = words_of(texts)
        flat = words.flatten()
        full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        ids = pc.fill_null(pc.index_in(flat, self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[full]
        bounds = np.r_[0, np.cumsum(full)][words.offsets.to_numpy() - words.offsets[0].as_py()]
        pairs = set()
        for n, (seeds, owners) in self.seeds.items():
            hashes = run_hashes(ids, n)
            first, last = np.searchsorted(seeds, hashes, "left"), np.searchsorted(seeds, hashes, "right")
            hit = np.flatnonzero(last > first)
            row = np.searchsorted(bounds, hit, "right") - 1
            inside = hit + n <= bounds[row + 1]
            pairs |= {(r, o) for h, r in zip(hit[inside].tolist(), row[inside].tolist()) for o in owners[first[h]:last[h]].tolist()}
        for r, o in sorted(pairs):
            tiles = tile(ids[bounds[r]:bounds[r + 1]], self.items[o], min(self.seed, len(self.items[o])))
            covered = sum(n for n, _, _ in tiles) / len(self.items[o])
            if covered >= coverage:
                yield r, self.item_ids[o], covered, len(tiles)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, seed: int = 5) -> DataFrame:
    """Benchmark items (item_id, text) of which ``docs`` (doc_id, text) hold at least the share ``coverage``.

    Returns (doc_id, item_id, coverage, tiles): the share of the item's words inside common
    runs of at least ``seed`` words, and the number of runs. Shorter items are found as a
    whole; single words say nothing and match nothing, like NULL and empty texts. Repeated
    rows are reported each. Every
    document is searched for every item; a benchmark of more than BLOCK_BYTES is dealt to
    blocks by hash, and the documents are read once for each block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for number in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = spark.sparkContext.broadcast(Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows], seed))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    leaks = list(block.value.search(part.column("text"), coverage))
                    row, item, share, tiles = zip(*leaks) if leaks else ([], [], [], [])
                    yield pa.record_batch(
                        [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                         pa.array(share, pa.float64()), pa.array(tiles, pa.int32())],
                        ["doc_id", "item_id", "coverage", "tiles"],
                    )

        found.append(texts.mapInArrow(search, "doc_id long, item_id long, coverage double, tiles int"))
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks
