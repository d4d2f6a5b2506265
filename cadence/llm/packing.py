"""Packing documents into as few training sequences of a fixed length as possible.

Documents are bins' items whose sizes are small integers, so the packing is worked out on
how many pieces there are of each length (at most one count for each length up to the
capacity), whatever the size of the corpus. First the dominance reduction of Martello and
Toth fixes small sets that no other choice can beat; best-fit by falling length places the
rest. The result is a list of slots, and Spark deals the pieces out to them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tokens import slices, text_encoder
from cadence.sources.storage import run_dir, write_and_reload

#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 50_000


class Slots(NamedTuple):
    """``each`` pieces of ``length`` side by side from ``offset`` on, in ``sequences`` sequences
    from number ``sequence`` on; ``first`` counts the pieces of that length in earlier slots."""

    length: int
    first: int
    each: int
    sequence: int
    sequences: int
    offset: int


def _companions(left: np.ndarray, room: int, without: int = 0) -> int:
    """The greatest length up to ``room`` of which a piece is left (0: none)."""
    for length in range(min(room, len(left) - 1), 0, -1):
        if left[length] > (length == without):
            return length
    return 0


def _smallest(left: np.ndarray, without: int, n: int) -> int:
    """Sum of the ``n`` smallest pieces left, one of length ``without`` aside; huge if there are fewer."""
    total = 0
    for length in np.flatnonzero(left).tolist():
        take = min(n, int(left[length]) - (length == without))
        total, n = total + take * length, n - take
        if n == 0:
            return total
    return 1 << 60


def reduce_by_dominance(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sets that dominate every other way to fill a sequence with their longest piece.

    ``left[n]`` counts the pieces of length n and is lowered by what is fixed. Returns
    (lengths, how many sequences). With ``j`` the longest piece and ``a`` the longest that
    fits beside it, {j, a} is at least as good as any alternative if it fills the sequence,
    if no two pieces fit beside j, or if no such pair is longer than a (and no three fit).
    {j, a, b}, b the longest that fits beside both, is if no three fit and no pair beside j
    has a shorter member above b: each member of an alternative can then trade places with
    one that is at least as long.
    """
    fixed = []
    for j in range(capacity, 0, -1):
        while left[j]:
            room = capacity - j
            a = _companions(left, room, j)
            if not a:
                fixed.append(((j,), int(left[j])))
            else:
                chosen = (j, a)
                if a < room and _smallest(left, j, 2) <= room:
                    if _smallest(left, j, 3) <= room:
                        break
                    left[j] -= 1
                    pairs = [(p, q) for p in np.flatnonzero(left[: room + 1]).tolist()
                             if (q := _companions(left, min(p, room - p), p))]
                    left[a] -= 1
                    b = _companions(left, room - a)
                    left[a] += 1
                    left[j] += 1
                    if max((p + q for p, q in pairs), default=0) > a:
                        if not b or any(q > b for _, q in pairs):
                            break
                        chosen = (j, a, b)
                # The same choice holds while pieces of these lengths last.
                times = min(int(left[n]) // chosen.count(n) for n in chosen)
                fixed.append((chosen, times if len(chosen) == 2 else 1))
            lengths, times = fixed[-1]
            for n in lengths:
                left[n] -= times
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Best-fit by falling length; returns (((length, how many), ...), how many sequences).

    Sequences filled alike are kept as one entry with a count. A length splits at most one
    entry, so the entries stay within a small multiple of the capacity.
    """
    open_: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}

    def put(filled, times, room):
        if times:
            open_.setdefault(room, []).append((filled, times))

    for length in range(capacity, 0, -1):
        pieces = int(left[length])
        for room in sorted(r for r in open_ if r >= length):
            groups, each = open_.pop(room), room // length
            for filled, times in groups:
                full = min(times, pieces // each)
                rest = pieces - full * each if full < times else 0
                put((*filled, (length, each)), full, room - each * length)
                if 0 < rest:
                    put((*filled, (length, rest)), 1, room - rest * length)
                put(filled, times - full - (rest > 0), room)
                pieces -= full * each + rest
        each = capacity // length
        put(((length, each),), pieces // each, capacity - each * length)
        if pieces % each:
            put(((length, pieces % each),), 1, capacity - pieces % each * length)
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Slots for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = [
        (tuple((n, lengths.count(n)) for n in sorted(set(lengths), reverse=True)), times)
        for lengths, times in reduce_by_dominance(left, capacity)
    ]
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filled, times in patterns + best_fit(left, capacity):
        offset = 0
        for length, each in filled:
            slots.append(Slots(length, int(used[length]), each, sequence, times, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return slots


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator: int) -> DataFrame:
    """Encode each document, add ``separator`` and cut what is longer than ``capacity``.

    All pieces of a document but the first have the full length. A NULL text is empty and
    gives the separator alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for rows in slices(batch):
                ids, n = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(n), separator).astype("<u4")
                n = n + 1
                pieces = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (n - (pieces - 1) * capacity)[row]
                start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first)
                sums = [zlib.crc32(x) for x in np.split(ids, np.cumsum(length)[:-1])] if len(row) else []
                yield pa.record_batch(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def number_within_length(pieces: DataFrame, largest: int) -> DataFrame:
    """Add ``ordinal``, which counts the pieces of each length from 0.

    Each length is dealt to buckets, numbered in each, and shifted by the buckets before;
    ``largest`` is how many pieces the most frequent length has.
    """
    buckets = max(1, -(-largest // NUMBERED_TOGETHER))
    dealt = pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = dealt.groupBy("length", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("length", "__bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("__row", F.row_number().over(inside))
        .join(shifts, ["length", "__bucket"])
        .withColumn("ordinal", F.col("__before") + F.col("__row") - 1)
        .drop("__bucket", "__row", "__before")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of up to ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start (its document's ids before it), length,
    ids_crc32 (of its ids as little-endian unsigned 4-byte integers), sequence_id and offset
    (where it lies there, without gaps). Other columns are ignored; rows that repeat a doc_id
    are packed each; an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "packing")
    pieces = write_and_reload(token_pieces(docs, tokenizer, capacity, separator), f"{folder}/pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most a few slots for each length up to the capacity, so they travel with the task.
    slots = pd.DataFrame(plan_sequences(counts, capacity), columns=Slots._fields).astype("int64")
    slots = slots.sort_values(["length", "first"], ignore_index=True)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wide = 1 << 40
        starts = slots["length"].to_numpy() * wide + slots["first"].to_numpy()
        for batch in batches:
            key = batch["length"].to_numpy() * wide + batch["ordinal"].to_numpy()
            at = slots.iloc[np.searchsorted(starts, key, "right") - 1].reset_index(drop=True)
            within = batch["ordinal"] - at["first"]
            batch["sequence_id"] = at["sequence"] + within // at["each"]
            batch["offset"] = at["offset"] + within % at["each"] * at["length"]
            yield batch.drop(columns="ordinal")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    numbered = number_within_length(pieces, max(counts.values(), default=0))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "ordinal").mapInPandas(place, schema)
