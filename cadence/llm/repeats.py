"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes holds an anchor: the shorter run inside it with the least
hash. Equal strings have equal anchors, so only texts around equal anchors need comparing.
Surroundings that are equal as a whole are settled by counting them. The others of an anchor
form an enhanced suffix array: sorted by what follows the anchor, with the lengths of common
prefixes. A scan with a stack yields its common-prefix intervals, each with all occurrences,
and the bytes before them tell how far each repeat extends to the left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.groups import whole_groups
from cadence.llm.rolling import run_hashes
from cadence.sources.storage import run_dir, write_and_reload

#: Bytes of text hashed at once.
SEGMENT = 1 << 20
#: Different surroundings of one anchor that are sorted together; above it each string is counted.
SORTED_TOGETHER = 50_000


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (np.minimum or np.maximum) of each run of ``width`` values."""
    n = len(values) - width + 1
    fill = np.uint64((1 << 64) - 1 if least is np.minimum else 0)
    padded = np.full(-(-len(values) // width) * width, fill)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).ravel()
    back = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(back[:n], ahead[width - 1:width - 1 + n])


def anchors(data: bytes, length: int, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes in ``data``.

    An anchor has ``length - windows + 1`` bytes, so that ``windows`` strings can hold it.
    """
    size, places, hashes = length - windows + 1, [], []
    for first in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = np.frombuffer(data, np.uint8, min(SEGMENT + length - 1, len(data) - first), first)
        h = run_hashes(part, size)
        least = _sliding(h, windows, np.minimum)
        # A run is an anchor if it is the least of any string that holds it.
        around = np.concatenate([np.zeros(windows - 1, np.uint64), least, np.zeros(windows - 1, np.uint64)])
        found = np.flatnonzero(_sliding(around, windows, np.maximum) == h)
        places.append(found + first)
        hashes.append(h[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    place, index = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[index]


def repeated_around(rows: pd.DataFrame, length: int, windows: int, rank: np.ndarray | None = None) -> list[pd.DataFrame]:
    """Repeats through the anchors of ``rows`` (anchor, before, after), whole anchors only.

    ``before`` holds the bytes before the anchor, nearest first, ``after`` those behind it.
    Returns runs (row, first, last): the strings of ``length`` bytes that start from ``first``
    to ``last`` bytes before the anchor also occur at another row. With ``rank``, a second
    table has those that also occur at a row of lower rank. Each row takes a fixed number of
    bytes, however many intervals it is in.
    """
    order = sorted(range(len(rows)), key=list(zip(rows["anchor"], rows["after"])).__getitem__)
    anchor = rows["anchor"].to_numpy()[order]
    before, after = rows["before"].to_numpy()[order], rows["after"].to_numpy()[order]
    rank = None if rank is None else rank[order]
    common = _common(after) + length - windows + 1
    common[anchor[1:] != anchor[:-1]] = 0
    # Where runs of repeated starts begin and end; a string starts up to ``windows - 1`` bytes before its anchor.
    marks = [np.zeros((len(rows), windows + 1), np.int16) for _ in range(1 if rank is None else 2)]
    # The stack holds the open intervals (common prefix, first row); a shorter prefix closes them.
    stack: list[tuple[int, int]] = []
    for row, prefix in enumerate([*common.tolist(), 0], start=1):
        first = row - 1
        while stack and stack[-1][0] > prefix:
            shared, first = stack.pop()
            members, lefts = _extended_left(before, first, row, rank)
            for mark, left in zip(marks, lefts):
                wide = left + shared >= length
                mark[members[wide], windows - 1 - left[wide]] += 1
                mark[members[wide], windows + shared - length] -= 1
        if prefix and (not stack or stack[-1][0] < prefix):
            stack.append((prefix, first))
    found = []
    for mark in marks:
        inside = np.pad(np.cumsum(mark, axis=1, dtype=np.int16, out=mark)[:, :windows] > 0, ((0, 0), (1, 1)))
        row, edge = np.nonzero(inside[:, 1:] != inside[:, :-1])
        found.append(pd.DataFrame({
            "row": np.asarray(order, np.int64)[row[::2]], "first": windows - 1 - edge[::2], "last": windows - edge[1::2],
        }))
    return found


def _common(strings) -> np.ndarray:
    """Length of the common prefix of each string and the next."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    width = int(sizes.max(initial=0)) + 1
    table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
    differs = table[1:] != table[:-1]
    differs[:, -1] = True
    return np.minimum(differs.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))


def _extended_left(before, first: int, end: int, rank: np.ndarray | None) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows of an interval, and how many bytes of their left sides are repeated in it too.

    Sorted by their left sides, a row agrees longest with a neighbour; where all neighbours
    have another byte before it, the repeat ends. With ``rank`` there is a second result, for
    which only rows of lower rank count.
    """
    members = np.array(sorted(range(first, end), key=before.__getitem__))
    agree = _common([before[m] for m in members])
    lefts = [np.maximum(np.r_[0, agree], np.r_[agree, 0])]
    if rank is not None:
        ranks, agree = rank[members].tolist(), agree.tolist()
        back = _agreement_before(ranks[::-1], agree[::-1])[::-1]
        lefts.append(np.maximum(_agreement_before(ranks, agree), back))
    return members, lefts


def _agreement_before(ranks: list[int], agree: list[int]) -> list[int]:
    """How far each row agrees with the nearest row before it of lower rank; -``SEGMENT`` without one.

    ``agree`` holds the agreement of each row with the next.
    """
    found, stack = [], []
    for rank, common in zip(ranks, [0, *agree]):
        # The stack holds (rank, agreement with the row under it on the stack), ranks ascending.
        while stack and stack[-1][0] > rank:
            common = min(common, stack.pop()[1])
        found.append(common if stack else -SEGMENT)
        stack.append((rank, common))
    return found


def _places(texts: DataFrame, length: int, windows: int) -> DataFrame:
    """(anchor, context, key, place) of every anchor; ``context`` hashes all strings that can hold it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text").cast(pa.binary())):
                data = text.as_py()
                place, anchor = anchors(data, length, windows)
                context = [digest(data[max(0, p - windows + 1):p + length], min(p, windows - 1)) for p in place.tolist()]
                yield pa.record_batch(
                    [pa.array(anchor.view(np.int64)), pa.array(np.array(context, np.uint64).view(np.int64)),
                     pa.array(np.full(len(place), key.as_py(), np.int64)), pa.array(place)],
                    ["anchor", "context", "key", "place"],
                )

    return texts.select("key", "text").mapInArrow(find, "anchor long, context long, key long, place long")


def _surroundings(texts: DataFrame, wanted: DataFrame, length: int, windows: int) -> DataFrame:
    """Add ``before`` (nearest byte first) and ``after`` to ``wanted`` (anchor, doc, key, place): the
    bytes beside each anchor that a string through it can reach."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = length - windows + 1
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column("text")[row].as_py().encode()
                at = batch.column("at")[row].as_py()
                places = [a["place"] for a in at]
                yield pa.record_batch(
                    [pa.array([a["anchor"] for a in at]), pa.array([a["doc"] for a in at], pa.int64()),
                     pa.array([batch.column("key")[row].as_py()] * len(at)), pa.array(places),
                     pa.array([data[max(0, p - windows + 1):p][::-1] for p in places], pa.binary()),
                     pa.array([data[p + size:p + length] for p in places], pa.binary())],
                    ["anchor", "doc", "key", "place", "before", "after"],
                )

    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "doc", "place")).alias("at"))
    return texts.select("key", "text").join(by_text, "key").mapInArrow(
        cut, "anchor long, doc long, key long, place long, before binary, after binary"
    )


def _sorted_repeats(around: DataFrame, length: int, windows: int, ranked: bool) -> DataFrame:
    """Spans (key, start, end, later) of the repeats that the suffix array of each anchor shows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"]):
            rows = table.to_pandas().drop_duplicates(["anchor", "key", "place"], ignore_index=True)
            rank = np.argsort(np.lexsort((rows["place"], rows["key"], rows["doc"]))) if ranked else None
            for later, found in enumerate(repeated_around(rows, length, windows, rank)):
                at = rows.iloc[found["row"]].reset_index(drop=True)
                yield pa.record_batch(
                    [pa.array(at["key"]), pa.array(at["place"] - found["first"]), pa.array(at["place"] - found["last"] + length),
                     pa.array(np.full(len(at), later == 1))],
                    ["key", "start", "end", "later"],
                )

    together = around.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(scan, "key long, start long, end long, later boolean")


def _counted_repeats(around: DataFrame, length: int, windows: int, ranked: bool) -> DataFrame:
    """The same spans for anchors in too many surroundings to sort in one task: every string
    through them is hashed and counted."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row in batch.to_pylist():
                before, after = row["before"][::-1], row["after"]
                found = [
                    (row["key"], row["place"] - left, digest(before[len(before) - left:] + after[: windows - 1 - left], left))
                    for left in range(len(before) + 1) if left + len(after) >= windows - 1
                ]
                key, start, string = (np.array(c, np.uint64 if i == 2 else np.int64) for i, c in enumerate(zip(*found)))
                yield pa.record_batch(
                    [pa.array(np.full(len(key), row["anchor"], np.int64)), pa.array([row["doc"]] * len(key), pa.int64()),
                     pa.array(key), pa.array(start), pa.array(string.view(np.int64))],
                    ["anchor", "doc", "key", "start", "string"],
                )

    every = around.mapInArrow(strings, "anchor long, doc long, key long, start long, string long").distinct()
    own = F.struct("doc", "key", "start")
    first = [F.min(own).alias("first")] if ranked else []
    often = every.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n"), *first).filter("n > 1")
    later = ~own.eqNullSafe(F.col("first")) if ranked else F.lit(False)
    return every.join(often, ["anchor", "string"]).select(
        "key", "start", (F.col("start") + length).alias("end"), later.alias("later")
    )


def repeated_spans(texts: DataFrame, length: int, ranked: bool = False) -> DataFrame:
    """Spans (key, start, end, later), overlapping, of all ``length``-byte strings of ``texts`` (key, text) that start twice.

    If ``ranked``, ``texts`` also has ``doc``, and spans with ``later`` are added: they hold all
    strings that also start at a lower (doc, key, place).
    """
    windows = min(256, length // 2)
    folder = run_dir(texts.sparkSession, "repeats")
    places = write_and_reload(_places(texts, length, windows), f"{folder}/places")
    often = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Read back, so that Spark can split an anchor with very many rows.
    often = write_and_reload(often, f"{folder}/often")
    places = places.join(often, "anchor", "left_semi")
    if ranked:
        places = places.join(texts.select("key", "doc"), "key")
    places = write_and_reload(places, f"{folder}/repeated")
    by_context = places.groupBy("anchor", "context")
    if ranked:
        contexts = by_context.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "key", "place")).alias("first"))
        contexts = contexts.select("anchor", "context", "n", "first.*")
    else:
        contexts = by_context.agg(
            F.count(F.lit(1)).alias("n"), F.lit(None).cast("long").alias("doc"), F.first("key").alias("key"), F.first("place").alias("place")
        )
    contexts = write_and_reload(contexts, f"{folder}/contexts")
    # All strings around an anchor whose whole surroundings occur again are repeated.
    again = contexts.filter("n > 1").select("anchor", "context", F.struct("key", "place").alias("first"))
    later = F.struct("key", "place") != F.col("first") if ranked else F.lit(False)
    equal = places.join(again, ["anchor", "context"]).select(
        "key", F.greatest(F.col("place") - (windows - 1), F.lit(0)).alias("start"), (F.col("place") + length).alias("end"),
        later.alias("later"),
    )
    varied = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("m")).filter("m > 1")
    varied = write_and_reload(varied, f"{folder}/varied")
    around = write_and_reload(
        _surroundings(texts, contexts.join(varied, "anchor", "left_semi"), length, windows), f"{folder}/around"
    )
    crowded = varied.filter(F.col("m") > SORTED_TOGETHER).select("anchor")
    if not crowded.head(1):
        return equal.unionByName(_sorted_repeats(around, length, windows, ranked))
    few, many = around.join(crowded, "anchor", "left_anti"), around.join(crowded, "anchor", "left_semi")
    return equal.unionByName(_sorted_repeats(few, length, windows, ranked)).unionByName(
        _counted_repeats(many, length, windows, ranked)
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, carry: tuple[str, ...] = ("doc_id",), keep_first: bool = False
) -> DataFrame:
    """Cut from ``docs`` (doc_id, text) each byte of any ``length``-byte string that starts twice or more.

    Texts are UTF-8, NULL is empty, strings never cross documents, and all are judged on the
    input, so that every occurrence goes, not all but one. Returns for each row the columns
    ``carry``, n_bytes, starts and ends (of the removed runs, ascending) and kept (the bytes left).
    Shorter texts stay whole, rows that repeat a long text lose all of it, and an empty
    table gives no rows.

    With ``keep_first`` every repeated string stays whole where it occurs first, by the smallest
    doc_id (a whole number; NULL comes last), then by its start. Only bytes that lie in later
    occurrences and in no first one go, and a character of which only a part would go stays.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct(*carry).alias("row"), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    if keep_first:
        # Rows that are equal in all columns need keys of their own, which hold only once written.
        doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
        texts = docs.select(
            F.struct(*carry).alias("row"), text.alias("text"), doc.alias("doc"), F.monotonically_increasing_id().alias("key")
        )
        texts = write_and_reload(texts, f"{run_dir(docs.sparkSession, 'repeats')}/texts")
    span = F.struct("start", "end", "later") if keep_first else F.struct("start", "end")
    spans = repeated_spans(texts, length, keep_first).groupBy("key").agg(F.collect_set(span).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                data, found = text.as_py().encode(), found.as_py() or []
                rows.append(_cut(data, _whole_characters(data, _later_only(found, len(data), length)) if keep_first else found))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch(
                [batch.column("row"), *(pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, kinds))],
                ["row", "n_bytes", "starts", "ends", "kept"],
            )

    runs = T.ArrayType(T.LongType())
    schema = T.StructType([texts.schema["row"]]).add("n_bytes", T.LongType()).add("starts", runs).add("ends", runs)
    schema = schema.add("kept", T.BinaryType())
    whole = texts.join(spans, "key", "left").select("row", "text", "spans").mapInArrow(cut, schema)
    return whole.select("row.*", "n_bytes", "starts", "ends", "kept")


def _cut(data: bytes, spans: list[dict]) -> tuple[int, list[int], list[int], bytes]:
    """(size, starts, ends, bytes left) of ``data`` without its overlapping ``spans``."""
    starts, ends = [], []
    for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return len(data), starts, ends, b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))


def _later_only(spans: list[dict], size: int, length: int) -> list[dict]:
    """What ``spans`` (start, end, later) of a text of ``size`` bytes leave to remove if first occurrences stay."""

    def starts(chosen: list[dict]) -> list[tuple[int, int]]:
        return _merged((s["start"], min(s["end"], size) - length + 1) for s in chosen)

    def covered(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return _merged((a, b + length - 1) for a, b in ranges)

    later = starts([s for s in spans if s["later"]])
    first = _without(starts(spans), later)
    return [{"start": a, "end": b} for a, b in _without(covered(later), covered(first))]


def _whole_characters(data: bytes, spans: list[dict]) -> list[dict]:
    """``spans`` of the UTF-8 text ``data``, narrowed to the characters that lie in them whole."""

    def inside(at: int) -> bool:
        return at < len(data) and data[at] & 0xC0 == 0x80

    out = []
    for start, end in ((s["start"], s["end"]) for s in spans):
        while inside(start):
            start += 1
        while inside(end):
            end -= 1
        if start < end:
            out.append({"start": start, "end": end})
    return out


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ``ranges``, ascending and apart."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _without(ranges: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is in ``ranges`` but not in ``others``, both ascending and apart."""
    out, i = [], 0
    for start, end in ranges:
        while i < len(others) and others[i][1] <= start:
            i += 1
        j = i
        while j < len(others) and others[j][0] < end:
            if others[j][0] > start:
                out.append((start, others[j][0]))
            start = others[j][1]
            j += 1
        if start < end:
            out.append((start, end))
    return out
