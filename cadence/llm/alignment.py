"""How the tokens of two tokenizers meet in the same texts.

The tokens of a text and its bytes form a sparse incidence matrix for each tokenizer. The
product of one with the other transposed links the tokens that share bytes. Where tokens of
both end at the same byte, the text falls into groups; products of the token-group matrices
link the tokens of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.pieces import piece_encoder
from cadence.llm.tokens import slices, text_encoder
from cadence.sources.storage import run_dir, write_and_reload

#: Bytes of text aligned at once.
PART = 1 << 19
#: Products expanded at once, and bytes of text (a group at least) whose matrices are multiplied together.
EXPANDED = 1 << 18
WINDOW = 1 << 15


class Csr(NamedTuple):
    """A sparse matrix in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]`` and their values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(columns: np.ndarray, starts: np.ndarray, width: int) -> Csr:
    """A matrix of ones."""
    return Csr(starts, columns, np.ones(len(columns), np.int32), width)


def transposed(m: Csr) -> Csr:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    order = np.argsort(m.columns, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(m.columns, minlength=m.width))]
    return Csr(starts, rows[order], m.values[order], len(m.starts) - 1)


def row_products(a: Csr, b: Csr) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries (rows, columns, values) of the product a b, row by row after Gustavson.

    Row i of the product is the sum of the rows of ``b`` that row i of ``a`` names, times its
    values. Some rows are expanded and summed together, then yielded before the next ones.
    """
    size = np.diff(b.starts)[a.columns]
    cost = np.r_[0, np.cumsum(size)]
    first, rows = 0, len(a.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(cost[a.starts], cost[a.starts[first]] + EXPANDED, "right")) - 1)
        entries = slice(a.starts[first], a.starts[last])
        n = size[entries]
        at = np.repeat(b.starts[a.columns[entries]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first:last + 1])), n)
        column, value = b.columns[at], b.values[at] * np.repeat(a.values[entries], n)
        place = row * b.width + column
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, row, column, value = place[order], row[order], column[order], value[order]
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
        if len(new):
            yield row[new], column[new], np.add.reduceat(value, new)
        first = last


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, group_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a token, b token) that share bytes; both sides tile the same bytes.

    No pair crosses the end of a group, so the matrices are cut at some of ``group_ends``.
    """
    cuts = group_ends[np.flatnonzero(np.diff(group_ends // WINDOW, append=-1))]
    found, start, a_first, b_first = [(a_ends[:0], a_ends[:0])], 0, 0, 0
    for end, a_last, b_last in zip(cuts.tolist(), np.searchsorted(a_ends, cuts, "right"), np.searchsorted(b_ends, cuts, "right")):
        n_bytes = np.arange(end - start)
        a = incidence(n_bytes, np.r_[0, a_ends[a_first:a_last] - start], len(n_bytes))
        b = incidence(n_bytes, np.r_[0, b_ends[b_first:b_last] - start], len(n_bytes))
        found += [(rows + a_first, columns + b_first) for rows, columns, _ in row_products(a, transposed(b))]
        start, a_first, b_first = end, a_last, b_last
    return tuple(np.concatenate(side) for side in zip(*found))


def group_links(a_groups: np.ndarray, b_groups: np.ndarray, groups: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries (a tokens, b tokens, 1) of all tokens in the same of ``groups`` groups."""
    a = incidence(a_groups, np.arange(len(a_groups) + 1), groups)
    b = incidence(b_groups, np.arange(len(b_groups) + 1), groups)
    return row_products(a, transposed(b))


class Side(NamedTuple):
    """The tokens of one tokenizer in some texts."""

    ids: np.ndarray
    n: np.ndarray
    size: np.ndarray


@lru_cache(maxsize=2)
def _byte_tokens(path: str) -> pa.Array:
    """Bytes of each token of the byte-level tokenizer at ``path``."""
    encoder = text_encoder(path, plain=True)
    values = {ord(letter): byte for byte, letter in encoder.letters.items()}
    vocabulary = encoder.tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(values.get(ord(c), ord(c)) for c in token)
    return pa.array(tokens, pa.large_binary())


@lru_cache(maxsize=2)
def _piece_tokens(path: str) -> pa.Array:
    """Bytes of each piece of the SentencePiece model at ``path``, with plain blanks."""
    library = piece_encoder(path).library
    pieces = [(library.id_to_piece(i), library.is_byte(i)) for i in range(library.piece_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces], pa.large_binary())


@lru_cache(maxsize=2)
def _numerals(n: int) -> pa.Array:
    """The numbers under ``n`` followed by a comma, then all by a bar, then by a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], pa.large_string())


def _joined(table: pa.Array, ids: np.ndarray, n: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Entries ``ids`` of ``table`` written one after another, and where each run of ``n`` ids ends."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64, len(ids) + 1)
    return memoryview(taken.buffers()[2] or b"").cast("B"), offsets[np.r_[0, np.cumsum(n)]]


def _kept(side: Side, texts: np.ndarray) -> Side:
    return Side(side.ids[np.repeat(texts, side.n)], np.where(texts, side.n, 0), side.size[np.repeat(texts, side.n)])


class Aligned(NamedTuple):
    """Some texts with their tokens on both sides, the group of each token, and the groups' ends in bytes."""

    a: Side
    b: Side
    a_groups: np.ndarray
    b_groups: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    group_ends: np.ndarray


def align(texts: pa.Array, byte_tokenizer: str, piece_model: str) -> Aligned:
    """Encode ``texts`` on both sides, a blank before each, and find where tokens of both end.

    Texts whose tokens on either side do not spell the text have no tokens.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    a_ids, a_n = text_encoder(byte_tokenizer, plain=True).encode(spaced)
    pieces = [piece_encoder(piece_model).library.encode_as_numpy(t) if t else np.empty(0, np.int32) for t in texts.to_pylist()]
    b_ids, b_n = np.concatenate([np.empty(0, np.int32), *pieces]), np.array([len(p) for p in pieces], np.int64)
    tables = _byte_tokens(byte_tokenizer), _piece_tokens(piece_model)
    sizes = [np.diff(np.frombuffer(t.buffers()[1], np.int64, len(t) + 1)) for t in tables]
    sides = [Side(ids.astype(np.int64), n, size[ids]) for ids, n, size in zip((a_ids, b_ids), (a_n, b_n), sizes)]
    written = [_joined(t, side.ids, side.n) for t, side in zip(tables, sides)]
    whole = np.zeros(len(texts), bool)
    for i, text in enumerate(spaced.cast(pa.large_binary()).to_pylist()):
        whole[i] = len(text) > 1 and all(data[ends[i]:ends[i + 1]] == text for data, ends in written)
    a, b = (_kept(side, whole) for side in sides)
    a_ends, b_ends = np.cumsum(a.size), np.cumsum(b.size)
    group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    groups = (np.searchsorted(group_ends, ends) for ends in (a_ends, b_ends))
    return Aligned(a, b, *groups, a_ends, b_ends, group_ends)


def _last_of_group(groups: np.ndarray) -> np.ndarray:
    """Whether each token is the last one of its group; the last token always is."""
    return np.append(groups[1:] != groups[:-1], True)[: len(groups)]


def _group_texts(found: Aligned) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2``, with ids in order."""
    top = int(max(found.a.ids.max(initial=0), found.b.ids.max(initial=0))) + 1
    top = 1 << top.bit_length()
    # A token is followed by a bar or a semicolon if it is the last of its side in the group.
    marked = [ids + top * mark * _last_of_group(groups)
              for ids, groups, mark in ((found.a.ids, found.a_groups, 1), (found.b.ids, found.b_groups, 2))]
    order = np.argsort(np.r_[found.a_groups * 2, found.b_groups * 2 + 1], kind="stable")
    data, ends = _joined(_numerals(top), np.concatenate(marked)[order], found.a.n + found.b.n)
    return [bytes(data[start:max(start, end - 1)]) for start, end in zip(ends, ends[1:])]


def _measured(found: Aligned) -> tuple[pa.RecordBatch, np.ndarray]:
    """Counts and groups of each text, and all its links (a id << 32 | b id), text by text."""
    n = len(found.a.n)
    a_text, b_text = np.repeat(np.arange(n), found.a.n), np.repeat(np.arange(n), found.b.n)
    a_tokens, b_tokens = overlaps(found.a_ends, found.b_ends, found.group_ends)
    shared = np.zeros(n, np.int64)
    for a, _, _ in group_links(found.a_groups, found.b_groups, len(found.group_ends)):
        shared += np.bincount(a_text[a], minlength=n)
    counts = (found.a.n, found.b.n, np.bincount(b_text[_last_of_group(found.b_groups)], minlength=n),
              np.bincount(a_text[a_tokens], minlength=n), shared)
    texts = pa.array(_group_texts(found), pa.binary()).cast(pa.string())
    measures = pa.record_batch([*map(pa.array, counts), texts], ["n_a", "n_b", "n_groups", "n_links", "n_shared", "groups"])
    return measures, found.a.ids[a_tokens] << 32 | found.b.ids[b_tokens]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align the tokens of both tokenizers in each text of ``docs`` (doc_id, text).

    Returns for each row, in the long integers n_a, n_b, n_groups, n_links and n_shared: its
    tokens on both sides, groups, links between overlapping tokens and links within groups;
    ``groups`` writes them as ``a1,a2|b1;a3|b2``. ``links`` and ``times`` hold the distinct
    links and how often the text has them: a link is a place in the list of all links of the
    row's ``block``, which the first row of the block has in ``block_links`` (a id << 32 | b id,
    ascending) and ``block_times``. A block has a few MB of text, or one longer text.

    Texts that are NULL, empty or not spelled exactly by the tokens of both sides have no
    tokens. Rows that repeat are aligned each, other columns are ignored, and an empty table
    gives no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch):
                parts = [_measured(align(part.column("text"), byte_tokenizer, piece_model)) for part in slices(rows, n_bytes=PART)]
                measures = pa.Table.from_batches([m for m, _ in parts]).combine_chunks().to_batches()[0]
                coded = pa.array(np.concatenate([links for _, links in parts])).dictionary_encode()
                del parts
                n = rows.num_rows
                block_links, order = np.unique(coded.dictionary.to_numpy(), return_index=True)
                place = np.argsort(order)[coded.indices.to_numpy()]
                text = np.repeat(np.arange(n), measures.column("n_links").to_numpy())
                links, times = np.unique(text * len(block_links) + place, return_counts=True)
                row = links // max(1, len(block_links))
                ends = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
                of_block = [[values] + [None] * (n - 1) for values in (block_links, np.bincount(place, minlength=len(block_links)))]
                yield pa.record_batch(
                    [rows.column("doc_id"), *measures.columns, pa.array(np.full(n, block)),
                     *(pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (links - row * len(block_links), times)),
                     *(pa.array(column, pa.list_(pa.int64())) for column in of_block)],
                    ["doc_id", *measures.schema.names, "block", "links", "times", "block_links", "block_times"],
                )
                block += 1

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string, block long, "
        "links array<int>, times array<int>, block_links array<long>, block_times array<long>"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each pair of ids is linked in the corpus, and whether no other link of its b id is more frequent."""
    counts = aligned.filter("block_links is not null").select(F.explode(F.arrays_zip("block_links", "block_times")).alias("l"))
    counts = counts.groupBy(F.col("l.block_links").alias("link")).agg(F.sum("l.block_times").alias("n"))
    b = F.col("link").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, b == F.col("b")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to the rows of ``align_tokens`` n_best, its links whose pair is the most frequent one of its b id (ties
    included), and count_sum, the corpus-wide counts of all its links; its columns on links and blocks go.

    The rows are written first. Counts then come back to each block, which is all a task holds.
    """
    aligned = write_and_reload(aligned, f"{run_dir(aligned.sparkSession, 'alignment')}/aligned")
    counts = write_and_reload(link_counts(aligned), f"{run_dir(aligned.sparkSession, 'alignment')}/counts")
    of_blocks = aligned.filter("block_links is not null").select(
        F.col("block").alias("of_block"), F.explode("block_links").alias("link")
    )
    rated = of_blocks.join(counts, "link")
    rows = aligned.drop("block_links", "block_times")
    kept = [field for field in rows.schema.fields if field.name not in ("block", "links", "times")]

    def rate(block: pa.Table, links: pa.Table) -> pa.Table:
        links = links.sort_by("link")
        n, best = links.column("n").to_numpy(), links.column("best").to_numpy()
        lists = block.column("links").combine_chunks(), block.column("times").combine_chunks()
        size = np.diff(lists[0].offsets.to_numpy())
        place, times = (column.flatten().to_numpy() for column in lists)
        ends = np.r_[0, np.cumsum(size)]
        sums = [np.r_[0, np.cumsum(times * values[place])][ends] for values in (best, n)]
        out = block.select([field.name for field in kept])
        return out.append_column("n_best", pa.array(np.diff(sums[0]))).append_column("count_sum", pa.array(np.diff(sums[1])))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept) + ", n_best long, count_sum long"
    return rows.groupBy("block").cogroup(rated.groupBy("of_block")).applyInArrow(rate, schema)
