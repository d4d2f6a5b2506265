"""Encoding with a SentencePiece model so that every piece knows its bytes in the source text.

A text is normalised first: at each place the longest entry of the model's compiled
character map is replaced, and every byte written remembers where its source began. The
pieces of the normalised text then map back to spans of the original bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.tokens import slices

BLANK, MARK = 32, np.frombuffer("▁".encode(), np.uint8)
#: Field of a model file that holds its text rules, and rules that change nothing but the blanks' letter.
RULES_FIELD, NO_RULES = 3, b"\x12\x00\x18\x00\x20\x00\x28\x00"


def default_piece_model() -> str:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Values of a protocol-buffer message by field number; the last value of a field counts."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            found[field] = number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            found[field], at = message[at:at + size], at + size
    return found


class Normaliser:
    """The text rules of a model, from its serialised ``rules``: a character map and how blanks are treated."""

    def __init__(self, rules: bytes):
        spec = _fields(rules)
        # 2 holds the character map; the flags default to true.
        charmap = spec.get(2, b"")
        self.prefix, self.squeeze, self.mark = (bool(spec.get(flag, 1)) for flag in (3, 4, 5))
        size = int.from_bytes(charmap[:4], "little")
        self.units = np.frombuffer(charmap[4:4 + size], "<u4").astype(np.int64)
        self.targets = charmap[4 + size:]

    def longest_entries(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest map entry at each of ``starts`` (0: none), and where its replacement lies.

        All places descend the map's double array side by side, a byte each step.
        """
        length, target = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.units):
            return length, target

        def children(unit: np.ndarray) -> np.ndarray:
            return (unit >> 10) << ((unit & 512) >> 6)

        live, node, depth = np.arange(len(starts)), np.repeat(children(self.units[:1]), len(starts)), 0
        while len(live):
            inside = starts[live] + depth < len(data)
            live, node = live[inside], node[inside]
            byte = data[starts[live] + depth]
            node = node ^ byte
            unit = self.units[node]
            same = (unit & 0x800000FF) == byte
            live, unit, depth = live[same], unit[same], depth + 1
            node = node[same] ^ children(unit)
            entry = (unit >> 8) & 1 == 1
            length[live[entry]] = depth
            target[live[entry]] = self.units[node[entry]] & 0x7FFFFFFF
        return length, target

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the normalised UTF-8 ``text``, and for each of them, and the end, its place in ``text``.

        All bytes of a character or of a replaced string have the place where that begins.
        """
        data = np.frombuffer(text, np.uint8)
        first = data & 0xC0 != 0x80
        starts = np.flatnonzero(first)
        source = starts[np.cumsum(first) - 1]
        length, target = self.longest_entries(data.astype(np.int64), starts) if len(self.units) else (starts[:0], starts[:0])
        parts, done = [], 0
        for i in np.flatnonzero(length).tolist():
            start = int(starts[i])
            if start >= done:
                new = np.frombuffer(self.targets, np.uint8, self.targets.index(b"\0", int(target[i])) - int(target[i]), int(target[i]))
                parts += [(data[done:start], source[done:start]), (new, np.full(len(new), start))]
                done = start + int(length[i])
        if parts:
            parts.append((data[done:], source[done:]))
            data, source = (np.concatenate(column) for column in zip(*parts))
        end = len(text)
        if self.squeeze:
            blank = data == BLANK
            keep = ~(blank & np.r_[True, blank[:-1]])
            if len(data) and blank[-1]:
                last = len(data) - int(np.argmin(blank[::-1])) if not blank.all() else 0
                end = int(source[last])
                keep[last:] = False
            data, source = data[keep], source[keep]
        if self.prefix and len(data):
            data, source = np.r_[np.uint8(BLANK), data], np.r_[source[0], source]
        if self.mark:
            blank = data == BLANK
            size = np.where(blank, len(MARK), 1)
            data, source = np.repeat(data, size), np.repeat(source, size)
            data[np.repeat(blank, size)] = np.tile(MARK, int(blank.sum()))
        return data, np.append(source, end)


class PieceEncoder:
    """Ids and source spans of texts by the SentencePiece model at ``path``, and texts from ids."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(_fields(model).get(RULES_FIELD, b""))
        # Texts come normalised, so the rules of this copy are switched off: a repeated field overrides.
        override = bytes([RULES_FIELD * 8 + 2, len(NO_RULES)]) + NO_RULES
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model + override)
        ids = range(self.library.piece_size())
        self.size = np.array([1 if self.library.is_byte(i) else len(self.library.id_to_piece(i).encode()) for i in ids])
        self.unknown = self.library.unk_id()

    def encode(self, text: str, end: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends) of ``text``, in bytes of its UTF-8; with ``end`` the model's end id follows.

        Where a character is several pieces of a byte each, the last one has its span and
        the others are empty.
        """
        data, source = self.normalise(text.encode())
        plain = data.tobytes().decode()
        ids = self.cutter.encode_as_numpy(plain) if plain else np.empty(0, np.int32)
        size = self.size[ids]
        unknown = np.flatnonzero(ids == self.unknown)
        if len(unknown):
            pieces = self.cutter.encode(plain, return_type="proto").pieces
            size[unknown] = [len(pieces[i].surface.encode()) for i in unknown.tolist()]
        last = np.cumsum(size)
        starts, ends = source[last - size], source[last]
        if end:
            ids, starts, ends = (np.append(a, b) for a, b in ((ids, self.library.eos_id()), (starts, source[-1]), (ends, source[-1])))
        return ids, starts, ends

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for ``path``."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, end: bool = True) -> DataFrame:
    """Encode ``docs`` (doc_id, text): columns doc_id, ids, starts and ends.

    Piece i covers the bytes from starts[i] to ends[i] of the text's UTF-8. NULL is encoded
    like an empty text, which has the end id alone (nothing without ``end``). Every row is
    encoded whole and by itself, other columns are ignored, and an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for rows in slices(batch):
                found = [encoder.encode(text or "", end) for text in rows.column("text").to_pylist()]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
                columns = [np.concatenate(column).astype(np.int32) for column in zip(*found)]
                yield pa.record_batch(
                    [rows.column("doc_id"), *(pa.ListArray.from_arrays(offsets, pa.array(column)) for column in columns)],
                    ["doc_id", "ids", "starts", "ends"],
                )

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the model makes of the column ``ids`` (NULL: an empty text)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                texts = encoder.decode([ids or [] for ids in rows.column("ids").to_pylist()])
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
