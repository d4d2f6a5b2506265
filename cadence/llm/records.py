"""Token ids of a corpus as files of length-delimited binary records, with an offset index.

A record is the payload's length (8 bytes), a masked CRC-32C of those bytes, the payload,
and a masked CRC-32C of the payload, all little-endian: the layout of TFRecord files. The
payload holds a document's ids as unsigned integers of 2 bytes, or of 4 for vocabularies
over 65,536. The index, a Parquet table, has the place of each record, so a shuffled
reader can fetch any record by itself.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tokens import slices, text_encoder
from cadence.sources.storage import write_and_reload

ROW = 64
MASK = 0xA282EAD8
INDEX = "doc_id long, part int, file string, offset long, payload_bytes long, id_bytes int, start long, n_tokens long"


def _advance_tables() -> np.ndarray:
    """Tables [power, byte place, byte] that carry a CRC-32C register over 2**power zero bytes."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = np.where(register & 1, (register >> 1) ^ np.uint32(0x82F63B78), register >> 1)
    value = np.arange(256, dtype=np.uint32)
    tables = [np.stack([register, value, value << 8, value << 16])]
    while len(tables) < 40:
        tables.append(_carry(tables[-1], tables[-1]))
    return np.stack(tables)


def _carry(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    return (
        table[0][register & 255] ^ table[1][(register >> 8) & 255]
        ^ table[2][(register >> 16) & 255] ^ table[3][register >> 24]
    )


TABLES = _advance_tables()


def _advance(register: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each register after that many zero bytes."""
    register = register.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        moved = (n_bytes >> power) & 1 == 1
        register[moved] = _carry(TABLES[power], register[moved])
    return register


def masked_crc32c(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each of the byte strings that lie one after another in ``data``.

    All strings are cut into rows of equal width, whose checksums are taken side by side
    and then carried to the end of their string.
    """
    rows = np.maximum(1, -(-sizes // ROW))
    last = np.cumsum(rows)
    padded = np.zeros(int(last[-1]) * ROW if len(rows) else 0, np.uint8)
    start = np.cumsum(sizes) - sizes
    for a, n, end in zip(start.tolist(), sizes.tolist(), (last * ROW).tolist()):
        padded[end - n:end] = data[a:a + n]
    register = np.zeros(len(padded) // ROW, np.uint32)
    for column in np.ascontiguousarray(padded.reshape(-1, ROW).T):
        register = TABLES[0][0][(register ^ column) & 255] ^ (register >> 8)
    after = np.repeat(last, rows) - 1 - np.arange(len(register))
    whole = np.bitwise_xor.reduceat(_advance(register, after * ROW), last - rows) if len(rows) else register
    crc = ~(whole ^ _advance(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes))
    return ((crc >> 15) | (crc << 17)) + np.uint32(MASK)


def frame(data: np.ndarray, sizes: np.ndarray) -> bytes:
    """The records of the payloads that lie one after another in ``data``."""
    lengths = sizes.astype("<u8")
    heads = masked_crc32c(lengths.view(np.uint8), np.full(len(sizes), 8)).astype("<u4")
    tails = masked_crc32c(data, sizes).astype("<u4")
    end, view = np.cumsum(sizes).tolist(), memoryview(data)
    pieces = []
    for i, n in enumerate(sizes.tolist()):
        pieces += [lengths[i].tobytes(), heads[i].tobytes(), view[end[i] - n:end[i]], tails[i].tobytes()]
    return b"".join(pieces)


def unframe(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """The payloads of adjacent records, one after another; ValueError if a checksum differs."""
    raw = np.frombuffer(data, np.uint8)
    end = np.cumsum(sizes + 16)
    inside = np.ones(len(raw), bool)
    for a, b in zip((end - sizes - 16).tolist(), end.tolist()):
        inside[a:a + 12] = inside[b - 4:b] = False
    payload = raw[inside]
    if frame(payload, sizes) != data:
        raise ValueError("a record's length or checksum does not match")
    return payload


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write record files under ``folder`` and return their index.

    Files and records follow ascending doc_id (NULL first; rows that share one follow their
    texts); a NULL text is empty, every document ends with ``end_id``, and an empty table
    gives an empty index. Each task attempt writes a file of its own, and only files of
    attempts that Spark committed are in the index, so retries leave no half-written or
    doubled records in it. ``folder`` must be shared by the cluster.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        id_type = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        name, offset, start = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.tfrecord", 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for rows in slices(batch):
                    ids, n = encoder.encode(rows.column("text"))
                    ids = np.insert(ids, np.cumsum(n), end_id).astype(id_type)
                    n = n + 1
                    sizes = n * id_type.itemsize
                    out.write(frame(ids.view(np.uint8), sizes))
                    ends, starts = np.cumsum(sizes + 16), np.cumsum(n)
                    same = lambda value, kind: pa.array([value] * len(n), kind)
                    yield pa.record_batch(
                        [
                            rows.column("doc_id"), same(part, pa.int32()), same(name, pa.string()),
                            pa.array(offset + ends - sizes - 16), pa.array(sizes), same(id_type.itemsize, pa.int32()),
                            pa.array(start + starts - n), pa.array(n),
                        ],
                        ["doc_id", "part", "file", "offset", "payload_bytes", "id_bytes", "start", "n_tokens"],
                    )
                    offset, start = offset + int(ends[-1]), start + int(starts[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    index = write_and_reload(ordered.mapInArrow(write, INDEX), f"{folder}/index")
    # Where each file starts in the whole corpus: one row for each file.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("__tokens"))
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", F.coalesce(F.sum("__tokens").over(before), F.lit(0)).alias("__before"))
    return index.join(firsts, "part").withColumn("start", F.col("start") + F.col("__before")).drop("__before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names, in any order, and describe the ids found.

    Returns (doc_id, start, n_tokens, ids_crc32): the checksum is the CRC-32 of the ids as
    little-endian unsigned 4-byte integers. Records next to each other are fetched together.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in
                      ("file", "offset", "payload_bytes", "id_bytes")}
            size = column["payload_bytes"] + 16
            apart = (column["file"][1:] != column["file"][:-1]) | (column["offset"][1:] != (column["offset"] + size)[:-1])
            full = np.diff(np.cumsum(size) >> 22) > 0
            if not len(size):
                continue
            cuts = [0, *(np.flatnonzero(apart | full) + 1).tolist(), len(size)]
            found, sums = [], []
            for a, b in zip(cuts, cuts[1:]):
                with store.open_input_file(f"{root}/{column['file'][a]}") as data:
                    payload = unframe(data.read_at(int(size[a:b].sum()), int(column["offset"][a])), column["payload_bytes"][a:b])
                ids = payload.view(f"<u{column['id_bytes'][a]}").astype("<u4")
                n = column["payload_bytes"][a:b] // column["id_bytes"][a]
                found.append(n)
                sums += [zlib.crc32(x) for x in np.split(ids, np.cumsum(n)[:-1])]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.concatenate(found)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
