"""Token ids in binary files of patched frame-of-reference blocks.

A segment file holds the ids of consecutive documents:

====================  =====================================================================
header                ``TIDS``, then as unsigned 32-bit numbers: partition, place in the
                      partition, documents without id (they come first), documents, blocks;
                      then the number of ids (64 bits)
documents             doc_id (signed 64 bits) and number of ids (64 bits) of each document
block index           per block: start in the payload (64 bits), minimum (32 bits), width in
                      bits and number of exceptions (8 bits each)
payload               per block: 256 differences from the minimum, packed at the width, then
                      the places (8 bits) and the full differences (32 bits) of its exceptions
====================  =====================================================================

Numbers are little-endian. Spark writes the files, so any file system that it reaches will do;
its text writer ends each file with a line feed, which readers ignore.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.llm.common import if_small, kept_table
from lakestrata.llm.tokens import SharedTokenizer

BLOCK = 256
#: Shares of a block's ids that its width may leave to the exceptions; the cheapest is taken.
OUTLIERS = (0.0, 0.02, 0.05, 0.1)
SEGMENT_IDS = 1 << 23
_HEADER = struct.Struct("<4s5IQ")
_SLICE = 1 << 10  # blocks that are packed or unpacked at a time


class Blocks(NamedTuple):
    start: np.ndarray
    least: np.ndarray
    width: np.ndarray
    exceptions: np.ndarray
    payload: np.ndarray


def _bits(x: np.ndarray) -> np.ndarray:
    """Bits that each number needs."""
    return np.frexp(x.astype(np.float64))[1].astype(np.uint8)


def _exceptions(start: np.ndarray, width: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the payload holds the place and the value of each exception, block by block."""
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(start + width.astype(np.int64) * (BLOCK // 8), count)
    return at + number, at + np.repeat(count, count) + 4 * number


def _pack_slice(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows = ids.reshape(-1, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    needed = _bits(rest)
    ordered = np.sort(needed, axis=1)
    widths = np.stack([ordered[:, BLOCK - 1 - int(share * BLOCK)] for share in OUTLIERS])
    over = np.stack([(needed > w[:, None]).sum(axis=1) for w in widths])
    best = (widths.astype(np.int64) * (BLOCK // 8) + over * 5).argmin(axis=0)
    width, count = widths[best, np.arange(len(rows))], over[best, np.arange(len(rows))]
    sizes = width.astype(np.int64) * (BLOCK // 8) + count * 5
    start = np.cumsum(sizes) - sizes
    payload = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        if w:
            bits = (rest[at][:, :, None] >> np.arange(w, dtype=np.uint32) & np.uint32(1)).astype(np.uint8)
            packed = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
            payload[start[at][:, None] + np.arange(packed.shape[1])] = packed
    row, place = np.nonzero(needed > width[:, None])
    at, value = _exceptions(start, width, count)
    payload[at] = place
    payload[value[:, None] + np.arange(4)] = rest[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return start, least, width, count.astype(np.uint8), payload


def pack(ids: np.ndarray) -> Blocks:
    """Blocks of an array of unsigned 32-bit ids; the last block repeats the last id."""
    full = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).astype(np.uint32)
    parts, size = [], 0
    for at in range(0, len(full), BLOCK * _SLICE):
        start, *rest = _pack_slice(full[at:at + BLOCK * _SLICE])
        parts.append((start + size, *rest))
        size += len(rest[-1])
    if not parts:
        return Blocks(*(np.zeros(0, t) for t in (np.int64, np.uint32, np.uint8, np.uint8, np.uint8)))
    return Blocks(*(np.concatenate(c) for c in zip(*parts)))


def unpack(blocks: Blocks, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive); only the blocks that hold them are decoded."""
    low, high = first // BLOCK, -(-last // BLOCK)
    out = np.zeros((max(0, high - low), BLOCK), np.uint32)
    for begin in range(low, high, _SLICE):
        end = min(high, begin + _SLICE)
        start, width = blocks.start[begin:end], blocks.width[begin:end]
        for w in np.unique(width[width > 0]):
            at = np.flatnonzero(width == w)
            packed = blocks.payload[start[at][:, None] + np.arange(int(w) * (BLOCK // 8))]
            bits = np.zeros((len(at) * BLOCK, 32), np.uint8)
            bits[:, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, w)
            out[begin - low + at] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
        count = blocks.exceptions[begin:end].astype(np.int64)
        at, value = _exceptions(start, width, count)
        row = np.repeat(np.arange(begin - low, end - low), count)
        out[row, blocks.payload[at]] = blocks.payload[value[:, None] + np.arange(4)].view("<u4")[:, 0]
        out[begin - low:end - low] += blocks.least[begin:end, None]
    return out.reshape(-1)[first - low * BLOCK:last - low * BLOCK]


def to_segment(part: int, place: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """The bytes of a segment file."""
    everything = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
    blocks = pack(everything)
    return b"".join([
        _HEADER.pack(b"TIDS", part, place, doc_ids.count(None), len(doc_ids), len(blocks.start), len(everything)),
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(), np.array([len(x) for x in ids], "<u8").tobytes(),
        blocks.start.astype("<u8").tobytes(), blocks.least.astype("<u4").tobytes(), blocks.width.tobytes(),
        blocks.exceptions.tobytes(), blocks.payload.tobytes()])


def from_segment(data: bytes) -> tuple[int, int, list[int | None], np.ndarray, Blocks]:
    """Partition, place, doc_ids, ids per document and blocks of a segment file."""
    magic, part, place, nameless, docs, n, _ = _HEADER.unpack_from(data)
    if magic != b"TIDS":
        raise ValueError("not a token segment")
    at, columns = _HEADER.size, []
    for kind, count in (("<i8", docs), ("<u8", docs), ("<u8", n), ("<u4", n), ("u1", n), ("u1", n)):
        columns.append(np.frombuffer(data, kind, count, at))
        at += columns[-1].nbytes
    doc_ids = [None] * nameless + columns[0][nameless:].tolist()
    return part, place, doc_ids, columns[1].astype(np.int64), Blocks(columns[2].astype(np.int64), *columns[3:],
                                                                      np.frombuffer(data, np.uint8, -1, at))


def write(docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, folder: str,
          segment_ids: int = SEGMENT_IDS) -> None:
    """Write the ids of all documents (doc_id, text) to ``folder`` in ascending doc_id order.

    Each document ends with ``end_id``; null texts are empty and null ids come first. A new
    segment begins once ``segment_ids`` ids are reached.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            texts = (x.as_py() for x in batch.column(1))
            for name, found in zip(batch.column(0).to_pylist(), tokenizer.encode(texts, end_id)):
                names.append(name)
                ids.append(found)
                size += len(found)
                if size >= segment_ids:
                    yield pa.RecordBatch.from_pydict({"data": [to_segment(part, place, names, ids)]})
                    place, names, ids, size = place + 1, [], [], 0
        if names:
            yield pa.RecordBatch.from_pydict({"data": [to_segment(part, place, names, ids)]})

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, "data binary").select(F.col("data").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder))


def read(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Documents of the files in ``folder``: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 and, if asked for, ids."""
    names = ["part", "place", "doc_id", "inner", "n_tokens", "ids_crc32"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                part, place, doc_ids, sizes, blocks = from_segment(data.as_py())
                ends = np.cumsum(sizes)
                for low in range(0, len(doc_ids), 1000):
                    own = slice(low, low + 1000)
                    begin = int(ends[low] - sizes[low])
                    ids = unpack(blocks, begin, int(ends[own][-1]))
                    found = np.split(ids, ends[own][:-1] - begin)
                    n = len(found)
                    columns = [[part] * n, [place] * n, doc_ids[own], ends[own] - sizes[own],
                               sizes[own], [zlib.crc32(x) for x in found]]
                    arrays = [pa.array(c, pa.int64()) for c in columns]
                    yield pa.RecordBatch.from_arrays(
                        arrays + ([pa.array(found, pa.list_(pa.int64()))] if with_ids else []),
                        names + ["ids"] * with_ids)

    schema = ", ".join(f"{n} long" for n in names) + ", ids array<long>" * with_ids
    files = spark.read.format("binaryFile").load(folder).select("content")
    rows = kept_table(files.mapInArrow(documents, schema))
    # one row for each segment, then one for each partition
    sizes = rows.groupBy("part", "place").agg(F.sum("n_tokens").alias("size"))
    inside = Window.partitionBy("part").orderBy("place")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("part_size"))
    ahead = parts.select("part", (F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")).alias("ahead"))
    offsets = (sizes.withColumn("before", F.sum("size").over(inside) - F.col("size")).join(ahead, "part")
               .select("part", "place", (F.col("before") + F.col("ahead")).alias("offset")))
    return (rows.join(if_small(kept_table(offsets)), ["part", "place"])
            .select("doc_id", (F.col("inner") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * with_ids))
