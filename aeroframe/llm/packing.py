"""Pack documents into token sequences in the order of a space-filling curve.

A document's hashed vector (counts of hashed byte triples) is projected to a
few dimensions. Spark range-sorts the documents by their place on the Hilbert
curve through that space, so neighbours on the curve are alike, and each task
fills sequences with its documents in that order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.text import mixed, slices, sums
from aeroframe.llm.tokens import encode_texts, tokenizer_file

SLICE_BYTES = 4 << 20  # of texts that a task works on at a time
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingParams:
    """Sequence length, end-of-document id and resolution of the curve."""

    length: int = 2048
    end: int = 1
    dimensions: int = 3
    bits: int = 16  # of each dimension


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of integer points on the Hilbert curve of a cube with ``2 ** bits`` cells a side.

    Undoes the curve's rotations from the coarsest level to the finest, turns
    the result from Gray code into numbers and interleaves the bits.
    """
    x = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & side) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = (key << 1) | (((column ^ flip) >> level) & 1)
    return key


def curve_keys(texts: pa.StringArray, params: PackingParams) -> np.ndarray:
    """Each text's place on the curve; texts without three bytes lie at its middle cell."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].astype(np.uint32)
    ends -= ends[0]
    triples = np.maximum(np.diff(ends) - 2, 0)
    bucket = np.zeros(len(raw), np.uint16)
    if len(raw) > 2:
        bucket[:-2] = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    points = []
    for i in range(params.dimensions):
        side = (mixed(np.arange(1 << 16) + (i << 20)) >> np.uint64(49)).astype(np.int16) - np.int16(1 << 14)
        total = np.concatenate([[0], np.cumsum(side[bucket], dtype=np.int64)])
        mean = (total[ends[:-1] + triples] - total[ends[:-1]]) / np.maximum(triples, 1) / (1 << 14)
        points.append(np.clip((mean + 1) / 2 * (1 << params.bits), 0, (1 << params.bits) - 1))
    return hilbert_key(np.stack(points, 1), params.bits)


def cuts(tokens: int, length: int) -> list[int]:
    """Lengths of the sequences for the last tokens of a task: powers of two, which need no padding."""
    return [1 << i for i in range(length.bit_length(), -1, -1) if tokens >> i & 1]


def pack_documents(docs: DataFrame, params: PackingParams = PackingParams(), tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents and where they lie in the packed sequences.

    A row is one piece: its document's tokens ``start`` to ``start + length``,
    their little-endian 32-bit ``ids``, and its place in a sequence. Sequences
    hold ``length`` tokens. Only those at the end of a task are shorter, and
    have a power of two. A null or empty text has the end id alone. Repeated
    rows are packed once each. Other columns of ``docs`` are not read.
    """
    path = tokenizer or tokenizer_file()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            yield batch.append_column("key", pa.array(curve_keys(batch.column("text"), params)))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        held: list[tuple] = []  # pieces of the open sequence

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), kinds, strict=True)], names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        for batch in slices(batches, limit=SLICE_BYTES):
            ids, starts = encode_texts(batch.column("text"), path, params.end)
            done: list[tuple] = []
            for doc, begin, end in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                at = begin
                while at < end:
                    n = min(end - at, params.length - filled)
                    held.append((doc, at - begin, n, ids[at : at + n].tobytes(), end - begin, sequence, filled))
                    at, filled = at + n, filled + n
                    if filled == params.length:
                        done += held
                        held, sequence, filled = [], sequence + 1, 0
            if done:
                yield rows(done)
        last, room = [], cuts(filled, params.length)
        offset = 0
        for doc, start, length, ids, total, _, _ in held:
            at = 0
            while at < length:
                n = min(length - at, room[0] - offset)
                last.append((doc, start + at, n, ids[4 * at : 4 * (at + n)], total, sequence, offset))
                at, offset = at + n, offset + n
                if offset == room[0]:
                    room, offset, sequence = room[1:], 0, sequence + 1
        if last:
            yield rows(last)

    placed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(place, "doc_id bigint, text string, key bigint")
    ordered = placed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", F.xxhash64("text"))
    return ordered.select("doc_id", "text").mapInArrow(pack, PIECES)
