"""Helpers the text operators share: bounded Arrow slices and distinct words.

Documents repeat a small set of words, so the operators split a slice of
texts into words once, work on its distinct words and gather the results back
to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes a task works on at a time. One longer text is a slice of its own.
SLICE_BYTES = 16 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(size) - size) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def with_columns(docs: DataFrame, added: str, find: Callable[[pa.StringArray], list[pa.Array]], drop: Iterable[str] = (), limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string) that ``find`` computes from slices of the texts.

    Columns of ``docs`` with an added name, and those in ``drop``, are left out.
    Each text goes to Python once.
    """
    new = T.StructType.fromDDL(added)
    keep = [name for name in docs.columns if name not in new.names and name not in drop]
    text = "text" if "text" in keep else "__text"
    schema = T.StructType([*docs.select(*keep).schema, *new])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, limit):
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *find(batch.column(text))], schema.names)

    return docs.select(*keep, *([] if text in keep else [F.col("text").alias(text)])).mapInArrow(run, schema)


def merged(batches: Iterable[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Join small record batches to ones of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def whole_groups(batches: Iterable[pa.RecordBatch], by: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from a stream sorted by ``by``, with the start of each group."""

    def starts(table: pa.Table) -> np.ndarray:
        keys = [table.column(name).to_numpy() for name in by]
        return np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))

    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if table.num_rows:
            last = starts(table)[-1]
            rest = table.slice(last)
            if last:
                yield table.slice(0, last), starts(table.slice(0, last))
    if rest is not None and rest.num_rows:
        yield rest, np.zeros(1, np.int64)


@dataclass
class Words:
    """The words of some texts: ``distinct[codes[starts[i]:starts[i + 1]]]`` are those of text ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.StringArray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum, for each text, ``values`` given for each distinct word."""
        return sums(values[self.codes], self.starts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``starts``."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return running[starts[1:]] - running[starts[:-1]]


def words(texts: pa.StringArray, lower: bool = False) -> Words:
    """Split texts at ASCII white space; null or blank texts have no words.

    ``lower`` maps A-Z to a-z and leaves every other character as it is.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    found = lists.values.slice(lists.offsets[0].as_py(), lists.offsets[-1].as_py() - lists.offsets[0].as_py())
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    coded = found.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    if lower:
        again = pc.ascii_lower(distinct).dictionary_encode()
        codes, distinct = again.indices.to_numpy()[codes] if len(codes) else codes, again.dictionary
    empty = pc.index(distinct, "").as_py()
    if empty >= 0:  # white space at an end of a text leaves an empty word there
        held = codes != empty
        starts = np.concatenate([[0], np.cumsum(held)])[starts]
        codes = codes[held]
    return Words(codes, starts, distinct)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finalizer of a multiply-xorshift generator)."""
    keys = keys.astype(np.uint64)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def hashes(distinct: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))
