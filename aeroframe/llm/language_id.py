"""Language identification with one bit-sliced Bloom filter for all languages.

Row ``i`` of the filter holds, for every language, whether bit ``i`` is set in
that language's Bloom filter. The rows of an n-gram's hashes, combined with
AND, are therefore the bitmask of all languages that contain the n-gram. The
number of n-grams found for a language, corrected for the false positives its
filter gives, decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.text import mixed, slices, sums, with_columns, words

UNKNOWN = "und"
SLICE_BYTES = 4 << 20  # of texts that a task judges at a time
ALL = -1  # in place of an n-gram: all n-grams of a language
GROUP = 8  # bytes of a bitmask that are judged at a time


@dataclass(frozen=True)
class LanguageParams:
    """Size of the training sample and of the filter."""

    sample_rows: int = 4_000  # documents of each language to learn from, about
    languages: int = 4_000  # more are refused, as the filter takes 64 KB for each of them
    grams: int = 20_000  # n-grams a language's filter holds, at most
    lengths: tuple[int, ...] = (3, 4)  # bytes of an n-gram, up to 7
    min_count: int = 3
    least_ratio: float = 0.5  # of the n-gram's share in the language that uses it most
    hashes: int = 4
    log2_rows: int = 19


def word_grams(distinct: pa.StringArray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of lower-cased words with a space at both ends, and where each word's begin."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(distinct), "", " ")
    size = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(padded.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint64)
    begin = np.cumsum(size) - size
    left = np.repeat(begin + size, size) - np.arange(len(raw))
    keys, word = [], np.repeat(np.arange(len(size)), size)
    owner = []
    for length in lengths:
        at = np.flatnonzero(left >= length)
        key = np.full(len(at), length, np.uint64)
        for ahead in range(length):
            key = (key << np.uint64(8)) | raw[at + ahead]
        keys.append(key)
        owner.append(word[at])
    key, of = np.concatenate(keys), np.concatenate(owner)
    order = np.argsort(of, kind="stable")
    return key[order], np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(size)))])


@dataclass
class LanguageFilter:
    """Languages and the bit-sliced filter.

    For each language, ``false_share`` is the share of false positives and
    ``own_share`` the part of its own texts' n-grams that its filter holds.
    """

    languages: list[str]
    rows: np.ndarray
    false_share: np.ndarray
    own_share: np.ndarray
    params: LanguageParams

    def masks(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Bitmask bytes of the languages that contain each n-gram, for some languages at a time."""
        places = list(slots(keys, self.params))
        for first in range(0, self.rows.shape[1], GROUP):
            part = self.rows[:, first : first + GROUP]
            found = np.full((len(keys), part.shape[1]), 255, np.uint8)
            for place in places:
                found &= part[place]
            yield found

    def predict(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and likeness of each text.

        The score is the language's part of all evidence, so it falls with
        every language that is alike. The likeness does not: it is the share
        of the text's n-grams found in the language, compared with that share
        in the texts the language was learned from.
        """
        split = words(texts)
        if not self.languages or not len(split.distinct):
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        keys, starts = word_grams(split.distinct, self.params.lengths)
        n = split.total(np.diff(starts))
        best, most, total = np.zeros(len(texts), np.int64), np.full(len(texts), -1.0), np.zeros(len(texts))
        for part, mask in enumerate(self.masks(keys)):
            bits, first = np.unpackbits(mask, axis=1), 8 * GROUP * part
            for i in range(first, min(first + bits.shape[1], len(self.languages))):
                hits = split.total(sums(bits[:, i - first], starts))
                real = np.maximum(0, (hits - n * self.false_share[i]) / (1 - self.false_share[i]))
                best, most, total = np.where(real > most, i, best), np.maximum(real, most), total + real
        score = most / np.maximum(total, 1e-9)
        likeness = most / np.maximum(n * self.own_share[best], 1e-9)
        lettered = split.total(pc.match_substring_regex(split.distinct, r"\p{L}").to_numpy(zero_copy_only=False).astype(np.int64)) > 0
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
        return names, *(np.where(lettered, np.minimum(x, 1), 0.0) for x in (score, likeness))


def slots(keys: np.ndarray, params: LanguageParams) -> Iterator[np.ndarray]:
    """Rows of the filter that each n-gram's hashes name."""
    key = mixed(keys)
    for _ in range(params.hashes):
        yield (key >> np.uint64(64 - params.log2_rows)).astype(np.int64)
        key = key * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)


def learn_languages(labelled: DataFrame, params: LanguageParams = LanguageParams()) -> LanguageFilter:
    """Build the filter from columns text and lang; rows with a null in either teach nothing.

    About ``sample_rows`` texts of a language are used, those with the smallest
    hash. Spark counts their n-grams; a language's filter takes its most
    frequent ones, unless another language uses them far more. Tasks build the
    filters, so the driver only puts finished ones side by side.
    """
    usable = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    found = sizes.count()
    if found > params.languages:
        raise ValueError(f"column lang has {found} values, more than the {params.languages} languages the filter is made for")
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # One row for each language, at most ``languages``: sent to the texts, which stay where they are.
    chosen = usable.join(F.broadcast(sizes), "lang").filter(part < params.sample_rows / F.col("texts"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang in batch.column("lang").unique().to_pylist():
                split = words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                if len(split.codes):
                    keys, starts = word_grams(split.distinct, params.lengths)
                    times = np.repeat(np.bincount(split.codes, minlength=len(split.distinct)), np.diff(starts))
                    gram, at = np.unique(keys, return_inverse=True)
                    gram, n = np.append(gram.astype(np.int64), ALL), np.append(np.bincount(at, times), times.sum()).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    counts = chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    often = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.filter((F.col("gram") != ALL) & (F.col("n") >= params.min_count)).withColumn("rank", F.row_number().over(often)).filter(F.col("rank") <= 2 * params.grams)
    shares = ranked.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    typical = shares.withColumn("top", F.max("share").over(Window.partitionBy("gram"))).filter(F.col("share") >= params.least_ratio * F.col("top"))
    held = typical.withColumn("rank", F.row_number().over(often)).filter(F.col("rank") <= params.grams)
    totals = counts.filter(F.col("gram") == ALL).select("lang", F.col("n").alias("total"))

    def build(grams: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << params.log2_rows, np.uint8)
        for slot in slots(grams["gram"].to_numpy(np.int64).view(np.uint64), params):
            bits[slot] = 1
        return pd.DataFrame({"lang": grams["lang"][:1], "bits": [np.packbits(bits).tobytes()], "own": grams["n"].sum() / grams["total"].iloc[0]})

    built = held.join(totals, "lang").select("lang", "gram", "n", "total").groupBy("lang").applyInPandas(build, "lang string, bits binary, own double")
    filters = sorted(built.collect(), key=lambda row: row["lang"])
    table = np.zeros((1 << params.log2_rows, max(1, -(-len(filters) // 8))), np.uint8)
    false = np.zeros(len(filters))
    for i, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8))
        table[:, i // 8] |= bits << (7 - i % 8)
        false[i] = bits.mean() ** params.hashes
    return LanguageFilter([row["lang"] for row in filters], table, false, np.array([row["own"] for row in filters]), params)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``likeness`` (0 to 1).

    A text that is null or has no letter is ``und`` with 0 for both. Equal
    evidence goes to the first language by name. Columns of ``docs`` named
    like the results are replaced; the prediction reads only ``text``.
    """

    def predict(texts: pa.StringArray) -> list[pa.Array]:
        lang, score, likeness = model.predict(texts)
        return [pa.array(lang, pa.string()), pa.array(score), pa.array(likeness)]

    return with_columns(docs, "lang_pred string, score double, likeness double", predict, limit=SLICE_BYTES)
