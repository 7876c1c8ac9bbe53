"""Document likelihood under a subword lattice.

An existing piece vocabulary weights all segmentations of a word: the word's
probability is the sum over all ways to spell it with pieces, computed by a
forward recursion in log space. A word that training documents have is also
one unit of its lattice. Only frequencies are learned: of words from their
uses, of pieces from the distinct words, because pieces spell the new ones.

Every distinct word is evaluated once for the whole corpus. Frequent words, a
bounded number, are known to every task; the documents' other words are joined
with the table of all words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.piece_lattice import SPACE, Pieces, encode_units, lattice, load_pieces, piece_file
from aeroframe.llm.text import hashes, merged, mixed, slices, words
from aeroframe.session import shared_dir


@dataclass(frozen=True)
class LikelihoodParams:
    """Which words every task knows: those with this part of all words, so 1 / head at most."""

    head: float = 1e-6


def count_words(docs: DataFrame) -> DataFrame:
    """Each distinct lower-cased word of ``docs`` with its number in training documents and in all."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = words(batch.column("text"), lower=True)
            trains = np.repeat(batch.column("trains").to_numpy(zero_copy_only=False), np.diff(split.starts))
            n = np.bincount(split.codes, minlength=len(split.distinct))
            learned = np.bincount(split.codes[trains], minlength=len(split.distinct))
            yield pa.RecordBatch.from_arrays([split.distinct, pa.array(learned), pa.array(n)], ["word", "learned", "n"])

    counted = docs.select("text", "trains").mapInArrow(run, "word string, learned bigint, n bigint")
    return counted.groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("n").alias("n"))


def piece_log10(counts: DataFrame, path: str) -> np.ndarray:
    """Smoothed log10 frequency of each piece in the encodings of distinct training words.

    The result is as long as the vocabulary, whatever the corpus.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(path)
        total = np.zeros(len(pieces.names), np.int64)
        for batch in merged(batches):
            total += np.bincount(encode_units(batch.column("word"), pieces)[0], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["piece", "n"])

    rows = counts.filter("learned > 0").select("word").mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    total = np.ones(len(load_pieces(path).names))
    for row in rows:
        total[row["piece"]] += row["n"]
    return np.log10(total / total.sum())


def word_log10(distinct: list[str], pieces: Pieces, weight: np.ndarray) -> np.ndarray:
    """log10 of each word's probability, summed over all its segmentations into pieces.

    A character that the vocabulary lacks is spelled with its bytes.
    """
    found = lattice([SPACE + w for w in distinct], pieces)
    byte = weight[pieces.first_byte : pieces.first_byte + 256]
    spelled = [byte[list(chr(c).encode("utf-8", "surrogatepass"))].sum() for c in found.unknown.tolist()]
    cost = np.concatenate([weight, spelled])[found.piece] * np.log(10)
    total = np.full(found.nodes, -np.inf)
    total[found.word_start] = 0
    for low, high in zip(found.bounds[:-1], found.bounds[1:]):
        if low < high:
            end = found.end[low:high]
            first = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
            total[end[first]] = np.logaddexp.reduceat(total[found.start[low:high]] + cost[low:high], first)
    return total[found.word_end] / np.log(10)


def weighed_words(counts: DataFrame, weight: np.ndarray, new: float, tokens: int, path: str) -> DataFrame:
    """Each word's hash, counts and lattice probability.

    ``new`` is the chance that a token is spelled with pieces, and ``tokens``
    the number of training tokens.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            spelled = word_log10(batch.column("word").to_pylist(), load_pieces(path), weight)
            found = np.log10(new * 10 ** np.maximum(spelled, -300) + (1 - new) * batch.column("learned").to_numpy() / max(1, tokens))
            found = np.where(spelled < -300, np.maximum(found, np.log10(new) + spelled), found)
            columns = [pa.array(hashes(batch.column("word")).view(np.int64)), batch.column("learned"), batch.column("n"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "learned", "n", "lattice"])

    return counts.mapInArrow(run, "word bigint, learned bigint, n bigint, lattice double")


def score_documents(docs: DataFrame, trains: Column, params: LikelihoodParams = LikelihoodParams(), model: str | None = None) -> DataFrame:
    """The log10 probability of every row's text, learned from the rows where ``trains`` holds.

    Tokens are a text's lower-cased words and one end. Columns: doc_id,
    trains, n_tokens, n_known (tokens that training documents have),
    train_tokens, base_score (an add-one word model) and score (the lattice).
    A null text is empty and has only its end. Repeated rows are scored once
    each. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    path = model or piece_file()
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    ends = docs.filter("trains").count()
    counts = count_words(docs).checkpoint()
    of = lambda held: F.count(F.when(held, 1))
    n, every, distinct, once = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0)), of(F.col("learned") > 0), of(F.col("learned") == 1)).first()
    train_tokens, kinds = n + ends, distinct + (ends > 0)
    new = (once + 1) / (train_tokens + 2)  # words seen once foretell how many will be new
    known = weighed_words(counts, piece_log10(counts, path), new, train_tokens, path).checkpoint()

    head = known.filter(F.col("n") >= max(1.0, params.head * every)).select("word", "learned", "lattice").toArrow().sort_by("word")
    head_word, head_learned, head_lattice = (head.column(c).to_numpy() for c in ("word", "learned", "lattice"))
    base = lambda learned: np.log10((learned + 1) / (train_tokens + kinds + 1))
    end = base(ends), float(np.log10((1 - new) * max(ends, 0.5) / (train_tokens + 1)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            split = words(batch.column("text"), lower=True)
            word = hashes(split.distinct).view(np.int64)
            at = np.minimum(np.searchsorted(head_word, word), max(0, len(head_word) - 1))
            frequent = head_word[at] == word if len(head_word) else np.zeros(len(word), bool)
            sure = lambda values: split.total(np.where(frequent, np.append(values, 0)[at], 0)) if len(word) else np.zeros(batch.num_rows, values.dtype)
            size = np.diff(split.starts)
            own = np.arange(row, row + batch.num_rows)
            columns = [own, mixed(own).view(np.int64), np.zeros(len(own), bool), np.ones(len(own), np.int64)]
            columns += [size + 1, sure((head_learned > 0).astype(np.int64)) + (ends > 0), sure(base(head_learned)) + end[0], sure(head_lattice) + end[1]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("doc_id"), batch.column("trains")], names)
            rare = ~frequent[split.codes]
            pair, times = np.unique(np.repeat(np.arange(len(own)), size)[rare] * max(1, len(word)) + split.codes[rare], return_counts=True)
            columns = [own[pair // max(1, len(word))], word[pair % max(1, len(word))], np.ones(len(pair), bool), times]
            empty = [pa.nulls(len(pair), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *empty], names)
            row += batch.num_rows

    names = ["row", "word", "rare", "times", "n_tokens", "n_known", "base", "lattice", "doc_id", "trains"]
    parts = docs.mapInArrow(run, "row bigint, word bigint, rare boolean, times bigint, n_tokens bigint, n_known bigint, base double, lattice double, doc_id bigint, trains boolean")
    # A document's own row has a word that no table row matches, so both kinds of rows spread evenly.
    table = known.select("word", F.lit(True).alias("rare"), "learned", F.col("lattice").alias("word_lattice"))
    base_of_word = F.log10((F.col("learned") + 1) / F.lit(float(train_tokens + kinds + 1)))
    scored = parts.join(table, ["word", "rare"], "left")
    times = F.col("times")
    return scored.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("trains").alias("trains"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("learned") > 0, times), F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        F.sum(F.coalesce("base", times * base_of_word)).alias("base_score"),
        F.sum(F.coalesce("lattice", times * F.col("word_lattice"))).alias("score"),
    ).drop("row")
