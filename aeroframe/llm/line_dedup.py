"""Lines that several documents share are kept in one document only.

Lines travel as hashes with their document and position, never as text. They
are range-partitioned by hash and sorted by document and position, so that the
first rows of a hash in the stream name the document that keeps the line. The
result is a compressed bitmap of kept lines for each document that loses any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class LineParams:
    """Which lines count as repeated."""

    min_chars: int = 20
    min_docs: int = 3


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def kept_line_bitmaps(docs: DataFrame, params: LineParams = LineParams()) -> DataFrame:
    """Bitmaps of the lines that documents keep, for documents that lose any.

    A line found in ``min_docs`` documents or more stays only in the one with
    the largest doc_id, at all its places. Columns: doc_id, text_hash and
    ``bitmap``, a map from i to the keep bits of lines 64 i to 64 i + 63.
    A group of 64 lines that all stay has no entry. Rows with the same doc_id
    and text count as one document; a null doc_id ranks below all others.

    A very frequent line is dealt to many groups by document. Each group
    decides what it can by itself and passes on only the rows of its first
    ``min_docs`` documents, from which the line's last word is found.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines(F.col("text"))).alias("pos", "line"))
    key = line_key(F.col("line"))
    rows = (
        found.select("doc_id", "text_hash", "pos", key.alias("key"))
        .filter(F.length("key") >= params.min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    )
    latest = [F.desc_nulls_last("doc_id")]
    ranked = (
        rows.repartitionByRange("h1", "h2", "part")
        .sortWithinPartitions("h1", "h2", "part", *latest, "pos")
        .withColumn("nth", F.dense_rank().over(Window.partitionBy("h1", "h2", "part").orderBy(*latest)))
    )
    ranked = ranked.checkpoint()
    whole = Window.partitionBy("h1", "h2").orderBy(*latest)
    last = (
        ranked.filter(F.col("nth") <= params.min_docs)
        .withColumn("nth", F.dense_rank().over(whole))
        .withColumn("docs", F.max("nth").over(Window.partitionBy("h1", "h2")))
        .filter((F.col("docs") >= params.min_docs) & (F.col("nth") > 1))
    )
    place = ["doc_id", "text_hash", "pos"]
    dropped = ranked.filter(F.col("nth") > params.min_docs).select(place).union(last.select(place)).distinct()
    bit = F.expr("shiftleft(1L, pos % 64)")
    groups_of_64 = dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").alias("i")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return groups_of_64.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("i", "bits"))).alias("bitmap"))


def drop_repeated_lines(docs: DataFrame, params: LineParams = LineParams()) -> DataFrame:
    """Every row of ``docs`` with its repeated lines removed from ``text``.

    Adds n_lines (before) and n_dropped. A text that loses nothing stays as it
    is, null included; one that loses every line becomes empty. Columns of
    ``docs`` named like the added ones are replaced.
    """
    bitmaps = kept_line_bitmaps(docs, params).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("bitmap").alias("__bitmap"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash"))
    joined = docs.join(bitmaps, same, "left")
    stays = lambda line, i: F.coalesce(F.element_at("__bitmap", F.expr("0L") + F.floor(i / 64)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), i % 64)) != 0, F.lit(True))
    kept = F.filter(lines(F.col("text")), stays)
    n_lines = F.size(lines(F.col("text"))).cast("bigint")
    cut = F.col("__bitmap").isNotNull()
    return (
        joined.withColumn("__kept", F.when(cut, kept))
        .withColumn("n_lines", n_lines)
        .withColumn("n_dropped", F.when(cut, F.col("n_lines") - F.size("__kept")).otherwise(0).cast("bigint"))
        .withColumn("text", F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col("text")))
        .drop("__id", "__hash", "__bitmap", "__kept")
    )
