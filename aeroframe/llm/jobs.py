"""Jobs over the tables of a folder, one for each text operator.

Each reads its whole table, applies an operator with its production
parameters and reports one row per document, piece or match with digests of
the operator's real output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm.chat_windows import format_conversations, read_windows
from aeroframe.llm.exact_copies import mark_copies
from aeroframe.llm.language_id import identify_languages, learn_languages
from aeroframe.llm.lattice_lm import score_documents
from aeroframe.llm.license_scan import scan_licenses
from aeroframe.llm.line_dedup import drop_repeated_lines
from aeroframe.llm.near_duplicates import near_duplicates
from aeroframe.llm.neighbours import nearest_neighbours
from aeroframe.llm.packing import pack_documents
from aeroframe.llm.periodic_runs import find_runs
from aeroframe.llm.piece_lattice import decode_documents, encode_documents
from aeroframe.llm.quality_rules import COUNTS, judge_quality, learn_quality
from aeroframe.session import read_table, shared_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    shared_dir(spark)
    return read_table(spark, sf_dir, "documents")


def fold(parts: int):
    """The part of a split into ``parts`` that a document's id puts it in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def kept_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that others repeat."""
    text = F.coalesce("text", F.lit(""))
    return drop_repeated_lines(documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document; a third of them is held out of training."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each document and whether its quality is good enough."""
    docs = documents(spark, sf_dir)
    trees = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return judge_quality(docs.select("doc_id", "text"), trees).select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_duplicates(documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = pack_documents(documents(spark, sf_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences of each document that has a known licence sentence."""
    return scan_licenses(documents(spark, sf_dir))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of each document; a seventh of them is held out of training."""
    held_out = fold(7) == 2
    scored = score_documents(documents(spark, sf_dir), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and the text read back from them, as digests."""
    both = decode_documents(encode_documents(documents(spark, sf_dir)))
    return both.select("doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the training windows of each conversation say, read back from them."""
    return read_windows(format_conversations(turns))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector by id."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("id") % 100 == 0)


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts each document belongs to, and the one that stays."""
    return mark_copies(documents(spark, sf_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of them all and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("less"))))
    found = find_runs(docs.select("doc_id", "text"), drop=["text"]).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
