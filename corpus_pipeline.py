"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept. All but the last return
documents with the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm.language_id import UNKNOWN, identify_languages, learn_languages
from aeroframe.llm.line_dedup import drop_repeated_lines
from aeroframe.llm.near_duplicates import near_duplicates
from aeroframe.llm.packing import pack_documents
from aeroframe.llm.quality_rules import judge_quality, learn_quality
from aeroframe.session import new_work_dir, read_table, shared_dir

# A text with less than this part of the n-grams usual in its language is in none
# of the learned ones. Other languages, however many or alike, do not change it.
MIN_LIKENESS = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the trees fitted on the labelled ones."""
    trees = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return judge_quality(docs, trees).filter("kept").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learned languages, which becomes their ``lang``.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("likeness") >= MIN_LIKENESS)).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that later documents repeat."""
    shared_dir(spark)
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Repeated rows are copies too, so one of them stays.
    """
    copies = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("line dedup", own_lines),
    ("near-duplicate removal", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
