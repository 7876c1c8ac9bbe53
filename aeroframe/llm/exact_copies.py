"""Exact copies: of all documents with the same text, one stays.

White space does not count: each run of it equals one space. Texts are grouped
by a 128-bit hash, and compared byte by byte within a group, so a collision
never joins different texts. Each input task combines its copies before they
are shuffled, so a text that a third of all documents have is one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64  # that the rows of one text are dealt to when they learn their group


def even_spaces(text: Column) -> Column:
    """The text with one space for each run of ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Adds keep_id (the group's smallest doc_id), group_size (its rows), kept
    (whether the row has keep_id) and text_sha256 (of the text with even
    spaces). Null, empty and blank texts are texts like any other: null equals
    empty, and all blank ones are equal. Repeated rows share their result. A
    null doc_id is never chosen while the group has another; a group without
    any has a null keep_id, and all its rows are kept. Columns of ``docs`` named
    like the added ones are replaced.
    """
    text = even_spaces(F.col("text"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    key = [F.xxhash64("__text").alias("__h1"), F.xxhash64(F.lit(1), "__text").alias("__h2")]
    rows = docs.select("doc_id", text.alias("__text")).select("doc_id", "__text", *key)
    groups = (
        rows.groupBy("__h1", "__h2", "__text")  # the text is the comparison of bytes
        .agg(F.min("doc_id").alias("__keep"), F.count("*").alias("__size"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), part)).alias("__parts"))
        .filter("__size > 1")
        .select("__h1", "__h2", F.sha2("__text", 256).alias("text_sha256"), "__keep", "__size", "__parts")
        .select("*", F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), i -> getbit(__parts, i) = 1)")).alias("__part"))
        .drop("__parts")
    )
    added = {"keep_id", "group_size", "kept", "text_sha256"}
    own = docs.select(*(name for name in docs.columns if name not in added), text.alias("__text"))
    named = own.select("*", *key, F.sha2("__text", 256).alias("text_sha256"), part.alias("__part")).drop("__text")
    return (
        named.join(groups, ["__h1", "__h2", "text_sha256", "__part"], "left")
        .withColumn("keep_id", F.when(F.col("__size").isNull(), F.col("doc_id")).otherwise(F.col("__keep")))
        .withColumn("group_size", F.coalesce("__size", F.lit(1)).cast("bigint"))
        .withColumn("kept", F.col("keep_id").eqNullSafe(F.col("doc_id")))
        .drop("__h1", "__h2", "__part", "__keep", "__size")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, unchanged: exactly one for each different text."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__row"))
    return mark_copies(whole).filter("kept").dropDuplicates(["text_sha256"]).select("__row.*")
