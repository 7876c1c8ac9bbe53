"""The stages pass documents on, and the last one packs what is left."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == names and len(kept) == len(set(kept)) and ids >= set(kept), name
        assert len(kept) > 0.8 * len(ids), name
        ids = set(kept)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids


def test_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, labelled.limit(0), folder).count() == 0, name
        assert stage(spark, labelled.withColumn("kept", labelled.source), folder).count() > 0, name


def test_documents_stay_with_many_and_alike_languages(spark):
    """Ten made-up languages, three of them with the same words."""
    draw = random.Random(3)
    word = lambda letters: "".join(draw.choices(letters, k=draw.randint(3, 9)))
    rows = []
    for name in ("a", "b", "c", "d", "e", "f", "g", "x"):
        letters = draw.sample("abcdefghijklmnopqrstuvwxyz", 9)
        known = [word(letters) for _ in range(200)]
        for lang in ("x-1", "x-2", "x-3") if name == "x" else (name,):
            rows += [(" ".join(draw.choices(known, k=60)), lang) for _ in range(30)]
    noise = [(" ".join(word("0123456789abcdefghijklmnopqrstuvwxyz") for _ in range(60)), None) for _ in range(30)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows + noise)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert sorted(kept) == list(range(len(rows)))
    assert all(kept[i][0] == lang[0] for i, (_, lang) in enumerate(rows))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == docs.count()
