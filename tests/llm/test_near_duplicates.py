"""Groups of near duplicates against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from aeroframe.llm.near_duplicates import DuplicateParams, components, in_blocks, least_matches, near_duplicates, rare_parts, signed


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_shingle = {}
    for doc, found in sets.items():
        for s in found:
            by_shingle.setdefault(s, []).append(doc)
    near = {(a, b) for docs in by_shingle.values() for a in docs for b in docs if a < b}
    for a, b in near:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {doc: (len(found), find(doc)) for doc, found in sets.items()}


def check(docs, params=DuplicateParams()):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    found = near_duplicates(docs, params).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected(rows)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_documents_equal_all_pairs(sample_docs):
    check(sample_docs)


def test_odd_rows(odd_docs):
    check(odd_docs)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_a_large_group_in_small_blocks(spark):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc in range(400):
        text = list(base)
        for _ in range(draw.randrange(9)):
            text[draw.randrange(120)] = f"x{draw.random()}"
        rows.append((doc, " ".join(text)))
    check(spark.createDataFrame(rows, "doc_id long, text string"), DuplicateParams(block=50))


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    found = {r.doc: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_fewer_matches_are_asked_for_early():
    limits = least_matches(DuplicateParams())
    assert [n for n, _ in limits] == [32, 64, 96, 128]
    assert all(0 < m < 0.75 * n for n, m in limits) and limits[0][1] / 32 < limits[-1][1] / 128


def compared_rows(spark, count, shared):
    """Rows that meet when ``count`` texts have ``shared`` of 200 words in common, and nothing else."""
    common = " ".join(f"w{i}" for i in range(shared))
    rows = [(doc, 0, f"{common} " + " ".join(f"x{doc}_{i}" for i in range(200 - shared))) for doc in range(count)]
    params = DuplicateParams(block=50)
    members = signed(spark.createDataFrame(rows, "doc_id long, component long, text string"), params).select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("component"), "short")
    return in_blocks(rare_parts(members, params), "token", F.lit(1), params.block).count()


def test_texts_that_share_boilerplate_do_not_meet(spark):
    few, many = compared_rows(spark, 500, 90), compared_rows(spark, 1000, 90)
    assert many <= 2.5 * few + 100


def test_boilerplate_and_near_copies_equal_all_pairs(spark):
    draw = random.Random(4)
    common = [f"w{i}" for i in range(90)]
    rows = []
    for doc in range(300):
        text = common + [f"x{doc // 3}_{i}" for i in range(110)]
        for _ in range(draw.randrange(8)):
            text[draw.randrange(200)] = f"y{draw.random()}"
        rows.append((doc, " ".join(text)))
    check(spark.createDataFrame(rows, "doc_id long, text string"), DuplicateParams(block=20, block_shingles=3000))
