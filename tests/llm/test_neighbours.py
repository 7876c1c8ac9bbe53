"""Recall against brute force, exact scores, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroframe.llm.neighbours import GraphParams, nearest_neighbours, search, with_bytes


def brute(ids, rows, query, count):
    d = np.sqrt(((rows - rows[query]) ** 2).sum(1))
    d[query] = np.inf
    order = np.lexsort((ids, d))[:count]
    return [(int(ids[i]), float(d[i])) for i in order if np.isfinite(d[i])]


@pytest.mark.parametrize("largest", [1.0, 1e9, 1e100])
def test_recall_on_clustered_vectors(spark, largest):
    """One vector may be very much longer than the others."""
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(20, 24))[draw.integers(0, 20, 3000)] + draw.normal(0, 0.6, (3000, 24))
    rows[1234] *= largest
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    params = GraphParams(links=12, trees=2, block=150, rounds=2, beam=40)
    found = {}
    for r in nearest_neighbours(table, F.col("id") % 100 == 0, params=params).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 3000, 100):
        wanted = dict(brute(np.arange(3000), rows, query, 10))
        assert sorted(found[query]) == list(range(1, 11))
        for vec, score in found[query].values():
            assert abs(score - np.sqrt(((rows[vec] - rows[query]) ** 2).sum())) < 1e-12
            hits += vec in wanted
    assert hits / 300 >= 0.9


def test_copies_and_unusable_vectors(spark):
    same, nan = [1.0, 0.0], float("nan")
    table = [(i, same) for i in range(0, 40)] + [(100, [0.0, 1.0]), (101, [0.5, 0.5]), (200, None), (300, [0.0, 0.0]), (400, [nan, 1.0]), (500, [None, 1.0]), (600, [1.0, 2.0, 3.0]), (601, [1.0, 2.0, 5.0]), (None, same), (100, [0.0, 1.0])]
    docs = spark.createDataFrame([(*row, "x") for row in table], "vec_id long, embedding array<double>, d string")
    rows = nearest_neighbours(docs, F.col("id") % 100 == 0, count=3).orderBy("query_id", "rank").collect()
    half = 0.5**0.5
    assert [(r.query_id, r.vec_id, round(r.score, 9)) for r in rows] == [(0, 1, 0.0), (0, 2, 0.0), (0, 3, 0.0), (100, 101, round(half, 9)), (100, 0, round(2**0.5, 9)), (100, 1, round(2**0.5, 9)), (600, 601, 2.0)]
    assert nearest_neighbours(docs.limit(0), F.col("id") % 100 == 0).count() == 0
    assert nearest_neighbours(docs.limit(1), F.col("id") % 100 == 0).count() == 0


def test_a_search_walks_as_far_as_it_must(spark):
    """Vectors in a row, each linked to the next ones only, with a single entry."""
    nodes = with_bytes(spark.range(80).selectExpr("id", "array(cast(id as double), 1d) v"), 1.0).checkpoint()
    links = spark.range(79).selectExpr("id a", "id + 1 b", "cast(1 as float) d")
    entry = nodes.select("node").orderBy(F.xxhash64("node")).first()[0]
    end = entry - 33 if entry >= 40 else entry + 33
    query = nodes.filter(F.col("node") == end).select(F.lit(-1).cast("bigint").alias("query"), "exact")
    found = search(query, links, nodes, GraphParams(links=2, beam=3, entries=1)).orderBy("d").first()
    assert (found["node"], found["d"]) == (end, 0.0)
