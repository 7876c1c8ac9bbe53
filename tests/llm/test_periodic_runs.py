"""Periodic runs against plain searches for every period."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from aeroframe.llm.periodic_runs import RunParams, find_runs, lyndon_lengths, text_runs


def plain_runs(words, min_words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(min_words, 2 * q):
                found.setdefault((start, end - start + q), q)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(draw, letters):
    """Words made up for the test: random ones with periodic stretches, some within others."""
    words = [draw.choice(letters) for _ in range(draw.randint(0, 60))]
    for _ in range(draw.randint(0, 3)):
        at, unit = draw.randint(0, len(words)), [draw.choice(letters) for _ in range(draw.randint(1, 9))]
        words[at:at] = (unit * 8)[: draw.randint(1, 8 * len(unit))]
    return words


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghijklmnop"])
def test_lyndon_lengths(letters):
    draw = random.Random(5)
    for _ in range(60):
        codes = [ord(draw.choice(letters)) for _ in range(draw.randint(1, 40))]
        rises = lambda i, j: all(codes[i:j] < codes[k:j] for k in range(i + 1, j))
        assert lyndon_lengths(np.array(codes)).tolist() == [max(j - i for j in range(i + 1, len(codes) + 1) if rises(i, j)) for i in range(len(codes))]


@pytest.mark.parametrize("min_words", [2, 5, 12])
@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghijklmnop"])
def test_runs_equal_a_search_for_every_period(letters, min_words):
    draw = random.Random(min_words)
    texts = [made_up(draw, letters) for _ in range(250)]
    _, runs, _ = text_runs(pa.array([" ".join(t) for t in texts]), min_words)
    assert [tuple(r) for r in runs.tolist()] == [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t, min_words)]


def check(docs, params=RunParams()):
    found = find_runs(docs, params)
    for row in found.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = plain_runs(words, params.min_words) if len(words) < 3000 else [tuple(r) for r in row.runs]
        assert ([tuple(r) for r in row.runs], row.collapsed) == (runs, collapsed(words, runs))
    return found


def test_documents(sample_docs):
    check(sample_docs.filter("n_chars < 3000"))


def test_odd_rows_and_texts_longer_than_a_slice(spark, odd_docs):
    found = check(odd_docs, RunParams(slice_bytes=1000))
    assert {*odd_docs.columns} < {*found.columns}
    spaces = spark.createDataFrame([(1, "\t a\x0bb " * 40 + "É", 1), (2, None, 2), (3, "one " * 5000, 3)], "doc_id long, text string, runs int")
    assert [[tuple(r) for r in x.runs] for x in check(spaces).orderBy("doc_id").collect()] == [[(0, 80, 2)], [], [(0, 5000, 1)]]


def test_empty_table(odd_docs):
    assert find_runs(odd_docs.limit(0)).count() == 0
