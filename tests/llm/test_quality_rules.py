"""Word statistics against a plain version, and the trees' constraints and accuracy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from aeroframe.llm.quality_rules import COUNTS, SLICE_BYTES, QualityParams, fit_trees, judge_quality, learn_quality, statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def check(texts):
    found = statistics(pa.array(texts, pa.string()))
    assert list(zip(*(found[name].tolist() for name in COUNTS))) == [plain(t) for t in texts]


def test_counts_equal_a_plain_version(sample_docs, odd_docs):
    check([r.text for r in sample_docs.select("text").collect()])
    check([r.text for r in odd_docs.select("text").collect()])


def test_trees_respect_directions():
    draw = np.random.default_rng(0)
    rows = draw.random((3000, 2))
    good = (rows[:, 0] + 0.5 * np.sin(9 * rows[:, 0]) + rows[:, 1] + draw.normal(0, 0.3, 3000) < 1.2).astype(float)
    trees = fit_trees(rows, good, [-1, 0], QualityParams())
    grid = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(trees.score(np.stack([grid, np.full(200, other)], 1))) <= 1e-12).all()
    assert ((trees.score(rows) > 0.5) == good).mean() > 0.8


def test_held_out_labels(spark, data_root, sample_docs):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    trees = learn_quality(sample_docs, labels.filter("doc_id % 2 = 0"))
    judged = judge_quality(sample_docs, trees).select("doc_id", "kept", "base_failed").join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = judged.filter("not base_failed").collect()
    assert len(rows) > 50
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_odd_rows_and_empty_tables(spark, odd_docs):
    assert learn_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    rows = judge_quality(odd_docs, None).collect()
    assert len(rows) == odd_docs.count() and {r.doc_id for r in rows if r.kept} == {14}
    assert judge_quality(odd_docs.limit(0), None).count() == 0


def test_a_text_longer_than_a_slice_is_judged_whole(spark):
    """Made-up words, so that only the last three of the long text repeat its first."""
    long = " ".join(f"word{i:07}" for i in range(SLICE_BYTES // 12 + 1000)) + " word0000000 word0000001 word0000002"
    texts = ["a short one", long, None, "another short one"]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), None).collect()
    assert len(long) > SLICE_BYTES
    assert {r.doc_id: tuple(r[name] for name in COUNTS) for r in rows} == {i: plain(text) for i, text in enumerate(texts)}
