"""Exact copies against a plain Python version."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from aeroframe.llm.exact_copies import drop_copies, mark_copies

RESULT = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def even(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[even(text)].append(doc)
    for doc, text in rows:
        ids = groups[even(text)]
        keep = min((i for i in ids if i is not None), default=None)
        yield doc, keep, len(ids), doc == keep, hashlib.sha256(even(text).encode()).hexdigest()


def check(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = [tuple(r) for r in mark_copies(docs).select(*RESULT).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_documents_equal_a_plain_version(sample_docs):
    check(sample_docs)


def test_odd_rows(odd_docs):
    check(odd_docs)


def test_spaces_and_large_groups(spark):
    texts = ["a b", "a \t\n b", "a\x0bb", " a b", "a b ", "a b", None, "", " ", "\r\n", "A b"]
    many = [(i, "the same text in a third of all rows") for i in range(700)]
    check(spark.createDataFrame(list(enumerate(texts, 1000)) + many + [(None, "no id"), (None, "no  id"), (None, "a b")], "doc_id long, text string"))


def test_one_row_of_each_text_stays(odd_docs):
    rows = [even(r.text) for r in drop_copies(odd_docs).collect()]
    assert sorted(rows) == sorted({even(r.text) for r in odd_docs.collect()})
    assert drop_copies(odd_docs).columns == odd_docs.columns


def test_no_python_in_the_plan(sample_docs):
    plan = mark_copies(sample_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(odd_docs):
    assert mark_copies(odd_docs.limit(0)).count() == 0
