"""Line dedup against a plain Python version."""

from __future__ import annotations

from collections import defaultdict

from aeroframe.llm.line_dedup import drop_repeated_lines


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def expected(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    rank = lambda doc: -1 if doc is None else doc
    last = {k: max(docs, key=rank) for k, docs in holders.items() if len(docs) >= 3 and len(k) >= 20}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def check(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    order = lambda r: tuple(map(str, r))
    assert sorted([(r[0], r[1], r[2], r[3] or "") for r in found], key=order) == sorted(expected(rows), key=order)


def test_documents_equal_a_plain_version(sample_docs):
    check(sample_docs)


def test_odd_rows(odd_docs):
    check(odd_docs)


def test_no_python_in_the_plan(sample_docs):
    plan = drop_repeated_lines(sample_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(odd_docs):
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0
