"""Counts against a plain version; word probabilities against all segmentations."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aeroframe.llm.lattice_lm import LikelihoodParams, score_documents, word_log10
from aeroframe.llm.piece_lattice import load_pieces, piece_file


def test_a_word_sums_all_its_segmentations():
    pieces = load_pieces(piece_file())
    weight = np.log10(np.random.default_rng(1).dirichlet(np.ones(len(pieces.names))))
    ids = {pieces.names[i]: i for i in pieces.usable}

    def total(word):
        return 1.0 if not word else sum(10 ** weight[ids[word[:n]]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in ids)

    words = ["the", "theater", "a", "ingthe", "été"]
    assert np.allclose(word_log10(words, pieces, weight), [math.log10(total("▁" + w)) for w in words])


def check(docs, held_out):
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text)), None] for _, text in rows]
    counts = Counter(t for (doc, _), found in zip(rows, tokens) if doc is not None and doc % 7 != held_out for t in found)
    n, v = sum(counts.values()), len(counts)
    wanted = sorted((str(doc), len(found), sum(t in counts for t in found), n, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in found)) for (doc, _), found in zip(rows, tokens))
    for head in (1e-3, 1e-6):
        scored = score_documents(docs, F.col("doc_id") % 7 != held_out, LikelihoodParams(head=head)).collect()
        rows_found = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored)
        assert [r[:4] for r in rows_found] == [w[:4] for w in wanted]
        assert np.allclose([r[4] for r in rows_found], [w[4] for w in wanted], rtol=1e-10)
        assert all(r.score < 0 and math.isfinite(r.score) for r in scored)


def test_counts_equal_a_plain_version(sample_docs):
    check(sample_docs, 2)


def test_odd_rows(odd_docs):
    check(odd_docs, 3)
    assert score_documents(odd_docs.limit(0), F.lit(True)).count() == 0
    assert score_documents(odd_docs, F.lit(False)).filter("n_known = 0 and score < 0").count() == odd_docs.count()
