"""Jobs over whole tables: which documents are held out, and the digests of real results."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from aeroframe.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = None  # the token after the last word


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.documents(spark, folder).collect()}


def part(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts


def test_languages_are_learned_without_the_held_out_third(spark, folder, texts, monkeypatch):
    taught = []
    learn = jobs.learn_languages
    monkeypatch.setattr(jobs, "learn_languages", lambda docs: taught.append(docs) or learn(docs))
    found = jobs.document_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert {r.doc_id: r.held_out for r in found.collect()} == {i: part(i, 3) == 1 for i in texts}
    assert {r.doc_id for r in taught[0].collect()} == {i for i in texts if part(i, 3) != 1}


def test_likelihood_counts_only_the_training_documents(spark, folder, texts):
    lower = lambda text: re.sub("[A-Z]+", lambda found: found[0].lower(), text)
    tokens = {i: [*WORD.findall(lower(text)), END] for i, text in texts.items()}
    counts = Counter(token for i, found in tokens.items() if part(i, 7) != 2 for token in found)
    total = sum(counts.values())
    rows = jobs.document_likelihood(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        found = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (part(r.doc_id, 7) == 2, len(found), total)
        assert r.n_known == sum(token in counts for token in found)
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in found)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def test_digest_of_texts_that_lose_no_line(spark, folder, texts):
    rows = jobs.kept_lines(spark, folder).collect()
    assert {r.doc_id: r.n_lines for r in rows} == {i: text.count("\n") + 1 for i, text in texts.items()}
    same = {r.doc_id: hashlib.sha256(texts[r.doc_id].encode()).hexdigest() == r.kept_sha256 for r in rows}
    assert same == {r.doc_id: r.n_dropped == 0 for r in rows}


def test_pieces_hold_the_tokens_of_their_document(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for i, text in texts.items()}
    held = Counter()
    for r in jobs.packed_pieces(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        held[r.doc_id] += r.length
    assert held == {i: len(found) for i, found in ids.items()}
