"""Held-out accuracy, the filter's bitmasks and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from aeroframe.llm.language_id import LanguageParams, identify_languages, learn_languages


def test_held_out_accuracy(sample_docs):
    model = learn_languages(sample_docs.filter("doc_id % 3 != 1"))
    rows = identify_languages(sample_docs.filter("doc_id % 3 = 1"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_masks_name_every_language_of_an_ngram(spark):
    docs = spark.createDataFrame([("abcabcabc", "x"), ("abcabc zzz zzz zzz", "y")] * 3, "text string, lang string")
    model = learn_languages(docs, LanguageParams(lengths=(3,), min_count=1, least_ratio=0.0))
    grams = [int.from_bytes(b"\x03" + g, "big") for g in (b"abc", b"zzz", b"qqq")]
    bits = np.unpackbits(next(model.masks(np.array(grams, np.uint64))), axis=1)[:, :2]
    assert model.languages == ["x", "y"] and bits.tolist() == [[1, 1], [0, 1], [0, 0]]


def test_odd_rows(odd_docs):
    model = learn_languages(odd_docs)
    found = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {4, 5, 6}
    assert all(r.score == 0 for r in found.values() if r.lang_pred == "und")
    nothing = identify_languages(odd_docs, learn_languages(odd_docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert identify_languages(odd_docs.limit(0), model).count() == 0


def test_more_than_a_thousand_languages(spark):
    """Each made-up language has words of its own."""
    draw = np.random.default_rng(8)
    texts = [" ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 8)) for _ in range(6)) for _ in range(1001)]
    docs = spark.createDataFrame([(text, f"l{i:04}") for i, text in enumerate(texts)], "text string, lang string")
    model = learn_languages(docs, LanguageParams(min_count=1))
    assert len(model.languages) == 1001
    assert identify_languages(docs, model).filter("lang != lang_pred").count() == 0
    with pytest.raises(ValueError, match="1001 values"):
        learn_languages(docs, LanguageParams(languages=1000))
