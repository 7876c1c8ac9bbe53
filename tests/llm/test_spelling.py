"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from aeroframe.llm.spelling import SpellingParams, long_words, near_words, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def expected(words, params=SpellingParams()):
    counts = {w: n for w, n in Counter(words).items() if len(w or "") >= params.min_letters and n >= params.min_count}
    form, rows = {}, {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if near and counts[best] >= params.ratio * n else None
        rows[word] = (n, len(near))
    for word, (n, n_near) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, n_near, counts.get(form[word])


def check(spark, words, params=SpellingParams()):
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), params)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(words, params), key=str)


@pytest.mark.parametrize(("seed", "alphabet", "least"), [(1, "ab", 2), (2, "abé", 3), (3, "abcdefgh", 7)])
def test_random_words_equal_all_pairs(spark, seed, alphabet, least):
    draw = random.Random(seed)
    words = ["".join(draw.choice(alphabet) for _ in range(draw.randint(least - 1, least + 4))) for _ in range(600)]
    words += [w[:i] + w[i + 1 :] for w in words[:80] for i in (0, len(w) // 2, len(w) - 1)]
    check(spark, words, SpellingParams(min_letters=least, min_count=1, ratio=2))


def test_chains_of_forms_repeats_and_odd_words(spark):
    chain = {"starting": 2, "startin": 20, "startino": 200, "startinoo": 2000, "xstartinoo": 30_000}
    words = [w for w, n in chain.items() for _ in range(n)]
    words += ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 2 + ["a" * 9] * 2 + ["z" * 5000] * 2 + ["z" * 2500 + "y" + "z" * 2500] * 2 + [None, "", "short", "oncewritten"]
    check(spark, words)


def test_words_of_texts(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    plain = [(r.doc_id, "".join(c.lower() if c.isascii() else c for c in w)) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "") if len(w) >= 7]
    assert sorted(map(tuple, long_words(odd_docs).collect()), key=str) == sorted(plain, key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], "word string, n bigint")
    assert near_words(none).count() == 0 and spelling_variants(none).count() == 0
