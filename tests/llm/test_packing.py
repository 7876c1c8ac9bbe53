"""Packed pieces rebuild every document's ids; the curve visits neighbours."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from aeroframe.llm.packing import hilbert_key, pack_documents
from aeroframe.llm.tokens import encode_texts, tokenizer_file


def check(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = docs.select("doc_id", "text").collect()
    wanted = defaultdict(list)
    for row in rows:
        wanted[row.doc_id].append([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        pieces[p.doc_id].append((p.start, p.doc_tokens, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert pieces.keys() == wanted.keys()
    for doc, lists in wanted.items():
        assert sum(len(x[2]) for x in pieces[doc]) == sum(map(len, lists))
        if len(lists) == 1:
            parts = sorted(pieces[doc])
            assert [i for _, _, ids in parts for i in ids] == lists[0] and {n for _, n, _ in parts} == {len(lists[0])}
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at == 2048 or (at < 2048 and at & (at - 1) == 0)


def test_documents_round_trip(sample_docs):
    check(sample_docs)


def test_odd_rows(odd_docs):
    check(odd_docs)
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_words_get_the_tokenizers_own_ids():
    # Made-up texts with special-token strings, accents, digits and odd spaces.
    texts = ["It's <|endoftext|> x", "Über-straße, ÀÉÿ... n°5 a1b2", "don't!!! 'sup   no break", "İstanbul ΣΑΣ µ ª ¼", "é école (A) \x1c z", "", None, "a\x00b ## ,. -x- x-"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids, starts = encode_texts(pa.array(texts), tokenizer_file())
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_curve_steps_to_adjacent_cells():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        key = hilbert_key(cells, bits)
        assert sorted(key) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()
