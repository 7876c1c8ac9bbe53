"""Encoding equals the model's own, and decoding gives the text back."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aeroframe.llm.piece_lattice import decode_documents, encode, encode_documents, encode_units, load_pieces, piece_file

# Made-up texts with runs of spaces, control characters and rare letters.
ODD = ["Hello  world\n\tx é ﬁ Å", "", "  a  b ", None, " ", "a▁b", "    ", "z\x00 😀😀 日本語 theater", "x" * 500, "aaaa aaaaaaa", "--- ===== 1234567890", "\n\n", "a\n b"]


def check(texts):
    pieces = load_pieces(piece_file())
    ids, starts = encode(pa.array(texts, pa.string()), pieces)
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == pieces.model.encode(text or ""), text


def test_odd_texts():
    check(ODD)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aeinrst hT.é0\n▁", max_size=60), max_size=5))
def test_random_texts(texts):
    check(texts)


def test_documents_round_trip(sample_docs, odd_docs):
    pieces = load_pieces(piece_file())
    for docs in (sample_docs, odd_docs):
        texts = {(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()}
        rows = decode_documents(encode_documents(docs)).collect()
        assert {(r.doc_id, r.text) for r in rows} == texts and len(rows) == docs.count()
        for r in rows[:200]:
            assert np.frombuffer(r.ids, np.uint32).tolist() == pieces.model.encode(r.text)
    assert encode_documents(odd_docs.limit(0)).count() == 0


def test_memory_does_not_grow_with_distinct_words():
    pieces = load_pieces(piece_file())
    words = pa.array([f"{i * 2654435761 % 2**32:x}tion" for i in range(150_000)])
    tracemalloc.start()
    ids, starts = encode_units(words, pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20
    for i in range(0, len(words), 1000):
        assert ids[starts[i] : starts[i + 1]].tolist() == pieces.model.encode(words[i].as_py())
