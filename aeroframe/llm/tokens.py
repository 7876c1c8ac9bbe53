"""Token ids of many texts with a public word-level BPE tokenizer.

Its tokens never cross white space, so the distinct words of a slice are
encoded once and the texts' ids are gathered from them.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aeroframe.llm.text import words

# Words of Latin letters with plain punctuation behind them. Each of the two
# parts is one unit of the tokenizer's split, so the model can encode it as is.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[.,;:!?#$%&*()\"|-]*)$"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def load(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


LETTERS = byte_letters()


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated ids and the start of each list."""
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
    return np.fromiter((i for ids in lists for i in ids), np.uint32, starts[-1]), starts


def gather(ids: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists that ``codes`` name; also the start of each."""
    size = (starts[1:] - starts[:-1])[codes]
    ends = np.cumsum(size)
    begin = np.concatenate([[0], ends])
    return ids[np.repeat(starts[:-1][codes] - begin[:-1], size) + np.arange(begin[-1])], begin


def encode_words(distinct: pa.StringArray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each distinct word, concatenated, and the start of each word's."""
    tokenizer = load(path)
    parts = pc.extract_regex(distinct, PLAIN)
    plain = parts.is_valid().to_numpy(zero_copy_only=False)
    letters = pc.utf8_lower(parts.field("letters").filter(pa.array(plain))).dictionary_encode()
    rest = parts.field("rest").filter(pa.array(plain)).dictionary_encode()
    model = tokenizer.model
    heads = [[t.id for t in model.tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(LETTERS))] for w in letters.dictionary.to_pylist()]
    whole = lambda strings: [x.ids for x in tokenizer.encode_batch(strings, add_special_tokens=False)]
    tails = whole(rest.dictionary.to_pylist())
    others = whole(distinct.filter(pa.array(~plain)).to_pylist())
    ids, starts = flat([*heads, *tails, *others, []])
    pair = np.full((len(distinct), 2), len(starts) - 2)
    pair[plain, 0] = letters.indices.to_numpy()
    pair[plain, 1] = rest.indices.to_numpy() + len(heads)
    pair[~plain, 0] = np.arange(len(others)) + len(heads) + len(tails)
    ids, begin = gather(ids, starts, pair.ravel())
    return ids, begin[::2]


def encode_texts(texts: pa.StringArray, path: str, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, concatenated, and where each text's begin.

    A null text counts as empty. ``end`` is an id put behind every text.
    """
    split = words(texts)
    ids, starts = encode_words(split.distinct, path)
    codes, first = split.codes.astype(np.int64), split.starts
    if end is not None:
        ids, starts = np.append(ids, np.uint32(end)), np.append(starts, len(ids) + 1)
        codes = np.insert(codes, first[1:], len(starts) - 2)
        first = first + np.arange(len(first))
    ids, begin = gather(ids, starts, codes)
    return ids, begin[first]
