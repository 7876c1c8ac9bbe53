"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are one text. Its suffixes are sorted once, and
a binary search for every piece of the vocabulary gives all places where the
piece occurs. These places are the edges of a lattice. Sorted by position and
relaxed in that order, they give each word's encoding.

The vocabulary is a BPE one: of all edges into a position, the one belongs to
the encoding whose piece would not have merged with the piece before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aeroframe.llm.text import slices
from aeroframe.llm.tokens import flat, gather

SPACE = "▁"
NEVER = np.int64(1) << 40
SLICE = 6 << 20
WORDS = 1 << 19  # bytes of distinct words in one lattice, which takes some 200 times as much memory


def piece_file(folder: str | None = None) -> str:
    """The model's file in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """A BPE vocabulary as arrays; ranks give the order of merges, lowest first."""

    model: SentencePieceProcessor
    names: list[str]
    size: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merges: pd.Index  # pairs of pieces that make a piece, as left * len(names) + right
    merge_rank: np.ndarray
    first_byte: int
    usable: np.ndarray
    alphabet: np.ndarray
    bits: int


def merge_tree(piece: str, rank: dict[str, float]) -> tuple[str, str] | None:
    """The two pieces of the last merge that makes ``piece``; None if merging never makes it."""
    parts, last = list(piece), None
    while len(parts) > 1:
        pairs = [(rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, i = min(pairs)
        if best == np.inf:
            return None
        last = (parts[i], parts[i + 1])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return last


@cache
def load_pieces(path: str) -> Pieces:
    """Read a vocabulary and derive its merges. Runs of spaces keep no merge of their own."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    text = [i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and (p == SPACE or SPACE * 2 not in p)]
    rank = {names[i]: -model.get_score(i) for i in text}
    ids = {names[i]: i for i in text}
    size = np.fromiter(map(len, names), np.int64, len(names))
    order, left, right = np.full(len(names), -1, np.int64), np.arange(len(names)), np.arange(len(names))
    usable, pairs, ranks = [], [], []
    for i in text:
        name = names[i]
        if len(name) > 1:
            tree = merge_tree(name, rank)
            order[i] = int(rank[name])
            for cut in range(1, len(name)):
                if name[:cut] in ids and name[cut:] in ids:
                    pairs.append(ids[name[:cut]] * len(names) + ids[name[cut:]])
                    ranks.append(order[i])
            if tree is None:
                continue
            left[i], right[i] = ids[tree[0]], ids[tree[1]]
        usable.append(i)
    alphabet = np.unique(np.frombuffer("".join(names[i] for i in text).encode("utf-32-le"), np.uint32))
    first_byte = next((i for i in range(len(names)) if model.is_byte(i)), 0)
    return Pieces(model, names, size, order, left, right, pd.Index(pairs), np.array(ranks, np.int64), first_byte, np.array(usable), alphabet, int(len(alphabet) + 2).bit_length())


@dataclass
class Lattice:
    """Occurrences of pieces in words, sorted by their end's place in its word.

    ``bounds`` cuts the edges into steps that can be relaxed at once. A piece
    from ``len(names)`` on is a character that the vocabulary lacks.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    bounds: np.ndarray
    word_start: np.ndarray
    word_end: np.ndarray
    nodes: int
    unknown: np.ndarray


def packed(codes: np.ndarray, bits: int, depth: int) -> tuple[np.ndarray, int]:
    """For each position, as many of the next codes as fit into one number."""
    per = 62 // bits
    key, ahead = np.zeros(len(codes), np.int64), np.concatenate([codes, np.zeros(per, codes.dtype)])
    for i in range(per):
        key = (key << bits) | ahead[i : i + len(codes)]
    return np.concatenate([key, np.zeros(depth + per, np.int64)]), per


def sorted_suffixes(key: np.ndarray, per: int, count: int, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` codes that follow them, by prefix doubling."""
    level, length = key[:count], per
    while length < depth:
        order = np.argsort(level)
        rank = np.zeros(count + length, np.int64)
        rank[order] = 1 + np.concatenate([[0], np.cumsum(level[order][1:] != level[order][:-1])])
        level = (rank[:count] << 32) | rank[length:]
        length *= 2
    return np.argsort(level)


def occurrences(codes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Where each usable piece occurs: start positions and pieces."""
    depth = int(pieces.size[pieces.usable].max())
    key, per = packed(codes, pieces.bits, depth)
    order = sorted_suffixes(key, per, len(codes), depth)
    chars, first = np.frombuffer("".join(pieces.names[i] for i in pieces.usable).encode("utf-32-le"), np.uint32), np.cumsum(pieces.size[pieces.usable])
    wanted = (np.searchsorted(pieces.alphabet, chars) + 2).astype(np.int64)
    first -= pieces.size[pieces.usable]
    ends = []
    for pad in (0, (1 << pieces.bits) - 1):  # below and above everything that begins with the piece
        bound = np.full((len(pieces.usable), -(-depth // per) * per), pad, np.int64)
        for i in range(depth):
            longer = pieces.size[pieces.usable] > i
            bound[longer, i] = wanted[first[longer] + i]
        limits = [sum(bound[:, at + i] << (pieces.bits * (per - 1 - i)) for i in range(per)) for at in range(0, bound.shape[1], per)]
        low, high = np.zeros(len(bound), np.int64), np.full(len(bound), len(order), np.int64)
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            below, same = np.zeros(len(bound), bool), np.ones(len(bound), bool)
            for level, limit in enumerate(limits):
                here = key[order[middle] + level * per]
                below |= same & (here < limit)
                same &= here == limit
            below |= same & (pad > 0)
            busy = low < high
            low, high = np.where(busy & below, middle + 1, low), np.where(busy & ~below, middle, high)
        ends.append(low)
    count = ends[1] - ends[0]
    begin = np.cumsum(count) - count
    return order[np.repeat(ends[0] - begin, count) + np.arange(count.sum())], np.repeat(pieces.usable, count)


def lattice(words: list[str], pieces: Pieces) -> Lattice:
    """Match the vocabulary against distinct words, each without spaces inside."""
    chars = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words))
    word_end = np.cumsum(size + 1) - 1
    word_start = word_end - size
    at = np.minimum(np.searchsorted(pieces.alphabet, chars), len(pieces.alphabet) - 1)
    codes = np.where(pieces.alphabet[at] == chars, at + 2, 1).astype(np.int64)
    codes[word_end] = 0
    start, piece = occurrences(codes, pieces)
    lone = np.flatnonzero(codes == 1)
    unknown, which = np.unique(chars[lone], return_inverse=True)
    start, piece = np.concatenate([start, lone]), np.concatenate([piece, which + len(pieces.names)])
    end = start + np.concatenate([pieces.size, np.ones(len(unknown), np.int64)])[piece]
    step = end - np.repeat(word_start, size + 1)[start]
    order = np.argsort(step * (len(chars) + 1) + end)
    counts = np.bincount(step)
    return Lattice(start[order], end[order], piece[order], np.concatenate([[0], np.cumsum(counts)]), word_start, word_end, len(chars) + 1, unknown)


def stay_apart(left: np.ndarray, right: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Whether two pieces next to each other stay two pieces.

    Goes back through the merges that made them, last one first. At each time
    the two parts that touch must not have been the next to merge.
    """
    n = len(pieces.names)
    apart = np.ones(len(left), bool)
    at = np.flatnonzero((left < n) & (right < n))
    x, y = left[at], right[at]
    x_until, y_until = np.full(len(at), NEVER), np.full(len(at), NEVER)
    while len(at):
        found = pieces.merges.get_indexer(x * n + y)
        merge = np.where(found >= 0, pieces.merge_rank[found], NEVER)
        merged = (merge < x_until) & (merge <= y_until) & (merge < NEVER)
        apart[at[merged]] = False
        x_rank, y_rank = pieces.rank[x], pieces.rank[y]
        busy = ~merged & (np.maximum(x_rank, y_rank) >= 0)
        undo_x = x_rank > y_rank
        x_until, y_until = np.where(undo_x, x_rank, x_until)[busy], np.where(undo_x, y_until, y_rank)[busy]
        x, y = np.where(undo_x, pieces.right[x], x)[busy], np.where(undo_x, y, pieces.left[y])[busy]
        at = at[busy]
    return apart


def encode_units(units: pa.StringArray, pieces: Pieces, limit: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words, each with one space in front of it, and the start of each word's.

    Each lattice holds about ``limit`` bytes of words, so memory does not grow with their number.
    """
    ids, starts, count = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
    for part in slices([pa.RecordBatch.from_arrays([units], ["word"])], "word", limit):
        found, begin = encode_part(part.column("word"), pieces)
        ids.append(found)
        starts.append(begin[1:] + count)
        count += len(found)
    return np.concatenate(ids), np.concatenate(starts)


def encode_part(units: pa.StringArray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """What ``encode_units`` returns, for at least one word, with a single lattice."""
    words = [SPACE + w for w in units.to_pylist()]
    found = lattice(words, pieces)
    last = np.full(found.nodes, -1, np.int64)
    last[found.word_start] = -2
    for low, high in zip(found.bounds[:-1], found.bounds[1:]):
        before, piece = last[found.start[low:high]], found.piece[low:high]
        good = before == -2
        rest = np.flatnonzero(before >= 0)
        good[rest] = stay_apart(before[rest], piece[rest], pieces)
        last[found.end[low:high][good]] = piece[good]
    size = np.concatenate([pieces.size, np.ones(len(found.unknown), np.int64)])
    used, at = np.zeros(found.nodes, bool), found.word_end
    while len(at):
        used[at] = True
        at = at - size[last[at]]
        at = at[last[at] != -2]
    ends = np.flatnonzero(used)
    spelled = [[pieces.first_byte + b for b in chr(c).encode("utf-8", "surrogatepass")] for c in found.unknown.tolist()]
    extra, extra_starts = flat(spelled)
    ids, begin = gather(np.concatenate([np.arange(len(pieces.names), dtype=np.uint32), extra]), np.concatenate([np.arange(len(pieces.names)), extra_starts + len(pieces.names)]), last[ends])
    return ids, begin[np.searchsorted(ends, np.concatenate([found.word_start, [found.nodes]]), "right")]


def encode(texts: pa.StringArray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, concatenated, and the start of each text's; null counts as empty.

    Words behind several spaces are rare and go to the model itself, because
    the pieces for runs of spaces have no order of merges.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    spaced = pc.match_substring_regex(texts, r"^$|^ |  | $").to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(texts.filter(pa.array(~spaced)), " ")
    others = [[u[1:] for u in re.findall(" +[^ ]*", f" {t}")] if t else [] for t in texts.filter(pa.array(spaced)).to_pylist()]
    count = np.concatenate([pc.list_value_length(lists).to_numpy(zero_copy_only=False), np.fromiter(map(len, others), np.int64, len(others))]).astype(np.int64)
    units = pa.concat_arrays([lists.flatten(), pa.array([u for x in others for u in x], pa.string())]).dictionary_encode()
    runs = pc.match_substring_regex(units.dictionary, "^( |$)").to_numpy(zero_copy_only=False)
    ids, starts = encode_units(units.dictionary.filter(pa.array(~runs)), pieces)
    more, more_starts = flat([pieces.model.encode(u) if u else [pieces.model.piece_to_id(SPACE)] for u in units.dictionary.filter(pa.array(runs)).to_pylist()])
    place = np.where(runs, np.cumsum(runs) - 1 + (~runs).sum(), np.cumsum(~runs) - 1)
    ids, begin = gather(np.concatenate([ids, more]), np.concatenate([starts, more_starts[1:] + len(ids)]), place[units.indices.to_numpy()])
    text_starts = begin[np.concatenate([[0], np.cumsum(count)])]
    back = np.argsort(np.argsort(spaced, kind="stable"), kind="stable")
    return gather(ids, text_starts, back)


def decode(ids: np.ndarray, starts: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts that lists of ids stand for. Bytes that are no UTF-8 become U+FFFD."""
    is_byte = np.fromiter(map(pieces.model.is_byte, range(len(pieces.names))), bool, len(pieces.names))
    spelled = [bytes([i - pieces.first_byte]) if b else name.replace(SPACE, " ").encode() for i, (name, b) in enumerate(zip(pieces.names, is_byte, strict=True))]
    raw, raw_starts = np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
    joined, begin = gather(raw, raw_starts, ids.astype(np.int64))
    ends = begin[starts]
    return [joined[a:b].tobytes().decode("utf-8", "replace")[1:] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Columns doc_id and ``ids`` (little-endian 32-bit numbers) of every row.

    Null and empty texts have no ids. Other columns are not read.
    """
    path = model or piece_file()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            ids, starts = encode(batch.column("text"), load_pieces(path))
            raw = [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Rows of ``encode_documents`` with the ``text`` that their ids stand for."""
    path = model or piece_file()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", SLICE // 4):
            raw = [x or b"" for x in batch.column("ids").to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in raw])]).astype(np.int64)
            yield batch.append_column("text", pa.array(decode(np.frombuffer(b"".join(raw), np.uint32), starts, load_pieces(path)), pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
