"""Periodic runs: passages of a text that say the same words over and over.

A run is found by its Lyndon root. The first phase of Baier's suffix sorter
groups places by the longest Lyndon word that starts there, which gives that
word's length for every place at once. One pass uses an order of the words and
one its reverse, because every run has its root in one of the two. Longest
common extensions, read from names of all passages of 1, 2, 4, ... words, then
extend each root to both sides as far as its period holds.

Only passages whose words repeat within the text can hold runs, so the rest of
the text is left out before the grouping.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aeroframe.llm.text import Words, mixed, with_columns, words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class RunParams:
    """The fewest words of a run, and the text bytes a task works on at a time."""

    min_words: int = 12
    slice_bytes: int = 4 << 20


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Places are grouped by the Lyndon word known so far, first by their code. The
    greatest group is final. Its places leave, and each place left of them takes
    them into its own word: it moves to a new group just above its old one, the
    higher the more places it took.
    """
    n = len(codes)
    left, right, size = list(range(-1, n - 1)), list(range(1, n + 1)), [1] * n
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.diff(codes[order], prepend=codes.min() - 1)) if n else np.zeros(0, np.int64)
    members = [part.tolist() for part in np.split(order, starts[1:])] if n else []
    group = np.empty(n, np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff([*starts, n])) if n else 0
    group = group.tolist()
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    now = len(members) - 1
    while now >= 0:
        took: dict[int, int] = defaultdict(int)
        for i in members[now]:
            if group[i] == now:
                before, after = left[i], right[i]
                if after < n:
                    left[after] = before
                if before >= 0:
                    right[before] = after
                    size[before] += size[i]
                    took[before] += 1
        members[now] = []
        moved = defaultdict(list)
        for i, times in took.items():
            moved[times, group[i]].append(i)
        for times, old in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            for i in moved[times, old]:
                group[i] = new
            members.append(moved[times, old])
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
        now = below[now]
    return np.array(size, np.int64)


def passage_names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ...: equal numbers for equal passages of ``2 ** k`` codes."""
    names = [np.unique(codes, return_inverse=True)[1]]
    while 2 ** len(names) <= longest:
        half, last = 2 ** (len(names) - 1), names[-1]
        names.append(np.unique(last[:-half] * (int(last.max()) + 1) + last[half:], return_inverse=True)[1])
    return names


def common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many codes agree from ``a`` and ``b`` on; ``step`` 1 goes right, -1 left. ``a < b``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(names) - 1, -1, -1):
        x, y = (side + step * length - (0 if step > 0 else 2**k - 1) for side in (a, b))
        inside = np.flatnonzero((x >= 0) & (y < len(names[k])))
        length[inside[names[k][x[inside]] == names[k][y[inside]]]] += 2**k
    return length


def runs_of(codes: np.ndarray, starts: np.ndarray, min_words: int) -> np.ndarray:
    """Rows (start, length, period) of all runs within the passages that begin at ``starts``."""
    ends = np.append(starts[1:], len(codes))
    passage = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.arange(len(codes)) + passage + 1  # a separator goes before each passage
    parted = np.full(len(codes) + len(starts) + 1, -1, np.int64)
    parted[at] = codes
    unique = parted.copy()  # separators that equal nothing end every common extension
    unique[parted < 0] = -1 - np.arange(len(starts) + 1)
    names = passage_names(unique, int((ends - starts).max()))
    found = []
    for order in (parted, np.where(parted < 0, -1, codes.max() - parted)):
        period = lyndon_lengths(order)[at]
        a = at[at + period < len(parted)]
        p = period[at + period < len(parted)]
        back, ahead = common(names, a - 1, a + p - 1, -1), common(names, a, a + p, 1)
        found.append(np.stack([a - back, back + p + ahead, p], 1)[back + ahead >= p])
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= min_words]
    runs[:, 0] -= passage[np.searchsorted(at, runs[:, 0])] + 1
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_passages(split: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words in a passage of ``size`` words that its text has twice, and where unbroken ones begin."""
    codes, text = split.codes, np.repeat(np.arange(len(split.starts) - 1), np.diff(split.starts))
    first = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(codes) >= size else np.zeros(0, np.int64)
    key = mixed(text[first] + 1)
    for ahead in range(size):
        key = mixed(key + codes[first + ahead].astype(np.uint64))
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    twice = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(first) else first
    change = np.bincount(twice, minlength=len(codes) + 1) - np.bincount(twice + size, minlength=len(codes) + 1)
    place = np.flatnonzero(np.cumsum(change)[:-1])
    return place, np.flatnonzero((np.diff(place, prepend=-2) > 1) | (np.diff(text[place], prepend=-1) != 0))


def text_runs(texts: pa.StringArray, min_words: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of ``texts``, their runs (text, start, length, period) and which words stay.

    In a run of ``m`` words at least, ``m / 2`` words in a row (rounded up) come
    again one period later, and such passages cover all of it.
    """
    split = words(texts)
    kept = np.ones(len(split.codes), bool)
    place, starts = repeated_passages(split, -(-min_words // 2))
    if not len(place):
        return split, np.zeros((0, 4), np.int64), kept
    runs = runs_of(split.codes[place].astype(np.int64), starts, min_words)
    begin = place[runs[:, 0]]
    gone = np.bincount(begin + runs[:, 2], minlength=len(kept) + 1) - np.bincount(begin + runs[:, 1], minlength=len(kept) + 1)
    kept[np.cumsum(gone)[:-1] > 0] = False
    text = np.searchsorted(split.starts, begin, "right") - 1
    return split, np.column_stack([text, begin - split.starts[text], runs[:, 1], runs[:, 2]]), kept


def find_runs(docs: DataFrame, params: RunParams = RunParams(), drop: Iterable[str] = ()) -> DataFrame:
    """Every row of ``docs`` with its ``runs`` and its ``collapsed`` text.

    Words are parted by ASCII white space and compared exactly. A run is a
    stretch of at least ``min_words`` words, and of twice its smallest period,
    in which words one period apart are equal; no neighbouring word extends it.
    ``runs`` lists start (a word number from 0), length and period by start and
    period. ``collapsed`` has the words, one space apart, without the repeats:
    all of a run but its first period. Null, empty and blank texts have no runs
    and an empty ``collapsed``. Columns of ``docs`` named like the results are
    replaced, and those in ``drop`` left out. A text is never split, so a task's memory follows the longest one.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(texts: pa.StringArray) -> list[pa.Array]:
        split, runs, kept = text_runs(texts, params.min_words)
        ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(kind))
        stays = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[split.starts].astype(np.int32), split.distinct.take(pa.array(split.codes[kept])))
        return [pa.ListArray.from_arrays(ends, rows), pc.binary_join(stays, " ")]

    return with_columns(docs, f"runs {RUNS}, collapsed string", search, drop, params.slice_bytes)
