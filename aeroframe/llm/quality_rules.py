"""Document quality: word statistics judged by monotonic boosted trees.

The trees are fitted on a bounded sample of labelled documents and flattened
into node arrays, so a task scores a whole batch with a few array look-ups.
A feature can be constrained to only lower (or raise) the quality as it grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.text import mixed, sums, with_columns, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of a document, with the direction in which each may move its quality.
FEATURES = {
    "symbol_share": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "upper_share": -1,
    "bang_share": -1,
    "bar_share": -1,
    "digit_share": -1,
    "distinct_share": 0,
    "word_length": 0,
}
SLICE_BYTES = 4 << 20  # of texts that a task measures at a time


@dataclass(frozen=True)
class QualityParams:
    """Limits of the base rules and of the boosted trees."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5
    sample_rows: int = 20_000  # labelled documents to fit on, at most
    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    bins: int = 64
    min_leaf: int = 20


def statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Counts and features of each text; a null text counts as an empty one."""
    found = words(texts)
    starts, codes = found.starts, found.codes
    n_words = np.diff(starts)
    raw = np.frombuffer(found.distinct.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(found.distinct.buffers()[1], np.int32)[found.distinct.offset :][: len(found.distinct) + 1] if len(found.distinct) else np.zeros(1, np.int32)

    def bytes_in(chars: str | range) -> np.ndarray:
        wanted = np.zeros(256, np.int64)
        wanted[list(chars) if isinstance(chars, range) else list(chars.encode())] = 1
        return found.total(sums(wanted[raw[: ends[-1]]], ends))

    chars = found.total(pc.utf8_length(found.distinct).to_numpy(zero_copy_only=False).astype(np.int64))
    symbols = bytes_in("#*$%&|<>")

    text_of = np.repeat(np.arange(len(texts)), n_words)
    repeated = np.zeros(len(codes) + 2, np.int64)
    if len(codes) > 2:
        code = codes.astype(np.uint64)
        key = mixed(mixed(mixed(code[:-2] + np.uint64(1)) + code[1:-1]) + code[2:]) + text_of[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        at = np.flatnonzero(text_of[:-2] == text_of[2:])
        order = np.argsort(key[at])
        same = np.diff(key[at][order]) == 0
        twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        for ahead in range(3):
            repeated[twice + ahead] = 1
    n_repeat = sums(repeated[: len(codes)], starts)

    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lines.flatten().dictionary_encode()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
    line_code, line_text = coded.indices.to_numpy(), pc.list_parent_indices(lines).to_numpy()
    held = filled[line_code]
    pairs = line_text[held].astype(np.int64) * max(1, len(filled)) + line_code[held]
    n_lines = np.bincount(line_text[held], minlength=len(texts))
    n_dup = n_lines - np.bincount(np.unique(pairs) // max(1, len(filled)), minlength=len(texts))

    distinct = np.bincount(np.unique(text_of * max(1, len(found.distinct)) + codes) // max(1, len(found.distinct)), minlength=len(texts))
    per_char, per_word = 1 / np.maximum(chars, 1), 1 / np.maximum(n_words, 1)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": n_dup,
        "n_repeat_words": n_repeat,
        "symbol_share": symbols * per_char,
        "repeat_share": n_repeat * per_word,
        "dup_line_share": n_dup / np.maximum(n_lines, 1),
        "upper_share": bytes_in(range(65, 91)) * per_char,
        "bang_share": bytes_in("!?") * per_char,
        "bar_share": bytes_in("|") * per_word,
        "digit_share": bytes_in(range(48, 58)) * per_char,
        "distinct_share": distinct * per_word,
        "word_length": chars * per_word,
    }


@dataclass
class Trees:
    """Boosted trees of equal depth as flat arrays; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, good: np.ndarray, directions: list[int], params: QualityParams) -> Trees:
    """Fit boosted trees on the logistic loss.

    A split on a constrained feature is taken only if its two sides' values
    are in order, and the middle of the two bounds every value below it, so
    the whole model is monotonic in that feature.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, params.bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], 1)
    rate = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(rate / (1 - rate)))
    total = np.full(len(rows), start)
    inner, nodes = 2**params.depth - 1, 2 ** (params.depth + 1) - 1
    out = Trees(np.zeros((params.trees, inner), np.int64), np.full((params.trees, inner), np.inf), np.zeros((params.trees, nodes)), start, params.depth)
    for tree in range(params.trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = good - chance, np.maximum(chance * (1 - chance), 1e-6)
        node, bounds = np.zeros(len(rows), np.int64), {0: (-np.inf, np.inf)}
        for k in range(nodes):
            low, high = bounds[k]
            here = np.flatnonzero(node == k)
            value = lambda g, h, low=low, high=high: np.clip(g / (h + 1), low, high)
            out.value[tree, k] = params.rate * value(slope[here].sum(), bend[here].sum())
            if k >= inner:
                continue
            best, middle, direction = (1e-6, 0, np.inf, 0), 0.0, 0
            for f, e in enumerate(edges):
                if not len(e) or not len(here):
                    continue
                sides = [np.cumsum(np.bincount(binned[here, f], w, len(e) + 1)) for w in (slope[here], bend[here], np.ones(len(here)))]
                (g, h, n), (all_g, all_h, all_n) = [s[:-1] for s in sides], [s[-1] for s in sides]
                left, right = value(g, h), value(all_g - g, all_h - h)
                worth = lambda v, g, h: v * g - v * v * (h + 1) / 2
                gain = worth(left, g, h) + worth(right, all_g - g, all_h - h) - worth(value(all_g, all_h), all_g, all_h)
                gain[(np.minimum(n, all_n - n) < params.min_leaf) | (directions[f] * (right - left) < 0)] = 0
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best, middle, direction = (float(gain[at]), f, float(e[at]), at), float(left[at] + right[at]) / 2, directions[f]
            out.feature[tree, k], out.limit[tree, k] = best[1], best[2]
            node[here] = 2 * k + 1 + (rows[here, best[1]] > best[2])
            bounds[2 * k + 1] = (low, middle) if direction > 0 else (middle, high) if direction < 0 else (low, high)
            bounds[2 * k + 2] = (middle, high) if direction > 0 else (low, middle) if direction < 0 else (low, high)
        total += out.value[tree, node]
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, params: QualityParams = QualityParams()) -> Trees | None:
    """Fit the trees on at most ``sample_rows`` labelled documents.

    The sample takes the labels with the smallest hashed doc_id, so it does
    not depend on partitions or order. Null ids and labels are left out.
    Without two kinds of labels there is nothing to learn: None.
    """
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(params.sample_rows)
    rated = chosen.groupBy("doc_id").agg(F.max("quality").alias("__quality"))

    def features(texts: pa.StringArray) -> list[pa.Array]:
        found = statistics(texts)
        return [pa.array(found[name], pa.float64()) for name in FEATURES]

    labelled = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("__quality", "text")
    rows = with_columns(labelled, ", ".join(f"{name} double" for name in FEATURES), features, ["text"], SLICE_BYTES).toPandas()
    if rows["__quality"].nunique() < 2:
        return None
    return fit_trees(rows[list(FEATURES)].to_numpy(float), (rows["__quality"] > 0).to_numpy(float), list(FEATURES.values()), params)


def judge_quality(docs: DataFrame, trees: Trees | None, params: QualityParams = QualityParams()) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``quality`` and ``kept``.

    A row fails the base rules with too few words or too many repeated ones.
    Null and empty texts have no words and so fail. ``quality`` is the trees'
    probability (1 without trees). Columns of ``docs`` that have the name of a
    result column are replaced.
    """

    def judge(texts: pa.StringArray) -> list[pa.Array]:
        found = statistics(texts)
        quality = trees.score(np.stack([found[name] for name in FEATURES], 1)) if trees else np.ones(len(texts))
        return [*(pa.array(found[name], pa.int64()) for name in COUNTS), pa.array(quality)]

    failed = (F.col("n_words") < params.min_words) | (100 * F.col("n_repeat_words") > params.max_repeat_percent * F.col("n_words"))
    added = ", ".join(f"{name} bigint" for name in COUNTS) + ", quality double"
    return (
        with_columns(docs, added, judge, ["base_failed", "kept"], SLICE_BYTES)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= params.min_quality))
    )
