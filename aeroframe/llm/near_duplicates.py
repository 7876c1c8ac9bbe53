"""Groups of near-duplicate documents: MinHash bands with sequential Bayesian tests.

Documents with the same shingles form a class, of which one member goes on.
Classes that share a band of their MinHash signatures are candidates. Their
signatures are compared batch by batch, and a pair is given up as soon as the
posterior probability of enough similarity falls below the chosen miss
probability. Survivors are confirmed on their full shingle sets.

A bucket of a band is never expanded into all its pairs. First each member is
tested against a few pivots of its bucket, which joins groups of copies with
one link a member. Where that leaves a bucket's members in different groups,
those that share a rare part of their signatures are compared once more. Alike
texts must share one; texts that only have boilerplate in common do not. Those
still alike meet in blocks with their shingle sets, and a task gives only the
links that join groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.text import hashes, mixed, slices, whole_groups, words
from aeroframe.session import shared_dir

PAIR = "a bigint, b bigint"


@dataclass(frozen=True)
class DuplicateParams:
    """What counts as a near duplicate, and how candidates are found."""

    shingle: int = 5
    percent: int = 75  # least similarity, in hundredths
    bands: int = 32
    rows: int = 4
    batch: int = 32  # signature values compared at a time
    miss: float = 1e-5  # a pair is given up below this posterior probability
    block: int = 2_000  # documents compared with each other, or with as many others, at a time
    block_shingles: int = 4_000_000  # their shingles, about, where full sets are compared


def shingle_sets(texts: pa.StringArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Texts of fewer than ``size`` words have one shingle of all their words;
    texts without words have none.
    """
    split = words(texts, lower=True)
    word = hashes(split.distinct)[split.codes]
    odd = mixed(np.arange(1, size + 1)) | np.uint64(1)
    count = max(0, len(word) - size + 1)
    full = np.zeros(count, np.uint64)
    for i in range(size):
        full += word[i : i + count] * odd[i]
    full = mixed(full)
    for start, end in zip(split.starts[:-1], split.starts[1:], strict=True):
        if end - start < size:
            few = word[start:end]
            yield mixed(np.array([(few * odd[: len(few)]).sum() + np.uint64(len(few))])) if len(few) else few
        else:
            found = np.sort(full[start : end - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    least = np.full(len(factors), 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[start : start + 4096] * factors[:, None]) >> np.uint64(32)).min(1))
    return least


def fewest(n: int, t: float, miss: float) -> int:
    """The fewest matches of ``n`` that leave a similarity of ``t`` the probability ``miss``.

    With a uniform prior, the similarity after ``m`` matches of ``n`` exceeds
    ``t`` with the probability that ``n + 1`` draws of chance ``t`` give at
    most ``m`` successes.
    """
    chance, m = 0.0, -1
    while chance < miss:
        m += 1
        chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
    return m


def least_matches(params: DuplicateParams) -> list[tuple[int, int]]:
    """For each number of compared values, the fewest matches that keep a pair."""
    return [(n, fewest(n, params.percent / 100, params.miss)) for n in range(params.batch, params.bands * params.rows + 1, params.batch)]


def alike(left: np.ndarray, right: np.ndarray, params: DuplicateParams) -> np.ndarray:
    """Positions of the row pairs whose signatures leave enough similarity possible."""
    at, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    done = 0
    for n, least in least_matches(params):
        matches = matches + (left[at, done:n] == right[at if len(right) == len(left) else 0, done:n]).sum(1)
        held = matches >= least
        at, matches, done = at[held], matches[held], n
    return at


def signed(docs: DataFrame, params: DuplicateParams) -> DataFrame:
    """Per document: set size, hash of the set, band keys and a short signature."""
    factors = mixed(np.arange(params.bands * params.rows) + 1000) | np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, key, bands, short = [], [], [], []
            for found in shingle_sets(batch.column("text"), params.shingle):
                size.append(len(found))
                key.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                least = signature(found, factors) if len(found) else np.zeros(0, np.uint64)
                band = np.arange(params.bands if len(found) else 0, dtype=np.uint64)
                for row in least.reshape(-1, params.rows).T:
                    band = mixed(band + row)
                bands.append(band.view(np.int64))
                short.append(least.astype(np.uint16).tobytes())
            columns = [pa.array(size, pa.int64()), pa.array(key, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(short, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_key", "bands", "short"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, short binary")


def short_signatures(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("short").to_pylist()), np.uint16).reshape(table.num_rows, -1)


def pivot_links(table: pa.Table, starts: np.ndarray, params: DuplicateParams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link members to pivots of their group; who matches no pivot becomes one."""
    doc, short = table.column("doc").to_numpy(), short_signatures(table)
    group = np.repeat(np.arange(len(starts)), np.diff([*starts, len(doc)]))
    at = np.arange(len(doc))
    while len(at):
        first = np.concatenate([[True], group[at][1:] != group[at][:-1]])
        pivot = at[np.flatnonzero(first)[np.cumsum(first) - 1]]
        at, pivot = at[~first], pivot[~first]
        close = alike(short[at], short[pivot], params)
        yield doc[pivot[close]], doc[at[close]]
        at = np.delete(at, close)


def likely_links(table: pa.Table, starts: np.ndarray, params: DuplicateParams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from the smallest id of all that alike signatures in different components connect to the others.

    All groups are compared at once: each member with the next one of its
    group, then with the one after that, and so on.
    """
    doc, part, p, q, component = (table.column(name).to_numpy() for name in ("doc", "part", "p", "q", "component"))
    short, label = short_signatures(table), np.arange(len(doc))
    ends = np.repeat([*starts[1:], len(doc)], np.diff([*starts, len(doc)]))
    at, step = np.arange(len(doc)), 1
    while len(at := at[at + step < ends[at]]):
        a = at[(component[at] != component[at + step]) & ((p[at] == q[at]) | (part[at] != part[at + step]))]
        a = a[label[a] != label[a + step]]
        a = a[alike(short[a], short[a + step], params)]
        for x, y in zip(a.tolist(), (a + step).tolist(), strict=True):
            while label[x] != x:
                x = label[x]
            while label[y] != y:
                y = label[y]
            label[max(x, y)] = min(x, y)
        while len(a) and (label[label] != label).any():
            label = label[label]
        step += 1
    joined = np.flatnonzero(label != np.arange(len(doc)))
    yield doc[label[joined]], doc[joined]


def cross_links(table: pa.Table, starts: np.ndarray, params: DuplicateParams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join components within a block, or between the two blocks of a group."""
    doc, part, p, q, component = (table.column(name).to_numpy() for name in ("doc", "part", "p", "q", "component"))
    short, component = short_signatures(table), component.copy()
    for start, end in zip(starts, [*starts[1:], len(doc)], strict=True):
        held = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").slice(start, end - start)]
        size = np.fromiter(map(len, held), np.int64, len(held))
        names, code = np.unique(np.concatenate(held), return_inverse=True)
        first = np.cumsum(size) - size
        own, marked = np.arange(start, end), np.zeros(len(names), bool)
        for i in own[part[own] == p[start]]:
            others = own[(part[own] == q[start]) & (component[own] != component[i]) & ((p[start] != q[start]) | (own > i))]
            if len(others):
                others = others[alike(short[others], short[i : i + 1], params)]
            mine = code[first[i - start] : first[i - start] + size[i - start]]
            marked[mine] = True
            for j in others:
                if component[j] != component[i]:
                    common = int(marked[code[first[j - start] : first[j - start] + size[j - start]]].sum())
                    if 100 * common >= params.percent * (len(mine) + size[j - start] - common):
                        component[own[component[own] == component[j]]] = component[i]
                        yield doc[i : i + 1], doc[j : j + 1]
            marked[mine] = False


def linked(members: DataFrame, by: list[str], find: Callable, params: DuplicateParams) -> DataFrame:
    """Distinct candidate pairs that ``find`` gives for the groups of ``members``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, by):
            pairs = list(find(table, starts, params))
            if pairs:
                a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return members.repartition(*by).sortWithinPartitions(*by, "doc").mapInArrow(run, PAIR).filter("a < b").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, params: DuplicateParams) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                held.append(100 * common >= params.percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    left, right = (sets.select(F.col("doc").alias(key), F.col("shingles").alias(side)) for key, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, PAIR)


def rare_parts(members: DataFrame, params: DuplicateParams) -> DataFrame:
    """Columns doc, component and token: the rarest signature parts of each member that others share.

    A part is two neighbouring signature values. Alike texts have at least
    ``least`` of ``count`` parts in common. If all texts order their parts in
    the same way, one of these is among the first ``count - least + 1`` of both.
    """
    count = params.bands * params.rows // 2
    first = count - fewest(count, (params.percent / 100) ** 2, params.miss) + 1

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token = short_signatures(batch).view(np.uint32).astype(np.int64) + (np.arange(count) << 32)
            names = ["doc", "component"]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.repeat(batch.column(name).to_numpy(), count)) for name in names), pa.array(token.ravel())], [*names, "token"])

    parts = members.select("doc", "component", "short").mapInArrow(split, "doc bigint, component bigint, token bigint").checkpoint()
    shared = parts.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    own = Window.partitionBy("doc")  # at most ``count`` rows
    ranked = parts.join(shared, "token").withColumn("rank", F.row_number().over(own.orderBy("n", "token")) + count - F.count("*").over(own))
    return ranked.filter(F.col("rank") <= first).select("doc", "component", "token")


def in_blocks(members: DataFrame, key: str, weight: Column, block: int) -> DataFrame:
    """Deal each group of ``members`` to pairs of blocks (p, q) in which all its components meet.

    Members of a group's largest component do not meet each other, so a group of
    copies costs no more than its size. Groups of one component are left out.
    """
    sizes = members.groupBy(key, "component").agg(F.sum(weight).alias("size")).groupBy(key)
    groups = sizes.agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all")).filter("most < all")
    groups = groups.select(key, "main", F.ceil(F.col("most") / block).alias("k"), F.ceil((F.col("all") - F.col("most")) / block).alias("l"))
    main, place = F.col("component") == F.col("main"), F.xxhash64("doc")
    placed = members.join(groups, key).withColumn("part", F.when(main, F.pmod(place, "k")).otherwise(F.col("k") + F.pmod(place, "l")))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.when(main, F.col("k")).otherwise(F.lit(0)), F.col("k") + F.col("l") - 1)))
    return dealt.select(key, "doc", "component", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))


def components(links: DataFrame) -> DataFrame:
    """Columns doc and component (the smallest id reachable) for every linked id.

    Each round links every id's neighbours to the smallest one around it, first
    the larger neighbours and then the smaller ones, until only stars are left.
    The smallest ones are aggregated and joined back, so that Spark can split
    the links of an id that has very many.
    """
    links = links.select("a", "b").checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = links.join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b")).filter("a < b").distinct()
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("doc"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
        before = now


def near_duplicates(docs: DataFrame, params: DuplicateParams = DuplicateParams()) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links reach, the document
    itself included; ``kept`` marks the row's document if it has that id.
    Texts that are null or have no words are linked with nothing. Rows with the
    same doc_id and text share their result; a null doc_id is never linked and
    has a null component. Columns of ``docs`` other than doc_id and text are
    not read.
    """
    shared_dir(docs.sparkSession)
    all_signed = signed(docs, params).checkpoint()
    classes = all_signed.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("short").alias("short"))
    classes = classes.checkpoint()

    buckets = classes.select("doc", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = buckets.join(shared, "bucket").withColumn("parts", F.ceil(F.col("n") / params.block)).withColumn("part", F.pmod(F.xxhash64("doc"), "parts")).drop("n").checkpoint()
    close = members.select("doc").distinct()
    short = classes.select("doc", "short").join(close, "doc", "left_semi").checkpoint()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(classes.join(close, "doc", "left_semi").select("doc", "set_key"), "doc")

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [x.tobytes() for x in shingle_sets(batch.column("text"), params.shingle)]
            right = [xxhash.xxh3_128_digest(x) == key for x, key in zip(found, batch.column("set_key").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, pa.binary())], ["doc", "shingles"]).filter(pa.array(right))

    sets = texts.mapInArrow(gather, "doc bigint, shingles binary").dropDuplicates(["doc"]).checkpoint()

    first = linked(members.join(short, "doc"), ["bucket", "part"], pivot_links, params).checkpoint()
    links = confirmed(first, sets, params).checkpoint()
    placed = members.join(components(links), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    uneven = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).filter("low < high and n > 2")
    apart = placed.join(uneven, "bucket", "left_semi").select("doc", "component").distinct().checkpoint()
    tokens = in_blocks(rare_parts(apart.join(short, "doc"), params).checkpoint(), "token", F.lit(1), params.block)
    meeting = components(linked(tokens.join(short, "doc"), ["token", "p", "q"], likely_links, params)).withColumnRenamed("component", "meeting")
    weight = 1 + F.octet_length("shingles") / 8 * params.block / params.block_shingles
    facing = meeting.join(apart, "doc").join(sets.select("doc", weight.alias("weight")), "doc").checkpoint()
    blocks = in_blocks(facing, "meeting", F.col("weight"), params.block)
    rest = linked(blocks.join(short, "doc").join(sets, "doc"), ["meeting", "p", "q"], cross_links, params)
    links = links.union(rest)

    of_class = classes.select("set_key", "doc").join(components(links), "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        all_signed.select("doc_id", "n_shingles", "set_key")
        .join(of_class, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )
