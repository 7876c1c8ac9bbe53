"""Approximate nearest neighbours: NN-descent and greedy graph search.

The graph links every distinct vector to near ones. It starts from blocks of
vectors on the same sides of random planes. Each round of NN-descent then
joins the neighbours of each vector with each other, because neighbours of
neighbours are likely neighbours. A search walks from vector to nearer vector,
for all queries at once, one Spark join a step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.text import merged, whole_groups
from aeroframe.session import shared_dir

LINKS = "a bigint, b bigint, d float"


@dataclass(frozen=True)
class GraphParams:
    """Size of the graph and effort of its construction and search."""

    links: int = 20  # of each vector
    trees: int = 5  # sets of random planes
    planes: int = 16
    block: int = 1_000
    rounds: int = 3
    offers: int = 3  # better neighbours that one meeting can offer a vector
    beam: int = 200  # nearest vectors that a search follows
    entries: int = 16  # vectors where every search also starts


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Columns id and v of the vectors that take part.

    Leaves out null and zero vectors and those with null or non-finite components.
    """
    v = F.col("v")
    sound = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).filter(sound & F.col("id").isNotNull())


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Rows of a binary column as vectors."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def shortened(rows: np.ndarray, unit: float) -> np.ndarray:
    """Rows as bytes: the largest component in ``unit``, then all components divided by it in half precision.

    With its own scale a vector keeps its precision whatever the others' sizes.
    Scales end where squares would leave single precision.
    """
    largest = np.abs(rows).max(1, initial=0, keepdims=True)
    with np.errstate(over="ignore"):
        scale = np.clip(largest / unit, 1e-15, 1e15).astype(np.float32)
    return np.hstack([scale.view(np.uint8), (rows / largest).astype(np.float16).view(np.uint8)])


def short_rows(column: pa.Array) -> np.ndarray:
    """Vectors of a column of ``shortened`` rows."""
    raw = matrix(column, np.uint8)
    return np.ascontiguousarray(raw[:, 4:]).view(np.float16).astype(np.float32) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def with_bytes(nodes: DataFrame, unit: float) -> DataFrame:
    """Vectors as bytes: ``exact`` in double precision and ``short`` as ``shortened`` makes them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("v").to_pylist(), np.float64).reshape(batch.num_rows, -1)
            columns = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (rows, shortened(rows, unit))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["node", "exact", "short"])

    return nodes.select("id", "v").mapInArrow(run, "node bigint, exact binary, short binary")


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``left`` to all rows of ``right``."""
    return np.maximum(0, (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T)


def nearest(node: np.ndarray, rows: np.ndarray, within: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector, up to ``most`` others of the group nearer than ``within``."""
    d = squared(rows, rows)
    d[node[:, None] == node] = np.inf
    most = min(most, len(node))
    near = np.argpartition(d, most - 1, axis=1)[:, :most]
    d = np.take_along_axis(d, near, 1)
    a, at = np.nonzero(d < within[:, None])
    return node[a], node[near[a, at]], d[a, at]


def link_batch(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b, d = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(d.astype(np.float32))], ["a", "b", "d"])


def best_links(links: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest distinct neighbours of each vector."""
    order = Window.partitionBy("a").orderBy("d", "b")
    return links.groupBy("a", "b").agg(F.min("d").alias("d")).withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).drop("n")


def block_links(nodes: DataFrame, params: GraphParams) -> DataFrame:
    """First links: sorted by their sides of random planes, vectors meet in blocks.

    A plane lies halfway between two vectors of a small sample.
    """
    wanted = 2 * params.trees * params.planes
    sample = short_rows(nodes.orderBy(F.xxhash64("node")).limit(wanted).select("short").toArrow().column("short").combine_chunks())
    sample = np.resize(sample, (wanted, sample.shape[1]))
    one, other = sample[::2], sample[1::2]
    across, middle = (one - other).T, ((one**2).sum(1) - (other**2).sum(1)) / 2

    def sides(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = (short_rows(batch.column("short")) @ across > middle).reshape(batch.num_rows, params.trees, params.planes)
            code = above @ (1 << np.arange(params.planes)[::-1])
            for tree in range(params.trees):
                place = pa.array((tree << params.planes) + code[:, tree].astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("short"), place], ["node", "short", "place"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches, params.block):
            node, rows = batch.column("node").to_numpy(), short_rows(batch.column("short"))
            for start in range(0, len(node), params.block):
                own = slice(start, start + params.block)
                yield link_batch([nearest(node[own], rows[own], np.full(len(node[own]), np.inf), params.links)])

    placed = nodes.select("node", "short").mapInArrow(sides, "node bigint, short binary, place bigint")
    ordered = placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
    return best_links(ordered.select("node", "short").mapInArrow(meet, LINKS), params.links)


def both_ways(links: DataFrame, most: int) -> DataFrame:
    """Each vector with its neighbours and up to ``most`` of those it is a neighbour of."""
    order = Window.partitionBy("b").orderBy(F.xxhash64("a"))
    back = links.select("a", "b").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most)
    return links.select("a", "b").union(back.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def descend(links: DataFrame, nodes: DataFrame, params: GraphParams) -> DataFrame:
    """One round of NN-descent: the neighbours of each vector meet and keep who is nearer."""
    reach = links.groupBy("a").agg(F.when(F.count("*") >= params.links, F.max("d")).otherwise(float("inf")).alias("reach")).withColumnRenamed("a", "node")
    guests = both_ways(links, params.links).select(F.col("a").alias("host"), F.col("b").alias("node"))
    meetings = guests.join(nodes.select("node", "short").join(reach, "node"), "node").repartition("host").sortWithinPartitions("host", "node")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["host"]):
            node, reach = table.column("node").to_numpy(), table.column("reach").to_numpy()
            rows = short_rows(table.column("short").combine_chunks())
            yield link_batch([nearest(node[a:b], rows[a:b], reach[a:b], params.offers) for a, b in zip(starts, [*starts[1:], len(node)], strict=True)])

    return best_links(links.union(meetings.mapInArrow(meet, LINKS)), params.links)


def distances(pairs: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the exact distance ``d`` to pairs of query and node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = np.sqrt(((matrix(batch.column("exact"), np.float64) - matrix(batch.column("wanted"), np.float64)) ** 2).sum(1)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(d)], ["query", "node", "d"])

    joined = pairs.join(nodes.select("node", "exact"), "node").join(queries.select("query", F.col("exact").alias("wanted")), "query")
    return joined.select("query", "node", "exact", "wanted").mapInArrow(run, "query bigint, node bigint, d double")


def search(queries: DataFrame, links: DataFrame, nodes: DataFrame, params: GraphParams) -> DataFrame:
    """The nearest vectors found for each query: columns query, node and d.

    ``queries`` have columns query and exact. A query that is itself a vector
    of the graph starts there. Each step looks at the neighbours of all
    vectors in the beam whose neighbours it has not seen, until there are none.
    """
    around = both_ways(links, params.links).groupBy("a").agg(F.collect_list("b").alias("next")).withColumnRenamed("a", "node").checkpoint()
    entries = [row["node"] for row in nodes.select("node").orderBy(F.xxhash64("node")).limit(params.entries).collect()]
    order = Window.partitionBy("query").orderBy("d", "node")
    nearest_first = lambda found: found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= params.beam).drop("n")
    start = F.array_distinct(F.concat(F.array("query"), F.array(*map(F.lit, entries)).cast("array<bigint>")))
    found = distances(queries.select("query", F.explode(start).alias("node")), nodes, queries)
    beam = nearest_first(found.withColumn("step", F.lit(0))).checkpoint()
    seen = beam.select("query", "node")
    for step in count(1):
        ahead = beam.filter(F.col("step") == step - 1).join(around, "node").select("query", F.explode("next").alias("node")).distinct()
        new = distances(ahead.join(seen, ["query", "node"], "left_anti"), nodes, queries).withColumn("step", F.lit(step)).checkpoint()
        seen = seen.union(new.select("query", "node"))
        if step % 8 == 0:  # keeps the plans of long searches short
            seen = seen.checkpoint()
        beam = nearest_first(beam.union(new)).checkpoint()
        if beam.filter(F.col("step") == step).isEmpty():
            break
    return beam.select("query", "node", "d")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", params: GraphParams = GraphParams()) -> DataFrame:
    """The ``count`` nearest other rows of each row for which ``is_query`` holds.

    ``is_query`` reads the column id. Columns: query_id, rank (from 1), vec_id
    and score, the Euclidean distance in double precision; ties go to the
    smaller vec_id. Equal vectors are one vector of the graph, of which the
    first ids stand for all. Vectors that cannot be compared take no part, and
    vectors of different lengths are searched apart.
    """
    shared_dir(vectors.sparkSession)
    rows = usable(vectors, id_column, vector_column)
    lengths = sorted(row["n"] for row in rows.select(F.size("v").alias("n")).distinct().collect())
    return reduce(DataFrame.union, [nearest_of_length(rows.filter(F.size("v") == n), is_query, count, params) for n in lengths or [0]])


def nearest_of_length(rows: DataFrame, is_query: Column, count: int, params: GraphParams) -> DataFrame:
    """``nearest_neighbours`` for columns id and v with vectors of one length."""
    same = Window.partitionBy("v").orderBy("id")
    copies = rows.dropDuplicates(["id", "v"]).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= count + 1).checkpoint()
    firsts = copies.filter("n = 1")
    usual = firsts.agg(F.percentile_approx(F.array_max(F.transform("v", F.abs)), 0.5)).first()[0]
    nodes = with_bytes(firsts, usual or 1.0).checkpoint()
    if usual is None:
        empty = "cast(null as bigint) query_id, cast(null as int) rank, cast(null as bigint) vec_id, cast(null as double) score"
        return nodes.selectExpr(*empty.split(", "))
    links = block_links(nodes, params).checkpoint()
    for _ in range(params.rounds):
        links = descend(links, nodes, params).checkpoint()

    first_of = firsts.select("v", F.col("id").alias("node"))
    asked = rows.filter(is_query).join(first_of, "v").select(F.col("id").alias("query_id"), F.col("node").alias("query")).distinct().checkpoint()
    queries = nodes.join(asked.select(F.col("query").alias("node")).distinct(), "node").select(F.col("node").alias("query"), "exact")
    found = search(queries, links, nodes, params)

    members = copies.select("id", "v").join(first_of, "v").select("node", F.col("id").alias("vec_id"))
    by_rank = Window.partitionBy("query").orderBy("d", "vec_id")
    rows_found = found.join(members, "node").withColumn("n", F.row_number().over(by_rank)).filter(F.col("n") <= count + 1)
    own_order = Window.partitionBy("query_id").orderBy("d", "vec_id")
    others = asked.join(rows_found, "query").filter("vec_id != query_id").withColumn("rank", F.row_number().over(own_order))
    return others.filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", F.col("d").alias("score"))
