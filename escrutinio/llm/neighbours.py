"""Nearest neighbours by cosine: a graph built by NN-descent, searched greedily.

The graph links every vector to its nearest known ones.  It starts from vectors
that lie close together along a few random directions.  Every round then
compares the neighbours of each vector with each other, since a neighbour's
neighbour is likely to be a neighbour too, and each vector keeps the best; the
rounds end when few links change.  A search walks along the links towards the
query, several vectors at a time.

Rounds run as joins between the links and a table of shortened vectors, one byte
a component.  The scores returned come from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.functions.numbering import number_rows
from escrutinio.session import configure
from escrutinio.sinks import settle

# Links of every vector, and how many that point to it are compared as well.
LINKS = 24
POINTING = 24
# Random directions to sort by before the first round, and neighbours in that order that are compared.
DIRECTIONS = 4
BLOCK = 2048
# The rounds end when a smaller share of the links changes.
SETTLED = 0.05
MAX_ROUNDS = 12
# Best vectors that a search remembers, how many of them it goes on from at once, and where it begins.
BEAM = 256
STEP = 64
ENTRIES = 16

LINK_COLUMNS = "node bigint, near bigint, closeness float"


@dataclass
class NeighbourGraph:
    """``nodes`` (node, vector, length, mark, code): distinct vectors.  ``members`` (node, vec_id): the rows that hold
    them.  ``links`` (node, near): the graph, one row a node."""

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    size: int


def usable_vectors(frame: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector, length, mark`` of the vectors that have a direction: no null or non-finite component, not zero.

    ``mark`` is a hash, which Spark sorts by much faster than by whole vectors.
    """
    vector = F.transform(F.col(vector_column).cast("array<double>"), lambda x: x + 0.0)  # -0.0 becomes 0.0
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = frame.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector")).withColumn("length", length)
    return rows.where("length > 0 AND length < double('Infinity')").withColumn("mark", F.xxhash64("vector"))


def best_links(links: DataFrame, number: int) -> DataFrame:
    """The ``number`` closest of every node's links, each named once; a link found again counts as old."""
    # One shuffle: a node's rows are together for both steps.
    once = links.repartition("node").groupBy("node", "near").agg(F.max("closeness").alias("closeness"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("node").orderBy(F.desc("closeness"), "near")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number).drop("rank")


def shorten(batches: Iterator[pa.RecordBatch], directions: int) -> Iterator[pa.RecordBatch]:
    """Vectors as one byte a component, and their places along random directions."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) / np.array(batch.column(2))[:, None]
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        codes = np.rint(vectors / largest * 127).astype(np.int8)
        random = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], directions * 12))
        sides = (vectors @ random > 0).reshape(len(vectors), directions, 12) @ (1 << np.arange(12))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(list(sides.astype(np.int32)))],
            ["node", "code", "sides"],
        )


def directions_of(codes: pa.Array) -> np.ndarray:
    """Shortened vectors, scaled to length 1, one a row."""
    found = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def first_links(batches: Iterator[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
    """Each vector's closest among those of its block; a row holds the lists ``node`` and ``code`` of a block."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch.column(0)[row].values
            nodes, vectors = members.field("node").to_numpy(), directions_of(members.field("code"))
            close = vectors @ vectors.T
            np.fill_diagonal(close, -2)
            k = min(number, len(nodes) - 1)
            if k:
                best = np.argpartition(-close, k - 1, axis=1)[:, :k]
                found = [np.repeat(nodes, k), nodes[best].ravel(), np.take_along_axis(close, best, 1).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "near", "closeness"])


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet at a node; return the pairs that improve on a vector's worst link.

    A row holds the lists ``near, code, worst`` and ``fresh`` of one node's
    neighbours.  Pairs of two old ones were compared before.
    """
    for batch in batches:
        out: list[tuple[np.ndarray, ...]] = []
        groups = batch.column(0)
        sizes = np.diff(groups.offsets.to_numpy())
        members = groups.flatten()
        near, worst = members.field("near").to_numpy(), members.field("worst").to_numpy()
        fresh = members.field("fresh").to_numpy(zero_copy_only=False)
        vectors = directions_of(members.field("code")) if len(members) else np.zeros((0, 1), np.float32)
        at = 0
        for size in sizes.tolist():
            own = slice(at, at + size)
            at += size
            ids, new = near[own], fresh[own]
            close = vectors[own] @ vectors[own].T
            better = (close > worst[own][:, None]) & (new[:, None] | new) & (ids[:, None] != ids)
            a, b = np.nonzero(better)
            out.append((ids[a], ids[b], close[a, b]))
        if out:
            node, other, close = (np.concatenate(x) for x in zip(*out))
            first = np.unique(np.stack([node, other], 1), axis=0, return_index=True)[1]  # pairs can meet at many nodes
            yield pa.RecordBatch.from_arrays([pa.array(x[first]) for x in (node, other, close)], ["node", "near", "closeness"])


def build_graph(vectors: DataFrame, copies: int, links: int = LINKS, max_rounds: int = MAX_ROUNDS) -> NeighbourGraph:
    """The graph over ``vectors`` (see ``usable_vectors``), all of one dimension.

    Equal vectors are one node, which knows the ``copies`` smallest ids that hold
    it: of equally near rows, only those can be among the nearest.
    """
    same = Window.partitionBy("mark", "vector").orderBy("vec_id")
    few = vectors.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= copies).distinct()
    few = settle(few.withColumn("node", F.first("vec_id").over(same)), "vectors")
    distinct = few.where("copy = 1").select("node", "vector", "length", "mark")
    codes = settle(
        distinct.mapInArrow(lambda batches: shorten(batches, DIRECTIONS), "node bigint, code binary, sides array<int>"), "codes"
    )
    size = codes.count()

    found = None
    for direction in range(DIRECTIONS if size > BLOCK else 1):
        order = [F.col("sides")[direction], F.xxhash64("node")]
        beside = number_rows(codes, order, "place").groupBy(F.floor((F.col("place") - 1) / BLOCK).alias("block"))
        blocks = beside.agg(F.collect_list(F.struct("node", "code")).alias("members")).select("members")
        part = blocks.mapInArrow(lambda batches: first_links(batches, links), LINK_COLUMNS)
        found = part if found is None else found.unionByName(part)
    known = settle(best_links(found.withColumn("fresh", F.lit(True)), links), "links")

    for _ in range(max_rounds):
        if known.where("fresh").count() <= SETTLED * links * size:
            break
        # A vector with links to spare takes any new one.
        worst = known.groupBy("node").agg(F.when(F.count("*") >= links, F.min("closeness")).otherwise(-2).cast("float").alias("worst"))
        carried = codes.select("node", "code").join(worst, "node", "left").fillna(-2, ["worst"])
        latest = Window.partitionBy("near").orderBy(F.desc("fresh"), F.xxhash64("node"))
        pointing = known.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= POINTING)
        meeting = known.select(F.col("node").alias("at"), F.col("near").alias("node"), "fresh").unionByName(
            pointing.select(F.col("near").alias("at"), "node", "fresh")
        )
        groups = meeting.join(carried, "node").groupBy("at").agg(
            F.collect_list(F.struct(F.col("node").alias("near"), "code", "worst", "fresh")).alias("members")
        )
        better = groups.where(F.exists("members", lambda m: m["fresh"])).select("members").mapInArrow(compare_neighbours, LINK_COLUMNS)
        known = settle(
            best_links(known.withColumn("fresh", F.lit(False)).unionByName(better.withColumn("fresh", F.lit(True))), links), "links"
        )
    graph = settle(known.groupBy("node").agg(F.collect_list("near").alias("near")), "graph")
    return NeighbourGraph(distinct.join(codes.select("node", "code"), "node"), few.select("node", "vec_id"), graph, size)


def walk(batches: Iterator[pa.RecordBatch], beam: int, step: int) -> Iterator[pa.RecordBatch]:
    """Score the vectors just reached and choose where each query goes on.

    A row holds the query, its shortened vector, the best nodes so far, how close
    they are and whether the search went on from them, and the nodes just reached.
    """
    for batch in batches:
        rows = []
        for row in range(batch.num_rows):
            query, code, best, close, done = (column[row].as_py() for column in batch.columns[:5])
            nodes, closeness, past = np.array(best, np.int64), np.array(close, np.float32), np.array(done, bool)
            reached = batch.column(5)[row].values
            if reached is not None:
                ids = reached.field("node").to_numpy()
                scores = directions_of(reached.field("code")) @ directions_of(pa.array([code]))[0]
                new = ~np.isin(ids, nodes)
                nodes = np.concatenate([nodes, ids[new]])
                closeness = np.concatenate([closeness, scores[new]])
                past = np.concatenate([past, np.zeros(int(new.sum()), bool)])
            order = np.lexsort((nodes, -closeness))[:beam]
            nodes, closeness, past = nodes[order], closeness[order], past[order]
            onward = np.flatnonzero(~past)[:step]
            past[onward] = True
            rows.append((query, code, nodes.tolist(), closeness.tolist(), past.tolist(), nodes[onward].tolist()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), WALK_TYPES)], WALK_NAMES)


WALK_NAMES = ["query", "code", "best", "close", "done", "onward"]
WALK_TYPES = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.bool_()), pa.list_(pa.int64())]
WALK_COLUMNS = "query bigint, code binary, best array<bigint>, close array<float>, done array<boolean>, onward array<bigint>"


def greedy_search(graph: NeighbourGraph, queries: DataFrame, wanted: int, beam: int = BEAM, step: int = STEP) -> DataFrame:
    """``query, node``: the ``wanted`` nodes nearest to each of ``queries``, by shortened vectors.

    Every search begins at the same few nodes and, when the graph holds the
    query's own vector, there too.  It goes on from the best nodes found until
    none of the ``beam`` best is left to go on from.
    """
    codes = graph.nodes.select("node", "code")
    entries = [row.node for row in graph.links.select("node").orderBy(F.xxhash64("node")).limit(ENTRIES).collect()]
    everywhere = queries.select(F.col("vec_id").alias("query"), F.explode(F.array(*map(F.lit, entries)).cast("array<bigint>")).alias("node"))
    at_home = queries.join(graph.nodes.select("node", "vector", "mark"), ["mark", "vector"]).select(F.col("vec_id").alias("query"), "node")
    reached = everywhere.unionByName(at_home)
    nothing = [F.array().cast(kind).alias(name) for name, kind in (("best", "array<bigint>"), ("close", "array<float>"), ("done", "array<boolean>"))]
    coded = queries.mapInArrow(lambda batches: shorten(batches, 1), "query bigint, code binary, sides array<int>")
    state = coded.select("query", "code", *nothing)
    while True:
        found = reached.distinct().join(codes, "node").groupBy("query").agg(F.collect_list(F.struct("node", "code")).alias("reached"))
        rows = state.join(found, "query", "left").select("query", "code", "best", "close", "done", "reached")
        state = settle(rows.mapInArrow(lambda batches: walk(batches, beam, step), WALK_COLUMNS), "walk")
        onward = state.select("query", F.explode("onward").alias("node"))
        if not onward.limit(1).count():
            return state.select("query", F.explode(F.slice("best", 1, wanted)).alias("node"))
        reached = onward.join(graph.links, "node").select("query", F.explode("near").alias("node"))


def cosine() -> Column:
    """Cosine of the columns ``vector`` and ``other``, whose lengths are ``length`` and ``other_length``."""
    products = F.zip_with("vector", "other", lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (F.col("length") * F.col("other_length"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each of ``queries``, nearest first.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id.  A row is no neighbour of a query
    with its own id.  Vectors that are null or zero, hold null or non-finite
    components, or have another number of components than most, take no part.
    The search is approximate: it can miss a neighbour, but every score is exact.
    """
    configure(vectors.sparkSession)
    usable = usable_vectors(vectors, id_column, vector_column)
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    one_size = F.size("vector") == (common.n if common else 0)
    asked = usable_vectors(queries, id_column, vector_column).where(one_size).groupBy("vec_id")
    asked = settle(asked.agg(F.min(F.struct("vector", "length", "mark")).alias("v")).select("vec_id", "v.*"), "queries")
    graph = build_graph(usable.where(one_size), k + 1)

    # More than k, since shortened vectors can swap near neighbours.
    found = greedy_search(graph, asked, wanted=10 * k)
    others = graph.nodes.select("node", F.col("vector").alias("other"), F.col("length").alias("other_length"))
    scored = found.join(others, "node").join(asked.withColumnRenamed("vec_id", "query"), "query").select("query", "node", cosine().alias("score"))
    rows = scored.join(graph.members, "node").where("vec_id <> query").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
