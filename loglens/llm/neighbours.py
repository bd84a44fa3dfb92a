"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector keeps a list of its nearest others found so far.  A round of
NN-descent introduces all vectors on one list, and those that list it, to each
other, since a neighbour of a neighbour is likely a neighbour.  The first lists
come from comparing vectors that lie next to each other in a few rough orders;
one order alone would leave stretches of vectors without links between them.

A search starts at the query's own place in the graph.  It looks at the
neighbours of its ``SEARCH_WIDTH`` best vectors so far, keeps the best, and
ends when it has looked at the neighbours of all it keeps.  All
queries take each step together, in one job.  ``BLOCK`` of them share rows: the
visitors of a vector are the bits of a few integers, so that a vector which all
queries visit is still one row for each block.

Equal vectors are one vertex of the graph, whose copies come back at the end:
however many there are, only the smallest ids can be among a query's nearest.
Vectors keep the precision in which they are stored, so neither one huge
component nor many vectors that hardly differ blur the distances of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.sql.window import Window

from loglens.llm.workers import ship_package, stored

#: Nearest vectors that each vector keeps, and those a round introduces to each other.
LISTED, INTRODUCED = 16, 28
ORDERS, ROUNDS = 3, 5
SEARCH_WIDTH = 1000
BLOCK = 1024
_PIECE = 1 << 15  # vectors that a task compares with a block of queries at a time
_NEIGHBOURHOOD = 400  # vectors compared with each other for the first lists
_CHECKED = 4  # times as many results are compared exactly as are returned, and all that tie with the last
_TIE = 1 + 1e-6  # distances within this factor may be equal
_CLOSE = 1e-8  # share of a vector's square below which products say too little about a distance
_AT_ONCE = 1 << 16  # close pairs that are compared at a time


def _batches(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Maps Arrow batches to columns."""
    ship_package(df.sparkSession)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in compute(batch)], names)

    return df.mapInArrow(run, schema)


def _matrix(codes: list[bytes], precision: str) -> np.ndarray:
    """Vectors stored as bytes, one in each row."""
    return np.frombuffer(b"".join(codes), precision).reshape(len(codes), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two matrices, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    own = (a * a).sum(1)[:, None]
    squares = a @ b.T
    squares *= -2
    squares += own
    squares += (b * b).sum(1)
    i, j = np.nonzero(squares < _CLOSE * own)
    for at in range(0, len(i), _AT_ONCE):
        p, q = i[at : at + _AT_ONCE], j[at : at + _AT_ONCE]
        squares[p, q] = ((a[p] - b[q]) ** 2).sum(1)
    return np.sqrt(squares, out=squares)


def _nearest(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the smallest distance.  Spark applies
    the limit before the shuffle too."""
    order = Window.partitionBy(key).orderBy("distance", *(c for c in ("other", "node") if c in rows.columns and c != key))
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(``id``, ``vector``) of the vectors that take part: not NULL or zero, all
    components finite, and as long as most.  Rows that share an id count as
    one, with the smallest of their vectors."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common.n if common else 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def build_graph(points: DataFrame, precision: str) -> DataFrame:
    """(``node``, ``other``, ``distance``): the nearest others found for every node.
    ``points`` has ``node`` and ``code``, the vector's bytes in that precision."""

    def place(batch: pa.RecordBatch, order: int) -> list:
        vectors = _matrix(batch.column(1).to_pylist(), precision).astype(np.float64)
        sides = np.random.default_rng(order).normal(size=(vectors.shape[1], 12))
        return [batch.column(0), batch.column(1), (vectors @ sides > 0) @ (1 << np.arange(12))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _NEIGHBOURHOOD):
                part = batch.slice(at, _NEIGHBOURHOOD)
                nodes, vectors = part.column(0).to_numpy(), _matrix(part.column(1).to_pylist(), precision)
                count = min(LISTED, len(nodes) - 1)
                distances = _distances(vectors, vectors)
                np.fill_diagonal(distances, np.inf)
                best = np.argsort(distances, axis=1)[:, :count]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(nodes, count)), pa.array(nodes[best].ravel()), pa.array(np.take_along_axis(distances, best, 1).ravel())],
                    ["node", "other", "distance"],
                )

    first = None
    for order in range(ORDERS):
        placed = _batches(points, "node bigint, code binary, side bigint", partial(place, order=order))
        by = "side", F.xxhash64("node", F.lit(order))
        in_order = placed.repartitionByRange(*by).sortWithinPartitions(*by).select("node", "code")
        lists = in_order.mapInArrow(compare, "node bigint, other bigint, distance double")
        first = lists if first is None else first.unionByName(lists)
    graph = stored(_nearest(first.distinct(), "node", LISTED), "graph")
    for _ in range(ROUNDS):
        graph = stored(_introduce(graph, points, precision), "graph")
    return graph


def both_ways(graph: DataFrame) -> DataFrame:
    """The graph's links in both directions, each once."""
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
    return graph.unionByName(back).groupBy("node", "other").agg(F.min("distance").alias("distance"))


def _introduce(graph: DataFrame, points: DataFrame, precision: str) -> DataFrame:
    """One round: everyone whom a node knows, or who knows it, meets the others."""
    known = _nearest(both_ways(graph), "node", INTRODUCED)
    furthest = graph.groupBy("node").agg(F.when(F.count("*") >= LISTED, F.max("distance")).otherwise(float("inf")).alias("furthest"))
    guests = points.join(furthest, "node", "left").select(F.col("node").alias("other"), "code", F.coalesce("furthest", F.lit(float("inf"))).alias("furthest"))
    met = known.join(guests, "other").groupBy("node").agg(F.collect_list(F.struct("other", "code", "furthest")).alias("guests"))

    def compare(batch: pa.RecordBatch) -> list:
        guests = batch.column(0)
        offsets = guests.offsets.to_numpy()
        flat = guests.values
        ids, vectors, furthest = flat.field(0).to_numpy(), _matrix(flat.field(1).to_pylist(), precision), flat.field(2).to_numpy()
        found = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            distances = _distances(vectors[a:b], vectors[a:b])
            np.fill_diagonal(distances, np.inf)
            i, j = np.nonzero(distances < furthest[a:b, None])
            found.append((ids[a + i], ids[a + j], distances[i, j]))
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    closer = _batches(met.select("guests"), "node bigint, other bigint, distance double", compare)
    every = graph.unionByName(closer).groupBy("node", "other").agg(F.min("distance").alias("distance"))
    return _nearest(every, "node", LISTED)


def _search(links: DataFrame, points: DataFrame, queries: DataFrame, precision: str) -> DataFrame:
    """(``query``, ``node``, ``distance``): the best nodes found for every query.

    ``queries`` has ``query``, its number, ``node`` and ``code``.  ``BLOCK``
    numbers in a row are a block.  One step is one job for all blocks.
    """
    words = [f"w{i}" for i in range(BLOCK // 64)]
    most = min(points.count(), BLOCK * SEARCH_WIDTH * LISTED)  # that a block can meet in a step
    pieces = -(-most // _PIECE) or 1
    block, piece = F.expr(f"query div {BLOCK}").alias("block"), F.pmod(F.xxhash64("node"), F.lit(pieces)).alias("piece")

    def measure(arrived: pa.Table, asking: pa.Table) -> pa.Table:
        """Distances from the nodes that a block's queries reach to these queries."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if asking.num_rows:
            numbers, limits = asking["query"].to_numpy(), asking["most"].to_numpy()
            wanted = _matrix(asking["code"].to_pylist(), precision)
            for batch in arrived.to_batches(max_chunksize=4096):
                bits = np.stack([batch[w].to_numpy() for w in words], axis=1).view(np.uint8)
                asked = np.unpackbits(bits, axis=1, bitorder="little")[:, numbers % BLOCK].astype(bool)
                distances = _distances(_matrix(batch["code"].to_pylist(), precision), wanted)
                i, j = np.nonzero(asked & (distances < limits))
                found.append((numbers[j], batch["node"].to_numpy()[i], distances[i, j]))
        return pa.table(dict(zip(["query", "node", "distance"], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    ship_package(points.sparkSession)
    pool = queries.select("query", "node", F.lit(0.0).alias("distance"), F.lit(False).alias("done"))
    while not (open_nodes := pool.where("NOT done")).isEmpty():
        bit = F.expr("shiftleft(1L, CAST(query % 64 AS INT))")
        word = F.expr(f"query % {BLOCK} div 64")
        visitors = open_nodes.groupBy(block, "node").agg(*(F.bit_or(F.when(word == i, bit).otherwise(0)).alias(w) for i, w in enumerate(words)))
        reached = links.join(visitors, "node").groupBy("block", F.col("other").alias("node")).agg(*(F.bit_or(w).alias(w) for w in words))
        arrived = points.join(reached, "node").select("block", piece, "node", "code", *words)

        # A query that keeps enough takes only what is closer; one without open nodes is done.
        furthest = F.when(F.count("*") >= SEARCH_WIDTH, F.max("distance")).otherwise(float("inf"))
        limits = pool.groupBy("query").agg(furthest.alias("most"), F.every("done").alias("ended")).where("NOT ended")
        asking = queries.join(limits, "query").select(block, F.expr(f"explode(sequence(0L, {pieces - 1}L))").alias("piece"), "query", "code", "most")
        together = arrived.groupBy("block", "piece").cogroup(asking.groupBy("block", "piece"))
        new = together.applyInArrow(measure, "query bigint, node bigint, distance double").withColumn("done", F.lit(False))

        every = pool.withColumn("done", F.lit(True)).unionByName(new)
        merged = every.groupBy("query", "node").agg(F.min("distance").alias("distance"), F.max("done").alias("done"))
        pool = stored(_nearest(merged, "query", SEARCH_WIDTH), "pool")
    return pool


def _number(queries: DataFrame) -> DataFrame:
    """``queries`` with ``query``, a number for each.  They are dealt over blocks by
    a hash of ``node``, and numbered within them, so that no task sees them all."""
    parts = max(1, -(-2 * queries.count() // BLOCK))
    part = F.pmod(F.xxhash64("node"), F.lit(parts))
    place = F.row_number().over(Window.partitionBy(part).orderBy("node")) - 1
    placed = queries.withColumn("part", part).withColumn("at", place.cast("bigint"))
    # More than a block of one part go on in blocks after all first ones.
    number = (F.col("part") + F.expr(f"at div {BLOCK}") * parts) * BLOCK + F.col("at") % BLOCK
    return placed.withColumn("query", number).drop("part", "at")


def _to_check(pool: DataFrame, count: int) -> DataFrame:
    """The ``count`` best nodes of each query and all that tie with the last of them."""
    last = _nearest(pool, "query", count).groupBy("query").agg((F.max("distance") * _TIE).alias("last"))
    return pool.join(last, "query").where(F.col("distance") <= F.col("last"))


def euclidean(a: Column, b: Column) -> Column:
    """The distance of two vectors in double precision."""
    squares = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest_vectors(
    vectors: DataFrame, is_query: Callable[[Column], Column], count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest others of every vector whose id ``is_query`` accepts:
    ``query_id``, ``rank`` (from 1), the id and ``score``, the Euclidean distance.

    Ties go to the smaller id.  All others come back where there are fewer.
    See :func:`usable` for vectors that take no part; other columns are left
    behind, and an empty table gives an empty result.
    """
    rows = stored(usable(vectors, id_column, vector_column), "vectors")
    distinct = stored(rows.groupBy("vector").agg(F.min("id").alias("node")), "distinct")
    copies = rows.join(distinct, "vector").select("node", "id", F.lit(0).alias("distance"))
    copies = stored(copies.withColumnRenamed("id", "other"), "copies")
    precision = "f4" if distinct.schema["vector"].dataType.elementType == FloatType() else "f8"

    def encode(batch: pa.RecordBatch) -> list:
        lists = batch.column(1)
        values = lists.flatten().to_numpy().astype(precision).reshape(len(lists), -1)
        return [batch.column(0), pa.array([v.tobytes() for v in values], pa.binary())]

    points = stored(_batches(distinct.select("node", "vector"), "node bigint, code binary", encode), "points")
    links = stored(both_ways(build_graph(points, precision)).select("node", "other"), "links")

    asked = copies.where(is_query(F.col("other"))).select("node").distinct()
    numbered = stored(_number(points.join(asked, "node")), "queries")
    best = _to_check(_search(links, points, numbered, precision), _CHECKED * (count + 1))
    found = best.join(numbered.select("query", F.col("node").alias("asked")), "query").select("asked", "node")

    # Of equal vectors only the smallest ids can be among the nearest; one may be the query itself.
    few = _nearest(copies, "node", count + 1).select("node", F.col("other").alias("id"))
    scored = (
        found.join(distinct.select(F.col("node").alias("asked"), F.col("vector").alias("from_vector")), "asked")
        .join(distinct, "node")
        .select("asked", "node", euclidean(F.col("from_vector"), F.col("vector")).alias("score"))
        .join(few, "node")
    )
    queries = copies.where(is_query(F.col("other"))).select(F.col("node").alias("asked"), F.col("other").alias("query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = scored.join(queries, "asked").where(F.col("id") != F.col("query_id")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
