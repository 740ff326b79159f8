"""Exact search for the highest inner products with an M-tree of paged metric nodes.

Inner products obey no triangle inequality, distances do. One more component
brings all vectors to the same length, and none is added to queries; then the
nearest vectors are those with the highest inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traintrack.llm.texts import per_batch, stored
from traintrack.llm.vectors import matrix, read_embeddings, whole_vectors
from traintrack.operators.joins import growing

SCALE = 256
BEST = 5
QUERY_STEP = 50
# The root has at most so many routing vectors, drawn from the table; a node at most about so many vectors, a page half as many at least.
ROUTING_VECTORS = 2048
NODE_ROWS = 8192
PAGE_ROWS = 128
QUERIES_AT_ONCE = 1024
NODE_SCHEMA = "region long, ids binary, x binary, starts binary, routing binary, radius binary, to_node binary, to_page binary"


@dataclass
class Space:
    """The common squared length of all vectors; distances in it allow for rounding errors by ``slack``."""

    length: int

    @property
    def slack(self) -> float:
        return 1e-6 * np.sqrt(self.length)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the common length."""
        return np.column_stack([x, np.sqrt(np.maximum(self.length - np.square(x.astype(float)).sum(axis=1), 0))]).astype(float)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances between the rows of two matrices."""
        squares = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * (a @ b.T)
        return np.sqrt(np.maximum(squares, 0))

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How far from each query a vector with at least the given score can be."""
        squares = np.square(queries.astype(float)).sum(axis=1) + self.length - 2 * scores
        return np.sqrt(np.maximum(squares, 0)) + self.slack

    def scores(self, queries: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Exact inner products; floating point holds them up to 2^53."""
        if self.length < 1 << 52:
            return (queries.astype(float) @ x.T.astype(float)).astype(np.int64)
        return queries @ x.T


def _pages(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers by page: halves split between two far apart vectors until they fit."""
    todo, pages = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= PAGE_ROWS:
            pages.append(rows)
            continue
        own = points[rows]
        one = own[np.argmin(own @ own[0])]
        other = own[np.argmin(own @ one)]
        order = np.argsort(own @ (one - other), kind="stable")
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return pages


def node_of(region: int, ids: np.ndarray, x: np.ndarray, space: Space) -> dict:
    """A node: its vectors in pages, each with a routing vector, a covering radius and the distance to the node's own centre.

    The first routing vector is the node's centre. Vectors stand in their page by distance to its routing vector.
    """
    points = space.lifted(x)
    order, starts, routing, radius, to_page = [], [0], [], [], []
    for rows in _pages(points):
        centre = rows[np.argmax(points[rows] @ points[rows].mean(axis=0))]
        away = space.between(points[rows], points[centre : centre + 1])[:, 0]
        nearest = np.argsort(away, kind="stable")
        order.append(rows[nearest])
        to_page.append(away[nearest])
        routing.append(points[centre])
        radius.append(away.max())
        starts.append(starts[-1] + len(rows))
    order, routing = np.concatenate(order), np.array(routing)
    packed = {
        "ids": ids[order], "x": x[order], "starts": np.array(starts), "routing": routing, "radius": np.array(radius),
        "to_node": space.between(routing, routing[:1])[:, 0], "to_page": np.concatenate(to_page),
    }
    return {"region": region, **{name: np.ascontiguousarray(values).tobytes() for name, values in packed.items()}}


class Node:
    """A stored node, opened for searching."""

    def __init__(self, row: dict, space: Space):
        whole = {n: np.frombuffer(row[n], np.int64) for n in ("ids", "x", "starts")}
        self.space, self.ids, self.starts = space, whole["ids"], whole["starts"]
        self.x = whole["x"].reshape(len(self.ids), -1)
        self.radius, self.to_node, self.to_page = (np.frombuffer(row[n], float) for n in ("radius", "to_node", "to_page"))
        self.routing = np.frombuffer(row["routing"], float).reshape(len(self.radius), -1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query_id, vec_id, score) of the best vectors here for each query, among those with at least the score ``least``.

        Every query takes its pages from the most promising on, until none can hold a
        better vector. Stored distances rule out pages before their routing vectors are
        compared, and vectors before their products are computed.
        """
        space, n = self.space, len(queries)
        points = np.column_stack([queries, np.zeros(n)]).astype(float)
        found = np.full((n, BEST), np.iinfo(np.int64).min)
        names = np.full((n, BEST), np.iinfo(np.int64).max)
        reach = space.reach(queries, least)
        low = np.abs(space.between(points, self.routing[:1]) - self.to_node) - self.radius
        near = np.full(low.shape, np.inf)
        open_pages = np.flatnonzero((low <= reach[:, None]).any(axis=0))
        near[:, open_pages] = space.between(points, self.routing[open_pages])
        low = np.maximum(low, near - self.radius)
        turns = np.argsort(low, axis=1, kind="stable")
        for turn in turns.T:
            active = np.flatnonzero(low[np.arange(n), turn] <= reach)
            if not len(active):
                break
            by_page = active[np.argsort(turn[active], kind="stable")]
            for rows in np.split(by_page, np.flatnonzero(np.diff(turn[by_page])) + 1):
                page = turn[rows[0]]
                first, last = self.starts[page], self.starts[page + 1]
                away = self.to_page[first:last]
                lowest, highest = (near[rows, page] - reach[rows]).min(), (near[rows, page] + reach[rows]).max()
                first, last = first + np.searchsorted(away, lowest), first + np.searchsorted(away, highest, "right")
                if first == last:
                    continue
                scores = space.scores(queries[rows], self.x[first:last])
                ids = self.ids[first:last]
                useful = (scores >= np.maximum(found[rows, -1], least[rows])[:, None]) & (ids != query_ids[rows, None])
                some = useful.any(axis=1)
                if not some.any():
                    continue
                rows, columns = rows[some], useful[some].any(axis=0)
                scores = np.where(useful[some], scores[some], np.iinfo(np.int64).min)[:, columns]
                every = np.concatenate([found[rows], scores], axis=1)
                named = np.concatenate([names[rows], np.where(useful[some][:, columns], ids[columns], np.iinfo(np.int64).max)], axis=1)
                best = np.lexsort((named, -every.astype(float) if space.length < 1 << 52 else ~every), axis=1)[:, :BEST]
                found[rows], names[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(named, best, 1)
                full = names[rows, -1] != np.iinfo(np.int64).max
                reach[rows[full]] = space.reach(queries[rows[full]], np.maximum(found[rows[full], -1], least[rows[full]]))
        real = names != np.iinfo(np.int64).max
        return np.repeat(query_ids, real.sum(axis=1)), names[real], found[real]


def _search_nodes(nodes: DataFrame, asked: DataFrame, space: Space, n_queries: int) -> DataFrame:
    """Runs ``asked(region, query_id, query, least)`` against all nodes of their regions, in blocks of queries."""
    blocks = max(1, -(-n_queries // QUERIES_AT_ONCE))
    listed = asked.groupBy("region", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("query_id", "query", "least")).alias("queries")
    )

    def prepare():
        def step(batch: pa.RecordBatch) -> dict:
            out = []
            queries = batch["queries"]
            for i, row in enumerate(batch.drop_columns(["queries"]).to_pylist()):
                block = pa.StructArray.from_arrays(queries.slice(i, 1).flatten().flatten(), ["query_id", "query", "least"])
                out.append(Node(row, space).search(
                    block.field("query_id").to_numpy(), matrix(block.field("query")), block.field("least").to_numpy()
                ))
            return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)), strict=True))

        return step

    together = nodes.join(growing(listed.drop("block")), "region").drop("region")
    return per_batch(together, prepare, "query_id long, vec_id long, score long", 1)


def _best(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)


def highest_products(embeddings: DataFrame, query_step: int = QUERY_STEP) -> DataFrame:
    """(query_id, rank, vec_id, score): the vectors with the highest inner products for each query, ties to the smaller id.

    Components are whole numbers (see ``whole_vectors``, which also says which rows are
    left out). Queries are the rows whose id is divisible by ``query_step``; of rows that
    share such an id, the greatest vector asks. All rows with another id answer, each
    one by itself. Fewer than the asked number of others give fewer rows, and an empty
    table none. Products over 64 bits stop the job.

    The tree's root routes each vector to the nearest of a bounded number of
    vectors; the regions are cut into nodes of a bounded size. Queries search their own region
    first, and then only those others that can hold a better vector.
    """
    points = stored(whole_vectors(embeddings, SCALE), "metric_tree")
    square = F.aggregate("x", F.lit(0).cast("bigint"), lambda total, c: total + c * c)
    n, length = points.agg(F.count(F.lit(1)), F.max(square)).first()
    if not n:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space = Space(length + 1)
    wanted = min(ROUTING_VECTORS, -(-n // NODE_ROWS))
    # Stored first: collecting a limit directly would send the driver that many vectors from every task.
    drawn = stored(points.orderBy(F.xxhash64("vec_id"), "x").limit(wanted), "metric_tree").orderBy(F.xxhash64("vec_id"), "x")
    routing = space.lifted(np.array([r.x for r in drawn.collect()], np.int64).reshape(wanted, -1))

    def place():
        def step(batch: pa.RecordBatch) -> dict:
            away = space.between(space.lifted(matrix(batch["x"])), routing)
            region = away.argmin(axis=1)
            return {"vec_id": batch["vec_id"], "x": batch["x"], "region": region, "away": away[np.arange(len(away)), region]}

        return step

    placed = stored(per_batch(points, place, "vec_id long, x array<long>, region long, away double"), "metric_tree")
    regions = {r.region: r for r in placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()}
    shares = F.element_at(F.create_map(*(F.lit(v).cast("long") for r in regions.values() for v in (r.region, -(-r.n // NODE_ROWS)))), F.col("region"))

    def build(key, rows):
        rows = rows.combine_chunks()
        x = matrix(rows["x"].chunk(0))
        return pa.Table.from_pylist([node_of(key[0].as_py(), rows["vec_id"].to_numpy(), x, space)])

    part = F.pmod(F.xxhash64("vec_id", "x"), shares).alias("part")
    nodes = stored(placed.select("region", part, "vec_id", "x").groupBy("region", "part").applyInArrow(build, NODE_SCHEMA), "metric_tree")

    asking = placed.filter(F.col("vec_id") % query_step == 0).groupBy(F.col("vec_id").alias("query_id")).agg(F.max(F.struct("x", "region")).alias("q"))
    asking = stored(asking.select("query_id", F.col("q.x").alias("query"), F.col("q.region").alias("region")), "metric_tree")
    n_queries = asking.count()
    no_limit = F.lit(-length).cast("bigint")
    own = stored(_best(_search_nodes(nodes, asking.withColumn("least", no_limit), space, n_queries)).drop("rank"), "metric_tree")

    limits = own.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == BEST, F.min("score")).alias("least"))
    limited = asking.join(growing(limits), "query_id", "left").withColumn("least", F.coalesce("least", no_limit))
    radii = np.array([regions[i].radius if i in regions else -np.inf for i in range(wanted)])

    def spread():
        def step(batch: pa.RecordBatch) -> dict:
            queries, least = matrix(batch["query"]), batch["least"].to_numpy()
            points = np.column_stack([queries, np.zeros(len(queries))])
            open_regions = space.between(points, routing) - radii <= space.reach(queries, least)[:, None]
            open_regions[np.arange(len(queries)), batch["region"].to_numpy()] = False
            row, region = np.nonzero(open_regions)
            return {"region": region, **{c: batch[c].take(pa.array(row)) for c in ("query_id", "query", "least")}}

        return step

    others = per_batch(limited, spread, "region long, query_id long, query array<long>, least long")
    found = own.unionByName(_search_nodes(nodes, others, space, n_queries))
    return _best(found).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector in the ``embeddings`` table."""
    return highest_products(read_embeddings(spark, source_dir))
