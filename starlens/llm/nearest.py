"""Nearest neighbours by inner product, found along several space-filling curves.

Vectors are projected onto a few directions, and a Hilbert curve through these
puts them in an order in which neighbours tend to stay near each other.  What one
curve tears apart another keeps together, so there are several, each with its own
directions and its grid shifted.  Spark sorts the table along each curve by key
ranges and cuts it into blocks.  A query is compared with the blocks around its
own place on every curve, and what it finds there is merged.

How many blocks that takes depends on the data: few if they form clusters, most of
the table if they have no structure at all.  It is measured: some queries are
compared with every vector, and the window is as wide as it takes to find the
wanted share of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm import vectors as vec
from starlens.session import shared_dir

CURVES, DIRECTIONS, BITS = 4, 4, 15
# Vectors that the directions and the grid are fitted to, and queries that the window is fitted to.
FITTED, TESTED = 4096, 256
BLOCK = 4096
# Neighbouring full blocks that are compared in one task, so that few rows leave it for each query.
GATHERED = 16
# Queries compared at a time: bounds the matrix of scores.
SLICE = 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell, a row of whole numbers below ``2 ** bits``, on the Hilbert curve through all cells."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for row in x:
            far = row & bit > 0
            swap = np.where(far, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(far, below, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = reduce(np.bitwise_xor, (np.where(x[-1] >> level & 1, (1 << level) - 1, 0) for level in range(1, bits)), 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> level & 1
    return key


class Curves:
    """Keys of vectors on each curve, fitted to some of them.

    Vectors get one more component that brings all to the same length, and
    queries a zero: then the nearest in distance have the greatest inner product.
    """

    def __init__(self, fitted: np.ndarray, largest: float):
        rng = np.random.default_rng(1)
        self.unit = largest
        self.length = np.linalg.norm(fitted / largest, axis=1).max() if len(fitted) else 1.0
        lifted = self._lifted(fitted)
        # Mixtures of the vectors themselves lie along the directions in which they spread.
        spread = (lifted - lifted.mean(0)).T
        self.axes = [np.linalg.qr(spread @ rng.normal(size=(len(fitted), DIRECTIONS)))[0] for _ in range(CURVES)]
        self.steps = [np.sort(lifted @ axes, 0) for axes in self.axes]
        self.shifts = rng.random((CURVES, DIRECTIONS))

    def _lifted(self, points: np.ndarray) -> np.ndarray:
        points = points / self.unit
        missing = np.sqrt(np.maximum(0, self.length**2 - (points**2).sum(1)))
        return np.append(points, missing[:, None], 1)

    def keys(self, points: np.ndarray, queries: bool) -> np.ndarray:
        """A row for each curve."""
        if queries:
            lifted = np.append(points * (self.length / np.linalg.norm(points / self.unit, axis=1, keepdims=True) / self.unit), np.zeros((len(points), 1)), 1)
        else:
            lifted = self._lifted(points)
        out = []
        for axes, steps, shift in zip(self.axes, self.steps, self.shifts):
            near, even = lifted @ axes, np.linspace(0, 1, len(steps))
            place = np.stack([np.interp(near[:, i], steps[:, i], even) for i in range(near.shape[1])], 1)
            cells = ((place + shift[: near.shape[1]]) / 2 * (1 << BITS)).astype(np.int64)
            out.append(hilbert_keys(np.minimum(cells, (1 << BITS) - 1), BITS))
        return np.stack(out)


def _first(query: np.ndarray, node: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores of each query, equal ones by node."""
    order = np.lexsort((node, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def best(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` points with the greatest inner product for each query: places of query and point, and the score.

    The product of matrices rounds equal vectors differently by their place, so
    it only rules out what is clearly lower; the scores are summed in one order.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    lengths = np.linalg.norm(points, axis=1).max(initial=0)
    for a in range(0, len(queries), SLICE):
        own = queries[a : a + SLICE]
        rough = own @ points.T
        least = np.partition(rough, max(0, len(points) - k), 1)[:, max(0, len(points) - k)]
        error = 1e-15 * points.shape[1] * lengths * np.linalg.norm(own, axis=1)
        q, p = np.nonzero(rough >= (least - 4 * error)[:, None])
        score = (own[q] * points[p]).sum(1)
        kept = _first(q, ids[p], score, k)
        found.append((a + q[kept], p[kept], score[kept]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _blocks(nodes: DataFrame, curves: Curves) -> DataFrame:
    """``number, curve, ids, points, query_ids, queries``: runs of neighbours on each curve, numbered in order."""
    spark = nodes.sparkSession

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.filter(batch["asks"])
            for part, queries in ((batch, False), (asks, True)):
                for curve, keys in enumerate(curves.keys(vec.matrix(part["vector"]), queries) if part.num_rows else []):
                    n = part.num_rows
                    own = {"curve": pa.array([curve] * n, pa.int32()), "key": pa.array(keys), "asks": pa.array([queries] * n)}
                    yield pa.record_batch(own | {"node": part["node"], "vector": part["vector"]})

    placed = nodes.select("node", "vector", "asks").mapInArrow(place, "curve int, key long, asks boolean, node long, vector array<double>")
    n = max(spark.sparkContext.defaultParallelism, ceil(nodes.count() * CURVES / (8 * BLOCK)))
    placed = placed.repartitionByRange(n, "curve", "key", "node").sortWithinPartitions("curve", "key", "node")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            curve = batch["curve"].to_numpy()
            edges = np.unique(np.concatenate([np.arange(0, len(curve), BLOCK), np.flatnonzero(np.diff(curve)) + 1, [len(curve)]]))
            for a, b in zip(edges, edges[1:]):
                rows = batch.slice(a, b - a)
                body = []
                for asks in (False, True):
                    own = rows.filter(pa.compute.equal(rows["asks"], asks))
                    body += [own["node"].to_numpy().tobytes(), vec.matrix(own["vector"]).tobytes() if own.num_rows else b""]
                row = [[part], [seen], [int(curve[a])], *([piece] for piece in body)]
                kinds = [pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds)], names)
                seen += 1

    names = ["part", "place", "curve", "ids", "points", "query_ids", "queries"]
    packed = placed.mapInArrow(cut, "part int, place int, curve int, ids binary, points binary, query_ids binary, queries binary")
    packed = packed.checkpoint()
    sizes = sorted((r.part, r["count"]) for r in packed.groupBy("part").count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = spark.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "part int, before int")
    number = (F.col("before") + F.col("place")).alias("number")
    return packed.join(F.broadcast(before), "part").select(number, *names[2:])


def _window(nodes: DataFrame, blocks: DataFrame, size: int, k: int, recall: float) -> int:
    """How many blocks to either side of a query hold the share ``recall`` of the ``k`` nearest vectors."""
    tested = nodes.filter("asks").orderBy(F.xxhash64("node"), "node").limit(TESTED).select("node", "vector").toPandas()
    own, queries = tested["node"].to_numpy(np.int64), np.array(tested["vector"].to_list(), float).reshape(-1, size)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 2), np.int64), np.zeros(0)
        for batch in batches:
            ids = batch["node"].to_numpy()
            q, p, score = best(queries, vec.matrix(batch["vector"]), ids, k + 1)
            apart = own[q] != ids[p]
            pairs = np.append(kept[0], np.stack([q, ids[p]], 1)[apart], 0)
            score = np.append(kept[1], score[apart])
            first = _first(pairs[:, 0], pairs[:, 1], score, k)
            kept = pairs[first], score[first]
        yield pa.record_batch({"query": kept[0][:, 0].copy(), "node": kept[0][:, 1].copy(), "score": kept[1]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    true = nodes.select("node", "vector").mapInArrow(nearest, "query long, node long, score double")
    true = true.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).select("query", "node").toPandas()
    if true.empty:
        return 1
    wanted = true["node"].unique()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for column, sought in (("ids", wanted), ("query_ids", own)):
                    ids = np.frombuffer(row[column], np.int64)
                    ids = ids[np.isin(ids, sought)]
                    n = len(ids)
                    yield pa.record_batch(
                        {
                            "curve": pa.array([row["curve"]] * n, pa.int32()),
                            "number": pa.array([row["number"]] * n, pa.int32()),
                            "asks": pa.array([column == "query_ids"] * n, pa.bool_()),
                            "node": pa.array(ids),
                        }
                    )

    places = blocks.select("curve", "number", "ids", "query_ids").mapInArrow(find, "curve int, number int, asks boolean, node long")
    places = places.toPandas()
    at = places[~places["asks"]].pivot(index="node", columns="curve", values="number").loc[true["node"]].to_numpy()
    asked = places[places["asks"]].pivot(index="node", columns="curve", values="number").loc[own[true["query"]]].to_numpy()
    return max(1, int(np.quantile(np.abs(at - asked).min(1), recall, method="higher")))


def _found(blocks: DataFrame, width: int, size: int, k: int) -> DataFrame:
    """``query, node, score``: the nearest vectors in the blocks around each query."""
    number = F.col("number")
    # Of blocks that aren't full, as from many small partitions, more are taken together.
    filled, n = blocks.agg(F.sum(F.length("ids")) / 8, F.count(F.lit(1))).first()
    near = int(max(1, GATHERED * BLOCK * n // max(1, filled)))
    own = F.floor(number / near)
    around = F.explode(F.sequence(F.floor((number - width) / near), F.floor((number + width) / near)))
    asking = blocks.filter(F.length("query_ids") > 0)
    asking = asking.select("curve", own.alias("from"), around.alias("to"), "number", "query_ids", "queries")
    asked = blocks.filter(F.length("ids") > 0)
    asked = asked.select(F.col("curve").alias("curve"), around.alias("from"), own.alias("to"), number.alias("number"), "ids", "points")
    keys = ("curve", "from", "to")

    def compare(asking: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        blocks = [
            (r["number"], np.frombuffer(r["ids"], np.int64), np.frombuffer(r["points"]).reshape(-1, size)) for r in asked.to_pylist()
        ]
        for row in asking.to_pylist():
            asks, queries = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, size)
            found = [out[0]]
            for at, ids, points in blocks:
                if abs(at - row["number"]) <= width:
                    q, p, score = best(queries, points, ids, k)
                    found.append((asks[q], ids[p], score))
            found = [np.concatenate(column) for column in zip(*found)]
            kept = _first(*found, k)
            out.append([column[kept] for column in found])
        return pa.table(dict(zip(("query", "node", "score"), map(np.concatenate, zip(*out)))))

    return asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query long, node long, score double")


def search(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` other rows with the greatest inner product for every row for which ``queries`` is true.

    Reads ``vec_id`` (whole number) and ``embedding`` (array of numbers).
    Returns ``query_id, rank, vec_id, score``, with ``rank`` from 1, equal
    scores in order of ``vec_id``, and scores in double precision.  The search
    is approximate: windows are fitted so that they hold the share ``recall`` of
    the true neighbours of up to 256 queries.  All vectors are searched.

    Rows with a null id, or with a vector that is null, empty or zero or holds
    anything but finite numbers, take no part.  Of rows that share an id, only
    the one with the least vector counts.  Vectors are compared with those of
    their own size.  Equal vectors are compared once, however many there are.
    """
    shared_dir(vectors.sparkSession)
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    rows = vectors.select("vec_id", vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.filter(vec.finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    rows = vec.one_per_id(rows, ("vector", "asks")).checkpoint()
    # A query's own row may be among the copies of a vector, so one more than k is needed.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = rows.withColumn("place", F.row_number().over(copies)).filter(F.col("place") <= k + 1)
    nodes = nodes.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asking = rows.filter("asks").select("vector", F.col("vec_id").alias("query_id"))
    asked = asking.select("vector").distinct().withColumn("asks", F.lit(True))
    nodes = nodes.join(asked, "vector", "left").select(F.col("ids")[0].alias("node"), "vector", "ids", F.coalesce("asks", F.lit(False)).alias("asks"))
    nodes = nodes.checkpoint()
    found = None
    for r in nodes.groupBy(F.size("vector").alias("size")).agg(F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).collect():
        own = nodes.filter(F.size("vector") == r.size)
        fitted = own.orderBy(F.xxhash64("node"), "node").limit(FITTED).select("vector").toPandas()["vector"]
        blocks = _blocks(own, Curves(np.array(fitted.to_list(), float), r.largest))
        some = _found(blocks, _window(own, blocks, r.size, k, recall), r.size, k + 1)
        found = some if found is None else found.unionByName(some)
    if found is None:
        none = rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
        return none.limit(0)

    def first(frame: DataFrame, key: str, by: str, n: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), by)
        return frame.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    nearest = first(found.distinct(), "query", "node", k + 1).drop("rank").join(nodes.select("node", "ids"), "node")
    nearest = first(nearest.select("query", "score", F.explode("ids").alias("vec_id")), "query", "vec_id", k + 1).drop("rank")
    named = asking.join(nodes.select("vector", F.col("node").alias("query")), "vector").select("query_id", "query")
    each = named.join(nearest, "query").filter("query_id != vec_id")
    return first(each, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
