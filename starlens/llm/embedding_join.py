"""Vectors of nearly the same direction, found by an epsilon grid order join.

Vectors of length one with a cosine of at least ``c`` lie within a distance of
``sqrt(2 - 2 c)``, epsilon.  They are turned onto their principal dimensions and
sorted by the cells of a grid of that width, first dimension first.  The sorted
sequence is cut into intervals.  Two intervals are joined by halving them again
and again: parts whose bounding boxes lie further apart than epsilon are skipped,
and small parts are compared vector by vector.

Equal vectors are merged first and count with their number.  Each pair of
intervals that may hold links is a task of its own, so a region as crowded as a
third of the table spreads over many tasks.  A task hands back sums for each
vector and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays
from starlens.operators.graph import connected_components
from starlens.session import shared_dir

# The leading dimensions that make up the grid and the bounding boxes.
LEADING = 16
INTERVAL = 4096
LEAF = 512
# Single precision only rules out what is clearly below the bound.
MARGIN = 1e-4


def _matrix(column) -> np.ndarray:
    """Equally long lists of floats as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, since squares of very large or small components leave the range."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_dimensions(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal dimensions of all ``vector`` columns of this size, from sums over each partition."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            own = np.append(_units(_matrix(batch["vector"])), np.ones((batch.num_rows, 1)), 1)
            total += own.T @ own
        yield pa.record_batch({"place": pa.array(range(total.size)), "value": pa.array(total.ravel())})

    parts = vectors.select("vector").mapInArrow(sums, "place long, value double")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    total = rows["value"].to_numpy().reshape(size + 1, size + 1) if len(rows) else np.zeros((size + 1, size + 1))
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    _, axes = np.linalg.eigh(total[:-1, :-1] - total[-1, -1] * np.outer(mean, mean))
    return axes[:, ::-1][:, :LEADING]


def join_intervals(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of two sorted sequences of unit vectors that link: positions in ``a`` and in ``b``."""
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) + MARGIN
    near_a, near_b = a @ axes, b @ axes
    thin_a, thin_b = a.astype(np.float32), b.astype(np.float32)
    left, right, pending = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [(0, len(a), 0, len(b))]
    while pending:
        i, j, k, m = pending.pop()
        if i == j or k == m:
            continue
        one, two = near_a[i:j], near_b[k:m]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if gap @ gap > epsilon**2:
            continue
        if j - i <= LEAF and m - k <= LEAF:
            p, q = np.nonzero(thin_a[i:j] @ thin_b[k:m].T >= cosine - MARGIN)
            exact = np.einsum("ij,ij->i", a[i + p], b[k + q]) >= cosine
            left.append(i + p[exact])
            right.append(k + q[exact])
        elif j - i >= m - k:
            half = (i + j) // 2
            pending += [(i, half, k, m), (half, j, k, m)]
        else:
            half = (k + m) // 2
            pending += [(i, j, k, half), (i, j, half, m)]
    return np.concatenate(left), np.concatenate(right)


def _linked(part: pa.Table, axes: np.ndarray, cosine: float) -> pa.Table:
    """For each distinct vector of a pair of intervals: how many rows it links with, and a link towards its group."""
    part = part.sort_by([("side", "ascending"), ("place", "ascending")])
    side, node, n = (part[c].to_numpy() for c in ("side", "node", "n"))
    units = _units(_matrix(part["vector"]))
    cut = int(np.searchsorted(side, 1))
    if part["row"][0].as_py() == part["column"][0].as_py():
        left, right = join_intervals(units, units, axes, cosine)
        apart = left != right
        left, right = left[apart], right[apart]
        links = np.bincount(left, n[right], len(node))
    else:
        left, right = join_intervals(units[:cut], units[cut:], axes, cosine)
        right = right + cut
        links = np.bincount(left, n[right], len(node)) + np.bincount(right, n[left], len(node))
    label = arrays.component_labels(len(node), left, right)
    some = np.flatnonzero(links)
    return pa.table({"a": node[some], "b": node[label[some]], "links": links[some].astype(np.int64)})


def _links(distinct: DataFrame, size: int, cosine: float) -> DataFrame:
    """``a, b, links`` for distinct vectors of one size: see :func:`_linked`."""
    spark = distinct.sparkSession
    axes = principal_dimensions(distinct, size)
    width = math.sqrt(max(1e-6, 2 - 2 * cosine))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = np.floor((_units(_matrix(batch["vector"])) @ axes) / width).astype(np.int32)
            own = pa.FixedSizeListArray.from_arrays(pa.array(grid.ravel()), grid.shape[1]).cast(pa.list_(pa.int32()))
            yield batch.append_column("cell", own)

    schema = "node long, n long, vector array<double>"
    located = distinct.select("node", "n", "vector").mapInArrow(cells, f"{schema}, cell array<int>")
    # Cells are compared dimension by dimension, and ties by id, so that a crowded cell is cut too.
    intervals = max(1, math.ceil(distinct.count() / INTERVAL))
    located = located.repartitionByRange(intervals, "cell", "node").sortWithinPartitions("cell", "node")
    located = located.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    located = located.drop("cell").checkpoint()
    # Places count from zero in each partition; with the rows before it they number the whole sequence.
    sizes = sorted((r.part, r["count"]) for r in located.groupBy("part").count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = spark.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "part int, before long")
    place = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    located = located.join(F.broadcast(before), "part").withColumn("interval", F.floor(place / INTERVAL).cast("int"))
    located = located.drop("part", "before")
    low, high = np.full((intervals, axes.shape[1]), np.inf), np.full((intervals, axes.shape[1]), -np.inf)

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, own = _units(_matrix(batch["vector"])) @ axes, batch["interval"].to_numpy()
            for i in np.unique(own):
                rows = near[own == i]
                box = [rows.min(0).tolist()], [rows.max(0).tolist()]
                yield pa.record_batch({"interval": pa.array([i], pa.int32()), "low": box[0], "high": box[1]})

    for r in located.mapInArrow(boxes, "interval int, low array<double>, high array<double>").collect():
        low[r.interval], high[r.interval] = np.minimum(low[r.interval], r.low), np.maximum(high[r.interval], r.high)
    pairs = []
    for i in range(intervals):
        gap = np.maximum(0, np.maximum(low[i:] - high[i], low[i] - high[i:]))
        near = np.flatnonzero((gap**2).sum(1) <= (width + MARGIN) ** 2)
        pairs += [(i, i + int(k)) for k in near]
    pairs = spark.createDataFrame(pairs, "row int, column int")
    one = located.join(pairs, F.col("interval") == F.col("row")).withColumn("side", F.lit(0))
    two = located.join(pairs.filter("row != column"), F.col("interval") == F.col("column")).withColumn("side", F.lit(1))
    both = one.unionByName(two).drop("interval")
    return both.groupBy("row", "column").applyInArrow(lambda part: _linked(part, axes, cosine), "a long, b long, links long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Every vector with its number of near copies and the group that they form.

    Reads ``vec_id`` (whole number) and ``embedding`` (array of numbers).
    Returns ``vec_id, n_links, component_id, kept``: the number of other rows
    with a cosine of at least ``cosine`` (more than 0), the least ``vec_id``
    reachable through such links, and whether that is the row's own.  Vectors
    that are null, empty or zero, or hold a null or a number that isn't finite,
    link with nothing, as do vectors of different sizes.  Repeated rows link
    with each other; rows with a null id take part like any other.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    # -0.0 and 0.0 are the same component.
    own = vectors.select("vec_id", F.when(valid, F.transform(vector, lambda x: x + F.lit(0.0))).alias("vector"))
    distinct = own.dropna(subset="vector").groupBy("vector").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least"))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    links = None
    for r in distinct.groupBy(F.size("vector").alias("size")).count().collect():
        some = _links(distinct.filter(F.size("vector") == r.size), r.size, cosine)
        links = some if links is None else links.unionByName(some)
    if links is None:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = links.checkpoint()
    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    named = known.groupBy("component").agg(F.min("least").alias("first"))
    known = known.join(named, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), "first")
    found = own.join(known, "vector", "left")
    first = F.coalesce("first", "vec_id")
    kept = F.coalesce(F.col("vec_id") == first, F.col("vec_id").isNull() & first.isNull())
    return found.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), first.alias("component_id"), kept.alias("kept"))
