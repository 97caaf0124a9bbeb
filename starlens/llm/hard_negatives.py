"""Hard negatives for training an embedding model: rows of another label that score nearly as high as a positive.

Each anchor is scored against all rows, in blocks.  The scores that matter travel
as packed keys of (anchor, descending score, id), so that the shuffle itself puts
them in order: each anchor's rows arrive as one sorted stream.  A positive opens a
window below its score, and the negatives that follow fall into the open windows.
A task remembers only the windows of one anchor, however many rows that has.

What a block of rows sends for an anchor is bounded as well.  The anchor's
positives are known first; of the rows of other labels, only the first few at or
below each positive's score can ever be returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm import vectors as vec
from starlens.session import shared_dir

ANCHOR_BLOCK, ROW_BLOCK = 4096, 16384
# Anchors scored at a time: bounds the matrix of scores.
SLICE = 128
# Keys for each task of the sorted shuffle.
KEYS = 1_000_000
SIGN = np.uint64(1 << 63)
LONG = np.iinfo(np.int64)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact; beyond 64 bits, the nearest 64-bit number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])(a) @ np.vectorize(int, otypes=[object])(b).T
    return np.clip(exact, LONG.min, LONG.max).astype(np.int64)


def _packed(anchor: np.ndarray, score: np.ndarray, negative: int, row: np.ndarray) -> pa.Array:
    """Keys that sort as bytes by anchor, descending score, positives first, and id."""
    key = np.empty(len(anchor), [("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("row", ">u8")])
    # Flipping the sign puts negative numbers before positive ones; flipping all bits turns the order round.
    key["anchor"], key["row"] = anchor.view(np.uint64) ^ SIGN, row.view(np.uint64) ^ SIGN
    key["score"], key["negative"] = ~(score.view(np.uint64) ^ SIGN), negative
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(25), len(key), [None, pa.py_buffer(key.tobytes())]).cast(pa.binary())


def _unpacked(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, row = (int.from_bytes(key[a : a + 8]) - (1 << 63) for a in (0, 8, 17))
    return anchor, -score - 1, key[16] == 1, row


def windows(keys: Iterator[bytes], size: int, low: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Reads the sorted keys once and yields each negative under the positives whose window it falls in.

    A window holds the first ``size`` negatives with a score of at most the
    positive's and at least ``low`` percent of it.
    """
    current, open_ = None, []
    for key in keys:
        anchor, score, negative, row = _unpacked(key)
        if anchor != current:
            current, open_ = anchor, []
        if not negative:
            open_.append([row, score, 0])
            continue
        open_ = [w for w in open_ if w[2] < size and low * w[1] <= 100 * score <= 100 * w[1]]
        for w in open_:
            w[2] += 1
            yield anchor, w[0], w[2], row, w[1], score


def _positives(anchors: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``vec_id, label, vector, positives``: each anchor with the best ``size`` other rows of its label."""

    def best(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if asked.num_rows and rows.num_rows:
            ids, labels, points = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vec.matrix(rows["vector"])
            # In order of ids, so that a stable sort breaks ties by id.
            order = np.argsort(ids)
            ids, labels, points = ids[order], labels[order], points[order]
            for anchor, label, point in zip(asked["vec_id"].to_numpy(), asked["label"].to_numpy(), vec.matrix(asked["vector"])):
                own = np.flatnonzero((labels == label) & (ids != anchor))
                scores = _scores(point[None], points[own])[0]
                top = _first(scores, size)
                found.append(np.stack([np.full(len(top), anchor), scores[top], ids[own[top]]]))
        return pa.table(dict(zip(("anchor", "score", "row"), np.concatenate(found, 1))))

    each = vec.meet(anchors, rows, ANCHOR_BLOCK, ROW_BLOCK).applyInArrow(best, "anchor long, score long, row long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "row")
    each = each.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)
    each = each.groupBy("anchor").agg(F.collect_list(F.struct("score", "row")).alias("positives"))
    return anchors.join(each.withColumnRenamed("anchor", "vec_id"), "vec_id")


def _first(scores: np.ndarray, size: int) -> np.ndarray:
    """The places of the ``size`` highest scores, the first ones of equal scores."""
    if len(scores) > size:
        least = np.partition(scores, len(scores) - size)[len(scores) - size]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.append(above, equal[: size - len(above)])
    return np.arange(len(scores))


def _keys(anchors: DataFrame, rows: DataFrame, size: int, low: int) -> DataFrame:
    """The packed keys of all positives, and of the negatives that a window can hold."""

    def near(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if asked.num_rows and rows.num_rows:
            ids, labels, points = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vec.matrix(rows["vector"])
            order = np.argsort(ids)
            ids, labels, points = ids[order], labels[order], points[order]
            targets, asked_points = asked["targets"].to_pylist(), vec.matrix(asked["vector"])
            own_ids, own_labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            for a in range(0, asked.num_rows, SLICE):
                for i, scores in enumerate(_scores(asked_points[a : a + SLICE], points), a):
                    kept = [np.zeros(0, np.int64)]
                    others = labels != own_labels[i]
                    for target in targets[i]:
                        fits = np.flatnonzero(others & (scores <= target) & (scores >= low * target // 100))
                        kept.append(fits[_first(scores[fits], size)])
                    kept = np.unique(np.concatenate(kept))
                    found.append(np.stack([np.full(len(kept), own_ids[i]), scores[kept], ids[kept]]))
        anchor, score, row = np.concatenate(found, 1)
        return pa.table({"key": _packed(anchor, score, 1, row)})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"key": _packed(*(b[c].to_numpy() for c in ("anchor", "score")), 0, b["row"].to_numpy())})

    positives = anchors.select(F.col("vec_id").alias("anchor"), F.inline("positives")).mapInArrow(pack, "key binary")
    # Nothing lies between a negative score and 100 percent of it down to a lower one.
    targets = F.filter(F.array_distinct("positives.score"), lambda s: s >= 0)
    asked = anchors.select("vec_id", "label", "vector", targets.alias("targets"))
    return positives.unionByName(vec.meet(asked, rows, ANCHOR_BLOCK, ROW_BLOCK).applyInArrow(near, "key binary"))


def mine(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Reads ``vec_id`` and ``label`` (whole numbers) and ``embedding`` (array of
    numbers).  Components are multiplied by ``scale`` and rounded down; the score
    of two rows is the inner product of these whole numbers.  Anchors are the
    rows for which ``anchors`` is true.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  Its hard
    negatives under a positive are the first ``negatives`` rows of other labels
    with a score from ``low`` to 100 percent of the positive's; equal scores are
    taken by id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, with ``rank`` from 1.  Rows with a null id or label, or with
    a vector that is null, empty or holds anything but finite numbers, take no
    part.  Of rows that share an id, only the one with the least label and vector
    counts.  Only vectors of equal size are compared.  Without positives or
    negatives in range an anchor has no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = vectors.select("vec_id", F.col("label").cast("long"), vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = vec.one_per_id(rows.filter(vec.finite(F.col("vector")) & F.col("label").isNotNull()), ("label", "vector", "asks"))
    # Rounded here, since whole numbers of any size fit a double, but not a long.
    rounded = F.transform("vector", lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x))
    rows = rows.withColumn("vector", rounded).checkpoint()
    found = None
    for r in rows.filter("asks").select(F.size("vector").alias("size")).distinct().collect():
        own = rows.filter(F.size("vector") == r.size).drop("asks")
        asked = rows.filter((F.size("vector") == r.size) & F.col("asks")).drop("asks")
        some = _keys(_positives(asked, own, positives).checkpoint(), own, negatives, low)
        found = some if found is None else found.unionByName(some)
    names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    schema = T.StructType([T.StructField(n, T.IntegerType() if n == "rank" else T.LongType()) for n in names])
    if found is None:
        return spark.createDataFrame([], schema)
    found = found.checkpoint()
    tasks = max(spark.sparkContext.defaultParallelism, found.count() // KEYS)
    keys = found.rdd.map(lambda r: (bytes(r.key), None))
    in_order = keys.repartitionAndSortWithinPartitions(tasks, lambda key: crc32(key[:8]))
    opened = in_order.mapPartitions(lambda keys: windows((key for key, _ in keys), negatives, low))
    return spark.createDataFrame(opened, schema, verifySchema=False)
