"""Checked vectors, and tasks in which a part of the table meets a part of the queries."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column) -> np.ndarray:
    """Equally long lists of numbers as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def finite(vector: Column) -> Column:
    """True for a vector with components that are all finite numbers; never null."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def one_per_id(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``vec_id`` and ``columns``, once for each id: of rows that share it, those with the least values, in order."""
    least = F.min(F.struct(*columns)).alias("_least")
    return rows.filter("vec_id is not null").groupBy("vec_id").agg(least).select("vec_id", "_least.*")


def meet(queries: DataFrame, rows: DataFrame, query_block: int, row_block: int):
    """Groups in which a block of the queries meets a block of the rows, each pair of blocks once, for ``applyInArrow``.

    Both have a ``vec_id``, which deals them into blocks of about the given
    sizes.  The groups have the keys ``_q, _r``.
    """
    n_queries, n_rows = queries.count(), rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    q = max(1, math.ceil(n_queries / query_block))
    r = max(1, math.ceil(n_rows / row_block), math.ceil(2 * cores / q))

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        partners = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return frame.withColumn(own, block).withColumn(other, partners)

    left = dealt(queries, "_q", q, "_r", r)
    return left.groupBy("_q", "_r").cogroup(dealt(rows, "_r", r, "_q", q).groupBy("_q", "_r"))
