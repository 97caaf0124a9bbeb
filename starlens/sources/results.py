"""Named result datasets: one Parquet folder per name under a base folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def result_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def write_result(df: DataFrame, base: str, name: str) -> str:
    """Save ``df`` as Parquet under ``base/name``, replacing any earlier version.

    Overwrite, never append: a rerun leaves exactly one copy of each row.
    Returns the folder written.
    """
    path = result_path(base, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_result(
    spark: SparkSession,
    base: str,
    name: str,
    order_by: str | Column | list | None = None,
    desc: bool = False,
    n: int | None = 50,
) -> DataFrame:
    """Load a saved result, optionally sorted either way, keeping at most ``n`` rows.

    ``order_by`` may be a column name, a ``Column`` or a list of them for
    explicit tie-breaking; ``desc`` applies to a plain name.
    """
    df = spark.read.parquet(result_path(base, name))
    if order_by is not None:
        keys = order_by if isinstance(order_by, list) else [order_by]
        cols = []
        for k in keys:
            if isinstance(k, str):
                cols.append(F.col(k).desc() if desc else F.col(k).asc())
            else:
                cols.append(k)
        df = df.orderBy(*cols)
    if n is not None:
        df = df.limit(n)
    return df
