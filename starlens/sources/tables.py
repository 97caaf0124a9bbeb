"""Snapshot tables: Parquet tables that are replaced by writing a new snapshot.

A merge reads the current snapshot, combines it with new rows and writes the
result as the next numbered snapshot folder.  Readers always see the
newest complete snapshot, so a job that dies half-way leaves the previous one
intact, and Spark never reads and overwrites the same folder in one job.
A snapshot counts as complete once its ``_SUCCESS`` marker exists; the next
write takes a number that no folder has, so one that died is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def snapshot_numbers(spark: SparkSession, table: str, complete: bool = True) -> list[int]:
    """Numbers of the snapshots of ``table``, ascending: the complete ones, or all."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete or fs.exists(done):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_snapshot(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot of ``table``, or None if there is none."""
    nums = snapshot_numbers(spark, table)
    if not nums:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table.rstrip('/')}/{_PREFIX}{nums[-1]:08d}")


def write_snapshot(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next snapshot of ``table`` and return its number."""
    spark = df.sparkSession
    nums = snapshot_numbers(spark, table, complete=False)
    nxt = (nums[-1] + 1) if nums else 0
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/{_PREFIX}{nxt:08d}")
    return nxt
