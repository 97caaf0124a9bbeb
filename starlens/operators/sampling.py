"""Repeatable samples of reviews.

Both samples are defined by the MD5 of ``review_id``, so they do not depend on
input order, partitioning or the run, and every row of a sampled id is kept
or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import md5_hex, sample_bucket_below

# Leading hex digits of the MD5 that form a histogram bucket: 16**5 = 1,048,576
# buckets, so the bucket histogram stays small while the boundary bucket holds
# about a millionth of a group.
_BUCKET_DIGITS = 5


def sampled_reviews(reviews: DataFrame, fraction: float = 0.01, key: str = "review_id") -> DataFrame:
    """Rows whose key hash falls in the first ``fraction`` of the hash space.

    All versions and repeats of a sampled id stay together.  A map-only filter.
    """
    return reviews.filter(sample_bucket_below(key, fraction))


def capped_sample(polar: DataFrame, n: int | None = 100_000, group: str = "rating_group") -> DataFrame:
    """The first ``n`` rows of each group in MD5(review_id), review_id, text order.

    Input is :func:`starlens.operators.text.polar_reviews` output; returns
    ``review_id, rating_group, clean_text_norm``.  A smaller group is kept
    whole; ``n=None`` keeps everything.

    A global ``row_number`` per group would send every row of a group through
    one task.  Instead:

    1. count rows per group and per hash bucket (the first hex digits of the
       MD5) - a small, partially aggregated histogram;
    2. a running sum over that histogram finds, per group, the first bucket
       where the running count reaches ``n``;
    3. one map-side filter against that per-group cut (one row per group,
       broadcast) keeps the rows of the boundary bucket and of every earlier
       one, so the text is scanned once and at most ``n`` rows plus one
       bucket per group pass on;
    4. those rows are collapsed to distinct ``(hash, review_id, text)`` keys
       with a copy count (partially aggregated, so an id repeated millions
       of times travels as one key), and a running count per
       ``(group, bucket)`` ranks each key inside its own bucket.  Keys before
       the boundary bucket keep all their copies; in the boundary bucket the
       running count places each key after the rows that precede the bucket.
       Identical keys are interchangeable, so taking some copies of the last
       key is exact.
    """
    rows = polar.select(
        "review_id", group, "clean_text_norm", md5_hex("review_id").alias("_h")
    ).withColumn("_b", F.substring("_h", 1, _BUCKET_DIGITS))
    if n is None:
        return rows.select("review_id", group, "clean_text_norm")

    hist = rows.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(running))
    # Per group: the boundary bucket and how many rows precede it.  Groups
    # smaller than n get no boundary and are kept whole.
    cut = (
        hist.filter(F.col("_cum") >= n)
        .groupBy(group)
        .agg(F.min(F.struct("_b", (F.col("_cum") - F.col("_c")).alias("_before"))).alias("_m"))
        .select(group, F.col("_m._b").alias("_cut"), F.col("_m._before").alias("_before"))
    )
    # At most one row per rating group: a proven bound for broadcasting.
    kept = rows.join(F.broadcast(cut), group, "left").filter(
        F.col("_cut").isNull() | (F.col("_b") <= F.col("_cut"))
    )
    keys = kept.groupBy(group, "_b", "_h", "review_id", "clean_text_norm", "_cut", "_before").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    in_bucket = (
        Window.partitionBy(group, "_b")
        .orderBy("_h", "review_id", F.col("clean_text_norm").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("_before") + F.sum("_copies").over(in_bucket) - F.col("_copies")
    take = F.when(F.col("_cut").isNull() | (F.col("_b") < F.col("_cut")), F.col("_copies")).otherwise(
        F.least(F.col("_copies"), F.lit(n) - start)
    )
    taken = keys.withColumn("_take", take).filter(F.col("_take") > 0)
    return taken.select(
        "review_id",
        group,
        "clean_text_norm",
        F.explode(F.array_repeat(F.lit(1), F.col("_take").cast("int"))).alias("_k"),
    ).drop("_k")


def sample_sizes(sample: DataFrame, group: str = "rating_group") -> DataFrame:
    """Rows per group plus a total row (group null): ``rating_group, n_reviews``."""
    return (
        sample.rollup(group)
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .orderBy(F.col(group).asc_nulls_last())
    )
