"""Chart-ready tables: ``position, label, series, value``.

Each is the last step of a Spark job over all reviews; its input is an
aggregate with a handful of rows (star values, rating groups, top words), so
the global ``row_number`` that numbers the bars runs over a bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stars_series(distribution: DataFrame) -> DataFrame:
    """Review count per star label, in star order (null first, NaN last).

    Labels are the shortest decimal form of the value ('4.5', '10.0', 'NaN');
    a null value keeps a null label.
    """
    w = Window.orderBy(F.col("stars").asc_nulls_first())
    return distribution.select(
        F.row_number().over(w).alias("position"),
        F.col("stars").cast("string").alias("label"),
        F.lit("reviews").alias("series"),
        F.col("count").cast("double").alias("value"),
    )


def length_series(stats: DataFrame, group: str = "rating_group") -> DataFrame:
    """Mean length per rating group, groups in alphabetical order."""
    w = Window.orderBy(F.col(group).asc_nulls_last())
    return stats.select(
        F.row_number().over(w).alias("position"),
        F.col(group).alias("label"),
        F.lit("avg_chars").alias("series"),
        F.col("avg_chars").cast("double").alias("value"),
    )


def words_series(freqs: DataFrame, k: int = 10, group: str = "rating_group") -> DataFrame:
    """The ``k`` most frequent tokens per group as one series per group."""
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("token").asc())
    return (
        freqs.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select(
            F.col("position").cast("int").alias("position"),
            F.col("token").alias("label"),
            F.col(group).alias("series"),
            F.col("count").cast("double").alias("value"),
        )
    )


def lexicon_series(summary: DataFrame, group: str = "rating_group") -> DataFrame:
    """Complaint and positive hits per review as two series over the rating groups."""
    w = Window.orderBy(F.col(group).asc_nulls_last())
    ranked = summary.withColumn("position", F.row_number().over(w))
    long = ranked.unpivot(
        ["position", group],
        ["complaint_hits_per_review", "positive_hits_per_review"],
        "series",
        "value",
    )
    return long.select(
        "position", F.col(group).alias("label"), "series", F.col("value").cast("double").alias("value")
    )
