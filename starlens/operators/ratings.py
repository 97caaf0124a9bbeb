"""Rating distributions and leaderboards.

Top-k selections sort on the metric and break ties by the key ascending with
nulls last, so the result is deterministic.  They plan as a partial and final
hash aggregate followed by ``TakeOrderedAndProject``: only ``k`` rows per
partition travel to the final merge, and a key holding a large share of the
rows is pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stars_distribution(reviews: DataFrame, stars: str = "stars") -> DataFrame:
    """Rows per distinct stars value: ``stars, count``.

    Null and NaN are each one group; counts sum to the row count.  Presented in
    ascending stars order, null first and NaN last.
    """
    return reviews.groupBy(stars).count().orderBy(F.col(stars).asc_nulls_first())


def top_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows: ``key, count``; a null key is one group."""
    return (
        df.groupBy(key)
        .count()
        .orderBy(F.col("count").desc(), F.col(key).asc_nulls_last())
        .limit(k)
    )


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed businesses over all review rows."""
    return top_by_count(reviews, "business_id", k)


def top_users(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most review rows."""
    return top_by_count(reviews, "user_id", k)


def business_ratings(reviews: DataFrame) -> DataFrame:
    """Per business id: ``business_id, avg_rating, n_reviews``.

    ``n_reviews`` counts every row, null stars included; the mean skips null
    stars and is NaN if any star is NaN.
    """
    return reviews.groupBy("business_id").agg(
        F.avg("stars").alias("avg_rating"), F.count(F.lit(1)).alias("n_reviews")
    )


def top_rated(reviews: DataFrame, min_reviews: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` best mean ratings among businesses with at least ``min_reviews`` rows.

    Ranked by the exact mean (NaN first, null last), ties by business id.
    """
    return (
        business_ratings(reviews)
        .filter(F.col("n_reviews") >= min_reviews)
        .orderBy(
            F.col("avg_rating").desc_nulls_last(),
            F.col("business_id").asc_nulls_last(),
        )
        .limit(k)
    )


def attach_listing(top: DataFrame, listing: DataFrame, columns=("name", "city", "stars")) -> DataFrame:
    """Left-join a top-k table to the listing on ``business_id``.

    Every top row is kept; a listing repeated k times gives k rows and an
    unknown or null id gives null attributes.  The top-k keys (``k`` rows)
    are broadcast to pick the listing's few matching rows where they lie, and
    only those take part in the outer join, so the listing is never shuffled.
    """
    keys = F.broadcast(top.select("business_id"))
    matches = listing.select("business_id", *columns).join(keys, "business_id", "left_semi")
    return top.join(matches, "business_id", "left")


def top_businesses_named(reviews: DataFrame, listing: DataFrame, k: int = 10) -> DataFrame:
    """Name, city and listed rating of the ``k`` most-reviewed businesses.

    Returns ``name, city, stars, count`` by count descending; ``stars`` is the
    listing's own rating, not a review mean.
    """
    top = top_businesses(reviews, k)
    return (
        attach_listing(top, listing, ("name", "city", "stars"))
        .select("name", "city", "stars", "count")
        .orderBy(F.col("count").desc(), F.col("name").asc_nulls_last())
    )


def top_rated_named(
    reviews: DataFrame, listing: DataFrame, min_reviews: int = 1000, k: int = 10
) -> DataFrame:
    """Name and city of the best-rated businesses, mean rounded half-up to 3 places.

    The cut uses the exact mean; presentation uses the rounded one.
    """
    top = top_rated(reviews, min_reviews, k)
    return (
        attach_listing(top, listing, ("name", "city"))
        .select("name", "city", F.round("avg_rating", 3).alias("avg_rating"), "n_reviews")
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("n_reviews").desc())
    )
