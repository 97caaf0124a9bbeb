"""Per-business, per-author and per-period summaries of current reviews.

Inputs are current reviews (:func:`starlens.operators.current.current_reviews`).
Only whole-star ratings 1 to 5 are *valid* for means and shares.  Every
summary first aggregates reviews per key with map-side partial aggregation,
so a business or author holding a large share of the rows never lands whole
in one task, and joins happen only between the small per-key aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import (
    HIGH_STARS,
    LOW_STARS,
    has_text,
    normalize_text,
    utc_date,
    utc_month,
    utc_year,
    valid_stars,
)
from starlens.session import shared_dir


def _valid_aggs() -> list:
    ok = valid_stars("stars")
    n_valid = F.count_if(ok)
    return [
        n_valid.alias("n_valid"),
        F.avg(F.when(ok, F.col("stars"))).alias("avg_stars"),
        (F.count_if(ok & F.col("stars").isin(*LOW_STARS)) / F.nullif(n_valid, F.lit(0))).alias("share_low"),
        (F.count_if(ok & F.col("stars").isin(*HIGH_STARS)) / F.nullif(n_valid, F.lit(0))).alias("share_high"),
    ]


def business_scorecard(current: DataFrame) -> DataFrame:
    """One row per non-null business id: volume, reviewers, rating mean and mix, time span."""
    return (
        current.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            *_valid_aggs(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def user_activity(current: DataFrame) -> DataFrame:
    """One row per non-null author: reviews, businesses, mean valid rating, span, active days."""
    ok = valid_stars("stars")
    return (
        current.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("business_id").alias("n_businesses"),
            F.avg(F.when(ok, F.col("stars"))).alias("avg_stars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct(utc_date("date")).alias("active_days"),
        )
    )


def yearly_rating_trend(current: DataFrame) -> DataFrame:
    """Per UTC year of writing: volume, valid count, mean and low/high shares."""
    return (
        current.groupBy(utc_year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_reviews"), *_valid_aggs())
        .select("year", "n_reviews", "n_valid", "avg_stars", "share_low", "share_high")
        .orderBy("year")
    )


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Rows per UTC month of writing ('YYYY-MM') and rating group."""
    from starlens.functions.columns import rating_group

    return (
        reviews.groupBy(utc_month("date").alias("month"), rating_group("stars").alias("rating_group"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .orderBy("month", "rating_group")
    )


def business_rolling_rating(current: DataFrame, months: int = 12) -> DataFrame:
    """Per business and month with reviews: that month's count and the trailing
    ``months``-month valid count and mean.

    Reviews are first reduced to one row per business and month; the window
    then runs over those monthly rows, a range frame over a month index, so
    months without reviews still fall inside later windows.
    """
    ok = valid_stars("stars")
    d = utc_date("date")
    monthly = (
        current.filter(F.col("business_id").isNotNull())
        .groupBy("business_id", (F.year(d) * 12 + F.month(d) - 1).alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("n_month"),
            F.count_if(ok).alias("_nv"),
            F.sum(F.when(ok, F.col("stars"))).alias("_sv"),
        )
    )
    w = Window.partitionBy("business_id").orderBy("_m").rangeBetween(-(months - 1), 0)
    n12 = F.sum("_nv").over(w)
    s12 = F.sum("_sv").over(w)
    return monthly.select(
        "business_id",
        F.format_string("%04d-%02d", F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int")).alias("month"),
        "n_month",
        n12.alias("n_12m"),
        F.when(n12 > 0, s12 / n12).alias("avg_12m"),
    )


def _valid_per_business(current: DataFrame) -> DataFrame:
    ok = valid_stars("stars")
    return current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(ok).alias("_nv"),
        F.sum(F.when(ok, F.col("stars"))).alias("_sv"),
    )


def category_review_stats(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per business category: businesses, current reviews and mean valid rating.

    A business belongs to every category any of its listing rows names.
    Reviews are reduced per business before the join, so the join and the
    category aggregation only see one row per business.
    """
    cats = (
        businesses.select("business_id", F.explode("categories").alias("category"))
        .filter(F.col("category").isNotNull() & F.col("business_id").isNotNull())
        .distinct()
    )
    per_b = _valid_per_business(current.filter(F.col("business_id").isNotNull()))
    joined = cats.join(per_b, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        (F.sum("_sv") / F.nullif(F.sum("_nv"), F.lit(0))).alias("avg_stars"),
    )


def listing_vs_review_rating(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Per current listing row: listed stars against the mean of valid current ratings."""
    per_b = _valid_per_business(current.filter(F.col("business_id").isNotNull()))
    j = listing.select("business_id", F.col("stars").alias("listed_stars")).join(per_b, "business_id", "left")
    mean = F.col("_sv") / F.nullif(F.col("_nv"), F.lit(0))
    return j.select(
        "business_id",
        "listed_stars",
        F.coalesce(F.col("_nv"), F.lit(0)).cast("bigint").alias("n_valid"),
        mean.alias("review_mean"),
        (mean - F.col("listed_stars")).alias("difference"),
    )


def city_key(city: Column | str) -> Column:
    """A listing city as a grouping key: white space trimmed at both ends, lower-cased."""
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.regexp_replace(c, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", ""))


def city_top_businesses(current: DataFrame, listing: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-reviewed listed businesses of each city (trimmed, lower-cased).

    Businesses without current reviews count 0; ties by business id.
    ``row_number <= k`` plans as a partial window group limit.
    """
    counts = current.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    listed = listing.select("business_id", "name", city_key("city").alias("city")).filter(
        F.col("city").isNotNull() & (F.col("city") != "")
    )
    j = listed.join(counts, "business_id", "left").withColumn("n_reviews", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("city").orderBy(F.col("n_reviews").desc(), F.col("business_id").asc())
    return (
        j.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("city", "rank", "business_id", "name", "n_reviews")
        .orderBy("city", "rank")
    )


def enrich_reviews(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Current reviews with ``name, city, listed_stars`` of their business.

    The listing has one row per business id, so no review is repeated or
    dropped.  A skewed business id is handled by adaptive skew-join
    splitting when the listing is too large to broadcast.
    """
    dim = listing.select("business_id", "name", "city", F.col("stars").alias("listed_stars"))
    return current.join(dim, "business_id", "left").select(
        "review_id", "user_id", "business_id", "stars", "clean_text", "date", "name", "city", "listed_stars"
    )


def _text_keyed(current: DataFrame) -> DataFrame:
    """``review_id, user_id, text_hash`` of current reviews with non-empty normalised text.

    Reviews that come with their ``text_hash`` need no text.
    """
    if "text_hash" in current.columns:
        return current.filter("text_hash is not null").select("review_id", "user_id", "text_hash")
    return current.filter(has_text("clean_text")).select("review_id", "user_id", F.md5(normalize_text("clean_text")).alias("text_hash"))


def duplicate_text_reviews(current: DataFrame) -> DataFrame:
    """Normalised texts shared by two or more current reviews.

    Returns ``text_hash, n_reviews, n_users, review_ids`` (ids sorted).  The
    grouping key is the MD5 of the normalised text, so the shuffle carries
    32-character keys instead of whole texts.  The id lists are built
    partially per partition and merged, but one row still holds every id of
    its text; :func:`duplicate_text_members` gives the same groups one id
    per row, which stays bounded however many reviews share a text.
    """
    keyed = _text_keyed(current)
    return (
        keyed.groupBy("text_hash")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            F.sort_array(F.collect_list("review_id")).alias("review_ids"),
        )
        .filter(F.col("n_reviews") >= 2)
    )


def duplicate_text_members(current: DataFrame) -> DataFrame:
    """One row per current review whose normalised text another current review shares.

    Returns ``text_hash, n_reviews, review_id, user_id``.  Group sizes come
    from a partial-then-final count per hash; the reviews are then joined to
    the hashes seen at least twice.  No group is gathered in one row or one
    task: a text shared by a large part of the table is a skewed join key,
    which adaptive execution splits across tasks.

    Both sides read the narrow ``review_id, user_id, text_hash`` frame, which
    is checkpointed once to the shared checkpoint folder, so the reviews are
    scanned and reduced to their current versions only once.
    """
    shared_dir(current.sparkSession)
    keyed = _text_keyed(current).checkpoint()
    shared = keyed.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n_reviews")).filter(F.col("n_reviews") >= 2)
    return keyed.join(shared, "text_hash").select("text_hash", "n_reviews", "review_id", "user_id")


def approx_distinct_reviewers(reviews: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per non-null business id: HyperLogLog estimate of distinct authors and exact row count.

    The sketch is mergeable, so the aggregation is partial-then-final.  It
    lists the authors of a small business as they are, and never outgrows
    ``2 ** sketch_bits`` cells.
    """
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)), F.lit(0)).alias("n_users_approx"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def reviewer_rating_drift(current: DataFrame) -> DataFrame:
    """Per author: how the mean valid rating moves from their first to their latest year.

    Returns ``user_id, first_year, last_year, n_years, n_first, avg_first,
    n_last, avg_last, drift`` for every non-null author with at least one
    valid rating of known date; ``drift = avg_last - avg_first`` (0 for an
    author active in one year).  Reviews are first reduced per author and
    UTC year; the per-author step then picks the earliest and latest year as
    the min and max of ``(year, count, sum)`` structs, so an author with a
    very large history is reduced map-side and never ranked in one task.
    """
    ok = valid_stars("stars")
    yearly = (
        current.filter(F.col("user_id").isNotNull() & F.col("date").isNotNull() & ok)
        .groupBy("user_id", utc_year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    )
    per_user = yearly.groupBy("user_id").agg(
        F.min(F.struct("year", "n", "s")).alias("_first"),
        F.max(F.struct("year", "n", "s")).alias("_last"),
        F.count(F.lit(1)).alias("n_years"),
    )
    avg_first = F.col("_first.s") / F.col("_first.n")
    avg_last = F.col("_last.s") / F.col("_last.n")
    return per_user.select(
        "user_id",
        F.col("_first.year").alias("first_year"),
        F.col("_last.year").alias("last_year"),
        "n_years",
        F.col("_first.n").alias("n_first"),
        avg_first.alias("avg_first"),
        F.col("_last.n").alias("n_last"),
        avg_last.alias("avg_last"),
        (avg_last - avg_first).alias("drift"),
    )


def city_rating_trend(current: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per listing city and UTC year: businesses reviewed, volume and mean valid rating.

    Returns ``city, year, n_businesses, n_reviews, n_valid, avg_stars`` over
    current reviews of listed businesses.  A business belongs to every city
    any of its listing rows names (trimmed, lower-cased, empty and null
    dropped).  Reviews are reduced per business and year before the join,
    so the join and the city aggregation see one row per business and year,
    and a city holding a large share of the businesses is combined map-side.
    """
    ok = valid_stars("stars")
    per_by = (
        current.filter(F.col("business_id").isNotNull())
        .groupBy("business_id", utc_year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(ok).alias("_nv"),
            F.sum(F.when(ok, F.col("stars"))).alias("_sv"),
        )
    )
    cities = (
        businesses.select("business_id", city_key("city").alias("city"))
        .filter(F.col("city").isNotNull() & (F.col("city") != "") & F.col("business_id").isNotNull())
        .distinct()
    )
    return (
        cities.join(per_by, "business_id")
        .groupBy("city", "year")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.sum("_n").cast("bigint").alias("n_reviews"),
            F.sum("_nv").cast("bigint").alias("n_valid"),
            (F.sum("_sv") / F.nullif(F.sum("_nv"), F.lit(0))).alias("avg_stars"),
        )
        .orderBy("city", F.col("year").asc_nulls_last())
    )
