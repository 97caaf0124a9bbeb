"""How authors come back: to the site year after year, and to the same business.

Inputs are current reviews (:func:`starlens.operators.current.newest_reviews`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import utc_date, valid_stars


def reviewer_retention(current: DataFrame) -> DataFrame:
    """How many authors who began in one year still write in each later one.

    Returns ``cohort_year, year, n_authors, n_active, retention`` for every
    year from the cohort's own to the last of all, years without activity
    included.  Only one row per author, with the set of their years, is ever
    shuffled; the rest works on one row per pair of years.
    """
    years = current.filter("user_id is not null").groupBy("user_id").agg(F.collect_set(F.year(utc_date("date"))).alias("years"))
    years = years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    active = years.groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("cohort_year").agg(
        F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("n"))).alias("n_authors"),
        F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("active"),
        F.max("year").alias("own_last"),
    )
    last = F.max("own_last").over(Window.partitionBy(F.lit(0)))
    rows = cohorts.withColumn("last", last).withColumn("year", F.explode(F.sequence("cohort_year", "last")))
    rows = rows.withColumn("n_active", F.coalesce(F.try_element_at("active", F.col("year")), F.lit(0)))
    return rows.select("cohort_year", "year", "n_authors", "n_active", (F.col("n_active") / F.col("n_authors")).alias("retention"))


def repeat_visits(current: DataFrame) -> DataFrame:
    """Authors who review the same business in more than one year, and how their rating changed.

    Returns ``user_id, business_id, n_reviews, n_years, first_date, last_date,
    first_stars, last_stars, stars_change``; the change is null unless both
    ratings are whole stars from 1 to 5.
    """
    visit = F.struct("date", "review_id", "stars")
    pairs = (
        current.filter("user_id is not null and business_id is not null")
        .groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.size(F.collect_set(F.year(utc_date("date")))).cast("long").alias("n_years"),
            F.min(visit).alias("_first"),
            F.max(visit).alias("_last"),
        )
        .filter("n_years > 1")
    )
    first, last = F.col("_first.stars"), F.col("_last.stars")
    return pairs.select(
        "user_id",
        "business_id",
        "n_reviews",
        "n_years",
        F.col("_first.date").alias("first_date"),
        F.col("_last.date").alias("last_date"),
        first.alias("first_stars"),
        last.alias("last_stars"),
        F.when(valid_stars(first) & valid_stars(last), last - first).alias("stars_change"),
    )
