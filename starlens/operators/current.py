"""Current reviews: one row per review id, its latest version.

The review feed repeats rows (re-deliveries) and carries edited versions
(same id, later date).  The current version of an id is the one with the
greatest ``date``; ties go to the greatest ``stars`` (null lowest, NaN above
every number), then the greatest ``clean_text``, ``user_id`` and
``business_id`` (nulls lowest).  Spark orders struct fields exactly that way,
so the arg-max is one ``max(struct(...))`` aggregate, partially aggregated
map-side: an id with very many rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import text_key
from starlens.session import shared_dir
from starlens.sources.reviews import REVIEW_COLUMNS
from starlens.sources.tables import read_snapshot, write_snapshot
from starlens.sources.reviews import REVIEW_SCHEMA

# Fields compared, in order, to pick the current version of a review.
VERSION_ORDER = ("date", "stars", "clean_text", "user_id", "business_id")


def review_versions(reviews: DataFrame) -> DataFrame:
    """Distinct rows of the review table (exact re-deliveries collapse)."""
    return reviews.select(*REVIEW_COLUMNS).distinct()


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per review id, the current version and ``n_versions`` (rows of ``versions``)."""
    latest = F.max(F.struct(*VERSION_ORDER)).alias("_v")
    return versions.groupBy("review_id").agg(latest, F.count(F.lit(1)).alias("n_versions")).select(
        "review_id",
        "_v.user_id",
        "_v.business_id",
        "_v.stars",
        "_v.clean_text",
        "_v.date",
        "n_versions",
    )


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: its latest version and its number of distinct versions."""
    return latest_versions(review_versions(reviews))


def newest_reviews(reviews: DataFrame, columns: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """``review_id`` and ``columns`` of the current version of each review, without counting versions.

    Re-deliveries need no extra pass here: equal rows have equal maxima.  Only
    the columns up to the last one asked for, in the order of comparison, are
    read and shuffled, since later ones can't change the answer.  ``text_hash``,
    the :func:`text_key` of the text, can be asked for in place of the text.
    """
    if "text_hash" in columns:
        return _newest_without_text(reviews.withColumn("text_hash", text_key("clean_text")), columns)
    last = max(VERSION_ORDER.index(c) for c in columns)
    if "clean_text" not in columns and last > VERSION_ORDER.index("clean_text"):
        return _newest_without_text(reviews, columns)
    newest = F.max(F.struct(*VERSION_ORDER[: last + 1])).alias("_v")
    return reviews.groupBy("review_id").agg(newest).select("review_id", *(f"_v.{c}" for c in columns))


def _newest_without_text(reviews: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """As :func:`newest_reviews`, shuffling texts only where they decide.

    The text matters only if versions of the same date and stars differ in
    author, business or the key of their text.  Such reviews are rare; without
    any, no text is shuffled.
    """
    shared_dir(reviews.sparkSession)
    ids = F.struct("user_id", "business_id", *(c for c in columns if c == "text_hash"))
    versions = reviews.groupBy("review_id", "date", "stars").agg(F.min(ids).alias("_low"), F.max(ids).alias("_high"))
    newest = versions.groupBy("review_id").agg(F.max(F.struct("date", "stars", "_low", "_high")).alias("_v"))
    newest = newest.select("review_id", "_v.*").checkpoint()
    same = F.col("_low").eqNullSafe(F.col("_high"))
    settled = newest.filter(same).select("review_id", "date", "stars", "_low.*").select("review_id", *columns)
    open_ = newest.filter(~same).select("review_id")
    if open_.isEmpty():
        return settled
    whole = newest_reviews(reviews.join(open_, "review_id", "left_semi")).withColumn("text_hash", text_key("clean_text"))
    return settled.unionByName(whole.select("review_id", *columns))


def current_stars_distribution(reviews: DataFrame) -> DataFrame:
    """Current reviews per stars value: ``stars, count``."""
    cur = newest_reviews(reviews, ("stars",))
    return cur.groupBy("stars").count().orderBy(F.col("stars").asc_nulls_first())


def edited_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids with two or more distinct versions and their first and last rating.

    Returns ``review_id, n_versions, first_date, last_date, first_stars,
    last_stars``.  The first version is the least by (date, then the greatest
    stars and text), the last the greatest by (date, stars, text).
    """
    v = review_versions(reviews)
    # Negating the tie-break fields turns "least date, then greatest stars and
    # text" into one min over a struct.
    first = F.min(
        F.struct(
            F.col("date"),
            F.when(F.isnan("stars"), F.lit(0)).when(F.col("stars").isNull(), F.lit(2)).otherwise(F.lit(1)).alias("_nan_rank"),
            (-F.col("stars")).alias("_neg_stars"),
            F.col("stars"),
        )
    )
    last = F.max(F.struct(F.col("date"), F.col("stars"), F.col("clean_text")))
    return (
        v.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_versions"), first.alias("_f"), last.alias("_l"))
        .filter(F.col("n_versions") > 1)
        .select(
            "review_id",
            "n_versions",
            F.col("_f.date").alias("first_date"),
            F.col("_l.date").alias("last_date"),
            F.col("_f.stars").alias("first_stars"),
            F.col("_l.stars").alias("last_stars"),
        )
    )


def merge_reviews(reviews_update: DataFrame, versions_table: str) -> DataFrame:
    """Merge a batch of review rows into a versions table and return current reviews.

    The table keeps every distinct version (all six columns) as a snapshot
    table; the merge writes the union of the stored versions and the new rows,
    made distinct, as the next snapshot.  Merging the same rows again changes
    nothing, so reruns and replays are idempotent.
    """
    spark = reviews_update.sparkSession
    stored = read_snapshot(spark, versions_table, REVIEW_SCHEMA)
    new = reviews_update.select(*REVIEW_COLUMNS)
    merged = new if stored is None else stored.unionByName(new)
    write_snapshot(merged.distinct(), versions_table)
    return latest_versions(read_snapshot(spark, versions_table, REVIEW_SCHEMA))
