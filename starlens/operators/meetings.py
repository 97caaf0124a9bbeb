"""Authors who keep reviewing the same businesses at the same time.

Two current reviews meet if different authors wrote them for one business at most
24 hours apart.  Chance brings many reviews of a busy business together, so only
authors who meet at two or more businesses count.  That also keeps the work small:
such authors meet somewhere else than at the busiest business, and the reviews of
that one are only compared for authors found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import valid_stars
from starlens.operators.activity import duplicate_text_members
from starlens.operators.joins import broadcast_if_bounded
from starlens.session import shared_dir

_DAY = 86_400_000_000
_PAIR = ("user_a", "user_b")


def _side(reviews: DataFrame, side: str) -> DataFrame:
    """``reviews`` with every column but the business named after its side."""
    return reviews.select("business_id", *(F.col(c).alias(f"{c}_{side}") for c in ("user", "review", "time", "stars")))


def _meetings_by_day(reviews: DataFrame) -> DataFrame:
    """Pairs of reviews that meet, found among the reviews of the same and of the next day."""
    day = F.floor(F.col("time_a") / _DAY)
    earlier = _side(reviews, "a").withColumn("day", F.explode(F.array(day, day + 1)))
    later = _side(reviews, "b").withColumn("day", F.floor(F.col("time_b") / _DAY))
    in_order = F.struct("time_a", "review_a") < F.struct("time_b", "review_b")
    near = (F.col("time_b") - F.col("time_a") <= _DAY) & (F.col("user_a") != F.col("user_b"))
    return earlier.join(later, ["business_id", "day"]).filter(in_order & near)


def _as_pairs(met: DataFrame) -> DataFrame:
    """Meetings with the lesser author first."""
    swap = F.col("user_a") > F.col("user_b")
    pick = lambda c, d: F.when(swap, F.col(d)).otherwise(F.col(c))
    return met.select(
        "business_id",
        pick("user_a", "user_b").alias("user_a"),
        pick("user_b", "user_a").alias("user_b"),
        pick("review_a", "review_b").alias("review_a"),
        pick("review_b", "review_a").alias("review_b"),
        (valid_stars("stars_a") & (F.col("stars_a") == F.col("stars_b"))).alias("same_stars"),
    )


def _meetings_of(pairs: DataFrame, there: DataFrame) -> DataFrame:
    """Meetings of ``pairs`` of authors among the reviews of one business.

    Of each pair, the author with fewer reviews there looks for the other's of the
    same and the neighbouring days, so a prolific author's reviews aren't repeated
    for everyone they have met.
    """
    written = there.groupBy("user").count()
    for side in "ab":
        pairs = pairs.join(written.toDF(f"user_{side}", f"_n_{side}"), f"user_{side}")
    fewer = F.col("_n_a") <= F.col("_n_b")
    pick = lambda c, d: F.when(fewer, F.col(c)).otherwise(F.col(d))
    pairs = pairs.select(pick("user_a", "user_b").alias("user_a"), pick("user_b", "user_a").alias("user_b"))
    day = F.floor(F.col("time_a") / _DAY)
    own = pairs.join(_side(there, "a"), "user_a").withColumn("day", F.explode(F.array(day - 1, day, day + 1)))
    others = _side(there, "b").drop("business_id").withColumn("day", F.floor(F.col("time_b") / _DAY))
    return own.join(others, ["user_b", "day"]).filter(F.abs(F.col("time_a") - F.col("time_b")) <= _DAY)


def meetings(current: DataFrame) -> DataFrame:
    """Meetings that can belong to authors who meet at two or more businesses, and all of theirs.

    Returns ``business_id, user_a, user_b, review_a, review_b, same_stars``, one
    row per pair of reviews, written to the shared checkpoint folder.
    """
    shared_dir(current.sparkSession)
    reviews = current.filter("business_id is not null and user_id is not null").select(
        "business_id", F.col("user_id").alias("user"), F.col("review_id").alias("review"), F.unix_micros("date").alias("time"), "stars"
    )
    roaming = reviews.groupBy("user").agg(F.min("business_id").alias("_a"), F.max("business_id").alias("_b")).filter("_a < _b")
    roaming = broadcast_if_bounded(roaming.select("user").checkpoint())
    reviews = reviews.join(roaming, "user", "left_semi").checkpoint()
    busiest = reviews.groupBy("business_id").count().orderBy(F.desc("count"), "business_id").first()
    at_busiest = F.col("business_id") == F.lit(busiest.business_id if busiest else None)
    elsewhere = _as_pairs(_meetings_by_day(reviews.filter(~at_busiest))).checkpoint()
    met = _meetings_of(elsewhere.select(*_PAIR).distinct(), reviews.filter(at_busiest))
    return elsewhere.unionByName(_as_pairs(met).checkpoint())


def coordinated_reviewers(met: DataFrame) -> DataFrame:
    """Pairs of authors who meet at two or more businesses.

    Input is :func:`meetings` output.  Returns ``user_a, user_b, n_businesses,
    n_meetings, n_same_stars``, the lesser author first.
    """
    at_each = met.groupBy(*_PAIR, "business_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("same_stars").alias("same"))
    pairs = at_each.groupBy(*_PAIR).agg(
        F.count(F.lit(1)).alias("n_businesses"), F.sum("n").alias("n_meetings"), F.sum("same").alias("n_same_stars")
    )
    return pairs.filter("n_businesses > 1")


def suspect_reviews(current: DataFrame, met: DataFrame) -> DataFrame:
    """Reviews whose text another one repeats, or by which coordinated authors meet.

    ``met`` is :func:`meetings` output.  Returns ``review_id, copied,
    coordinated``, at least one of both true.
    """
    of_pairs = met.join(coordinated_reviewers(met), list(_PAIR), "left_semi")
    no, yes = F.lit(False), F.lit(True)
    arranged = of_pairs.select(F.explode(F.array("review_a", "review_b")).alias("review_id"), no.alias("copied"), yes.alias("coordinated"))
    copied = duplicate_text_members(current).select("review_id", yes.alias("copied"), no.alias("coordinated"))
    return copied.unionByName(arranged).groupBy("review_id").agg(*(F.bool_or(c).alias(c) for c in ("copied", "coordinated")))


def screened_ratings(current: DataFrame, suspects: DataFrame) -> DataFrame:
    """Mean rating of each business with and without suspect reviews.

    ``suspects`` is :func:`suspect_reviews` output.  Returns ``business_id,
    n_reviews, n_copied, n_coordinated, n_suspect, avg_all, avg_screened``; a mean
    over no valid rating is null.
    """
    rated = current.filter("business_id is not null").select("review_id", "business_id", F.when(valid_stars("stars"), F.col("stars")).alias("stars"))
    marked = rated.join(suspects.withColumn("suspect", F.lit(True)), "review_id", "left")
    return marked.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *(F.count_if(c).alias(f"n_{c}") for c in ("copied", "coordinated", "suspect")),
        F.avg("stars").alias("avg_all"),
        F.avg(F.when(F.col("suspect").isNull(), F.col("stars"))).alias("avg_screened"),
    )
