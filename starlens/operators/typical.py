"""Reviews that best stand for all others of a business."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.joins import broadcast_if_bounded
from starlens.operators.terms import content_tokens
from starlens.operators.text import polar_reviews
from starlens.session import shared_dir

_PROFILE = ("business_id", "rating_group")
# Reviews of a business with more than these are dealt to several tasks.
PART_REVIEWS = 5000
_PART = (*_PROFILE, "part", "parts")


def word_vectors(polar: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Each review's content words with weights that make a vector of length 1.

    A word weighs its occurrences times the logarithm of how rare it is among all
    reviews.  Reviews without a word, or only with words that every review has,
    have no vector.  Returns ``business_id, rating_group, part, parts, review_id,
    token, weight``; the reviews of a business lie together, in ``parts`` parts.
    Texts are brought there, not their words, which take many times the room.
    """
    shared_dir(polar.sparkSession)
    polar = polar.checkpoint()
    once = F.array_join(F.array_distinct(F.split("clean_text_norm", " ")), " ")
    tokens = content_tokens(polar.withColumn("clean_text_norm", once), lexicons, keep=("review_id",))
    reviews = tokens.select("review_id").distinct().count()
    rarity = tokens.groupBy("token").agg(F.log(F.lit(float(reviews)) / F.count(F.lit(1))).alias("rarity"))
    rarity = broadcast_if_bounded(rarity.filter("rarity > 0").checkpoint())

    large = polar.groupBy(*_PROFILE).count().filter(F.col("count") > PART_REVIEWS)
    large = large.select(*_PROFILE, F.ceil(F.col("count") / PART_REVIEWS).alias("_n")).checkpoint()
    dealt = polar.join(broadcast_if_bounded(large), list(_PROFILE), "left").withColumn("parts", F.coalesce("_n", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("review_id"), "parts"))
    size = int(polar.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.select(*_PART, "review_id", "clean_text_norm").repartition(size, *_PART)
    counts = content_tokens(dealt, lexicons, keep=("review_id", *_PART)).groupBy(*_PART, "review_id", "token").agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.join(rarity, "token").withColumn("weight", F.col("n") * F.col("rarity"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*_PART, "review_id")))
    return weighted.select(*_PART, "review_id", "token", (F.col("weight") / length).alias("weight"))


def typical_reviews(current: DataFrame, lexicons: DataFrame) -> DataFrame:
    """For each business, the low-rated and the high-rated review closest to all of that kind.

    Returns ``business_id, rating_group, n_reviews, similarity, review_id``: the
    cosine between the review's word vector and the sum of all of them.  Of equally
    close reviews (within a relative 1e-9) the least id counts.  Words are summed
    and compared where the reviews of a business lie; only a business in several
    parts exchanges the sums of each.
    """
    known = current.filter("business_id is not null")
    vectors = word_vectors(polar_reviews(known, keep=("review_id", "business_id")), lexicons)
    total = F.sum("weight").over(Window.partitionBy(*_PART, "token")).alias("total")
    whole = vectors.filter("parts = 1").select(*_PART, "review_id", "weight", total)

    divided = vectors.filter("parts > 1")
    sums = divided.groupBy(*_PART, "token").agg(F.sum("weight").alias("total"))
    sums = sums.groupBy(*_PROFILE, "parts", "token").agg(F.sum("total").alias("total"))
    sums = sums.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    divided = divided.join(sums, [*_PART, "token"])

    closeness = F.sum(F.col("weight") * F.col("total")).alias("closeness")
    close = [v.groupBy(*_PART, "review_id").agg(closeness).drop("part", "parts") for v in (whole, divided)]
    close = close[0].unionByName(close[1]).checkpoint()
    # What all reviews have in common with their sum adds up to the square of its length.
    best = close.groupBy(*_PROFILE).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.max("closeness").alias("most"), F.sqrt(F.sum("closeness")).alias("length")
    )
    found = close.join(broadcast_if_bounded(best), list(_PROFILE)).filter(F.col("closeness") >= F.col("most") * (1 - 1e-9))
    return found.groupBy(*_PROFILE).agg(
        F.max("n_reviews").alias("n_reviews"),
        F.max(F.col("most") / F.col("length")).alias("similarity"),
        F.min("review_id").alias("review_id"),
    )
