"""Complaint and positive word hits.

Hits count token occurrences, not reviews, so a rate can exceed 1; negation
is ignored ('not great' is a positive hit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import is_all_digits, normalize_text
from starlens.operators.joins import broadcast_if_bounded
from starlens.operators.terms import content_tokens
from starlens.sources.lexicons import word_flags


def lexicon_hits(tokens: DataFrame, lexicons: DataFrame, name: str, group: str = "rating_group") -> DataFrame:
    """Occurrences of the words of list ``name`` per group: ``rating_group, {name}_word_hits``.

    ``tokens`` are content tokens; a group without hits has no row.
    """
    words = broadcast_if_bounded(
        lexicons.filter((F.col("lexicon") == name) & F.col("word").isNotNull()).select("word").distinct()
    )
    return (
        tokens.join(words, tokens["token"] == words["word"], "left_semi")
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias(f"{name}_word_hits"))
    )


def complaint_hits(sample: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Complaint word occurrences per rating group of a sample."""
    return lexicon_hits(content_tokens(sample, lexicons), lexicons, "complaint")


def positive_hits(sample: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Positive word occurrences per rating group of a sample."""
    return lexicon_hits(content_tokens(sample, lexicons), lexicons, "positive")


def lexicon_summary(
    reviews: DataFrame,
    lexicons: DataFrame,
    text: str = "clean_text_norm",
    group: str = "rating_group",
    min_length: int = 3,
    sort: bool = True,
) -> DataFrame:
    """Reviews, complaint and positive hits and hits per review, per group.

    Returns ``rating_group, n_reviews, complaint_word_hits,
    positive_word_hits, complaint_hits_per_review, positive_hits_per_review``.

    One pass and one aggregation: each review is split with
    ``posexplode_outer``, so position 0 (or null, for null text) marks exactly
    one row per review and ``n_reviews`` includes reviews without tokens.
    Every occurrence is looked up in a one-row-per-word flag table (size
    checked, broadcast); stop words, short and numeric tokens never hit.
    Works unchanged on a streaming frame.
    """
    flags = broadcast_if_bounded(word_flags(lexicons))
    toks = reviews.select(group, F.posexplode_outer(F.split(F.col(text), " ")).alias("_pos", "token"))
    joined = toks.join(flags, toks["token"] == flags["word"], "left")
    content = (
        (F.length("token") >= min_length)
        & ~is_all_digits("token")
        & ~F.coalesce(F.col("is_stop"), F.lit(False))
    )
    agg = joined.groupBy(group).agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("n_reviews"),
        F.count_if(content & F.coalesce(F.col("is_complaint"), F.lit(False))).alias("complaint_word_hits"),
        F.count_if(content & F.coalesce(F.col("is_positive"), F.lit(False))).alias("positive_word_hits"),
    )
    out = agg.select(
        group,
        "n_reviews",
        "complaint_word_hits",
        "positive_word_hits",
        (F.col("complaint_word_hits") / F.col("n_reviews")).alias("complaint_hits_per_review"),
        (F.col("positive_word_hits") / F.col("n_reviews")).alias("positive_hits_per_review"),
    )
    return out.orderBy(group) if sort else out


def category_lexicon_rates(current: DataFrame, businesses: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Complaint and positive word hits per review for each business category.

    Returns ``category, n_businesses, n_reviews, complaint_word_hits,
    positive_word_hits, complaint_hits_per_review, positive_hits_per_review``
    over every current review with a business id (all ratings).  A business
    belongs to every category any of its listing rows names; listed
    businesses without reviews count in ``n_businesses`` only, and a
    category without reviews has null rates.

    Hits are first summed per business in one pass over the tokens
    (:func:`lexicon_summary` grouped by business id), so the join to the
    categories and the category aggregation only see one row per business.
    """
    per_b = lexicon_summary(
        current.filter(F.col("business_id").isNotNull()).select(
            "business_id", normalize_text("clean_text").alias("clean_text_norm")
        ),
        lexicons,
        group="business_id",
        sort=False,
    ).select("business_id", "n_reviews", "complaint_word_hits", "positive_word_hits")
    cats = (
        businesses.select("business_id", F.explode("categories").alias("category"))
        .filter(F.col("category").isNotNull() & F.col("business_id").isNotNull())
        .distinct()
    )
    agg = cats.join(per_b, "business_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum("complaint_word_hits"), F.lit(0)).cast("bigint").alias("complaint_word_hits"),
        F.coalesce(F.sum("positive_word_hits"), F.lit(0)).cast("bigint").alias("positive_word_hits"),
    )
    n = F.nullif(F.col("n_reviews"), F.lit(0))
    return agg.select(
        "category",
        "n_businesses",
        "n_reviews",
        "complaint_word_hits",
        "positive_word_hits",
        (F.col("complaint_word_hits") / n).alias("complaint_hits_per_review"),
        (F.col("positive_word_hits") / n).alias("positive_hits_per_review"),
    )
