"""Review text features and length statistics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import HIGH_STARS, LOW_STARS, normalize_text, rating_group, valid_stars

POLAR_STARS = LOW_STARS + HIGH_STARS


def with_text_features(reviews: DataFrame, text: str = "clean_text") -> DataFrame:
    """Add ``clean_text_norm``, ``char_count`` and ``rating_group`` columns."""
    return (
        reviews.withColumn("clean_text_norm", normalize_text(text))
        .withColumn("char_count", F.length("clean_text_norm"))
        .withColumn("rating_group", rating_group("stars"))
    )


def polar_reviews(reviews: DataFrame, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Low- and high-rated rows with ``stars, rating_group, char_count, clean_text_norm``.

    The filter is written on ``stars`` itself, so it reaches the Parquet scan
    as a pushed ``In`` predicate instead of running on a derived label.
    """
    polar = reviews.filter(F.col("stars").isin(*POLAR_STARS))
    return with_text_features(polar).select(
        *keep, "stars", "rating_group", "char_count", "clean_text_norm"
    )


def length_stats(polar: DataFrame, by: str = "rating_group", accuracy: int = 10000) -> DataFrame:
    """Mean, approximate median, sample deviation of ``char_count`` and row count.

    ``n`` counts rows, null text included, while the statistics skip null
    lengths.  The median is an observed length from a mergeable quantile
    sketch (rank error at most ``1/accuracy`` of the group), so the
    aggregation stays partial-then-final with no group collected in one task.
    """
    return (
        polar.groupBy(by)
        .agg(
            F.avg("char_count").alias("avg_chars"),
            F.percentile_approx("char_count", 0.5, accuracy).alias("median_chars"),
            F.stddev_samp("char_count").alias("std_chars"),
            F.count(F.lit(1)).alias("n"),
        )
        .orderBy(by)
    )


def length_quantiles(
    polar: DataFrame,
    by: str = "rating_group",
    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate length quantiles per group over rows with non-null text.

    Returns ``by, n, p25, p50, ...`` (names from the quantiles).  One sketch
    per group yields every quantile in one pass.
    """
    qs = F.percentile_approx("char_count", list(quantiles), accuracy)
    names = [f"p{round(q * 100):d}" for q in quantiles]
    agg = (
        polar.filter(F.col("char_count").isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    )
    return agg.select(by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]).orderBy(by)


def text_quality_profile(reviews: DataFrame, text: str = "clean_text", long_chars: int = 10000) -> DataFrame:
    """One row validating raw texts: missing, empty, blank, non-ASCII, very long.

    Lengths are code points of the raw text.  A single aggregation pass.
    """
    t = F.col(text)
    n = F.length(t)
    return reviews.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("n_null"),
        F.count_if(n == 0).alias("n_empty"),
        F.count_if((n > 0) & t.rlike(r"^[ \t\n\x0B\f\r]+\z")).alias("n_blank"),
        F.count_if(t.rlike(r"[^\x00-\x7F]")).alias("n_non_ascii"),
        F.count_if(n > long_chars).alias(f"n_over_{long_chars}"),
        F.max(n).alias("max_chars"),
    )


def plain_words(text: Column | str) -> Column:
    """The text in lower case, with only its words, joined by single spaces.

    A word begins with a letter or number and goes on with letters, numbers and
    combining marks; so "Don't!" becomes "don t".  Doing it twice changes nothing.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}][\p{L}\p{N}\p{M}]*)"), 1)
    return F.array_join(words, " ")


def judged_reviews(current: DataFrame) -> DataFrame:
    """Current reviews with ``clean_text`` reduced to plain words, and the ``reason`` to leave a review out of analyses.

    The reason is null for a review with valid stars, no null column and at
    least one word; otherwise it names the first of these that fails.
    """
    known = reduce(and_, (F.col(c).isNotNull() for c in ("review_id", "user_id", "business_id", "clean_text", "date")))
    words = plain_words("clean_text")
    reason = (
        F.when(~valid_stars("stars"), "invalid stars").when(~known, "null column").when(words == "", "no words")
    )
    return current.select("review_id", "user_id", "business_id", "stars", "date", words.alias("clean_text"), reason.alias("reason"))
