"""Ready-to-run jobs over a table folder.

Each job takes a ``SparkSession`` and the folder holding the input tables
(see :mod:`starlens.plans.tables`) and returns a lazy ``DataFrame``.  Jobs that
must save data (results, quarantines, merged tables) write under the session's
shared checkpoint folder (:func:`starlens.session.scratch_path`) and return
what a reader of that data sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import visits
from starlens.operators import activity as act
from starlens.operators import current as cur
from starlens.operators import languages, meetings, quality, ratings, sampling, terms, text, timeline, typical
from starlens.operators import lexicon as lex
from starlens.plans import charts, pipeline, report
from starlens.plans import tables as tb
from starlens.session import scratch_path
from starlens.sources.reviews import read_review_stream
from starlens.streaming import jobs as stream
from starlens.sources import listing as lst
from starlens.sources.results import read_result, write_result

# Defaults of the original analysis.
SAMPLE_CAP = 100_000
TOP_K = 10
TOP_WORDS = 30
MIN_REVIEWS = 1000


# ---------------------------------------------------------------- scans
def review_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with its declared schema, whole."""
    return tb.reviews(spark, tables_dir)


# ---------------------------------------------------------------- quality
def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_profile(tb.reviews(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(tb.reviews(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(tb.reviews(spark, tables_dir), "review_id")


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_count(tb.reviews(spark, tables_dir), "review_id")


def review_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_check(tb.reviews(spark, tables_dir), "review_id")


def business_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(tb.businesses(spark, tables_dir))


def duplicate_business_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_variants(tb.businesses(spark, tables_dir), "business_id")


def exact_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_repeat_rows(tb.reviews(spark, tables_dir))


def text_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.text_quality_profile(tb.reviews(spark, tables_dir))


def invalid_star_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid-star rows, written to a quarantine table and read back."""
    bad = quality.invalid_star_reviews(tb.reviews(spark, tables_dir))
    path = scratch_path(spark, "quarantine_invalid_stars")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unknown_business_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of reviews with an unknown business; the rows go to a quarantine table."""
    rv, bz = tb.reviews(spark, tables_dir), tb.businesses(spark, tables_dir)
    path = scratch_path(spark, "quarantine_unknown_business")
    quality.unknown_business_rows(rv, bz).write.mode("overwrite").parquet(path)
    quarantined = spark.read.parquet(path)
    return quarantined.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("review_id").alias("n_review_ids")
    )


# ---------------------------------------------------------------- ratings
def stars_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.stars_distribution(tb.reviews(spark, tables_dir))


def current_stars_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.current_stars_distribution(tb.reviews(spark, tables_dir))


def top_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_businesses(tb.reviews(spark, tables_dir), TOP_K)


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_users(tb.reviews(spark, tables_dir), TOP_K)


def top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_rated(tb.reviews(spark, tables_dir), MIN_REVIEWS, TOP_K)


def top_businesses_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_businesses_named(tb.reviews(spark, tables_dir), tb.businesses(spark, tables_dir), TOP_K)


def top_rated_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_rated_named(
        tb.reviews(spark, tables_dir), tb.businesses(spark, tables_dir), MIN_REVIEWS, TOP_K
    )


# ---------------------------------------------------------------- text features
def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.functions.columns import normalize_text as norm

    return tb.reviews(spark, tables_dir).select("review_id", norm("clean_text").alias("clean_text_norm"))


def char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.functions.columns import char_count as cc

    return tb.reviews(spark, tables_dir).select("review_id", cc("clean_text").alias("char_count"))


def rating_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.functions.columns import rating_group as rg

    return tb.reviews(spark, tables_dir).select("review_id", "stars", rg("stars").alias("rating_group"))


def polar_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.polar_reviews(tb.reviews(spark, tables_dir))


def length_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.length_stats(text.polar_reviews(tb.reviews(spark, tables_dir)), "rating_group")


def length_by_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.length_stats(text.polar_reviews(tb.reviews(spark, tables_dir)), "stars")


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.length_quantiles(text.polar_reviews(tb.reviews(spark, tables_dir)), "rating_group")


# ---------------------------------------------------------------- tokens
def _polar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.polar_reviews(tb.reviews(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.tokenize(_polar(spark, tables_dir))


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.filter_tokens(terms.tokenize(_polar(spark, tables_dir)))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.content_tokens(_polar(spark, tables_dir), tb.lexicons(spark, tables_dir))


def term_frequencies_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.term_frequencies_with_reviews(_polar(spark, tables_dir), tb.lexicons(spark, tables_dir))


def top_words_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = terms.content_tokens(_polar(spark, tables_dir), tb.lexicons(spark, tables_dir))
    return terms.top_words_per_group(terms.term_frequencies(toks), TOP_WORDS)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = terms.content_tokens(_polar(spark, tables_dir), tb.lexicons(spark, tables_dir))
    return terms.frequent_terms(terms.term_frequencies(toks), support=0.0075)


def lexicon_summary_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.lexicon_summary(_polar(spark, tables_dir), tb.lexicons(spark, tables_dir))


# ---------------------------------------------------------------- sample
def _sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.capped_sample(_polar(spark, tables_dir), SAMPLE_CAP)


def capped_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sample(spark, tables_dir)


def sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_sizes(_sample(spark, tables_dir))


def sampled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sampled_reviews(tb.reviews(spark, tables_dir), 0.01)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = terms.content_tokens(_sample(spark, tables_dir), tb.lexicons(spark, tables_dir))
    return terms.term_frequencies(toks)


def top_words_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.top_words(term_frequencies(spark, tables_dir), "low", TOP_WORDS)


def top_words_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.top_words(term_frequencies(spark, tables_dir), "high", TOP_WORDS)


def complaint_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.complaint_hits(_sample(spark, tables_dir), tb.lexicons(spark, tables_dir))


def positive_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.positive_hits(_sample(spark, tables_dir), tb.lexicons(spark, tables_dir))


def lexicon_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.lexicon_summary(_sample(spark, tables_dir), tb.lexicons(spark, tables_dir))


# ---------------------------------------------------------------- listing
def business_listing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.parse_listing_lines(tb.business_lines(spark, tables_dir))


def business_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed raw listing lines, ``line_no, line``, saved as a table and read back."""
    path = scratch_path(spark, "business_lines_quarantine")
    lst.malformed_lines(tb.business_lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- saved results
def saved_result_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the star distribution twice under one name and read it back."""
    base = scratch_path(spark, "results")
    dist = ratings.stars_distribution(tb.reviews(spark, tables_dir))
    write_result(dist, base, "stars_distribution")
    write_result(dist, base, "stars_distribution")
    return read_result(spark, base, "stars_distribution", n=None)


def stars_distribution_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the star distribution, read it back by count descending, keep 50 rows."""
    base = scratch_path(spark, "results")
    write_result(ratings.stars_distribution(tb.reviews(spark, tables_dir)), base, "stars_distribution")
    order = [F.col("count").desc(), F.col("stars").asc_nulls_last()]
    return read_result(spark, base, "stars_distribution", order_by=order, n=50)


# ---------------------------------------------------------------- current reviews
def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.newest_reviews(tb.reviews(spark, tables_dir))


def _current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews without their texts."""
    return cur.newest_reviews(tb.reviews(spark, tables_dir), ("date", "stars", "user_id", "business_id"))


def _current_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews with a key of their texts instead of these."""
    return cur.newest_reviews(tb.reviews(spark, tables_dir), ("date", "stars", "user_id", "business_id", "text_hash"))


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.current_listing(lst.parse_listing_lines(tb.business_lines(spark, tables_dir)))


def review_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the review feed into a versions table keyed by review id; return current reviews."""
    return cur.merge_reviews(tb.reviews(spark, tables_dir), scratch_path(spark, "current_reviews"))


def business_listing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the parsed listing lines into a listing table; return the current listing."""
    parsed = lst.parse_listing_lines(tb.business_lines(spark, tables_dir))
    return lst.merge_listing(parsed, scratch_path(spark, "current_listing"))


def edited_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.edited_reviews(tb.reviews(spark, tables_dir))


def business_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.business_scorecard(_current_ratings(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.user_activity(_current_ratings(spark, tables_dir))


def yearly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.yearly_rating_trend(cur.newest_reviews(tb.reviews(spark, tables_dir), ("date", "stars")))


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.monthly_review_volume(tb.reviews(spark, tables_dir))


def business_rolling_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.business_rolling_rating(_current_ratings(spark, tables_dir))


def category_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.category_review_stats(_current_ratings(spark, tables_dir), tb.businesses(spark, tables_dir))


def city_top_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.city_top_businesses(_current_ratings(spark, tables_dir), _listing(spark, tables_dir))


def listing_vs_review_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.listing_vs_review_rating(_current_ratings(spark, tables_dir), _listing(spark, tables_dir))


def reviews_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews with listing attributes, written as a table and read back."""
    path = scratch_path(spark, "reviews_enriched")
    act.enrich_reviews(_current(spark, tables_dir), _listing(spark, tables_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def duplicate_text_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.duplicate_text_reviews(_current_keyed(spark, tables_dir))


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_distinct_reviewers(tb.reviews(spark, tables_dir))


def duplicate_text_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.duplicate_text_members(_current_keyed(spark, tables_dir))


def reviewer_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.reviewer_rating_drift(_current_ratings(spark, tables_dir))


def city_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.city_rating_trend(_current_ratings(spark, tables_dir), tb.businesses(spark, tables_dir))


def category_lexicon_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.category_lexicon_rates(
        _current(spark, tables_dir), tb.businesses(spark, tables_dir), tb.lexicons(spark, tables_dir)
    )


def review_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table that analyses start from: complete reviews in plain lower-case words.

    Cleaned reviews and those left out, with the reason, are written as two
    tables side by side; the cleaned one is read back.
    """
    base = scratch_path(spark, "review_cleaning")
    judged = text.judged_reviews(_current(spark, tables_dir)).withColumn("kept", F.col("reason").isNull())
    # One pass over the reviews writes both.
    judged.write.partitionBy("kept").parquet(base)
    return spark.read.schema(judged.schema).parquet(base).filter("kept").select("review_id", "user_id", "business_id", "stars", "clean_text", "date")


# ---------------------------------------------------------------- histories
def review_prior_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ratings the business and the author of each review had before it: model input without leaks."""
    return timeline.prior_history(_current_ratings(spark, tables_dir))


def business_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest seven days of each business."""
    return timeline.review_bursts(_current_ratings(spark, tables_dir))


def business_review_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and longest time between reviews of each business, and how long it has been quiet."""
    return timeline.review_gaps(_current_ratings(spark, tables_dir))


def business_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the ratings of each business changed most for good."""
    return timeline.rating_shifts(_current_ratings(spark, tables_dir))


def listing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that only the typed listing or only its raw lines have."""
    parsed = lst.parse_listing_lines(tb.business_lines(spark, tables_dir))
    return quality.reconcile_listing(tb.businesses(spark, tables_dir), parsed)


def review_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word phrases of low- and high-rated reviews, and how far they exceed chance."""
    return terms.phrases(_polar(spark, tables_dir), tb.lexicons(spark, tables_dir))


def typical_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The low- and the high-rated review that best stand for all others of a business."""
    return typical.typical_reviews(_current(spark, tables_dir), tb.lexicons(spark, tables_dir))


def review_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of guest reviews per language for each business."""
    return languages.language_mix(tb.guest_reviews(spark, tables_dir), tb.language_samples(spark, tables_dir))


def coordinated_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors who review two or more of the same businesses within a day of each other."""
    return meetings.coordinated_reviewers(meetings.meetings(_current_ratings(spark, tables_dir)))


def screened_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings without copied and coordinated reviews, which are saved with their reasons."""
    path = scratch_path(spark, "suspect_reviews")
    current = _current_keyed(spark, tables_dir)
    meetings.suspect_reviews(current, meetings.meetings(current)).write.parquet(path)
    return meetings.screened_ratings(current, spark.read.parquet(path))


# ---------------------------------------------------------------- charts
def chart_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.stars_series(ratings.stars_distribution(tb.reviews(spark, tables_dir)))


def chart_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.length_series(length_by_group(spark, tables_dir))


def chart_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.words_series(term_frequencies(spark, tables_dir), 10)


def chart_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.lexicon_series(lexicon_summary(spark, tables_dir))


# ---------------------------------------------------------------- whole runs
def review_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and save the ten result datasets; return their row counts."""
    base = scratch_path(spark, "results")
    return pipeline.run_analysis(
        tb.reviews(spark, tables_dir),
        tb.business_lines(spark, tables_dir),
        tb.lexicons(spark, tables_dir),
        base,
    )


def review_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the analysis, then read the saved datasets back as a report table."""
    base = scratch_path(spark, "results")
    pipeline.run_analysis(
        tb.reviews(spark, tables_dir),
        tb.business_lines(spark, tables_dir),
        tb.lexicons(spark, tables_dir),
        base,
    )
    return report.report(spark, base)


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that set low-rated reviews apart from high-rated ones."""
    return terms.distinctive_words(term_frequencies_full(spark, tables_dir))


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors of each starting year who still write in later years."""
    return visits.reviewer_retention(_current_ratings(spark, tables_dir))


def reviewer_business_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors who come back to a business in another year."""
    return visits.repeat_visits(_current_ratings(spark, tables_dir))


# ---------------------------------------------------------------- streams
def _review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A stream reads folders or patterns; this pattern fits the table as one file and as a folder of files.
    return read_review_stream(spark, f"{tables_dir}/reviews.parque[t]")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stars_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running star distribution over the review stream, read from its result table."""
    base = scratch_path(spark, "stream_stars_distribution")
    _finish(stream.run_stars_distribution(_review_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint"))
    return stream.read_table(spark, f"{base}/table")


def stream_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running monthly volume per rating group over the review stream."""
    base = scratch_path(spark, "stream_monthly_volume")
    _finish(stream.run_monthly_volume(_review_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint"))
    return stream.read_table(spark, f"{base}/table")


def stream_lexicon_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lexicon summary over every polar review of the stream."""
    base = scratch_path(spark, "stream_lexicon_hits")
    _finish(
        stream.run_lexicon_hits(
            _review_stream(spark, tables_dir), tb.lexicons(spark, tables_dir), f"{base}/table", f"{base}/checkpoint"
        )
    )
    return stream.read_table(spark, f"{base}/table").orderBy("rating_group")


def stream_business_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-reviewed businesses from the running per-business counts."""
    base = scratch_path(spark, "stream_business_counts")
    _finish(stream.run_business_counts(_review_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint"))
    counts = stream.read_table(spark, f"{base}/table")
    return counts.orderBy(F.col("count").desc(), F.col("business_id").asc_nulls_last()).limit(TOP_K)


def stream_invalid_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the review stream to clean and quarantine tables; return the quarantine."""
    base = scratch_path(spark, "stream_quarantine")
    _finish(
        stream.run_quarantine(
            _review_stream(spark, tables_dir),
            tb.businesses(spark, tables_dir),
            f"{base}/clean",
            f"{base}/quarantine",
            f"{base}/checkpoint",
        )
    )
    return stream.read_appended(spark, f"{base}/quarantine", stream.QUARANTINE_SCHEMA)


def stream_watermarked_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of the review stream, each day final once past the lateness limit."""
    base = scratch_path(spark, "stream_daily_volume")
    _finish(stream.run_watermarked_daily_volume(_review_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint"))
    return stream.read_appended(spark, f"{base}/table", stream.DAILY_SCHEMA)


def review_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the review stream into a current-reviews table; return current reviews."""
    base = scratch_path(spark, "stream_review_upsert")
    _finish(stream.run_review_upsert(_review_stream(spark, tables_dir), f"{base}/versions", f"{base}/checkpoint"))
    return stream.current_from_versions(spark, f"{base}/versions")


# ---------------------------------------------------------------- graph and models
def reviewer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.operators import graph

    return graph.reviewer_components(tb.reviews(spark, tables_dir))


def rating_bias_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.operators import models

    return models.fit_rating_biases(models.bias_training_ratings(_current_ratings(spark, tables_dir)))


def sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.operators import models

    return models.sentiment_classifier(_current(spark, tables_dir), tb.lexicons(spark, tables_dir))


def star_rating_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.operators import models

    return models.star_rating_regression(_current(spark, tables_dir), tb.lexicons(spark, tables_dir))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.operators import models

    return models.review_topics(_current(spark, tables_dir), tb.lexicons(spark, tables_dir)).drop("words")


def review_topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that make the topics of reviews readable."""
    from starlens.operators import models

    return models.topic_words(models.review_topics(_current(spark, tables_dir), tb.lexicons(spark, tables_dir)))


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten businesses for each author that they have not reviewed and would probably rate highly."""
    from starlens.operators import recommend

    return recommend.recommend(_current_ratings(spark, tables_dir))
