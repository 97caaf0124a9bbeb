"""The whole review analysis: ten result datasets, computed and saved.

Shared inputs are computed once: the polar reviews with their text features
and the capped sample are persisted (memory and disk) for the length
statistics, word counts and lexicon summary, then released.  Persisted blocks
lost with an executor are recomputed from lineage.

The ten saves are independent Spark jobs and are submitted from a few driver
threads at once: the top-k jobs are small, and running them beside the text
jobs keeps the cluster's cores busy instead of idling between jobs.  Two jobs
reading the same persisted partition share it; the block manager computes
each block once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starlens.operators import lexicon as lex
from starlens.operators import ratings, sampling, terms, text
from starlens.sources.listing import parse_listing_lines
from starlens.sources.results import write_result

RUN_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("n_rows", T.LongType())]
)


def _one_group(top_words: DataFrame, group: str) -> DataFrame:
    return top_words.filter(top_words["rating_group"] == group).select("rating_group", "token", "count")


def run_analysis(
    reviews: DataFrame,
    listing_lines: DataFrame,
    lexicons: DataFrame,
    base: str,
    sample_cap: int | None = 100_000,
    k: int = 10,
    min_reviews: int = 1000,
    n_words: int = 30,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Compute and save the ten datasets under ``base``; return ``dataset, n_rows``.

    The listing comes from raw JSON lines parsed with a declared schema; only
    well-formed lines are used.  Saving overwrites, so a rerun replaces the
    previous run's datasets.  Row counts are read from the saved files.  At
    most ``concurrent_jobs`` saves run at a time (1 runs them in order).
    """
    spark = reviews.sparkSession
    listing = parse_listing_lines(listing_lines).filter("not malformed")

    polar = text.polar_reviews(reviews)
    # Both length reports share these narrow columns; the full text is never stored.
    lengths = polar.select("stars", "rating_group", "char_count").persist(StorageLevel.MEMORY_AND_DISK)
    sample = sampling.capped_sample(polar, sample_cap).persist(StorageLevel.MEMORY_AND_DISK)
    freqs = terms.term_frequencies(terms.content_tokens(sample, lexicons))
    # Both word datasets come from one ranking per group, kept in memory.
    top_words = terms.top_words_per_group(freqs, n_words).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        datasets: list[tuple[str, DataFrame]] = [
            ("stars_distribution", ratings.stars_distribution(reviews)),
            ("top_10_businesses", ratings.top_businesses(reviews, k)),
            ("top_10_businesses_named", ratings.top_businesses_named(reviews, listing, k)),
            ("top_rated_min1000_reviews", ratings.top_rated_named(reviews, listing, min_reviews, k)),
            ("top_10_users", ratings.top_users(reviews, k)),
            ("charcount_low_high", text.length_stats(lengths, "rating_group")),
            ("charcount_by_star", text.length_stats(lengths, "stars")),
            ("top_words_low_sample", _one_group(top_words, "low")),
            ("top_words_high_sample", _one_group(top_words, "high")),
            ("lexicon_summary_sample", lex.lexicon_summary(sample, lexicons)),
        ]

        def save(item: tuple[str, DataFrame]) -> tuple[str, int]:
            name, df = item
            path = write_result(df, base, name)
            return name, spark.read.parquet(path).count()

        with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
            counts = list(pool.map(save, datasets))
    finally:
        top_words.unpersist()
        sample.unpersist()
        lengths.unpersist()
    return spark.createDataFrame(counts, RUN_SCHEMA)
