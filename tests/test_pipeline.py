"""The full analysis run saves the same rows as its stand-alone jobs, and reruns replace them."""

import os

import pytest

from compare import rows_match
from starlens.operators import ratings
from starlens.plans import jobs, pipeline
from starlens.plans import tables as tb
from starlens.sources.listing import parse_listing_lines
from starlens.sources.results import result_path

# Length datasets hold approximate medians; they are compared without them.
APPROX = {"charcount_low_high": "median_chars", "charcount_by_star": "median_chars"}


def _expected(spark, tables):
    listing = parse_listing_lines(tb.business_lines(spark, tables)).filter("not malformed")
    reviews = tb.reviews(spark, tables)
    return {
        "stars_distribution": jobs.stars_distribution(spark, tables),
        "top_10_businesses": jobs.top_businesses(spark, tables),
        "top_10_businesses_named": ratings.top_businesses_named(reviews, listing, jobs.TOP_K),
        "top_rated_min1000_reviews": ratings.top_rated_named(reviews, listing, jobs.MIN_REVIEWS, jobs.TOP_K),
        "top_10_users": jobs.top_users(spark, tables),
        "charcount_low_high": jobs.length_by_group(spark, tables),
        "charcount_by_star": jobs.length_by_star(spark, tables),
        "top_words_low_sample": jobs.top_words_low(spark, tables),
        "top_words_high_sample": jobs.top_words_high(spark, tables),
        "lexicon_summary_sample": jobs.lexicon_summary(spark, tables),
    }


def _rows(df, name):
    cols = [c for c in df.columns if c != APPROX.get(name)]
    return df.select(*cols).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_saves_what_the_jobs_return(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    base = os.path.join(scratch, "results")
    args = (tb.reviews(spark, tables), tb.business_lines(spark, tables), tb.lexicons(spark, tables), base)
    counts = {r.dataset: r.n_rows for r in pipeline.run_analysis(*args).collect()}
    want = _expected(spark, tables)
    assert set(counts) == set(want)
    first = {}
    for name, df in want.items():
        saved = spark.read.parquet(result_path(base, name))
        first[name] = _rows(saved, name)
        ok, msg = rows_match(first[name], _rows(df, name))
        assert ok, f"{name}: {msg}"
        assert counts[name] == len(first[name])
    # A second run, one job at a time, replaces every dataset with the same rows.
    again = {r.dataset: r.n_rows for r in pipeline.run_analysis(*args, concurrent_jobs=1).collect()}
    assert again == counts
    for name in want:
        ok, msg = rows_match(_rows(spark.read.parquet(result_path(base, name)), name), first[name])
        assert ok, f"{name} after rerun: {msg}"
