"""Current reviews, streams over tables of many files, and snapshots that survive a crash."""

import os
from datetime import datetime, timedelta

import pytest

from starlens.functions.columns import is_all_digits, text_key
from starlens.operators import activity, current, quality, ratings, text
from starlens.plans import jobs
from starlens.sources.reviews import REVIEW_SCHEMA
from starlens.sources.tables import read_snapshot, write_snapshot
from starlens.streaming import jobs as stream

T0 = datetime(2021, 3, 1)


@pytest.fixture(scope="module")
def reviews(spark):
    """Made-up reviews with re-deliveries, edits and ties on date and stars."""
    rows = []
    for i in range(60):
        rows += [(f"r{i}", f"u{i % 9}", f"b{i % 5}", float(i % 5 + 1), f"text {i}", T0 + timedelta(days=i))] * (1 + i % 3)
        if i % 4 == 0:
            rows.append((f"r{i}", f"u{i % 9}", f"b{(i + 1) % 5}", float(i % 5 + 1), f"text {i} again", T0 + timedelta(days=i)))
    return spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(4)


def test_newest_reviews_equal_the_counted_form(reviews):
    columns = ("user_id", "business_id", "stars", "clean_text", "date")
    want = current.current_reviews(reviews).select("review_id", *columns).collect()
    assert sorted(current.newest_reviews(reviews, columns).collect()) == sorted(want)


def test_ratings_over_time_never_read_the_text(spark, reviews, scratch):
    path = os.path.join(scratch, "reviews.parquet")
    reviews.write.parquet(path)
    for job in (jobs.yearly_rating_trend, jobs.current_stars_distribution):
        plan = job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "clean_text" not in plan


@pytest.mark.parametrize("files", [1, 4])
def test_streams_read_a_table_of_any_number_of_files(spark, reviews, scratch, files):
    reviews.repartition(files).write.parquet(os.path.join(scratch, "reviews.parquet"))
    got = jobs.stream_stars_distribution(spark, scratch).collect()
    assert sorted(got) == sorted(ratings.stars_distribution(reviews).collect())


def test_a_snapshot_that_died_is_passed_over(spark, scratch):
    table = os.path.join(scratch, "t")
    write_snapshot(spark.range(3), table)
    os.makedirs(os.path.join(table, "snapshot=00000001"))
    assert read_snapshot(spark, table).count() == 3
    write_snapshot(spark.range(5), table)
    assert read_snapshot(spark, table).count() == 5


def test_damaged_results_are_not_taken_for_none(spark, scratch):
    table = os.path.join(scratch, "bad")
    assert stream.read_appended(spark, table, stream.DAILY_SCHEMA).count() == 0
    os.makedirs(table)
    with open(os.path.join(table, "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        stream.read_appended(spark, table, stream.DAILY_SCHEMA).collect()


def test_merging_a_feed_again_changes_nothing(spark, reviews, scratch):
    table = os.path.join(scratch, "versions")
    once = sorted(current.merge_reviews(reviews, table).collect())
    assert sorted(current.merge_reviews(reviews, table).collect()) == once


def test_line_separators_are_not_digits_or_blanks(spark):
    df = spark.createDataFrame([("123",), ("123\u0085",), (" \u0085",), (" ",)], "clean_text string")
    assert [r[0] for r in df.select(is_all_digits("clean_text")).collect()] == [True, False, False, False]
    assert text.text_quality_profile(df).first().n_blank == 1


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "review_id string, stars double")
    assert {r.n_rows for r in quality.quality_check(empty, "review_id").collect()} == {0}


def test_estimates_of_small_groups_are_close(spark):
    rows = [(f"b{n}", f"u{i}") for n in (1, 2, 30, 100, 3000) for i in range(n)] + [("none", None)]
    got = activity.approx_distinct_reviewers(spark.createDataFrame(rows, "business_id string, user_id string"))
    for r in got.collect():
        n = 0 if r.business_id == "none" else int(r.business_id[1:])
        assert abs(r.n_users_approx - n) <= 0.05 * n


def test_naming_the_top_never_shuffles_the_listing(spark, reviews):
    listing = spark.createDataFrame([("b0", "A", "X", 1.0), ("b0", "A2", "X", 1.0), ("b1", "B", "Y", 2.0)],
                                    "business_id string, name string, city string, stars double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = ratings.top_businesses_named(reviews, listing, 3)
        plan = named._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftSemi, " in plan and "rightHint=(strategy=broadcast)" in plan
        top = ratings.top_businesses(reviews, 3).collect()
        assert named.count() == sum({"b0": 2}.get(r.business_id, 1) for r in top)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_keys_of_texts_are_those_of_the_newest_versions(spark):
    # Made-up versions: some differ in nothing but their text, or in white space only.
    day = datetime(2022, 5, 1)
    texts = ["a b", " a\tb ", "z", "", None, " \n"]
    rows = [(f"r{i % 40}", "u", f"b{i % 2}", 3.0, texts[i * i % 6], day + timedelta(days=i % 3)) for i in range(300)]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, clean_text string, date timestamp")
    columns = ("user_id", "business_id", "text_hash")
    whole = current.newest_reviews(reviews).withColumn("text_hash", text_key("clean_text")).select("review_id", *columns)
    found = current.newest_reviews(reviews, columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert found.filter("text_hash is null").count() and found.filter("text_hash is not null").count()
