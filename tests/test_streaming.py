"""Streaming jobs: results after a stop and restart equal the batch answer."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starlens.operators import current, ratings
from starlens.sources.lexicons import default_lexicons
from starlens.sources.reviews import REVIEW_SCHEMA, read_review_stream
from starlens.streaming import jobs as stream

T0 = datetime(2020, 1, 1)


def _rows(start, n, late=False):
    # Made-up reviews: ids repeat across files, stars include NaN and null.
    stars = [1.0, 2.0, 3.0, 4.0, 5.0, float("nan"), None, 4.5]
    out = []
    for i in range(start, start + n):
        d = T0 + timedelta(days=i) - (timedelta(days=400) if late and i % 5 == 0 else timedelta(0))
        out.append((f"r{i % 40}", f"u{i % 7}", None if i % 13 == 0 else f"b{i % 4}", stars[i % 8], f"great rude {i}", d))
    return out


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_restart_neither_loses_nor_repeats(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(spark, src, "part1", _rows(0, 30))
    _write(spark, src, "part2", _rows(30, 30))
    table, cp = os.path.join(scratch, "t"), os.path.join(scratch, "cp")
    upsert_t, upsert_cp = os.path.join(scratch, "u"), os.path.join(scratch, "ucp")

    def run():
        s = read_review_stream(spark, src + "/*", max_files_per_trigger=1)
        stream.run_stars_distribution(s, table, cp).awaitTermination()
        s = read_review_stream(spark, src + "/*", max_files_per_trigger=1)
        stream.run_review_upsert(s, upsert_t, upsert_cp).awaitTermination()

    run()
    _write(spark, src, "part3", _rows(60, 30, late=True))
    run()
    run()  # a restart with nothing new changes nothing

    everything = spark.read.schema(REVIEW_SCHEMA).parquet(src + "/*")
    want = sorted(map(repr, ratings.stars_distribution(everything).collect()))
    got = sorted(map(repr, stream.read_table(spark, table).collect()))
    assert got == want
    want_cur = sorted(map(repr, current.current_reviews(everything).collect()))
    got_cur = sorted(map(repr, stream.current_from_versions(spark, upsert_t).collect()))
    assert got_cur == want_cur


def test_lexicon_and_quarantine_streams(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(spark, src, "part1", _rows(0, 25))
    _write(spark, src, "part2", _rows(25, 25))
    lex = default_lexicons(spark)
    biz = spark.createDataFrame([("b0",), ("b1",), ("b1",)], "business_id string")
    s = read_review_stream(spark, src + "/*", max_files_per_trigger=1)
    stream.run_lexicon_hits(s, lex, os.path.join(scratch, "lex"), os.path.join(scratch, "lcp")).awaitTermination()
    got = {r.rating_group: (r.n_reviews, r.complaint_word_hits, r.positive_word_hits)
           for r in stream.read_table(spark, os.path.join(scratch, "lex")).collect()}
    rows = _rows(0, 50)
    for g, stars in (("low", (1.0, 2.0)), ("high", (4.0, 5.0))):
        n = sum(1 for r in rows if r[3] in stars)
        assert got[g] == (n, n, n)

    s = read_review_stream(spark, src + "/*", max_files_per_trigger=1)
    stream.run_quarantine(s, biz, os.path.join(scratch, "clean"), os.path.join(scratch, "bad"),
                          os.path.join(scratch, "qcp")).awaitTermination()
    bad = stream.read_appended(spark, os.path.join(scratch, "bad"), stream.QUARANTINE_SCHEMA).collect()
    valid = {1.0, 2.0, 3.0, 4.0, 5.0}
    want_bad = [r for r in rows if r[3] not in valid or r[2] not in ("b0", "b1")]
    assert len(bad) == len(want_bad)
    assert sum(1 for r in bad if r.reason == "bad_stars") == sum(1 for r in rows if r[3] not in valid)
    clean = spark.read.parquet(os.path.join(scratch, "clean")).count()
    assert clean + len(bad) == len(rows)


def test_watermark_drops_rows_after_their_day_closed(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table, cp = os.path.join(scratch, "daily"), os.path.join(scratch, "cp")

    def run():
        s = read_review_stream(spark, src + "/*", max_files_per_trigger=1)
        stream.run_watermarked_daily_volume(s, table, cp, "2 days").awaitTermination()

    _write(spark, src, "part1", [("a", "u", "b", 5.0, "x", T0 + timedelta(days=i)) for i in range(10)])
    run()
    # The second file brings one row for a long-closed day and one for a new day.
    _write(spark, src, "part2", [("b", "u", "b", 5.0, "x", T0), ("c", "u", "b", 5.0, "x", T0 + timedelta(days=30))])
    run()
    got = {r.day: r.n_reviews for r in stream.read_appended(spark, table, stream.DAILY_SCHEMA).collect()}
    assert got[T0.date()] == 1
    assert all(v == 1 for v in got.values())
