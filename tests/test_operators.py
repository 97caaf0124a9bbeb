"""Operator behaviour on small tables built here, including odd rows."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starlens.functions.columns import char_count, normalize_text, rating_group
from starlens.operators import activity, current, lexicon, quality, ratings, sampling, terms, text
from starlens.sources.lexicons import default_lexicons
from starlens.sources.listing import current_listing, malformed_lines, parse_listing_lines
from starlens.sources.reviews import REVIEW_SCHEMA

T0 = datetime(2020, 1, 1)

# A nine-row review table: nulls, ties, a repeated id, odd stars, case,
# punctuation, tabs and an empty text.
EDGE = [
    ("r1", "u1", "b1", 1.0, "  rude   rude\tstaff ", T0),
    ("r2", "u1", "b1", 2.0, "not great 123 ok", T0),
    ("r3", "u2", "b1", 5.0, "great food and great 4x4", T0),
    ("r4", "u2", "b2", 4.0, "The Great great!", T0),
    ("r5", "u3", "b2", 3.0, "terrible", T0),
    ("r6", "u3", "b9", 5.0, None, T0),
    ("r7", None, "b9", None, "nice", T0),
    ("r7", "u1", "b2", 1.5, "cold", T0),
    ("r7", "u4", None, 4.0, "", T0),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE, REVIEW_SCHEMA)


@pytest.fixture()
def lex(spark):
    return default_lexicons(spark)


def test_normalize_and_length(spark):
    rows = [("a\t\x0b b\r\n",), ("\xa0x  y\xa0",), (None,), ("   ",), ("é\U0001F600",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(normalize_text("t").alias("n"), char_count("t").alias("c")).collect()
    assert [r.n for r in got] == ["a b", "\xa0x y\xa0", None, "", "é\U0001F600"]
    assert [r.c for r in got] == [3, 5, None, 0, 3]
    again = df.select(normalize_text(normalize_text("t")).alias("n")).collect()
    assert [r.n for r in again] == [r.n for r in got]


def test_rating_group_is_membership(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (5.0,), (1.5,), (None,), (float("nan"),), (10.0,)], "s double")
    assert [r.g for r in df.select(rating_group("s").alias("g")).collect()] == [
        "low", "low", "mid", "high", "high", "mid", "mid", "mid", "mid"
    ]


def test_length_stats_edge(edge):
    polar = text.polar_reviews(edge)
    got = {r.rating_group: r for r in text.length_stats(polar, "rating_group").collect()}
    assert got["high"].n == 4 and got["high"].median_chars == 16
    assert got["high"].avg_chars == pytest.approx(40 / 3)
    assert got["low"].n == 2 and got["low"].median_chars == 15
    assert got["low"].std_chars == pytest.approx(math.sqrt(0.5))


def test_term_frequencies_edge(edge, lex):
    toks = terms.content_tokens(text.polar_reviews(edge), lex)
    got = {(r.rating_group, r.token): r["count"] for r in terms.term_frequencies(toks).collect()}
    assert got == {
        ("high", "great"): 2, ("high", "4x4"): 1, ("high", "Great"): 1, ("high", "The"): 1,
        ("high", "food"): 1, ("high", "great!"): 1, ("low", "rude"): 2, ("low", "great"): 1,
        ("low", "staff"): 1,
    }


def test_lexicon_summary_edge(edge, lex):
    got = {r.rating_group: r for r in lexicon.lexicon_summary(text.polar_reviews(edge), lex).collect()}
    h, lo = got["high"], got["low"]
    assert (h.n_reviews, h.complaint_word_hits, h.positive_word_hits) == (4, 0, 2)
    assert (lo.n_reviews, lo.complaint_word_hits, lo.positive_word_hits) == (2, 2, 1)
    assert h.positive_hits_per_review == 0.5 and lo.complaint_hits_per_review == 1.0


def test_fused_summary_equals_separate_counts(edge, lex):
    polar = text.polar_reviews(edge)
    toks = terms.content_tokens(polar, lex)
    sep = {r.rating_group: r.complaint_word_hits for r in lexicon.lexicon_hits(toks, lex, "complaint").collect()}
    fused = {r.rating_group: r.complaint_word_hits for r in lexicon.lexicon_summary(polar, lex).collect()}
    assert {k: v for k, v in fused.items() if v} == sep


def test_top_rated_and_ties(edge):
    got = [(r.business_id, r.avg_rating, r.n_reviews) for r in ratings.top_rated(edge, 1).collect()]
    assert got[0] == ("b9", 5.0, 2)
    assert got[1] == (None, 4.0, 1)
    assert [r.business_id for r in ratings.top_by_count(edge, "business_id", 1).collect()] == ["b1"]


def test_top_businesses_named_keeps_unknown(spark, edge):
    listing = spark.createDataFrame([("b1", "One", "X", 4.0), ("b2", "Two", "Y", 3.0)], "business_id string, name string, city string, stars double")
    got = ratings.top_businesses_named(edge, listing, 10).collect()
    assert len(got) == 4
    assert sorted((r.name or "", r["count"]) for r in got) == [("", 1), ("", 2), ("One", 3), ("Two", 3)]


def test_quality_edge(edge):
    assert quality.null_profile(edge).collect()[0].asDict() == {
        "review_id": 0, "user_id": 1, "business_id": 1, "stars": 1, "clean_text": 1, "date": 0
    }
    assert [(r.review_id, r["count"]) for r in quality.duplicate_keys(edge).collect()] == [("r7", 3)]
    assert quality.duplicate_key_count(edge).collect()[0].n_duplicate_keys == 1


def _brute_sample(rows, n):
    """Reference: sort each group by (md5, id, text with null first) and cut."""
    out = []
    for g in ("low", "high"):
        grp = [r for r in rows if r[1] == g]
        grp.sort(key=lambda r: (hashlib.md5(r[0].encode()).hexdigest(), r[0], (r[2] is not None, r[2] or "")))
        out.extend(grp[:n])
    return sorted(out, key=repr)


@pytest.mark.parametrize("n", [1, 7, 40, 1000])
def test_capped_sample_matches_brute_force(spark, n):
    # A hot id repeated many times, edited versions of one id, null texts.
    rows = [(f"id{i}", "low" if i % 3 else "high", f"text {i % 5}") for i in range(120)]
    rows += [("hot", "low", "same")] * 50 + [("ed", "high", None), ("ed", "high", "v2"), ("ed", "high", "v1")]
    polar = spark.createDataFrame(rows, "review_id string, rating_group string, clean_text_norm string")
    got = sorted((tuple(r) for r in sampling.capped_sample(polar.repartition(5), n).collect()), key=repr)
    assert got == _brute_sample(rows, n)


def _ids_sharing_a_bucket(k):
    """``k`` ids whose MD5 hex digests share their first five digits (one sample bucket)."""
    seen = {}
    i = 0
    while True:
        rid = f"c{i}"
        ids = seen.setdefault(hashlib.md5(rid.encode()).hexdigest()[:5], [])
        ids.append(rid)
        if len(ids) == k:
            return ids
        i += 1


def test_capped_sample_cuts_inside_a_shared_bucket(spark):
    # Made-up rows: three ids in one hash bucket, one of them with two texts and a repeat.
    a, b, c = _ids_sharing_a_bucket(3)
    rows = [(a, "low", "x"), (b, "low", "y"), (b, "low", None), (b, "low", "y"), (c, "low", "z")]
    rows += [(f"o{i}", "low", "t") for i in range(8)] + [(a, "high", "h")]
    polar = spark.createDataFrame(rows, "review_id string, rating_group string, clean_text_norm string").repartition(3)
    for n in range(1, len(rows) + 1):
        got = sorted((tuple(r) for r in sampling.capped_sample(polar, n).collect()), key=repr)
        assert got == _brute_sample(rows, n), n


def test_capped_sample_independent_of_partitioning(spark):
    rows = [(f"id{i}", "low" if i % 2 else "high", f"t{i}") for i in range(300)]
    polar = spark.createDataFrame(rows, "review_id string, rating_group string, clean_text_norm string")
    a = sorted(map(tuple, sampling.capped_sample(polar.repartition(1), 37).collect()))
    b = sorted(map(tuple, sampling.capped_sample(polar.repartition(7), 37).collect()))
    assert a == b and len(a) == 74


def test_sampled_reviews_keeps_all_versions(spark):
    rows = [(f"k{i}", f"v{j}") for i in range(3000) for j in range(2)]
    df = spark.createDataFrame(rows, "review_id string, v string")
    got = sampling.sampled_reviews(df, 0.01).groupBy("review_id").count().collect()
    assert all(r["count"] == 2 for r in got)
    want = {f"k{i}" for i in range(3000) if int(hashlib.md5(f"k{i}".encode()).hexdigest()[:8], 16) < 42949673}
    assert {r.review_id for r in got} == want


def test_current_reviews_tie_breaks(spark):
    nan = float("nan")
    rows = [
        ("a", "u1", "b1", 3.0, "x", T0), ("a", "u1", "b1", 3.0, "x", T0),
        ("a", "u1", "b1", nan, "x", T0), ("a", "u1", "b1", 5.0, "z", T0),
        ("b", "u1", "b1", None, "q", T0), ("b", "u2", "b1", 1.0, "q", T0),
        ("c", "u1", "b1", 1.0, "old", T0), ("c", "u1", "b1", 2.0, "new", datetime(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = {r.review_id: r for r in current.current_reviews(df).collect()}
    assert math.isnan(got["a"].stars) and got["a"].n_versions == 3
    assert got["b"].stars == 1.0 and got["c"].clean_text == "new"


def test_listing_parse_keeps_malformed_visible(spark):
    # Made-up listing lines covering each kind of damage.
    lines = [
        '{"business_id": "b1", "name": "A", "city": "X", "stars": 4.5}',
        '{"business_id": "b1", "name": "A2", "stars": "4.5"}',
        '{"business_id": "b2", "stars": 3, }',
        '{"business_id": "b3", "name": "C"',
        "null",
        '[{"business_id": "b4"}]',
        "<html></html>",
        "﻿{}",
        "   ",
        '{"stars": 2.0, "business_id": "b1", "name": null}',
        '{"business_id": "b5", "stars": NaN}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    parsed = {r.line_no: r for r in parse_listing_lines(df).collect()}
    assert 8 not in parsed
    assert [k for k, r in sorted(parsed.items()) if r.malformed] == [1, 2, 3, 4, 5, 6, 7, 10]
    assert parsed[0].stars == 4.5 and parsed[9].name is None
    cur = {r.business_id: r for r in current_listing(parse_listing_lines(df)).collect()}
    assert cur["b1"].line_no == 9 and cur["b1"].n_versions == 2 and cur["b1"].name is None
    bad = sorted((r.line_no, r.line) for r in malformed_lines(df).collect())
    assert bad == [(k, lines[k]) for k in [1, 2, 3, 4, 5, 6, 7, 10]]


def test_empty_input(spark, lex):
    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    assert ratings.stars_distribution(empty).count() == 0
    assert lexicon.lexicon_summary(text.polar_reviews(empty), lex).count() == 0
    assert sampling.capped_sample(text.polar_reviews(empty), 5).count() == 0


def test_no_python_udf_in_text_path(edge, lex):
    sample = sampling.capped_sample(text.polar_reviews(edge), 2)
    plan = lexicon.lexicon_summary(sample, lex)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_polar_filter_reaches_scan(spark, data_root):
    from starlens.sources.reviews import read_reviews

    df = text.polar_reviews(read_reviews(spark, f"{data_root}/sf0.001/reviews.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(stars" in plan


def test_duplicate_text_members_agree_with_groups(spark):
    # Made-up reviews: one text shared by most rows, white-space variants, and texts left out.
    rows = [(f"h{i:03d}", f"u{i % 7}", "b1", 5.0, "Great  food!" if i % 2 else " Great food!\n", T0) for i in range(300)]
    rows += [
        ("a1", "u1", "b2", 1.0, "bad", T0), ("a2", None, "b2", 2.0, "bad", T0),
        ("a3", "u3", "b2", 3.0, "Bad", T0), ("a4", "u4", "b3", 4.0, "   ", T0),
        ("a5", "u5", "b3", 4.0, "", T0), ("a6", "u6", "b3", 4.0, None, T0),
        ("a7", "u7", "b3", 4.0, None, T0),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(4)
    members = activity.duplicate_text_members(df).collect()
    groups = {r.text_hash: r for r in activity.duplicate_text_reviews(df).collect()}
    assert len(members) == 302 and len(groups) == 2
    by_hash = {}
    for m in members:
        by_hash.setdefault(m.text_hash, []).append(m.review_id)
        assert m.n_reviews == groups[m.text_hash].n_reviews
    assert {h: sorted(ids) for h, ids in by_hash.items()} == {h: g.review_ids for h, g in groups.items()}
    assert groups[hashlib.md5(b"Great food!").hexdigest()].n_users == 7
    assert groups[hashlib.md5(b"bad").hexdigest()].n_users == 1


def test_frequent_terms_matches_brute_force(spark):
    # Made-up token counts: a dominant token, ties at the threshold, a group with one token.
    freqs = [("low", "bad", 50), ("low", "meh", 25), ("low", "ok", 24), ("low", "x", 1),
             ("high", "good", 10), ("high", "fine", 10), ("high", "yes", 5), ("mid", "only", 3)]
    df = spark.createDataFrame(freqs, "rating_group string, token string, count bigint")
    for support in (0.0, 0.01, 0.25, 0.4, 1.0):
        totals = {}
        for g, _, c in freqs:
            totals[g] = totals.get(g, 0) + c
        want = sorted((g, t, c) for g, t, c in freqs if c >= support * totals[g])
        got = sorted(tuple(r) for r in terms.frequent_terms(df, support=support).collect())
        assert got == want, support
