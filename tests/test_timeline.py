from datetime import datetime, timedelta

import pytest

from starlens.operators import current, timeline

START = datetime(2020, 1, 1)
SCHEMA = "review_id string, user_id string, business_id string, stars double, clean_text string, date timestamp"


@pytest.fixture(scope="module")
def rows():
    """Made-up reviews: one business holds half of them, and many share a moment."""
    out = []
    for i in range(600):
        business = "hot" if i % 2 else f"b{i % 7}"
        at = START + timedelta(hours=(i * 37) % 4001 // 3)
        out.append((f"r{i}", f"u{i % 11}" if i % 13 else None, business, float(i % 7), "text", at))
    # A flood of reviews, and windows whose end falls on a review.
    out += [(f"x{i}", "a", "hot", 1.0, "text", START + timedelta(days=60, minutes=i)) for i in range(90)]
    out += [("e0", "a", "edge", 5.0, "t", START), ("e1", "a", "edge", 1.0, "t", START + timedelta(days=7))]
    return out + [("one", "a", "single", None, None, START)]


@pytest.fixture(params=[1, 23])
def reviews(spark, rows, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _mean(stars):
    valid = [s for s in stars if s in (1, 2, 3, 4, 5)]
    return len(valid), sum(valid) / len(valid) if valid else None


def test_history_holds_only_earlier_ratings(reviews, rows):
    found = {r.review_id: tuple(r)[1:] for r in timeline.prior_history(reviews).collect()}
    for review_id, user, business, _, _, at in rows:
        same_business = [r[3] for r in rows if r[2] == business and r[5] < at]
        same_user = [r[3] for r in rows if user and r[1] == user and r[5] < at]
        assert found[review_id] == pytest.approx((*_mean(same_business), *_mean(same_user)))
    assert len(found) == len(rows)


def test_bursts_equal_trying_every_window(reviews, rows):
    found = {r.business_id: r for r in timeline.review_bursts(reviews).collect()}
    for business in {r[2] for r in rows}:
        own = [r for r in rows if r[2] == business]
        windows = [(sum(at <= r[5] < at + timedelta(days=7) for r in own), at) for at in {r[5] for r in own}]
        n, at = min(windows, key=lambda w: (-w[0], w[1]))
        inside, outside = ([r[3] for r in own if (at <= r[5] < at + timedelta(days=7)) == side] for side in (True, False))
        r = found[business]
        assert (r.n_reviews, r.n_window) == (len(own), n)
        assert r.window_start.timestamp() == pytest.approx(at.timestamp())
        assert (r.avg_window, r.avg_other) == pytest.approx((_mean(inside)[1], _mean(outside)[1]))


def test_gaps_across_runs_and_both_kinds_of_median(reviews, rows):
    found = {r.business_id: r for r in timeline.review_gaps(reviews).collect()}
    last, parities = max(r[5] for r in rows), set()
    for business in {r[2] for r in rows}:
        dates = sorted(r[5] for r in rows if r[2] == business)
        gaps = sorted((b - a).total_seconds() / 86400 for a, b in zip(dates, dates[1:]))
        want = (gaps[(len(gaps) - 1) // 2], gaps[-1]) if gaps else (None, None)
        parities.add(len(gaps) % 2)
        r = found[business]
        assert (r.n_reviews, r.median_gap_days, r.longest_gap_days) == pytest.approx((len(dates), *want))
        assert r.quiet_days == pytest.approx((last - dates[-1]).total_seconds() / 86400)
    assert parities == {0, 1}


def test_shifts_equal_trying_every_split(reviews, rows):
    found = {r.business_id: r for r in timeline.rating_shifts(reviews).collect()}
    for business in {r[2] for r in rows}:
        own = sorted((r[5], r[3]) for r in rows if r[2] == business and r[3] in (1, 2, 3, 4, 5))
        scores = []
        for at in sorted({r[0] for r in own})[1:]:
            (n, low), (m, high) = (_mean([s for t, s in own if (t < at) == side]) for side in (True, False))
            scores.append((n * m / (n + m) * (high - low) ** 2, at, n, m, low, high))
        if not scores:
            assert business not in found
            continue
        score, _, n, m, low, high = next(s for s in scores if s[0] >= max(scores)[0] * (1 - 1e-9))
        r = found[business]
        assert (r.n_before, r.n_after, r.avg_before, r.avg_after, r.score) == pytest.approx((n, m, low, high, score))


def test_a_large_business_spans_many_runs(reviews, spark):
    runs = timeline.in_runs(reviews, "business_id", "date").filter("business_id = 'hot'").select("_run").distinct().count()
    assert runs > 5 or spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_text_decides_only_between_versions_that_differ_in_nothing_else(spark):
    at = [START, START + timedelta(days=1)]
    rows = [
        ("a", "u1", "b1", 1.0, "z", at[1]), ("a", "u2", "b0", 1.0, "a", at[1]), ("a", "u9", "b9", 5.0, "z", at[0]),
        ("b", "u1", "b1", 2.0, "x", at[0]), ("b", "u1", "b1", 2.0, "y", at[0]), ("c", None, None, None, None, at[0]),
    ]
    columns = ("date", "stars", "user_id", "business_id")
    found = current.newest_reviews(spark.createDataFrame(rows, SCHEMA), columns).collect()
    assert sorted((r.review_id, r.user_id, r.business_id) for r in found) == [("a", "u1", "b1"), ("b", "u1", "b1"), ("c", None, None)]
