"""Recommendations for made-up authors who each like one of two kinds of business."""

from datetime import datetime

import numpy as np

from starlens.operators import recommend

SCHEMA = "user_id string, business_id string, stars double, date timestamp"


def _likes(user: str, business: str) -> bool:
    return int(user[1:]) % 2 == int(business[1:]) % 2


def test_authors_get_unseen_businesses_of_the_kind_they_like(spark):
    rng = np.random.default_rng(5)
    rows = []
    for u in range(120):
        for b in rng.choice(60, 20, replace=False):
            user, business = f"u{u}", f"b{b}"
            rows.append((user, business, 5.0 if _likes(user, business) else 1.0, datetime(2020, 1, 1)))
    rows += [("u999", "b1", None, datetime(2020, 1, 1)), (None, "b1", 5.0, datetime(2020, 1, 1)), ("u1", None, 5.0, datetime(2020, 1, 1))]
    found = recommend.recommend(spark.createDataFrame(rows, SCHEMA), n=5, groups=4, listed=50).collect()
    assert not {(r.user_id, r.business_id) for r in found} & {r[:2] for r in rows}
    by_user = {}
    for r in found:
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user.keys() == {r[0] for r in rows if r[0]}
    assert all(sorted(r.rank for r in own) == [1, 2, 3, 4, 5] for own in by_user.values())
    # A list of popular businesses would be right half of the time.
    right = [_likes(r.user_id, r.business_id) for r in found if r.user_id != "u999"]
    assert np.mean(right) > 0.95


def test_numbers_are_consecutive(spark):
    ids = spark.range(1000).selectExpr("cast(id % 700 as string) as name").union(spark.sql("select cast(null as string)"))
    found = recommend.numbered(ids.repartition(7), "name", "n").collect()
    assert sorted(r.n for r in found) == list(range(700)) and len({r.name for r in found}) == 700


def test_no_reviews_no_recommendations(spark):
    assert recommend.recommend(spark.createDataFrame([], SCHEMA)).count() == 0
