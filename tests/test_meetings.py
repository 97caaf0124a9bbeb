"""Authors who meet, against comparing every two reviews."""

from datetime import datetime, timedelta
from itertools import combinations

import pytest

from starlens.operators import meetings

START = datetime(2021, 3, 1)
SCHEMA = "review_id string, user_id string, business_id string, stars double, clean_text string, date timestamp"


@pytest.fixture(scope="module")
def rows():
    """Made-up reviews, half of them for one business, some exactly a day apart."""
    out = []
    for i in range(400):
        business = "hot" if i % 2 else f"b{i % 9}"
        at = START + timedelta(hours=12 * ((i * 31) % 97))
        out.append((f"r{i}", f"u{i * i % 41}" if i % 17 else None, business, float(i % 7), f"text {i % 390}", at))
    # A pair that meets once elsewhere and once at the busiest business, and one that never leaves that business.
    out += [("p0", "p", "lone", 5.0, "", START), ("q0", "q", "lone", 5.0, None, START + timedelta(days=1))]
    out += [("p1", "p", "hot", 1.0, "a", START), ("q1", "q", "hot", 2.0, "b", START)]
    return out + [("s0", "s", "hot", 1.0, "c", START), ("t0", "t", "hot", 1.0, "d", START), ("n", "p", None, 1.0, "e", START)]


def _expected(rows):
    """Per pair of authors: the meetings at each business."""
    met = {}
    for a, b in combinations(rows, 2):
        if a[1] and b[1] and a[1] != b[1] and a[2] and a[2] == b[2] and abs(a[5] - b[5]) <= timedelta(days=1):
            a, b = sorted((a, b), key=lambda r: r[1])
            met.setdefault((a[1], b[1]), []).append((a, b))
    return {pair: m for pair, m in met.items() if len({a[2] for a, _ in m}) > 1}


def test_pairs_equal_comparing_all_reviews(spark, rows):
    found = meetings.coordinated_reviewers(meetings.meetings(spark.createDataFrame(rows, SCHEMA))).collect()
    want = {
        (*pair, len({a[2] for a, _ in m}), len(m), sum(a[3] == b[3] and 1 <= a[3] <= 5 for a, b in m))
        for pair, m in _expected(rows).items()
    }
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert ("p", "q", 2, 2, 1) in want


def test_suspects_carry_their_reasons(spark, rows):
    current = spark.createDataFrame(rows, SCHEMA)
    found = {r.review_id: (r.copied, r.coordinated) for r in meetings.suspect_reviews(current, meetings.meetings(current)).collect()}
    arranged = {r[0] for m in _expected(rows).values() for pair in m for r in pair}
    texts = [r[4] for r in rows]
    copied = {r[0] for r in rows if r[4] and texts.count(r[4]) > 1}
    assert found == {i: (i in copied, i in arranged) for i in copied | arranged}


def test_no_reviews_no_meetings(spark):
    assert meetings.meetings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prolific_authors_are_not_repeated_for_all_they_met(spark):
    # Made-up: one author has 300 reviews of a business, 50 others have one each.
    there = [(f"x{i}", "x", "hot", 5.0, i * meetings._DAY) for i in range(300)]
    there += [(f"u{i}", f"u{i}", "hot", 5.0, (i * 6 + 1) * meetings._DAY) for i in range(50)]
    there = spark.createDataFrame(there, "review string, user string, business_id string, stars double, time long")
    pairs = spark.createDataFrame([(f"u{i}", "x") for i in range(50)], "user_a string, user_b string")
    found = meetings._meetings_of(pairs, there)
    assert found.count() == 150 and {r.user_a for r in found.select("user_a").distinct().collect()} == {f"u{i}" for i in range(50)}
