"""Reviews that stand for others, on made-up texts."""

from starlens.operators import typical


def test_a_business_in_several_parts_gives_the_same(spark, monkeypatch):
    words = ["soup", "late", "cold", "staff", "clean", "loud"]
    rows = [(f"r{i:03}", f"b{i % 3 if i % 2 else 0}", 1.0 + 4 * (i % 5 > 1), " ".join(words[(i * k) % 6] for k in range(1, 5))) for i in range(300)]
    current = spark.createDataFrame(rows, "review_id string, business_id string, stars double, clean_text string")
    lexicons = spark.createDataFrame([("stop", "the")], "lexicon string, word string")
    found = []
    for most in (5000, 30):
        monkeypatch.setattr(typical, "PART_REVIEWS", most)
        rows = typical.typical_reviews(current, lexicons).collect()
        found.append(sorted((r.business_id, r.rating_group, r.n_reviews, round(r.similarity, 9), r.review_id) for r in rows))
    assert len(found[0]) == 6 and found[0] == found[1]


def test_words_stay_where_the_reviews_of_a_business_lie(spark):
    current = spark.createDataFrame([("r", "b", 1.0, "cold soup"), ("s", "b", 1.0, "loud")], "review_id string, business_id string, stars double, clean_text string")
    lexicons = spark.createDataFrame([("stop", "the")], "lexicon string, word string")
    vectors = typical.word_vectors(typical.polar_reviews(current, keep=("review_id", "business_id")), lexicons)
    plan = vectors.groupBy(*typical._PART, "token").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 + plan.count("Exchange hashpartitioning(word")
