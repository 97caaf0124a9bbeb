"""Word counts against plain Python on made-up reviews."""

from collections import Counter

from starlens.operators import terms


def test_words_are_counted_without_a_row_per_review(spark):
    # Made-up texts: r0 comes three times, once with other words; two rows have no id.
    rows = [(f"r{i}", "low", "good food food 123 the it") for i in range(200)]
    rows += [("r0", "low", "food late"), ("r0", "low", "late late"), ("r0", "high", "late"), (None, "low", "food"), (None, "low", "food")]
    rows += [("e", "high", ""), ("n", "high", None)]
    polar = spark.createDataFrame(rows, "review_id string, rating_group string, clean_text_norm string")
    lexicons = spark.createDataFrame([("stop", "the")], "lexicon string, word string")
    counts, users = Counter(), {}
    for i, group, text in rows:
        for word in (text or "").split():
            if word in ("good", "food", "late"):
                counts[group, word] += 1
                users.setdefault((group, word), set()).update({i} - {None})
    found = terms.term_frequencies_with_reviews(polar, lexicons).collect()
    assert sorted(map(tuple, found)) == sorted((*k, n, len(users[k])) for k, n in counts.items())
    assert terms.occurrences(polar).count() < 10


def test_word_counts_take_one_row_however_many_reviews_repeat(spark):
    # Made-up reviews, each of which comes twice.
    rows = [(f"r{i // 2}", "low", "good food food") for i in range(200)]
    polar = spark.createDataFrame(rows, "review_id string, rating_group string, clean_text_norm string")
    assert terms.occurrences(polar).count() == 2
    lexicons = spark.createDataFrame([("stop", "the")], "lexicon string, word string")
    found = terms.term_frequencies_with_reviews(polar, lexicons)
    assert sorted(map(tuple, found.collect())) == [("low", "food", 400, 100), ("low", "good", 200, 100)]
