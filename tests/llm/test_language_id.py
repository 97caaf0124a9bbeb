import itertools
import random

import numpy as np
import pytest

from starlens.llm import language_id

# Made-up words in the manner of three languages.
PARTS = {
    "de": ["sch", "ung", "ver", "ge", "keit", "und", "die", "ein"],
    "en": ["the", "ing", "tion", "with", "ly", "of", "and", "sh"],
    "fr": ["eau", "ment", "que", "les", "é", "oir", "aux", "de"],
}


def _text(rng, language, n):
    return " ".join("".join(rng.choices(PARTS[language], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    return [(i, _text(rng, lang := rng.choice(list(PARTS)), rng.randint(5, 300)), lang) for i in range(300)]


@pytest.fixture(scope="module")
def field(rows):
    return language_id.fit([t for _, t, _ in rows], [lang for _, _, lang in rows])


def test_messages_match_a_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", 3)
    rng = np.random.default_rng(2)
    first = np.array([0, 7, 7, 8, 12])
    scores, transitions = rng.normal(size=(12, 2)), rng.normal(size=(2, 2))
    _, until, after = language_id._messages(scores, first, transitions)
    got = language_id._shares(until, after)
    for a, b in zip(first, first[1:]):
        want = np.zeros((b - a, 2))
        for path in itertools.product(range(2), repeat=int(b - a)):
            weight = sum(scores[a + i, p] for i, p in enumerate(path)) + sum(transitions[p, q] for p, q in zip(path, path[1:]))
            for i, p in enumerate(path):
                want[i, p] += np.exp(weight)
        if b > a:
            np.testing.assert_allclose(got[a:b], want / want.sum(1, keepdims=True), rtol=1e-4)


def test_unseen_texts_are_told_apart(spark, field):
    rng = random.Random(60)
    rows = [(i, _text(rng, lang := rng.choice(list(PARTS)), rng.randint(3, 900)), lang) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, want string").repartition(3)
    found = language_id.identify(docs, field).collect()
    assert sum(r._result.lang_pred == r.want for r in found) >= 0.98 * len(rows)


def test_words_of_a_text_that_switches(field):
    rng = random.Random(7)
    text = " ".join(_text(rng, lang, 20) for lang in ("de", "fr", "en"))
    want = ["de"] * 20 + ["fr"] * 20 + ["en"] * 20
    got = [lang for _, lang in language_id.word_languages(field, text)]
    assert sum(a == b for a, b in zip(got, want, strict=True)) >= 55
    assert language_id.word_languages(field, " ") == []


def test_a_rare_language_at_the_end_is_learned(spark):
    rng = random.Random(8)
    rows = [(_text(rng, lang, 8), lang) for lang, n in (("de", 30_000), ("en", 30_000), ("fr", 20)) for _ in range(n)]
    rows += [(_text(rng, "fr", 9000), "long fr")]
    field = language_id.learn(spark.createDataFrame(rows, "text string, lang string").coalesce(4))
    assert field.languages == ["de", "en", "fr", "long fr"]
    assert {lang for _, lang in language_id.word_languages(field, "eaument queles oiraux")} <= {"fr", "long fr"}


def test_odd_texts(spark, field):
    texts = [None, "", " \n", "123 ### 45", "é", "日本", "the " * 50_000, "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r._result for r in language_id.identify(docs, field).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(got[i].lang_pred in PARTS and 0 <= got[i].score <= 1 for i in range(4, 8))
    assert got[6].lang_pred == "en"


def test_rows_without_a_language_go(spark, rows):
    odd = [(None, None, None, "a"), (901, "12 34", "en", "b"), (rows[0][0], rows[0][1], None, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows] + odd, "doc_id long, text string, lang string, score string")
    kept = language_id.keep_identified(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows}
    assert kept.count() == len(rows) + 1
    assert language_id.keep_identified(docs.limit(0)).collect() == []


def test_long_training_texts_count_to_their_end(spark, monkeypatch):
    texts, fit = [], language_id.fit
    monkeypatch.setattr(language_id, "fit", lambda rows, names: texts.extend(rows) or fit(rows, names))
    long = " ".join(f"w{i}" for i in range(20_000))
    language_id.learn(spark.createDataFrame([(1, long, "en"), (2, "short", "en")], "doc_id long, text string, lang string"))
    picked = max(texts, key=len)
    assert picked.startswith("w0 ") and picked.endswith(" w19999") and len(picked) < 21_000
