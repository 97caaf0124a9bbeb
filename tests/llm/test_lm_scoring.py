import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import arrays, lm_scoring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _tokens(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(plain), None]


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences in which each word depends on the one before."""
    rng = random.Random(1)
    follow = {w: rng.sample("abcdefghijklmnopqrst", 2) for w in "abcdefghijklmnopqrst"}
    out = [None, "", " ", "É Unseen"]
    for _ in range(500):
        text = [rng.choice(list(follow))]
        for _ in range(rng.randint(1, 60)):
            text.append(rng.choice(follow[text[-1]]))
        out.append(" ".join(w * 2 for w in text).title())
    return list(enumerate(out)) + [(9, out[9])]


def test_base_score_and_counts(spark, rows):
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double").repartition(3)
    found = lm_scoring.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    counts = Counter(t for i, text in rows if i % 7 != 2 for t in _tokens(text))
    total, texts = sum(counts.values()), dict(rows)
    assert len(found) == len(rows)
    for r in found:
        own = _tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 7 == 2, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)


def test_held_out_texts_are_more_probable_than_by_word_counts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.score_texts(docs, F.col("doc_id") % 7 == 2).filter("held_out").collect()
    tokens = sum(r.n_tokens for r in found)
    assert sum(r.score for r in found) / tokens > sum(r.base_score for r in found) / tokens + 0.2


def test_tables_without_training_rows(spark, rows):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string")
    assert lm_scoring.score_texts(docs.limit(0), F.lit(False)).collect() == []
    found = lm_scoring.score_texts(docs, F.lit(True)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in found)


def test_updates_cover_all_training_texts(spark, monkeypatch):
    rows = [(i, "one text in many copies" if i % 3 else f"text number {i}") for i in range(90)]
    parts, sums = [], lm_scoring._sums
    monkeypatch.setattr(lm_scoring, "_sums", lambda docs, model: parts.append(docs.collect()) or sums(docs, model))
    ones = np.ones(lm_scoring.CLASSES, np.int64)
    lm_scoring._train(spark.createDataFrame(rows, "doc_id long, text string"), lm_scoring.Model(np.zeros(0, np.uint64), ones, ones))
    start, *updates = parts
    assert sorted(r.doc_id for part in updates for r in part) == [r.doc_id for r in start] == list(range(90))
    assert all(any(r.text == rows[1][1] for r in part) for part in updates)


def test_probabilities_of_all_classes_add_up():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 900, lm_scoring.CLASSES)
    weights = rng.normal(size=(lm_scoring.FEATURES * lm_scoring.CHOICES, lm_scoring.WIDE)).astype(np.float32)
    model = lm_scoring.Model(np.zeros(0, np.uint64), counts, counts, weights)
    features = rng.integers(0, lm_scoring.FEATURES, (5, 40))
    each = [lm_scoring.class_scores(model, features, np.full(40, c)) for c in range(lm_scoring.CLASSES)]
    assert np.exp(each).sum(0) == pytest.approx(1, abs=1e-5)


def test_tables_of_many_tasks_are_added_in_levels(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MERGED", 3)
    docs = spark.createDataFrame([(f"a few words of text {i}",) for i in range(200)], "text string")
    ones = np.ones(lm_scoring.CLASSES, np.int64)
    model = lm_scoring.Model(np.zeros(0, np.uint64), ones, ones)
    one, many = (lm_scoring._sums(docs.repartition(n), model)[0] for n in (1, 20))
    assert np.array_equal(one, many) and one.sum() == 200 * 7 * 5 * 2


def test_end_of_text_is_counted_below_the_most_frequent_words(spark, monkeypatch):
    words = " ".join(f"w{i}" for i in range(60))
    models, train = [], lm_scoring._train
    monkeypatch.setattr(lm_scoring, "_train", lambda docs, model: models.append(model) or train(docs, model))
    docs = spark.createDataFrame([(i, f"{words} {words}") for i in range(20)], "doc_id long, text string")
    assert lm_scoring.score_texts(docs, F.lit(False)).count() == 20
    assert models[0].words[0] == 20 and models[0].words.sum() == 20 * 121


def test_words_of_one_class_follow_the_word_before(spark):
    # Made-up words that all end alike, each of which has one follower.
    words = [f"{a}{b}zz" for a in "abcdefghijklmnop" for b in "abcdefghijklmno"]
    rows = [(i, " ".join(words[(i * 7 + k) % len(words)] for k in range(40))) for i in range(400)]
    mixed = random.Random(3)
    rows += [(i + 1000, " ".join(mixed.sample(text.split(), 40))) for i, text in rows if i % 7 == 2]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score / r.n_tokens for r in lm_scoring.score_texts(docs, (F.col("doc_id") % 7 == 2) | (F.col("doc_id") >= 1000)).collect()}
    assert all(found[i] > -1.0 and found[i] > found[i + 1000] + 1 for i in range(2, 400, 7))


def test_probabilities_within_a_class_add_up():
    ones = np.ones(lm_scoring.CLASSES, np.int64)
    seen, together = np.array([5, 3, 1, 0]), np.array([4, 0, 1, 0])
    model = lm_scoring.Model(np.zeros(0, np.uint64), ones * seen.sum(), ones * 3)
    shares = lm_scoring.word_shares(model, np.full(4, 60), seen, together, np.full(4, together.sum()))
    assert shares.sum() == pytest.approx(1)


def test_words_are_hashed_alike_however_they_are_grouped(monkeypatch):
    words = [b"a", b"of", b"a", "é".encode() * 40, b"word", b"drow"]
    letters = np.frombuffer(b"".join(words), np.uint8)
    begin = np.cumsum([0, *map(len, words[:-1])])
    values = np.random.default_rng(1).integers(0, 1 << 64, 257, np.uint64).tolist()
    sums = [sum(values[b] * (values[256] | 1) ** i for i, b in enumerate(w)) + len(w) for w in words]
    want = arrays.mix(np.array([s % (1 << 64) for s in sums], np.uint64))
    for group in (1, 4, 100):
        monkeypatch.setattr(arrays, "HASHED", group)
        assert np.array_equal(arrays.word_hashes(letters, begin, 1), want)
