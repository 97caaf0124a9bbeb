import random
import re
from collections import Counter

import pytest

from starlens.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            repeated |= set(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def _clean(rng, n):
    words = ["the", "river", "of", "stone", "and", "garden", "walks", "slowly", "past", "evening", "light", "a"]
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ing", "ly"]) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled():
    """Made-up clean, shouting, symbol-laden and repeating texts, with their labels."""
    rng, rows = random.Random(3), []
    for i in range(900):
        text, good = _clean(rng, rng.randint(30, 400)), 1
        if i % 30 == 0:
            text, good = text.upper(), 0
        elif i % 30 == 1:
            text, good = text.replace(" ", "### $$ "), 0
        rows.append((i, text, good))
    return rows


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a b c d e f g h " * 3, "é ß\x1f#x <b>\n\n é ß\x1f#x <b>\n \n", "x\ny\nx\r\nx\n\x0b\n\x0b"]
    texts += ["\n".join(_clean(rng, 9) if rng.random() < 0.5 else "same line | here with eight words in it" for _ in range(9)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in quality_rules.rule_verdicts(docs).collect():
        want = _statistics(texts[r.doc_id])
        assert tuple(r)[1:6] == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_labels_set_a_threshold_that_keeps_clean_documents(spark, labelled):
    docs = spark.createDataFrame([r[:2] for r in labelled], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled if i % 7 > 2], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.rule_verdicts(docs, labels).collect()}
    unseen = [(kept[i], q) for i, _, q in labelled if i % 7 <= 2]
    good = [k for k, q in unseen if q]
    bad = [k for k, q in unseen if not q]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_kept_rows_stay_as_they_are(spark, labelled):
    rows = [(i, t, i % 5, "x") for i, t, _ in labelled[:200]] + [(None, None, 0, None), (3, labelled[3][1], 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, n_words string")
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    kept = [tuple(r) for r in kept.collect()]
    assert set(kept) <= set(rows) and len(kept) > 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.rule_verdicts(docs, labels).collect() == []
    assert quality_rules.keep_good(docs).collect() == []


def test_forest_sees_every_part_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "TREES", 2)
    seen, grow = [], quality_rules.grow
    monkeypatch.setattr(quality_rules, "grow", lambda rows: seen.append(rows) or grow(rows))
    # Texts get longer towards the end of the table.
    docs = spark.range(0, 8000, 1, 16).selectExpr("id AS doc_id", "repeat('word ', int(id / 100) + 1) AS text")
    quality_rules.learn(quality_rules.rule_statistics(docs, keep_text=False), None)
    wanted = 2 * quality_rules.TREE_ROWS
    # Each of the 80 lengths has the same number of texts.
    assert len(seen[0]) == wanted and len({tuple(row) for row in seen[0].tolist()}) > 70
