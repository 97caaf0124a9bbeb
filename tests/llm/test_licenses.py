import random
import re

import numpy as np
import pytest

from starlens.llm import licenses


def _plain(text):
    return [re.sub(r"[\x00-/:-`{-\x7f]", "", w.lower()) for w in text.split()]


def _common(a, b):
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [0] * len(b) if not row else row
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


@pytest.fixture(scope="module")
def rows():
    """Made-up prose, some of it with a notice in the middle that may have a word changed, added or missing."""
    rng, out = random.Random(2), []
    filler = [f"word{i}" for i in range(300)]
    for i in range(120):
        text, notice, at = rng.choices(filler, k=rng.randint(0, 400)), None, 0
        if i % 3 == 0:
            notice = rng.choice(list(licenses.NOTICES))
            words = licenses.NOTICES[notice].split()
            if i % 2 and len(words) > 10:
                edit = rng.randrange(5, len(words) - 5)
                words[edit : edit + rng.randint(0, 1)] = rng.choices(filler, k=rng.randint(0, 2))
            at = rng.randint(0, len(text))
            text[at:at] = words
        out.append((i, " ".join(text), notice, at))
    return out


def test_notices_are_found_where_they_are(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    found = licenses.scan(docs).collect()
    for i, text, notice, at in rows:
        own = {r.template: r for r in found if r.doc_id == i}
        if notice is None:
            assert not own
            continue
        r, template = own[notice], _plain(licenses.NOTICES[notice])
        assert r.first_word == at
        assert r.n_matched == _common(template, _plain(text)[r.first_word : r.last_word + 1])
        assert r.coverage == r.n_matched / len(template) >= 0.8


def test_licenses_of_one_family_are_told_apart(spark):
    gnu = "x y licensed under the GNU {}General Public License, version {} or later"
    texts = {
        gnu.format("", "3"): ["GPL-3.0"], gnu.format("", "2"): ["GPL-2.0"], gnu.format("", "3.0"): ["GPL-3.0"],
        gnu.format("Lesser ", "3"): ["LGPL-3.0"], gnu.format("Lesser ", "2.1"): ["LGPL-2.1"],
        gnu.format("Affero ", "3"): ["AGPL-3.0"], "Licensed under CC BY-NC 4.0": ["CC-BY-NC"],
        "Licensed under CC BY 3.0": ["CC-BY"], "Licensed under CC BY-NC-SA 4.0": [],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n": ["LGPL-3.0 title"],
    }
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[r.template for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_alignment_is_the_longest_common_subsequence(monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(licenses, "band", lambda size: size)
    for _ in range(200):
        a, b = rng.integers(0, 5, 9).tolist(), rng.integers(0, 5, 8).tolist()
        n, first, last = licenses.align(a, b, 0)
        assert n == _common(a, b)
        assert not n or _common(a, b[first : last + 1]) == n


def test_shared_runs_share_a_fingerprint():
    rng = np.random.default_rng(4)
    run = rng.integers(0, 1 << 60, licenses.NGRAM + licenses.WINNOW - 1).astype(np.uint64)
    for _ in range(50):
        both = []
        for _ in range(2):
            words = np.concatenate([rng.integers(0, 1 << 60, 9).astype(np.uint64), run, rng.integers(0, 1 << 60, 4).astype(np.uint64)])
            both.append(set(licenses.winnowed(words, np.array([0, len(words)]))[1].tolist()))
        assert both[0] & both[1]


def test_odd_texts(spark):
    mit = licenses.NOTICES["MIT"]
    texts = [None, "", "  \n", "!!! ???", mit.upper() + "!!", f"{mit}. {mit}.", ". ".join(["x"] * 90_000 + [mit]), mit[:-8]]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, coverage string")
    found = sorted((r.doc_id, r.first_word, r.last_word) for r in licenses.scan(docs).collect())
    assert found == [(4, 0, 4), (5, 0, 4), (5, 5, 9), (6, 90_000, 90_004), (7, 0, 3)]
    assert licenses.scan(docs.limit(0)).collect() == []
