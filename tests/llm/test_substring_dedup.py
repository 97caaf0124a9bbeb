import random
import re

import pytest

from starlens.llm import substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WIDTH = 13


def _expected(rows):
    """Words, removed words and the rest of each document, by looking up every window."""
    least, texts = {}, [WORD.findall(t or "") for _, t in rows]
    for (i, _), words in zip(rows, texts):
        for at in range(len(words) - WIDTH + 1):
            window = tuple(words[at : at + WIDTH])
            least[window] = min(i, least.get(window, i))
    out = []
    for (i, _), words in zip(rows, texts):
        gone = set()
        for at in range(len(words) - WIDTH + 1):
            if least[tuple(words[at : at + WIDTH])] < i:
                gone |= set(range(at, at + WIDTH))
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out)


def _removed(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    return sorted(map(tuple, substring_dedup.remove_repeated_passages(docs.repartition(4)).collect()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["a", "b", "é", "word", "Word", "x\x1fy", "日本"]
    passages = [rng.choices(words, k=rng.randint(5, 60)) for _ in range(10)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randint(0, 6)):
            text += rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 40))
        rows.append((i * 7 % 150, rng.choice([" ", "\n", "  \t"]).join(text)))
    return rows


def test_matches_a_lookup_of_every_window(spark, corpus):
    assert _removed(spark, corpus) == _expected(corpus)


def test_odd_texts(spark):
    same = " ".join(map(str, range(40)))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 12), (5, "a " * 13), (6, "a " * 20_000), (7, same), (8, same), (9, same), (9, same)]
    assert _removed(spark, rows) == _expected(rows)
    assert _removed(spark, []) == []
