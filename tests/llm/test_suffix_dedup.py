import random

import numpy as np
import pytest

from starlens.llm import suffix_dedup

WIDTH = 100


def _expected(rows, width=WIDTH):
    """Per row: size, removed bytes, spans and what is left, by looking up every string."""
    first = {}
    texts = [(t or "").encode() for _, t in rows]
    for row, (i, _) in enumerate(rows):
        for at in range(len(texts[row]) - width + 1):
            first.setdefault(texts[row][at : at + width], []).append((i, row, at))
    out = []
    for row, (i, _) in enumerate(rows):
        text, gone = texts[row], np.zeros(len(texts[row]), bool)
        for at in range(len(text) - width + 1):
            others = first[text[at : at + width]]
            if others[0][0] < i or min(o[0] for o in others) < i or any(o[1] == row and o[2] < at for o in others):
                gone[at : at + width] = True
        spans = int(np.count_nonzero(gone & ~np.append(False, gone[:-1])))
        out.append((i, len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return sorted(out)


def _removed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
                  suffix_dedup.remove_repeated_strings(docs).collect())


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    letters = "abcdefgh éß\n"
    passages = ["".join(rng.choices(letters, k=rng.randint(60, 400))) for _ in range(12)]
    rows = []
    for i in range(160):
        text = ""
        for _ in range(rng.randint(0, 6)):
            text += rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices(letters, k=rng.randint(1, 300)))
        if rng.random() < 0.2 and rows:
            text = list(rng.choice(rows)[1] or " ")
            text[rng.randrange(len(text))] = "#"
            text = "".join(text)
        rows.append((i * 7 % 160, text))
    return rows


def test_matches_a_lookup_of_every_string(spark, corpus):
    assert _removed(spark, corpus) == _expected(corpus)


def test_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, "x" * 99), (4, "x" * 100), (5, "x" * 101), (6, "ab" * 700), (7, "ab" * 50 + "c"),
        (8, "é" * 400), (9, "y" + "ab" * 60), (10, "\x00" * 150), (11, "\x00" * 100), (12, "z" * 5000 + "ab" * 51),
    ]
    assert _removed(spark, rows) == _expected(rows)


@pytest.mark.parametrize("text", ["x" * 110, " A" * 75, "la " * 63, "abcdefg" * 24 + "end", "-" * 299])
def test_periodic_text_repeats_itself(spark, text):
    assert _removed(spark, [(1, text)]) == _expected([(1, text)])


def test_rows_that_share_an_id_keep_their_strings(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    rows = [(5, text), (5, text), (6, text), (5, text + text)]
    assert _removed(spark, rows) == _expected(rows)


def test_empty_table_and_null_ids(spark):
    assert _removed(spark, []) == []
    text = "".join(random.Random(2).choices("abcdef", k=200))
    docs = spark.createDataFrame([(None, text, 1), (3, text, 2)], "doc_id long, text string, n_removed int")
    got = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert got == {None: 200, 3: 0}


def test_multikey_order_equals_a_sort_of_pairs():
    rng = np.random.default_rng(4)
    keys = [rng.integers(0, 9, 500).astype(np.uint64), rng.integers(0, 4, 500).astype(np.uint64)]
    ids = rng.integers(0, 50, 500)
    order, begin, group = suffix_dedup._groups(keys, ids)
    assert (order == np.lexsort((np.arange(500), ids, keys[1], keys[0]))).all()
    pairs = np.stack(keys, 1)[order]
    assert len(begin) == len(np.unique(pairs, axis=0))
    assert (pairs[begin][group] == pairs).all()
