import random

import numpy as np
import pytest
import xxhash

from starlens.llm import simhash

WORDS = [f"w{i}" for i in range(400)]


def _fingerprint(text):
    out = []
    for c in text or "":
        out.append(c.lower() if "A" <= c <= "Z" else c)
    words = [w for w in "".join(out).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits):
    """Least id reachable, by brute force over all pairs."""
    ids = [i for i, _ in prints]
    at = np.array([p for _, p in prints], np.uint64)
    near = np.bitwise_count(at[:, None] ^ at[None, :]) <= max_bits
    label = np.arange(len(ids))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return {i: ids[n] for i, n in zip(ids, label)}
        label = new


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [None, "", " \t\n", "one", "One two", "one two three", "Été Ünï ÀB straße", "a" * 3000 + " b c d"]
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.randint(3, 900))
        for _ in range(rng.randint(1, 6)):
            out.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(WORDS)
    return out + out[:12]


def test_near_copies_match_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    prints = [(i, _fingerprint(t)) for i, t in enumerate(texts, 100)]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints}
    assert {i: r.component_id for i, r in got.items()} == _groups(prints, 3)


@pytest.mark.parametrize("tile", [simhash.TILE, 8])
def test_links_of_close_fingerprints_are_all_found(spark, monkeypatch, tile):
    """Balls of fingerprints around a few centres, with and without crowded anchors cut into tiles."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(9)
    prints = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    prints = sorted(prints)
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(rows, "_fingerprint long, doc_id long")
    links = [(r.a, r.b) for r in simhash.close_pairs(frame, 3).collect()]
    number = dict(rows)
    want = _groups(list(enumerate(prints)), 3)
    label = {i: i for i in want}
    for _ in prints:
        for a, b in links:
            label[number[a]] = label[number[b]] = min(label[number[a]], label[number[b]])
    assert label == want
    assert len(links) < 30 * len(prints)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, component string")
    assert simhash.near_copies(empty).collect() == []
    rows = [(None, "a b c", "x"), (4, "a b c", "y"), (4, "a b c", "y"), (None, "z z z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, least string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_copies(docs).collect() if r.component_id)
    assert got == [(0, 4), (4, 4), (4, 4)]


def test_more_bits_than_the_anchors_cover_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.close_pairs(spark.createDataFrame([], "_fingerprint long"), 4)
