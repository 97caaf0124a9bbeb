import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlens.llm import packing, tokens


def _check(lengths, window):
    text, start, length, sequence, offset = packing.plan(np.array(lengths, np.int64), window, max(1, window // 64))
    for i, n in enumerate(lengths):
        own = np.flatnonzero(text == i)
        own = own[np.argsort(start[own])]
        assert (start[own] == np.append(0, np.cumsum(length[own]))[:-1]).all() and length[own].sum() == n
    totals = np.bincount(sequence, length).astype(int) if len(sequence) else np.zeros(0, int)
    for s in range(len(totals)):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert len(own) and (offset[own] == np.append(0, np.cumsum(length[own]))[:-1]).all()
    assert all(t == window or (t < window and t & (t - 1) == 0) for t in totals)
    assert np.count_nonzero(totals < window) <= window.bit_length()
    return text, lengths


@pytest.mark.parametrize("seed", range(8))
def test_every_token_is_packed_once_without_padding(seed):
    rng = random.Random(seed)
    top = rng.choice([5, 60, 300, 2000])
    _check([rng.randint(1, top) for _ in range(rng.randint(1, 900))], 256)


def test_odd_lengths():
    for lengths in ([], [1], [256], [257, 255], [128] * 9, [1] * 1000, [255] * 50, [10_000, 1], [256 * 4] * 3):
        _check(lengths, 256)


def test_planned_patterns_leave_most_texts_whole():
    rng = np.random.default_rng(1)
    lengths = np.clip(rng.lognormal(6.5, 0.8, 3000).astype(int), 1, 4095)
    text, _ = _check(lengths.tolist(), 4096)
    assert np.mean(np.bincount(text) == 1) > 0.7


def test_counts_reproduce_a_histogram_that_patterns_can_fill():
    ways = packing.patterns(64, 1)
    histogram = np.zeros(65)
    for a, b, c in ways[[3, 200, 250]]:
        for part in (a, b, c):
            histogram[part] += 40 * (part > 0)
    counts = packing.repeat_counts(histogram, ways)
    used = np.zeros(65)
    for part in ways.T:
        np.add.at(used, part, counts * (part > 0))
    assert (counts >= 0).all() and np.abs(used - histogram).max() < 4


def test_pieces_hold_the_tokenizers_ids(spark):
    rng = random.Random(4)
    words = ["It's", "Straße", "ÉTÉ", "été", "naïve", "don't!!", "1234", "日本語", "ΣΑΣ", "foo_bar", "...", "😀", "a"]
    texts = [None, "", "\n \t", " x y\x85z", "x" * 5000, "\x1cend\x00"]
    texts += ["a <|endoftext|> b", "A<|EndOfText|>b", "<|ENDOFTEXT|>", "x <|startoftext|>", "<|StartOfText|><|endoftext|> É"]
    texts += [rng.choice(["", " "]).join(rng.choices([*words, " ", "\n", "　"], k=rng.randint(1, 3000))) for _ in range(60)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = packing.pack(docs.repartition(3), tokens.read_definition(path)).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32).tobytes()
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == want
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(want) // 4 for p in own)
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (s, offset, length), (t, after, _) in zip(places, places[1:]):
        assert after == (offset + length if s == t else 0)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokens.read_definition(path)).collect() == []
