import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starlens.llm import token_alignment, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def _read():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        return tokens.read_definition(os.path.join(FOLDER, "byte_bpe_50k.json")), f.read()


def _spans(ids, pieces):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(pieces[i]), i))
        at += len(pieces[i])
    return out


def _brute_force(rows):
    """Every pair of tokens of every text compared; the whole text encoded at once."""
    definition, model = _read()
    byte, piece = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    byte.encode_special_tokens = True
    byte_pieces = tokens.vocabulary_bytes(definition)
    names = [piece.id_to_piece(i) for i in range(piece.get_piece_size())]
    pieces = [bytes([int(n[3:5], 16)]) if piece.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    aligned = []
    for _, text in rows:
        a = _spans(byte.encode(" " + text, add_special_tokens=False).ids, byte_pieces) if text else []
        b = _spans(piece.encode(text), pieces) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(byte_pieces[i] for *_, i in a) != whole or b"".join(pieces[i] for *_, i in b) != whole:
            a = b = []
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if after < e <= end) for side in (a, b))
            for after, end in zip([0, *ends], ends)
        ]
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, aligned):
        n_best = sum(counts[link] == best[link[1]] for link in links)
        yield (doc_id, n_a, n_b, len(groups), len(links), n_best, sum(counts[link] for link in links), ";".join(groups))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with the characters that tokenizers treat in their own way."""
    rng = random.Random(3)
    pieces = ["word", "Another", " ", "  ", "\n", "\t", "é", "é", "ß", "日本", "🙂", " ", "　", "don't", "123", "--", "\x00", "x" * 40]
    pieces += ["<|endoftext|>", "<s>", "<0x0A>", " the", " of", " tokenization", " and", "."]
    out = [None, "", " ", "  ", "a", " a", "a ", "\n", "spaced ▁ mark", "▁"]
    out += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    out += [" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    return list(enumerate(out)) + [(11, out[11]), (11, out[12]), (None, "no id")]


@pytest.mark.parametrize("pairs", [token_alignment.PAIRS, 300])
def test_alignment_equals_comparing_all_tokens(spark, rows, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(3)
    found = token_alignment.align(docs, *_read()).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, _brute_force(rows)))


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(1, "a long text, " * 200_000), (2, "y" * 300_000)], "doc_id long, text string")
    assert token_alignment.align(docs.limit(0), *_read()).collect() == []
    found = {r.doc_id: r for r in token_alignment.align(docs, *_read()).collect()}
    assert found[1].n_groups == found[1].groups.count(";") + 1 > 700_000
    assert found[2].n_links == found[2].n_a + found[2].n_b - found[2].n_groups


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 62, 100_000)
    place = token_alignment.PerfectHash(np.unique(keys))
    assert np.array_equal(np.sort(place(np.unique(keys))), np.arange(len(np.unique(keys))))
    assert len(token_alignment.PerfectHash(keys[:0])(keys[:0])) == 0
