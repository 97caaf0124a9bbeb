import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlens.llm import bpe, tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", " ", "\x85", "It's", "don't", "été", "ß", "日本", "😀", "é", "123", "!!", "a", "word", "<|endoftext|>", "\x00"]
    texts = [None, "", " ", "\n ", "  a", "a  ", "a \n b", "x" * 4000, "<|endoftext|>"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 200))) for _ in range(150)]
    texts += [" ".join(rng.choices(["the", "cat", "sat", "Über", "x1"], k=rng.randint(1, 2000))) for _ in range(20)]
    return list(enumerate(texts)) + [(3, texts[3])]


def test_ids_and_texts_equal_the_tokenizers(spark, path, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string").repartition(4)
    definition, tokenizer = tokens.read_definition(path), Tokenizer.from_file(path)
    encoded = bpe.decode(bpe.encode(docs, definition), definition).collect()
    digests = {r.doc_id: r for r in bpe.round_trip(docs, definition).collect()}
    assert len(encoded) == len(rows)
    texts = dict(rows)
    for r in encoded:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, np.uint32).tolist() == ids and r.n_tokens == len(ids), repr(texts[r.doc_id])
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        own = digests[r.doc_id]
        assert own.ids_sha256 == sha256(r.ids).hexdigest() and own.decoded_sha256 == sha256(r.decoded.encode()).hexdigest()


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.round_trip(docs, tokens.read_definition(path)).collect() == []
