"""Byte-pair encoding of a corpus through a table of its distinct words.

Most words of a corpus repeat, and merging byte pairs is by far the slowest
part of tokenizing.  The texts are split into words (each with the space before
it), every distinct word is encoded once for the whole corpus, and each block
of documents puts the ids back by the position of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starlens.llm import arrays, blocks, tokens

WORD_SLICE_MB = 8
# Never part of UTF-8, so it can stand between words.
BREAK = 255


class _Distinct:
    """The distinct words of a block, by slice and then in order, and the place of each word of its texts among them."""

    def __init__(self, docs: pa.Table, slices: int):
        data, offsets = arrays.text_bytes(docs["text"])
        starts = tokens.safe_starts(data, offsets)
        codes, words = arrays.pieces(data, starts)
        keys, _ = arrays.digests(words)
        # Neighbours in order are alike, which compresses well.
        order = pc.sort_indices(words).to_numpy()
        own = (keys[order] >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        by_slice = np.argsort(own, kind="stable")
        order = order[by_slice]
        self.words = words.take(pa.array(order))
        self.edges = np.searchsorted(own[by_slice], np.arange(slices + 1, dtype=np.uint64))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.places = place[codes]
        self.first = np.searchsorted(starts, offsets)


def _flat(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The positions of all runs that begin at ``starts`` and have ``counts`` items."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _encoded_words(words: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each word, and all ids end to end."""
    tokenizer, counts, ids = tokens.load(definition), [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for at in range(0, len(words), 10_000):
        texts = words[at : at + 10_000].cast(pa.large_string()).to_pylist()
        some = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts.append(np.fromiter(map(len, some), np.int64, len(some)))
        ids.append(np.fromiter(chain.from_iterable(some), np.uint32, int(counts[-1].sum())))
    return np.concatenate(counts), np.concatenate(ids)


def _decoded(ids: np.ndarray, ends: np.ndarray, vocabulary: pa.Array) -> Iterator[str]:
    """The text of each run of ``ids`` up to ``ends``: ids are joined with the vocabulary's pieces, a few texts at a time."""
    for a in range(0, len(ends) - 1, 500):
        own = ends[a : a + 501]
        pieces, at = arrays.text_bytes(vocabulary.take(pa.array(ids[own[0] : own[-1]])))
        pieces, at = pieces.tobytes(), at[own - own[0]]
        for b, c in zip(at, at[1:]):
            yield pieces[b:c].decode("utf-8", "replace")


def _encode(docs: DataFrame, definition: str, result: Callable, schema: str) -> DataFrame:
    """Encodes the documents; ``result`` makes columns from a block's ids and the end of each document's ids."""
    docs = docs.select("doc_id", "text")
    total = blocks.text_size(docs)
    slices = max(docs.sparkSession.sparkContext.defaultParallelism * 4, int(total / (WORD_SLICE_MB * 1e6)))

    def ask(docs: pa.Table) -> Iterator[tuple[int, bytes]]:
        own = _Distinct(docs, slices)
        data, offsets = arrays.text_bytes(own.words)
        broken = np.full(len(data) + len(own.words), BREAK, np.uint8)
        broken[np.arange(len(data)) + np.repeat(np.arange(len(own.words)), np.diff(offsets))] = data
        offsets = offsets + np.arange(len(offsets))
        for s in np.flatnonzero(np.diff(own.edges)):
            yield int(s), blocks.packed(broken[offsets[own.edges[s]] : offsets[own.edges[s + 1]]])

    def encode_distinct(bodies: list[bytes]) -> Iterator[bytes]:
        texts = [blocks.unpacked(body)[0] for body in bodies]
        counts = [np.count_nonzero(t == BREAK) for t in texts]
        data = np.concatenate(texts)
        ends = np.flatnonzero(data == BREAK)
        codes, words = arrays.pieces(data[data != BREAK], np.append(0, ends[:-1] - np.arange(len(ends) - 1)))
        n_ids, ids = _encoded_words(words, definition)
        begin = np.cumsum(n_ids) - n_ids
        for part in np.split(codes, np.cumsum(counts)[:-1]):
            yield blocks.packed(n_ids[part], ids[_flat(n_ids[part], begin[part])])

    def put_back(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        own = _Distinct(docs, slices)
        known = [blocks.unpacked(replies[int(s)]) for s in np.flatnonzero(np.diff(own.edges))]
        n_ids = np.concatenate([np.zeros(0, np.int64), *(k[0] for k in known)]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, np.uint32), *(k[1] for k in known)]).astype(np.uint32)
        begin, each = np.cumsum(n_ids) - n_ids, n_ids[own.places]
        ends = np.append(0, np.cumsum(each))[own.first]
        ids = ids[_flat(each, begin[own.places])]
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array(np.diff(ends))} | result(ids, ends))

    dealt = blocks.dealt(docs, total)
    known = blocks.answer(blocks.ask(dealt, ask), encode_distinct)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.settle(dealt, known, put_back, f"doc_id {kind}, n_tokens long, {schema}")


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, ids``.

    ``definition`` is the text of a tokenizer file with a byte-level
    vocabulary.  ``ids`` are little-endian unsigned 32-bit numbers end to end;
    they equal what the tokenizer gives for the whole text without special
    tokens added.  A null text counts as empty and has no tokens; repeated
    rows and ids are encoded each on its own.
    """

    def result(ids: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        buffers = [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
        return {"ids": pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(pa.binary())}

    return _encode(docs, definition, result, "ids binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that ``ids`` stand for.

    Special tokens appear as their own text, and bytes that aren't UTF-8 as
    U+FFFD.  Null ids give an empty text.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tokens.vocabulary_bytes(definition), pa.large_binary())
        for batch in batches:
            data, offsets = arrays.text_bytes(batch["ids"])
            texts = _decoded(np.ascontiguousarray(data).view(np.uint32), offsets // 4, vocabulary)
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, f"{schema}, decoded string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them: a stable record of an encoded corpus.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for the ids of
    :func:`encode`, decoded as by :func:`decode` while they are at hand.
    """

    def result(ids: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        vocabulary = pa.array(tokens.vocabulary_bytes(definition), pa.large_binary())
        return {
            "ids_sha256": pa.array([sha256(ids[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
            "decoded_sha256": pa.array(
                [sha256(text.encode()).hexdigest() for text in _decoded(ids, ends, vocabulary)], pa.string()
            ),
        }

    return _encode(docs, definition, result, "ids_sha256 string, decoded_sha256 string")
