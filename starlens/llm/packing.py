"""Token sequences of one length, packed from documents with hardly any padding.

A text longer than the window fills whole windows first.  What is left of it and
all shorter texts are packed by a cutting-stock plan: every way to fill a window
with two or three lengths is a pattern, non-negative least squares finds how
often to use each so that the patterns use up the histogram of lengths, and the
counts are rounded down.  The few pieces that remain are packed greedily,
longest first, cut where a window ends.  The very last tokens of a bin go into
windows of a power of two, which need no padding either.

Each task packs the documents that it reads, some millions of tokens at a time.
Nothing is shuffled, and a rerun of a lost task gives the same sequences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm import arrays, tokens

WINDOW = 4096
# Lengths are planned in steps of this many tokens.
GRAIN = 64
BATCH, BIN_BYTES = 1000, 8 << 20
SOLVER_ROUNDS = 200
CACHED_PIECES = 600_000
# Words of a to z and the letters from U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# How the vocabulary marks the last token of a word.
WORD_END = "</w>"
IS_LETTER, IS_MARK = np.zeros(256, bool), np.zeros(256, bool)
IS_LETTER[97:123] = True
# Not the apostrophe, which begins endings such as 's, nor what special tokens are written with.
IS_MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


@lru_cache(maxsize=2)
def patterns(window: int, grain: int) -> np.ndarray:
    """All ways to fill a window with two or three lengths, in steps of ``grain``: a row of step counts, zero for none."""
    steps = window // grain
    two = [(a, steps - a, 0) for a in range(1, steps // 2 + 1)]
    three = [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    return np.array([*two, *three], np.int64).reshape(-1, 3)


def repeat_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """How often to use each pattern: the non-negative least squares fit to the histogram, by projected gradients, as real numbers."""
    use = np.zeros((len(histogram), len(ways)))
    for part in ways.T:
        np.add.at(use, (part, np.arange(len(ways))), part > 0)
    if not len(ways):
        return np.zeros(0)
    square, target = use.T @ use, use.T @ histogram
    step = 1 / np.linalg.norm(use, 2) ** 2
    counts = ahead = np.zeros(len(ways))
    for i in range(SOLVER_ROUNDS):
        new = np.maximum(ahead - step * (square @ ahead - target), 0)
        ahead = new + i / (i + 3) * (new - counts)
        counts = new
    return counts


def plan(lengths: np.ndarray, window: int = WINDOW, grain: int = GRAIN) -> tuple[np.ndarray, ...]:
    """Packs texts of the given lengths: the text, start, length, sequence and offset of every piece.

    Every token lies in one piece, and pieces follow each other in their
    sequence without gaps.  All sequences have ``window`` tokens, but for the
    last ones, which have a power of two.
    """
    full = lengths // window
    text = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)) * window
    whole = text, start, np.full(len(text), window)
    rest = lengths % window
    left = np.flatnonzero(rest)
    # Rounded up, the pieces of a pattern never pass the end of the window.
    steps = -(-rest[left] // grain)
    order = np.argsort(steps, kind="stable")
    left, steps = left[order], steps[order]
    histogram = np.bincount(steps, minlength=window // grain + 1)
    ways = patterns(window, grain)
    ways = ways[np.all((histogram[ways] > 0) | (ways == 0), 1)]
    counts = np.floor(repeat_counts(histogram, ways) + 1e-6).astype(np.int64)
    taken, filled = np.zeros(len(histogram), np.int64), []
    begins = np.cumsum(histogram) - histogram
    for way, n in zip(ways, counts):
        own = way[way > 0]
        kinds, times = np.unique(own, return_counts=True)
        n = min(int(n), int(((histogram - taken)[kinds] // times).min()))
        if n:
            columns = []
            for kind in own:
                at = begins[kind] + taken[kind]
                columns.append(left[at : at + n])
                taken[kind] += n
            filled += np.stack(columns, 1).tolist()
    place = np.arange(len(left)) - begins[steps]
    spare = left[place >= taken[steps]]
    spare = spare[np.argsort(-rest[spare], kind="stable")].tolist()
    return _laid_out(rest, whole, full * window, filled, spare, window)


def _laid_out(rest, whole, done, filled, spare, window) -> tuple[np.ndarray, ...]:
    """Sequences of whole windows, then planned ones topped up with the shortest spare pieces, then spare ones end to end."""
    rows = [[t, s, n, i, 0] for i, (t, s, n) in enumerate(zip(*(c.tolist() for c in whole)))]
    sequence, used = len(rows), {}

    def lay(text: int, room: int, offset: int) -> int:
        """Puts as much of ``text`` as fits at ``offset``; returns how much that is."""
        begin = used.get(text, 0)
        n = min(int(rest[text]) - begin, room)
        rows.append([text, int(done[text]) + begin, n, sequence, offset])
        used[text] = begin + n
        return n

    for texts in filled:
        offset = 0
        for text in texts:
            offset += lay(text, window - offset, offset)
        while offset < window and spare:
            offset += lay(spare[-1], window - offset, offset)
            if used[spare[-1]] == rest[spare[-1]]:
                spare.pop()
        if offset < window:
            # Nothing is left to fill the gap, so these pieces are laid out with the last ones.
            for _ in texts:
                rows.pop()
            while rows and rows[-1][3] == sequence:
                text, _, n, _, _ = rows.pop()
                used[text] -= n
                spare.append(text)
            for text in texts:
                used.pop(text)
            spare += texts
            continue
        sequence += 1
    remaining = sum(int(rest[t]) - used.get(t, 0) for t in spare)
    while spare:
        size, offset = window if remaining >= window else 1 << (remaining.bit_length() - 1), 0
        while offset < size:
            offset += lay(spare[0], size - offset, offset)
            if used[spare[0]] == rest[spare[0]]:
                spare.pop(0)
        remaining -= size
        sequence += 1
    return tuple(np.array(rows, np.int64).reshape(-1, 5).T)


class _Encoder:
    """Ids of texts, piece by piece; pieces seen before aren't encoded again."""

    def __init__(self, definition: str, end: int):
        self.tokenizer, self.end, self.known = tokens.load(definition), end, {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _learn(self, new: list[bytes]) -> None:
        """Plain words are encoded many at a time: each is one run of ids up to one that ends a word."""
        plain, other = [], []
        for w in new:
            (plain if LETTERS.fullmatch(w) else other).append(w)
        for a in range(0, len(plain), 5000):
            part = plain[a : a + 5000]
            ids = np.array(self.tokenizer.encode(b" ".join(part).decode(), add_special_tokens=False).ids, np.uint32)
            ends = 4 * (np.flatnonzero(self.closes[ids]) + 1)
            data = ids.tobytes()
            self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))
        for w, encoded in zip(other, self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)):
            self.known[w] = np.array(encoded.ids, np.uint32).tobytes()

    def __call__(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text's followed by the end token, and the number of ids before each text.

        A special token counts only in its own capitals, so texts with anything
        like one are encoded whole, as they are.
        """
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        like = np.zeros(len(texts), bool)
        for token in self.special:
            like |= pc.match_substring(texts, token, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False)
        if not like.any():
            return self._by_piece(texts)
        rows = np.flatnonzero(like)
        ids, first = self._by_piece(pc.if_else(pa.array(like), pa.scalar(None, texts.type), texts))
        whole = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts.take(pa.array(rows)).to_pylist()]
        sizes = np.zeros(len(texts), np.int64)
        sizes[rows] = list(map(len, whole))
        ids = np.insert(ids, np.repeat(first[:-1], sizes), np.concatenate(whole))
        return ids, first + np.append(0, np.cumsum(sizes))

    def _by_piece(self, texts) -> tuple[np.ndarray, np.ndarray]:
        letters, begin, first = arrays.find_words(texts, lower=True)
        # A letter and a mark next to it never share a token, so "word" and "word," share their first piece.
        letter, mark = IS_LETTER[letters], IS_MARK[letters]
        starts = np.zeros(len(letters) + 1, bool)
        starts[1:-1] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        starts[begin] = True
        first = np.append(0, np.cumsum(starts))[np.append(begin, len(letters))[first]]
        codes, pieces = arrays.pieces(letters, np.flatnonzero(starts[:-1]))
        pieces = pieces.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        self._learn([w for w in pieces if w not in self.known])
        each = list(map(self.known.__getitem__, pieces))
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        # The end token is one more piece of every text.
        flat = np.append(np.frombuffer(b"".join(each), np.uint32), np.uint32(self.end))
        codes, sizes = np.insert(codes, first[1:], len(sizes)), np.append(sizes, 1)
        own, ends = sizes[codes], np.cumsum(sizes[codes])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + own, own)
        return flat[at], np.append(0, ends)[first + np.arange(len(first))]


def pack(docs: DataFrame, definition: str, end: int = 2, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents, and where each lies in its sequence.

    ``definition`` is the text of a tokenizer file for lower-case words, split at
    white space and punctuation, whose last tokens end in ``</w>``; a document's tokens are its ids without
    special tokens added, then ``end``.  Reads ``doc_id`` and ``text``.
    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` and, if asked for, ``ids`` (little-endian unsigned 32-bit
    numbers).  A null, empty or blank text is only its end token.  Repeated
    rows are packed each on its own.
    """
    kind = docs.schema["doc_id"].dataType
    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField("doc_id", kind), *(T.StructField(n, T.LongType()) for n in names)])
    if with_ids:
        schema.add("ids", T.BinaryType())

    def packed(ids: np.ndarray, first: np.ndarray, doc_ids: pa.Array, base: int) -> tuple[pa.RecordBatch, int]:
        text, start, length, sequence, offset = plan(np.diff(first), window)
        data, begin = memoryview(ids.tobytes()), 4 * (first[text] + start)
        bodies = [data[a:b] for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
        columns = [doc_ids.take(pa.array(text)), start, length, np.fromiter(map(zlib.crc32, bodies), np.int64, len(bodies))]
        columns += [np.diff(first)[text], sequence + base, offset]
        columns += [pa.array(map(bytes, bodies), pa.binary())] * with_ids
        columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
        return pa.RecordBatch.from_arrays(columns, schema.names), base + int(sequence.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, base = _Encoder(definition, end), TaskContext.get().partitionId() << 40
        held, size = [], 0

        def flush(base: int) -> tuple[pa.RecordBatch, int]:
            ids, sizes, doc_ids = zip(*held)
            first = np.append(0, np.cumsum(np.concatenate(sizes)))
            return packed(np.concatenate(ids), first, pa.concat_arrays(doc_ids), base)

        for whole in batches:
            for a in range(0, whole.num_rows, BATCH):
                batch = whole.slice(a, BATCH)
                ids, first = encode(batch["text"])
                held.append((ids, np.diff(first), batch["doc_id"]))
                size += ids.nbytes
                if size >= BIN_BYTES:
                    out, base = flush(base)
                    held, size = [], 0
                    yield out
        if held:
            yield flush(base)[0]
        encode.known.clear()
        held.clear()
        arrays.release_memory()

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(run, schema)
