"""Which tokens of one tokenizer stand for the same text as which of another.

Both tokenizers encode every document, and the byte offsets where tokens of both
end cut it into groups.  Tokens whose bytes overlap are linked; how often two ids
are linked in the whole corpus tells which of them correspond.

* A first pass over the documents counts the links.  The distinct id pairs get a
  minimal perfect hash, so their counts form dense vectors without gaps: each
  task sums what it has seen into one, and the vectors are added up as a tree.
* A second pass aligns the documents again and looks each link up.  The hash
  sends an unknown pair to some place too, so every place keeps its key.

Texts are cut where no token of either tokenizer can cross, before the space of a
word, and each distinct part is aligned once for each task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays, blocks, tokens
from starlens.session import shared_dir

# Documents taken at a time, and distinct parts that a task remembers.
BATCH = 500
REMEMBERED = 200_000
# Id pairs whose hash, keys and counts are sent to all executors at once; a corpus with more takes more passes.
PAIRS = 4_000_000
SPACE_MARK = "▁"
# How byte-level vocabularies split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SUMS = ("n_a", "n_b", "n_groups", "n_links")


class PerfectHash:
    """Numbers a set of distinct 64-bit keys from 0 without gaps.

    Keys are thrown at a table of twice their number.  Those that land alone
    keep their place, the others go on to a table of their own.  A key's number
    is the count of places taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, taken = [], [np.zeros(0, bool)]
        while len(keys):
            size = 2 * len(keys)
            at = self._places(keys, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            self.sizes.append(size)
            taken.append(alone)
            keys = keys[~alone[at]]
        bits = np.packbits(np.concatenate(taken), bitorder="little")
        self.bits = np.append(bits, np.zeros(8 + -len(bits) % 8, np.uint8)).view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        return (arrays.mix(keys.astype(np.uint64) ^ seed) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number for one that isn't in the set."""
        out, open_, start = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._places(keys[open_], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[found]] = (self.before[at >> 6] + below)[found]
            open_, start = open_[~found], start + size
        return out


class LinkCounts:
    """How often id pairs are linked in the corpus, and which pair is the most frequent of its second id."""

    def __init__(self, place: PerfectHash, keys: np.ndarray, counts: np.ndarray):
        self.place, self.keys, self.counts = place, keys, counts
        second = keys & 0xFFFFFFFF
        most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, second, counts)
        self.best = counts == most[second]

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it is the most frequent; zero and false for pairs not known here."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.place(pairs)
        known = self.keys[at] == pairs
        return np.where(known, self.counts[at], 0), known & self.best[at]


@lru_cache(maxsize=2)
def _byte_tokenizer(definition: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """What encodes a text, with special tokens in it as plain text, and the bytes of each id."""
    from tiktoken import Encoding

    known = tokens.vocabulary_bytes(definition)
    own = tokens.load(definition).get_vocab(with_added_tokens=False).values()
    encoding = Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks={known[i]: i for i in own}, special_tokens={})
    return encoding.encode_ordinary, known


@lru_cache(maxsize=2)
def _piece_tokenizer(model: bytes):
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    known = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
        for i, name in enumerate(names)
    ]
    return pieces, known


@lru_cache(maxsize=1)
def _numbers(n: int) -> pa.Array:
    """The numbers below ``n`` as text, each with every mark that can follow it."""
    return pa.array([b"%d%c" % (i, mark) for i in range(n) for mark in b",|;"], pa.large_binary())


class _Parts:
    """The alignments of the distinct parts of a task's texts."""

    def __init__(self, definition: str, model: bytes, counts: LinkCounts | None = None):
        self.byte, byte_pieces = _byte_tokenizer(definition)
        self.piece, piece_pieces = _piece_tokenizer(model)
        self.pieces = [pa.array(known, pa.large_binary()) for known in (byte_pieces, piece_pieces)]
        self.sizes = [np.array([len(p) for p in known]) for known in (byte_pieces, piece_pieces)]
        self.counts = counts
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(_SUMS)), np.int64)
        self.sound = np.zeros(0, bool)
        self.links = [np.zeros(0, np.int64)]
        self.spelled = pa.array([], pa.large_binary())
        self.looked_up = np.zeros((0, 2), np.int64)

    def read(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The parts of several texts, as numbers, and where each text begins among them.

        A text that either tokenizer can't give back byte by byte has no parts.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        space, nothing = (pa.scalar(s, pa.large_binary()) for s in (b" ", b""))
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        data, offsets = arrays.text_bytes(texts)
        starts = tokens.safe_starts(data, offsets)
        # Only cuts before a space are safe for both tokenizers.
        starts = starts[data[starts] == 32]
        codes, words = arrays.pieces(data, starts)
        words = words.to_pylist()
        new = [w for w in words if w not in self.known]
        if new:
            self.known |= zip(new, range(len(self.known), len(self.known) + len(new)))
            self._align(new)
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[codes]
        first = np.searchsorted(starts, offsets)
        text = arrays.text_of_word(first)
        broken = np.zeros(len(first) - 1, bool)
        broken[text[~self.sound[places]]] = True
        places = places[~broken[text]]
        return places, np.append(0, np.cumsum(np.where(broken, 0, np.diff(first))))

    def _align(self, words: list[bytes]) -> None:
        plain = [w.decode() for w in words]
        data, until = arrays.text_bytes(pa.array(words, pa.large_binary()))
        sides, sound = [], np.ones(len(words), bool)
        # The second tokenizer puts a space before each text by itself.
        for ids, pieces in zip((list(map(self.byte, plain)), self.piece.encode([w[1:] for w in plain], num_threads=1)), self.pieces):
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            sides.append((n, np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum()))))
            sound &= _same_bytes(*sides[-1], pieces, data, until)
        (n_a, a), (n_b, b) = ((np.where(sound, n, 0), ids[np.repeat(sound, n)]) for n, ids in sides)
        until = np.append(0, np.cumsum(np.where(sound, np.diff(until), 0)))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at_a, at_b = np.zeros((2, until[-1] + 1), bool)
        at_a[ends_a] = at_b[ends_b] = True
        # One link ends wherever a token of either side does, and one group wherever both do.
        link, group = at_a | at_b, at_a & at_b
        links = a[(np.cumsum(at_a) - at_a)[link]] << 32 | b[(np.cumsum(at_b) - at_b)[link]]
        n_links, n_groups = (np.diff(np.cumsum(at)[until]) for at in (link, group))
        self.sums = np.concatenate([self.sums, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.sound = np.append(self.sound, sound)
        if self.counts is None:
            self.links.append(links)
            return
        count, best = self.counts(links)
        running = np.append(np.zeros((1, 2), np.int64), np.cumsum(np.stack([best, count], 1), 0), 0)
        self.looked_up = np.concatenate([self.looked_up, np.diff(running[np.append(0, np.cumsum(n_links))], axis=0)])
        before = np.cumsum(group) - group
        order = np.argsort(np.append(2 * before[ends_a], 2 * before[ends_b] + 1), kind="stable")
        written = np.append(3 * a + group[ends_a], 3 * b + 2 * group[ends_b])[order]
        data, offsets = arrays.text_bytes(_numbers(max(map(len, self.sizes))).take(pa.array(written)))
        offsets = offsets[np.append(0, np.cumsum(n_a + n_b))]
        spelled = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        self.spelled = pa.concat_arrays([self.spelled, spelled])


def _same_bytes(n: np.ndarray, ids: np.ndarray, pieces: pa.Array, data: np.ndarray, until: np.ndarray) -> np.ndarray:
    """For words that lie end to end in ``data`` up to ``until``: whether the ``n`` ids of each give back its bytes."""
    given, offsets = arrays.text_bytes(pieces.take(pa.array(ids)))
    sizes, wanted = np.diff(offsets[np.append(0, np.cumsum(n))]), np.diff(until)
    same = sizes == wanted
    wrong = given[np.repeat(same, sizes)] != data[np.repeat(same, wanted)]
    same[np.repeat(np.flatnonzero(same), wanted[same])[wrong]] = False
    return same


def _count_links(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``pairs, counts``: distinct id pairs and how often some documents link them, packed."""

    def summed(parts: _Parts, uses: np.ndarray) -> pa.RecordBatch:
        pairs, at = np.unique(np.concatenate(parts.links), return_inverse=True)
        counts = np.bincount(at, np.repeat(uses, parts.sums[:, 3]), len(pairs)).astype(np.int64)
        pairs, counts = pairs[counts > 0], counts[counts > 0]
        return pa.record_batch({"pairs": [blocks.packed(pairs)], "counts": [blocks.packed(counts)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, uses = _Parts(definition, model), np.zeros(0, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                places, _ = parts.read(whole["text"].slice(at, BATCH))
                uses = np.append(uses, np.zeros(len(parts.known) - len(uses), np.int64))
                uses += np.bincount(places, minlength=len(uses))
                if len(uses) > REMEMBERED:
                    yield summed(parts, uses)
                    parts.forget()
                    uses = np.zeros(0, np.int64)
        yield summed(parts, uses)
        arrays.release_memory()

    return docs.select("text").mapInArrow(run, "pairs binary, counts binary")


def _dense_counts(seen: DataFrame, share: int, shares: int) -> LinkCounts:
    """The counts of the pairs whose second id falls in one of ``shares`` shares."""
    context = seen.sparkSession.sparkContext

    def own(pairs: np.ndarray) -> np.ndarray:
        return arrays.mix((pairs & 0xFFFFFFFF).astype(np.uint64)) % np.uint64(shares) == share

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch["pairs"].to_pylist():
                pairs = blocks.unpacked(body)[0].astype(np.int64)
                yield pa.record_batch({"pair": pairs[own(pairs)]})

    keys = seen.mapInArrow(distinct, "pair long").distinct().toPandas()["pair"].to_numpy(np.int64)
    place, n = PerfectHash(keys), len(keys)
    hashed = context.broadcast(place)

    def dense(rows: Iterator) -> Iterator[np.ndarray]:
        total = np.zeros(n, np.int64)
        for row in rows:
            pairs, counts = (blocks.unpacked(bytes(body))[0].astype(np.int64) for body in row)
            total[hashed.value(pairs[own(pairs)])] += counts[own(pairs)]
        yield total

    # One vector for each core; beyond that, sums are cheaper than more vectors.
    vectors = seen.coalesce(context.defaultParallelism).rdd.mapPartitions(dense)
    counts = vectors.treeAggregate(np.zeros(n, np.int64), np.add, np.add, depth=3)
    hashed.unpersist()
    in_order = np.empty(n, np.int64)
    in_order[place(keys)] = keys
    return LinkCounts(place, in_order, counts)


def align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Aligns the tokens of two tokenizers in every document.

    Reads ``doc_id`` and ``text``.  ``definition`` is the text of a tokenizer
    file with a byte-level vocabulary whose ids are in order of merging (side a),
    ``model`` a sentence-piece model that puts a space before each text (side b).  Both encode the text with a
    space before it; special tokens in it are plain text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``:
    the tokens of each side, the groups that end where tokens of both sides end,
    the pairs of tokens that share bytes, how many of these link the b id with
    the a id that it is linked with most often in all documents (ties
    included), the sum of those corpus counts over the links, and the ids of
    each group as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer can't give back byte by
    byte, has no tokens: zeros and an empty ``groups``.  Texts of any length are
    read whole.  Repeated rows and ids are aligned and counted each on its own;
    columns other than these two are left out.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    seen = _count_links(docs, definition, model).checkpoint()

    def most(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch["pairs"].to_pylist():
                yield pa.record_batch({"pair": blocks.unpacked(body)[0].astype(np.int64)})

    shares = max(1, math.ceil(seen.mapInArrow(most, "pair long").distinct().count() / PAIRS))
    found = docs.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = ", ".join(f"{name} long" for name in (*_SUMS, "n_best", "count_sum"))
    for share in range(shares):
        counts = docs.sparkSession.sparkContext.broadcast(_dense_counts(seen, share, shares))
        last = share == shares - 1

        def look_up(batches: Iterator[pa.RecordBatch], counts=counts, last=last) -> Iterator[pa.RecordBatch]:
            parts = _Parts(definition, model, counts.value)
            for whole in batches:
                for at in range(0, whole.num_rows, BATCH):
                    batch = whole.slice(at, BATCH)
                    places, first = parts.read(batch["text"])
                    earlier = np.stack([batch["n_best"].to_numpy(), batch["count_sum"].to_numpy()], 1)
                    looked_up = earlier + _by_text(parts.looked_up, places, first)
                    if last:
                        sums = np.append(_by_text(parts.sums, places, first), looked_up, 1)
                        named = dict(zip((*_SUMS, "n_best", "count_sum"), map(pa.array, sums.T.copy())))
                        yield pa.record_batch({"doc_id": batch["doc_id"]} | named | {"groups": _spelled(parts, places, first)})
                    else:
                        named = {"n_best": pa.array(looked_up[:, 0]), "count_sum": pa.array(looked_up[:, 1])}
                        yield pa.record_batch({"doc_id": batch["doc_id"], "text": batch["text"]} | named)
                    if len(parts.known) > REMEMBERED:
                        parts.forget()
            arrays.release_memory()

        if last:
            return found.mapInArrow(look_up, f"doc_id {kind}, {sums}, groups string")
        found = found.mapInArrow(look_up, f"doc_id {kind}, text string, n_best long, count_sum long").checkpoint()


def _by_text(values: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the parts' ``values`` over each text."""
    running = np.append(np.zeros((1, values.shape[1]), np.int64), np.cumsum(values[places], 0), 0)
    return np.diff(running[first], axis=0)


def _spelled(parts: _Parts, places: np.ndarray, first: np.ndarray) -> pa.Array:
    """The groups of each text, without the mark after the last."""
    data, offsets = arrays.text_bytes(parts.spelled.take(pa.array(places)))
    data, offsets = data.tobytes(), offsets[first]
    return pa.array([data[a : max(a, b - 1)].decode() for a, b in zip(offsets, offsets[1:])], pa.string())
