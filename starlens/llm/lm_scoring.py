"""Log-probability of texts under a hashed maximum-entropy language model.

The probability of a word is that of its class after the words before it, times
that of the word within its class.  The most frequent words and the end of a
text are classes of their own; other words share a class with those that have
the same last two bytes, which tells languages and word forms apart.

* Classes follow a softmax in two steps, of eight groups and of the eight classes
  of a group, over hashed features: each of the words before by its distance
  (skips), and the last two together.  The first weights come from
  how often each feature meets each class in all training texts.  Updates then
  compare observed with expected counts, the gradient of the likelihood, each
  on another part of the training texts, and together on all.  Executors sum their counts into
  tables of fixed size.
* Words within a class follow the word before: how often training texts have
  the two together, eked out by the word's share of its class.  The counts
  of words and pairs come back to each block of documents for its own, so no
  machine holds the vocabulary, and what the model knows grows with the texts.

Words are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays, blocks
from starlens.session import shared_dir

FREQUENT, ENDINGS = 47, 16
CLASSES = 1 + FREQUENT + ENDINGS
# Groups of the first step, and classes of each in the second: a choice among eight each time.
WIDE = 8
CHOICES = 1 + CLASSES // WIDE
FEATURES = 1 << 14
SKIPS = (1, 2, 3, 4)
PARTS = 32
# Tables that one task adds up.
MERGED = 16
PRIOR = 20.0
UPDATES, STEP = 2, 0.3
# What a word's share of its class weighs against its pairs with the word before, in occurrences.
PAIR_PRIOR = 20.0
END = np.uint64(7)
WORD_SLICE_MB = 8
# Tokens that are weighed together: few enough to stay in a processor's cache.
CHUNK = 1 << 13


@dataclass
class Model:
    """``frequent`` is sorted; ``words`` and ``distinct`` count the training words of each class.

    ``weights`` has a row for each feature in each of the ``CHOICES``: the groups, then the classes of each group.
    """

    frequent: np.ndarray
    words: np.ndarray
    distinct: np.ndarray
    weights: np.ndarray | None = None

    @property
    def prior(self) -> np.ndarray:
        """The share of each option in each choice, without context."""
        classes = (self.words + 1).reshape(-1, WIDE)
        groups = classes.sum(1)
        return np.append([groups / groups.sum()], classes / groups[:, None], 0).astype(np.float32)


def _endings(letters: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The class, among those for endings, of each word."""
    ends = np.append(begin[1:], len(letters)) - 1
    last = letters[ends].astype(np.uint64) << np.uint64(8)
    return (arrays.mix(last | letters[np.maximum(ends - 1, begin)]) & np.uint64(ENDINGS - 1)).astype(np.uint8)


class _Tokens:
    """The words of several texts, each text followed by its end."""

    def __init__(self, column):
        letters, begin, first = arrays.find_words(column, lower=True)
        n = np.diff(first)
        self.first = np.append(0, np.cumsum(n + 1))
        self.at = np.arange(len(begin)) + np.repeat(np.arange(len(n)), n)
        self.words = np.full(self.first[-1], END)
        self.words[self.at] = arrays.word_hashes(letters, begin, 1)
        self.endings = np.zeros(len(self.words), np.uint8)
        self.endings[self.at] = _endings(letters, begin)

    def classes(self, frequent: np.ndarray) -> np.ndarray:
        out = 1 + FREQUENT + self.endings.astype(np.int64)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, self.words), len(frequent) - 1)
            out = np.where(frequent[at] == self.words, 1 + at, out)
        out[self.first[1:] - 1] = 0
        return out

    def pairs(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that share a class: where they are, and keys of the word before with each and with its class."""
        classes = self.classes(model.frequent)
        at = np.flatnonzero(classes > FREQUENT)
        before = self.words[at - 1] * np.uint64(0x9E3779B97F4A7C15)
        before[np.isin(at, self.first[:-1])] = 0
        return at, arrays.mix(before + self.words[at]), arrays.mix(before ^ classes[at].astype(np.uint64))

    def features(self) -> np.ndarray:
        """The features of what comes before each token, one row for each kind."""
        place = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))
        before = {}
        for skip in SKIPS:
            before[skip] = np.zeros(len(self.words), np.uint64)
            before[skip][skip:] = self.words[:-skip]
            before[skip][place < skip] = 0
        kinds = [before[s] * np.uint64(2 * s + 1) + np.uint64(s) for s in SKIPS]
        kinds.append(before[1] * np.uint64(0x9E3779B97F4A7C15) + before[2])
        return np.stack([arrays.mix(k) & np.uint64(FEATURES - 1) for k in kinds]).view(np.int64)


def _choices(features: np.ndarray, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For both steps: the choice of each token, its rows of weights by feature, and the option taken."""
    groups = classes // WIDE
    for choice, taken in ((np.zeros_like(groups), groups), (1 + groups, classes % WIDE)):
        yield choice, choice * FEATURES + features, taken


def _log_shares(model: Model, log_prior: np.ndarray, choice: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The logarithm of each option's probability, a row for each token."""
    scores = log_prior.take(choice, 0)
    for kind in rows:
        scores += model.weights.take(kind, 0)
    # Within these bounds no sum of powers leaves the range of its type.
    np.clip(scores, -80, 80, out=scores)
    return scores - np.log(np.exp(scores) @ np.ones(WIDE, np.float32))[:, None]


def class_scores(model: Model, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each token's class."""
    out, log_prior = np.zeros(len(classes), np.float32), np.log(model.prior)
    for a in range(0, len(classes), CHUNK):
        for choice, rows, taken in _choices(features[:, a : a + CHUNK], classes[a : a + CHUNK]):
            out[a : a + CHUNK] += _log_shares(model, log_prior, choice, rows)[np.arange(len(taken)), taken]
    return out


def _counted(tokens: _Tokens, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """How often each feature meets each option, and how often the model expects it to; a cell for each pair."""
    features, classes = tokens.features(), tokens.classes(model.frequent)
    seen, expected = np.zeros(FEATURES * CHOICES * WIDE, np.int64), np.zeros((WIDE, FEATURES * CHOICES))
    log_prior = np.log(model.prior)
    for choice, rows, taken in _choices(features, classes):
        found = np.bincount((rows * WIDE + taken).ravel())
        seen[: len(found)] += found
        if model.weights is not None:
            shares = np.empty((WIDE, len(choice)))
            for a in range(0, len(choice), CHUNK):
                part = slice(a, a + CHUNK)
                shares[:, part] = np.exp(_log_shares(model, log_prior, choice[part], rows[:, part])).T
            for total, share in zip(expected, shares):
                for kind in rows:
                    found = np.bincount(kind, share)
                    total[: len(found)] += found
    return seen, expected.T.ravel()


def _sums(docs: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The tables of :func:`_counted` over all ``docs``, of fixed size.

    Each task fills one; they are added up in levels, part by part, so that no
    task reads the tables of all others.
    """
    size = FEATURES * CHOICES * WIDE

    def parts(total: np.ndarray) -> list[bytes]:
        pieces = np.split(total.astype(np.float32), PARTS, 1)
        return [pa.compress(np.ascontiguousarray(p).tobytes(), "zstd", asbytes=True) for p in pieces]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.float32)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                tokens = _Tokens(batch["text"][a : a + 500])
                if len(tokens.words):
                    for own, more in zip(total, _counted(tokens, model)):
                        own += more
        task = np.full(PARTS, TaskContext.get().partitionId())
        yield pa.record_batch({"part": np.arange(PARTS), "task": task, "body": pa.array(parts(total), pa.binary())})

    def add(tables: pa.Table) -> pa.Table:
        total = np.zeros(2 * size // PARTS)
        for body in tables["body"].to_pylist():
            total += np.frombuffer(pa.decompress(body, 4 * len(total), "zstd", asbytes=True), np.float32)
        body = pa.compress(total.astype(np.float32).tobytes(), "zstd", asbytes=True)
        return tables.slice(0, 1).set_column(2, "body", pa.array([body], pa.binary()))

    schema = "part long, task long, body binary"
    docs = docs.select("text")
    left, tables = docs.rdd.getNumPartitions(), docs.mapInArrow(count, schema)
    while left > 1:
        tables = tables.withColumn("task", F.floor(F.col("task") / MERGED)).groupBy("part", "task").applyInArrow(add, schema)
        left = -(-left // MERGED)
    rows = tables.collect()
    if not rows:
        return np.zeros((2, FEATURES * CHOICES, WIDE))
    found = [np.frombuffer(pa.decompress(r.body, 8 * size // PARTS, "zstd", asbytes=True), np.float32) for r in sorted(rows)]
    return np.concatenate([f.reshape(2, -1) for f in found], 1).reshape(2, -1, WIDE)


def _train(docs: DataFrame, model: Model) -> Model:
    """The model with weights, from ``docs``, which has ``doc_id`` and ``text``."""
    usual, kinds = np.repeat(model.prior, FEATURES, 0), len(SKIPS) + 1
    prior = PRIOR * usual
    seen, _ = _sums(docs, model)
    share = (seen + prior) / (seen.sum(1, keepdims=True) + PRIOR)
    model = replace(model, weights=(np.log(share / usual) / kinds).astype(np.float32))
    for i in range(UPDATES):
        # With the id in the hash, copies of a text spread over the parts.
        part = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(UPDATES)) == i)
        seen, expected = _sums(part, model)
        step = STEP * np.log((seen + prior) / (expected + prior))
        model = replace(model, weights=(model.weights + step).astype(np.float32))
    return model


def _distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words`` in order and the place of each word among them; quick if most come often."""
    coded = pa.array(words).dictionary_encode()
    found, code = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(found)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return found[order], place[code]


def _asks(slices: int):
    """Each block's distinct words, with their count in its training texts and their class by ending."""

    def ask(docs: pa.Table) -> Iterator[tuple[int, bytes]]:
        tokens = _Tokens(docs["text"])
        words, code = _distinct(tokens.words)
        endings = np.zeros(len(words), np.uint8)
        endings[code] = tokens.endings
        trains = np.repeat(~docs["held_out"].to_numpy(), np.diff(tokens.first))
        counts = np.bincount(code[trains], minlength=len(words))
        edges = blocks.cut(words, slices)
        for s in np.flatnonzero(np.diff(edges)):
            part = slice(edges[s], edges[s + 1])
            yield int(s), blocks.packed(words[part], counts[part], endings[part])

    return ask


def _pair_asks(model: Model, slices: int):
    """Each block's distinct keys of :meth:`_Tokens.pairs`, with their count in its training texts."""

    def ask(docs: pa.Table) -> Iterator[tuple[int, bytes]]:
        tokens = _Tokens(docs["text"])
        at, *keys = tokens.pairs(model)
        trains = np.tile(np.repeat(~docs["held_out"].to_numpy(), np.diff(tokens.first))[at], 2)
        keys = np.concatenate(keys)
        # Sorting twice is quicker than keeping the place of each key.
        trained, n = np.unique(keys[trains], return_counts=True)
        keys, _ = np.unique(keys, return_counts=True)
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, trained)] = n
        edges = blocks.cut(keys, slices)
        for s in np.flatnonzero(np.diff(edges)):
            part = slice(edges[s], edges[s + 1])
            # Numbers below ``slices`` are those of single words.
            yield int(slices + s), blocks.packed(keys[part], counts[part])

    return ask


def _count_pairs(bodies: list[bytes]) -> Iterator[bytes]:
    """The count of each asked key in all training texts."""
    parts = [blocks.unpacked(body) for body in bodies]
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    _, code = np.unique(keys, return_inverse=True)
    total = np.bincount(code, counts).astype(np.int64)[code]
    for part in np.split(total, np.cumsum([len(p[0]) for p in parts])[:-1]):
        yield blocks.packed(part)


def _replied(distinct: np.ndarray, code: np.ndarray, replies: dict[int, bytes], slices: int, first: int = 0) -> np.ndarray:
    """The count of each key, from the replies of the slices numbered from ``first``.

    ``distinct`` holds the keys in order, ``code`` the place of each one there.
    """
    own = np.flatnonzero(np.diff(blocks.cut(distinct, slices)))
    counts = [blocks.unpacked(replies[int(first + s)])[0] for s in own]
    return np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64)[code]


def word_shares(model: Model, classes: np.ndarray, seen: np.ndarray, together: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The probability of words within their classes, which they share with others.

    A word occurs ``seen`` times in the training texts, ``together`` of them
    after the word before; ``after`` words of its class follow that one.
    """
    share = (seen + 1) / (model.words + model.distinct + 1)[classes]
    return (together + PAIR_PRIOR * share) / (after + PAIR_PRIOR)


def _count(bodies: list[bytes]) -> Iterator[bytes]:
    """The count of each asked word; last, the slice's most frequent words and its sums for each ending."""
    parts = [blocks.unpacked(body) for body in bodies]
    words, counts, endings = (np.concatenate(column) for column in zip(*parts))
    distinct, at, code = np.unique(words, return_index=True, return_inverse=True)
    total = np.bincount(code, counts, len(distinct)).astype(np.int64)
    for part in np.split(total[code], np.cumsum([len(p[0]) for p in parts])[:-1]):
        yield blocks.packed(part)
    own = endings[at]
    # The end of a text has a class of its own, however rare it is.
    top = np.lexsort((-total, distinct != END))[: FREQUENT + 1]
    sums = np.bincount(own, total, ENDINGS).astype(np.int64)
    yield blocks.packed(distinct[top], total[top], own[top], sums, np.bincount(own[total > 0], minlength=ENDINGS))


def _summary(answers: DataFrame) -> tuple[Model, int, int]:
    """The classes, all training tokens and how many of them are distinct."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch["body"].to_pylist():
                words, counts, endings, sums, distinct = blocks.unpacked(body)
                yield pa.record_batch(
                    {
                        "word": pa.array([*words.astype(np.uint64).view(np.int64), *[None] * ENDINGS], pa.int64()),
                        "ending": pa.array([*endings, *range(ENDINGS)], pa.int32()),
                        "n": pa.array([*counts, *sums], pa.int64()),
                        "n_distinct": pa.array([*[1] * len(words), *distinct], pa.int64()),
                    }
                )

    found = answers.filter(F.col("block") == blocks.SUMMARY).mapInArrow(rows, "word long, ending int, n long, n_distinct long")
    sums, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in found.filter("word is null").groupBy("ending").agg(F.sum("n"), F.sum("n_distinct")).collect():
        sums[1 + FREQUENT + r[0]], distinct[1 + FREQUENT + r[0]] = r[1], r[2]
    total, known = int(sums.sum()), int(distinct.sum())
    top = found.filter("word is not null and n > 0").orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(FREQUENT + 1).collect()
    top = [(np.int64(r.word).astype(np.uint64), r.ending, r.n) for r in top]
    ends = [t for t in top if t[0] == END]
    top = sorted([t for t in top if t[0] != END][:FREQUENT])
    for place, group in ((0, ends), (1, top)):
        for i, (_, ending, n) in enumerate(group, place):
            sums[i], distinct[i] = n, 1
            sums[1 + FREQUENT + ending] -= n
            distinct[1 + FREQUENT + ending] -= 1
    return Model(np.array([t[0] for t in top], np.uint64), sums, distinct), total, known


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text under a model learned from the rows where ``held_out`` isn't true.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``: tokens are the words, A to Z in
    lower case, and one end; ``n_known`` of them occur in the training texts,
    which hold ``train_tokens``; ``base_score`` is the same sum under plain
    word counts with one added to each.  A null text counts as empty and has
    only its end; repeated rows are scored and counted each on its own.
    Without training rows every word is unknown.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = blocks.text_size(docs)
    slices = max(docs.sparkSession.sparkContext.defaultParallelism * 4, int(size / (WORD_SLICE_MB * 1e6)))
    dealt = blocks.dealt(docs, size)
    counts = blocks.answer(blocks.ask(dealt, _asks(slices)), _count, summary=True).checkpoint()
    model, total, known = _summary(counts)
    pairs = blocks.answer(blocks.ask(dealt, _pair_asks(model, slices)), _count_pairs)
    model = _train(docs.filter("not held_out"), model)

    def decide(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        tokens = _Tokens(docs["text"])
        seen = _replied(*_distinct(tokens.words), replies, slices)
        classes = tokens.classes(model.frequent)
        inside = class_scores(model, tokens.features(), classes) / np.log(10)
        at, *keys = tokens.pairs(model)
        keys = np.unique(np.concatenate(keys), return_inverse=True)
        together, after = np.split(_replied(*keys, replies, slices, slices), 2)
        inside[at] += np.log10(word_shares(model, classes[at], seen[at], together, after))
        base = np.log10((seen + 1) / (total + known + 1))
        starts = tokens.first[:-1]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": pa.array(np.diff(tokens.first)),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(starts), total)),
                "base_score": pa.array(np.add.reduceat(base, starts)),
                "score": pa.array(np.add.reduceat(inside, starts)),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    replies = counts.filter(F.col("block") != blocks.SUMMARY).unionByName(pairs)
    return blocks.settle(dealt, replies, decide, f"doc_id {kind}, {columns}")
