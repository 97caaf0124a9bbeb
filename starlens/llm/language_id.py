"""Languages of texts, word by word, for texts that switch between languages.

A linear-chain conditional random field labels every word.  A word speaks for a
language through its beginning, its end, its letter n-grams and itself (a
lexicon); learned transitions say how readily a text changes its language.
Forward-backward gives each word's share of each language, and a text's
language is the one with most of its words.

Features are hashed into one table of weights.  A batch of texts is worked out
at once: texts are cut into blocks of words, the blocks' transfer matrices are
multiplied side by side, and only the step from block to block runs in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays, frames

BITS = 16
BLOCK = 64
# The field learns from about this many labelled texts, but from so many of each language, and from so many letters of each.
SAMPLE_TEXTS, LEAST_TEXTS, SAMPLE_LETTERS = 1000, 50, 20_000
PASSAGES = 10
PASSAGE, CHAIN = 24, 240
ROUNDS, BATCHES, STEP = 4, 8, 0.5
UNKNOWN = "und"


@dataclass
class Field:
    """``weights`` has a row for each hashed feature, ``transitions`` scores a change from row to column."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(letters: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that starts at each letter, and for each word its beginning, end and itself."""
    last = np.append(begin[1:], len(letters)) - 1
    size = last - begin + 1
    one = letters.astype(np.uint32)
    two, three = np.zeros_like(one), np.zeros_like(one)
    two[:-1], three[:-2] = one[1:], one[2:]
    # Past the end of its word an n-gram has zeros, so the last ones tell how the word ends.
    two[last] = three[last] = 0
    three[(last - 1)[size > 1]] = 0
    grams = (one | two << np.uint32(8) | three << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    end = grams[np.maximum(last - 2, begin)]
    words = arrays.word_hashes(letters, begin, 1) >> np.uint64(64 - BITS)
    kinds = [grams[begin], end, words]
    return grams, np.stack([k.astype(np.int64) + (i << BITS) for i, k in enumerate(kinds, 1)])


def _word_scores(field: Field, grams: np.ndarray, kinds: np.ndarray, begin: np.ndarray) -> np.ndarray:
    scores = np.add.reduceat(field.weights[grams], begin, 0)
    for kind in kinds:
        scores += field.weights[kind]
    return scores


def _messages(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each word's weight, the words up to it, and those after it say about its language (scaled)."""
    n, k = np.diff(first), scores.shape[1]
    change = np.exp(transitions).astype(np.float32)
    own = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float32) + np.float32(1e-12)
    per_text = -(-n // BLOCK)
    before = np.cumsum(per_text) - per_text
    blocks = int(per_text.sum())
    place = np.arange(len(scores)) - np.repeat(first[:-1], n)
    at = place % BLOCK, np.repeat(before, n) + place // BLOCK
    weight = np.ones((BLOCK, blocks, k), np.float32)
    weight[at] = own
    live = np.zeros((BLOCK, blocks, 1), bool)
    live[at] = True
    opens = np.zeros((blocks, 1), bool)
    opens[before[per_text > 0]] = True

    def forward(state: np.ndarray, i: int) -> np.ndarray:
        """``state``, with languages last, after word ``i`` of each block."""
        wide = (slice(None),) + (None,) * (state.ndim - 2)
        new = (state.reshape(-1, k) @ change).reshape(state.shape)
        if i == 0:
            new = np.where(opens[wide], state, new)
        new *= weight[i][wide]
        new /= new.sum(tuple(range(1, state.ndim)), keepdims=True)
        return np.where(live[i][wide], new, state)

    through = np.broadcast_to(np.eye(k, dtype=np.float32), (blocks, k, k))
    for i in range(BLOCK):
        through = forward(through, i)
    # From block to block, all texts that are long enough side by side.
    enter, leave = np.ones((blocks, k), np.float32), np.ones((blocks, k), np.float32)
    longest = np.argsort(-per_text, kind="stable")
    reach = np.searchsorted(-per_text[longest], -np.arange(1, per_text.max(initial=0) + 1), "right")
    for j in range(1, len(reach)):
        row = before[longest[: reach[j]]] + j
        new = (enter[row - 1][:, :, None] * through[row - 1]).sum(1)
        enter[row] = new / new.sum(1, keepdims=True)
    for j in range(len(reach) - 1, 0, -1):
        row = before[longest[: reach[j]]] + j
        new = (through[row] * leave[row][:, None, :]).sum(2)
        leave[row - 1] = new / new.sum(1, keepdims=True)
    # ``leave`` of a block looks past its end; the matrices already hold the change into each block.
    until, after = np.empty_like(weight), np.empty_like(weight)
    for i in range(BLOCK):
        enter = until[i] = forward(enter, i)
    for i in range(BLOCK - 1, -1, -1):
        after[i] = leave
        new = (weight[i] * leave) @ change.T
        leave = np.where(live[i], new / new.sum(1, keepdims=True), leave)
    return own, until[at], after[at]


def _shares(until: np.ndarray, after: np.ndarray) -> np.ndarray:
    both = until * after
    return both / both.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = 1) -> Field:
    """A field learned from labelled texts.

    Their words are cut into short passages and dealt into chains that switch
    languages, so that the field learns from every word's own neighbours and
    sees changes.
    """
    names = sorted(set(languages))
    k = len(names)
    field = Field(names, np.zeros((4 << BITS, k), np.float32), np.zeros((k, k), np.float32))
    letters, begin, first = arrays.find_words(pa.array(texts, pa.string()), lower=True)
    if not len(begin):
        return field
    label = np.repeat(np.searchsorted(names, languages), np.diff(first))
    grams, kinds = _features(letters, begin)
    size = np.diff(np.append(begin, len(letters)))
    rng = np.random.default_rng(seed)
    passage = np.arange(len(begin)) // PASSAGE
    order = np.argsort(rng.permutation(passage[-1] + 1)[passage], kind="stable")
    seen = [np.full(w.shape, 1e-6, np.float32) for w in (field.weights, field.transitions)]
    for _ in range(ROUNDS):
        for part in np.array_split(order, BATCHES):
            if not len(part):
                continue
            own_size = size[part]
            starts = np.cumsum(own_size) - own_size
            own_grams = grams[np.repeat(begin[part] - starts, own_size) + np.arange(own_size.sum())]
            chains = np.append(np.arange(0, len(part), CHAIN), len(part))
            own, until, after = _messages(_word_scores(field, own_grams, kinds[:, part], starts), chains, field.transitions)
            wrong = -_shares(until, after)
            wrong[np.arange(len(part)), label[part]] += 1
            gradient = np.zeros_like(field.weights)
            spread = np.repeat(wrong, own_size, 0)
            for j in range(k):
                gradient[:, j] = np.bincount(own_grams, spread[:, j], len(gradient))
                for kind in kinds[:, part]:
                    gradient[:, j] += np.bincount(kind, wrong[:, j], len(gradient))
            inner = np.setdiff1d(np.arange(1, len(part)), chains)
            pair = until[inner - 1][:, :, None] * np.exp(field.transitions) * (own * after)[inner][:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            changes = -pair.sum(0)
            np.add.at(changes, (label[part][inner - 1], label[part][inner]), 1)
            # Each weight's steps shrink with the gradients that it has seen.
            for total, weight, slope in zip(seen, (field.weights, field.transitions), (gradient, changes)):
                total += slope**2
                weight += STEP * slope / np.sqrt(total)
    return field


def _passages(text: str) -> Column:
    """The text, or ``PASSAGES`` parts of it from its beginning to its end if it is long."""
    size = SAMPLE_LETTERS // PASSAGES
    step = (F.length(text) - size) / (PASSAGES - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(text, (i * step + 1).cast("int"), F.lit(size)))
    return F.when(F.length(text) <= SAMPLE_LETTERS, F.col(text)).otherwise(F.array_join(parts, " "))


def learn(docs: DataFrame) -> Field:
    """A field from the rows of ``docs`` that have ``text`` and ``lang``.

    Every row can be picked, wherever it lies.  Languages have their share of
    about ``SAMPLE_TEXTS`` rows, and rare ones about ``LEAST_TEXTS`` or all that
    they have.  Of a long text, passages spread over its whole length count.
    """
    rows = docs.select("text", "lang").filter("lang is not null and text != ''")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit([], [])
    total = sum(counts.values())
    shares = {lang: max(SAMPLE_TEXTS / total, LEAST_TEXTS / n) for lang, n in counts.items()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    picked = rows.filter(F.rand(1) < share).select(_passages("text").alias("text"), "lang").collect()
    return fit([r.text for r in picked], [r.lang for r in picked])


def word_languages(field: Field, text: str) -> list[tuple[str, str]]:
    """Each word of a text with its most likely language."""
    letters, begin, first = arrays.find_words(pa.array([text], pa.string()), lower=True)
    if not len(begin):
        return []
    _, until, after = _messages(_word_scores(field, *_features(letters, begin), begin), first, field.transitions)
    best = _shares(until, after).argmax(1)
    return [(w.decode(), field.languages[i]) for w, i in zip(text.encode().split(), best)]


def _predicted(field: Field, batch: pa.RecordBatch) -> list:
    letters, begin, first = arrays.find_words(batch["text"], lower=True)
    shares = np.zeros((batch.num_rows, len(field.languages)))
    if len(begin) and field.languages:
        _, until, after = _messages(_word_scores(field, *_features(letters, begin), begin), first, field.transitions)
        total = np.append(np.zeros((1, shares.shape[1])), np.cumsum(_shares(until, after), 0, np.float64), 0)[first]
        shares = np.diff(total, axis=0) / np.maximum(np.diff(first), 1)[:, None]
    edges = np.append(begin, len(letters))[first]
    plain = np.diff(np.append(0, np.cumsum((letters >= 97) & (letters <= 122)))[edges]) > 0
    names, scores = [], []
    for i, has_letter in enumerate(plain):
        text = None if has_letter else batch["text"][i].as_py()
        if field.languages and (has_letter or any(map(str.isalpha, text or ""))):
            best = int(shares[i].argmax())
            names.append(field.languages[best])
            scores.append(min(1.0, max(0.0, float(shares[i, best]))))
        else:
            names.append(UNKNOWN)
            scores.append(0.0)
    return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def identify(docs: DataFrame, field: Field, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``_result``, a struct of ``lang_pred`` and ``score``.

    The language is one that the field has learned, and the score the share of
    the text's words that speak it.  A text that is null or has no letter, and
    any text if nothing was learned, is ``und`` with the score 0.  Only the text
    decides; repeated rows get the same answer.
    """
    return frames.with_result(docs, lambda batch: _predicted(field, batch), "lang_pred string, score double", keep_text)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` of which at least ``min_score`` is in one language, unchanged.

    Learns from the rows' own ``text`` and ``lang``.
    """
    found = identify(docs, learn(docs))
    kept = (F.col("_result.lang_pred") != UNKNOWN) & (F.col("_result.score") >= min_score)
    return found.filter(kept).select(*(f"`{name}`" for name in docs.columns))
