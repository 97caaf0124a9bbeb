"""Documents whose rule statistics stand apart from the corpus.

Two plain rules reject texts that are too short or repeat themselves.  The rest
is up to an isolation forest over shares that the usual quality rules measure:
word length, symbols, repeated passages and capital letters.
Each tree splits a few hundred documents at random features and values until
they are alone; a document that few splits set apart is anomalous.  How
anomalous is too much is read off labelled documents.

The forest learns from a fixed number of rows, as its method demands, whatever
the size of the corpus.  Statistics, scores and the threshold cover all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays, frames
from starlens.session import shared_dir

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
TREES, TREE_ROWS = 100, 256
BINS = 1000
# Without labels: a document this much easier to set apart than an average one is an outlier.
USUAL_THRESHOLD = 0.6
# The share of good labelled documents that the threshold may cost.
MAX_LOSS = 0.003
USUAL_WORDS, USUAL_LENGTH = 50, 5
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
_BLANKS = b" \t\x0b\x0c\r"


def _repeated_words(letters: np.ndarray, begin: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a window that its text has at least twice."""
    at = np.flatnonzero(arrays.windows_inside(first, WINDOW))
    keys = arrays.window_hashes(arrays.word_hashes(letters, begin, 1), WINDOW, 0x9E3779B97F4A7C15)[at]
    keys = arrays.mix(keys + arrays.text_of_word(first)[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(int(first[-1]), bool)
    twice[at[order[1:][same]]] = True
    twice[at[order[:-1][same]]] = True
    return arrays.covered(twice, WINDOW, int(first[-1]))


def _measured(batch: pa.RecordBatch) -> list[np.ndarray]:
    letters, begin, first = arrays.find_words(batch["text"])
    edges = np.append(begin, len(letters))[first]
    within = lambda mask: np.diff(np.append(0, np.cumsum(mask))[edges])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    n_lines, n_dup = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
    for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
        lines = [line for line in (text or b"").split(b"\n") if line.strip(_BLANKS)]
        n_lines[i], n_dup[i] = len(lines), len(lines) - len(set(lines))
    repeated = _repeated_words(letters, begin, first)
    return [
        np.diff(first),
        within(letters & 0xC0 != 0x80),
        within(symbol[letters]),
        n_dup,
        np.diff(np.append(0, np.cumsum(repeated))[first]),
        n_lines,
        within((letters >= 65) & (letters <= 90)),
    ]


def rule_statistics(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``_result``, a struct of counts for each text (all zero if it is null).

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (those
    of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in a passage of eight words that the text has
    twice or more), ``n_lines`` and ``n_capitals`` (A to Z).  Blank lines don't count.
    """
    return frames.with_result(docs, _measured, STATISTICS, keep_text)


def _features(s: dict[str, np.ndarray]) -> np.ndarray:
    """Shares for each document, as if it went on for ``USUAL_WORDS`` plain words, which keeps short texts from standing out."""
    words, chars = s["n_words"] + USUAL_WORDS, s["word_chars"] + USUAL_WORDS * USUAL_LENGTH
    return np.stack([chars / words, np.minimum(s["n_symbols"] / words, 1), s["n_repeat_words"] / words, s["n_capitals"] / chars], 1)


def _usual_path(n: np.ndarray) -> np.ndarray:
    """The mean number of splits that set one of ``n`` rows apart."""
    n = np.asarray(n, float)
    more = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(more - 1) + np.euler_gamma) - 2 * (more - 1) / more, np.where(n == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Trees as arrays, a row for each.  Node ``i`` leads to ``2 * i + 1`` and ``2 * i + 2``; a leaf has ``feature`` -1."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    usual_path: float
    threshold: float = USUAL_THRESHOLD

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 (like all others) to 1 (set apart at once)."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.zeros(len(features), np.int64)
            while np.any(inner := feature[node] >= 0):
                right = features[rows, feature[node]] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2 ** (-total / len(self.feature) / self.usual_path)


def grow(features: np.ndarray, seed: int = 1) -> Forest:
    """A forest of which each tree sees ``TREE_ROWS`` random rows of ``features``."""
    rng, depth = np.random.default_rng(seed), int(np.log2(TREE_ROWS))
    nodes, each = 2 ** (depth + 1) - 1, min(TREE_ROWS, len(features))
    usual = max(float(_usual_path(each)), 1.0)
    forest = Forest(np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes)), usual)
    for tree in range(TREES):
        pending = [(0, 0, features[rng.choice(len(features), each, replace=False)] if each else features)]
        while pending:
            node, level, rows = pending.pop()
            varied = np.flatnonzero(np.ptp(rows, 0) > 0) if len(rows) > 1 else []
            if level == depth or not len(varied):
                forest.path[tree, node] = level + _usual_path(len(rows))
                continue
            feature = rng.choice(varied)
            low, high = rows[:, feature].min(), rows[:, feature].max()
            value = high - rng.random() * (high - low)
            forest.feature[tree, node], forest.value[tree, node] = feature, value
            right = rows[:, feature] >= value
            pending += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return forest


def _scored(measured: DataFrame, forest: Forest) -> DataFrame:
    """``measured``, with what :func:`rule_statistics` found moved to ``_statistics``, and the ``score`` in ``_result``."""

    def score(batch: pa.RecordBatch) -> list[np.ndarray]:
        own = batch["_statistics"]
        return [forest.scores(_features({f.name: own.field(f.name).to_numpy() for f in own.type}))]

    return frames.with_result(measured.withColumnRenamed("_result", "_statistics"), score, "score double")


def learn(measured: DataFrame, labels: DataFrame | None) -> Forest:
    """A forest over some of the rows of :func:`rule_statistics`, and the threshold that suits all ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    don't count.  Trees take ``TREES * TREE_ROWS`` rows at most, those with the
    least hash of all, so that no part of the table is left out.
    """
    wanted = TREES * TREE_ROWS
    # Somewhat more than wanted pass the bound, so that few rows are sorted.
    share = min(1.0, 1.2 * wanted / max(1, measured.count()))
    hashed = measured.select("_result.*", F.xxhash64(*measured.columns).alias("_hash"))
    some = hashed.filter(F.col("_hash") <= min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))
    rows = some.orderBy("_hash").limit(wanted).drop("_hash").toPandas()
    forest = grow(_features({name: rows[name].to_numpy() for name in rows}))
    if labels is None:
        return forest
    labels = labels.select("doc_id", "quality").dropna()
    scored = _scored(measured.select("doc_id", "_result").join(labels, "doc_id"), forest)
    counts = np.zeros((2, BINS + 1))
    binned = scored.groupBy(F.floor(F.col("_result.score") * BINS).alias("bin"), (F.col("quality") > 0).alias("good"))
    for r in binned.count().collect():
        counts[int(r.good), r.bin] = r["count"]
    if counts.sum(1).all():
        bad, good = np.cumsum(counts[:, ::-1], 1)[:, ::-1] / counts.sum(1, keepdims=True)
        # Among thresholds that spare the good ones, the middle of those that catch most bad ones.
        gain = np.where(good <= MAX_LOSS, bad, -1)
        best = np.flatnonzero(gain == gain.max())
        forest.threshold = float(best[0] + best[-1]) / 2 / BINS if gain.max() > 0 else 1.0
    return forest


def judge(measured: DataFrame, forest: Forest, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """``measured`` with ``_statistics``, ``_score``, ``_base_failed`` and ``_kept`` in place of ``_result``.

    The base rules fail a document of fewer than ``min_words`` words, or of
    which over ``max_repeated`` percent are in repeated passages.
    """
    s = F.col("_statistics")
    failed = (s.n_words < min_words) | (100 * s.n_repeat_words > max_repeated * s.n_words)
    judged = _scored(measured, forest).withColumn("_score", F.col("_result.score")).withColumn("_base_failed", failed)
    return judged.withColumn("_kept", ~failed & (F.col("_score") < forest.threshold)).drop("_result")


def rule_verdicts(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, score``.  A null, empty or blank text
    has no words and fails.  Repeated rows are judged each on its own.
    """
    shared_dir(docs.sparkSession)
    measured = rule_statistics(docs.select("doc_id", "text"), keep_text=False).checkpoint()
    judged = judge(measured, learn(measured, labels))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict = (F.col(f"_{name}").alias(name) for name in ("base_failed", "kept", "score"))
    return judged.select("doc_id", *(F.col(f"_statistics.{name}") for name in names), *verdict)


def keep_good(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the forest, unchanged."""
    shared_dir(docs.sparkSession)
    forest = learn(rule_statistics(docs.select("doc_id", "text"), keep_text=False).checkpoint(), labels)
    return judge(rule_statistics(docs), forest).filter("_kept").select(*(f"`{name}`" for name in docs.columns))
