"""Repeated byte strings, removed from every place but the first.

A string of ``width`` bytes is a repeat if it also starts earlier: in a document
with a smaller id, or earlier in the same document.  All bytes that a repeat
covers are removed.  What decides is where equal suffixes (cut after ``width``
bytes) lie in a sorted order of all suffixes.

Sorting every suffix of a corpus would shuffle a hundred times its size, and
most suffixes are unique.  So two steps come first:

* Every string has a *mark*: the least hash of the 32-byte strings in it.
  Equal strings have equal marks, and neighbouring strings mostly share theirs,
  so a text falls into runs of about 35 strings with one mark.  A mark that only
  one run has makes the whole run unique.
* Runs with the same content as an earlier run are repeats as a whole.

What is left are runs that share a mark with other content, as at the edges of a
copied passage, and runs whose own strings may equal each other, as in periodic
text.  Their suffixes are sorted: a suffix is read as two tokens (the
hashes of its halves), splitters sampled from the corpus cut the order of all
suffixes into ranges, and each range is sorted by multikey quicksort, that is by
the first token and then, among equals, by the next.  A group of equal suffixes
never crosses a splitter, since splitters compare all tokens; the last suffix of
a range and the first of the next are known to differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays, blocks

MARK = 32
CHUNK_BYTES = 1 << 18
BLOCK_MB = 5
RUN_SLICE_MB = 8
SUFFIX_SLICE_MB = 8
SAMPLED_ROWS = 2000
LAST_ID = np.iinfo(np.int64).max
REPEATED, SHARED = 1, 2


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of strings from those of their beginnings and ends."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += right
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``MARK`` bytes, and of all of ``width`` bytes."""
    size, at, mark = 1, np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)[data], None
    while True:
        if size == MARK:
            mark = at
        if 2 * size > width:
            break
        at = _joined(at[:-size], at[size:])
        size *= 2
    return mark, at if size == width else _joined(at[: len(at) - (width - size)], at[width - size :])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[: len(values) - (width - size)], values[width - size :])


class _Runs:
    """The runs of a block's texts: the mark, the content and the place of each.

    ``text`` and ``start`` say where a run begins, ``size`` how many strings
    it has, and ``recurs`` whether some of them may be equal.  Texts are hashed some at a time; :meth:`suffixes` hashes them again.
    """

    def __init__(self, docs: pa.Table, width: int):
        self.width = width
        self.data, self.offsets = arrays.text_bytes(docs["text"])
        self.ids = docs["doc_id"].fill_null(LAST_ID).to_numpy()
        columns = [self._none()]
        for a, b in self._chunks():
            columns.append(self._of(int(self.offsets[a]), self.offsets[a : b + 1]))
        self.mark, self.content, self.start, self.size, self.recurs = (np.concatenate(c) for c in zip(*columns))
        self.text = np.searchsorted(self.offsets, self.start, "right") - 1

    @staticmethod
    def _none() -> tuple[np.ndarray, ...]:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)

    def _chunks(self) -> Iterator[tuple[int, int]]:
        a = 0
        while a < len(self.ids):
            b = int(np.searchsorted(self.offsets, self.offsets[a] + CHUNK_BYTES, "right")) - 1
            b = min(max(b, a + 1), len(self.ids))
            yield a, b
            a = b

    def _of(self, base: int, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        data = self.data[base : offsets[-1]]
        n = len(data) - self.width + 1
        if n <= 0:
            return self._none()
        mark, half = _hashes(data, self.width // 2)
        least = _least(mark, self.width - MARK + 1)
        new = np.ones(n, bool)
        new[1:] = least[1:] != least[:-1]
        # Strings that reach into the next text don't count, and each text begins a run.
        inner = offsets[1:-1] - base
        new[inner[inner < n]] = True
        outside = np.zeros(n + 1, np.int64)
        np.add.at(outside, np.clip(np.maximum(inner - self.width + 1, offsets[:-2] - base), 0, n), 1)
        np.add.at(outside, np.clip(inner, 0, n), -1)
        outside = np.cumsum(outside[:n]) > 0
        new[1:] |= outside[1:] != outside[:-1]
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, n))
        keep = ~outside[start]
        start, size = start[keep], size[keep]
        # Long runs (of periodic text) are cut, so that their first and last string cover all bytes.
        parts = -(-size // self.width)
        if len(parts) and parts.max() > 1:
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.repeat(start, parts) + place * self.width
            size = np.minimum(np.repeat(size, parts) - place * self.width, self.width)
        last = start + size - 1
        # Of two equal strings in a run, the first has the least hash once more, further on.  So at some string
        # that begins with the least hash, the next string still has the same one.
        again = np.flatnonzero((mark[: n - 1] == least[:-1]) & (least[1:] == least[:-1]))
        recurs = np.searchsorted(again, last) > np.searchsorted(again, start)
        step = self.width - self.width // 2
        content = _joined(_joined(half[start], half[start + step]), _joined(half[last], half[last + step]))
        # The least of many hashes is a small number; mixed again, marks spread over all slices.
        return arrays.mix(least[start]), content + size.astype(np.uint64), start + base, size, recurs

    def suffixes(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the strings of ``runs`` (ascending) start, and their two tokens."""
        size = self.size[runs]
        at = np.repeat(self.start[runs] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        tokens, step = [np.zeros((2, 0), np.uint64)], self.width - self.width // 2
        for a, b in self._chunks():
            base, end = self.offsets[a], self.offsets[b]
            own = at[np.searchsorted(at, base) : np.searchsorted(at, end)] - base
            if len(own):
                _, half = _hashes(self.data[base:end], self.width // 2)
                tokens.append(np.stack([half[own], half[own + step]]))
        first, second = np.concatenate(tokens, 1)
        return at, first, second


def _groups(keys: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey quicksort of rows with several keys, ties by id and then as they came.

    Returns the order, where each group of equal keys begins in it, and the group of each place.
    """
    order = np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[0][order][1:] != keys[0][order][:-1]
    for key in [*keys[1:], ids]:
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group = np.cumsum(new)[at]
        inner = np.lexsort((key[order[at]], group))
        order[at] = order[at][inner]
        if key is not ids:
            apart = np.ones(len(at), bool)
            apart[1:] = (key[order[at]][1:] != key[order[at]][:-1]) | (group[1:] != group[:-1])
            new[at] |= apart
    return order, np.flatnonzero(new), np.cumsum(new) - 1


class _Firsts:
    """Distinct keys of a block, in order, with the least id that has them, and which rows repeat an earlier one there."""

    def __init__(self, keys: list[np.ndarray], ids: np.ndarray, texts: np.ndarray):
        self.order, begin, self.group = _groups(keys, ids)
        self.keys = [key[self.order][begin] for key in keys]
        self.least = ids[self.order][begin]
        own, text = ids[self.order], texts[self.order]
        # Rows that share an id are one document's parts only if they are one row.
        repeats = own > self.least[self.group]
        repeats[1:] |= (self.group[1:] == self.group[:-1]) & (text[1:] == text[:-1])
        self.repeats = np.zeros(len(own), bool)
        self.repeats[self.order] = repeats

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value of each distinct key, for each row."""
        out = np.zeros(len(self.order), values.dtype)
        out[self.order] = values[self.group]
        return out


def _judged(bodies: list[bytes]) -> Iterator[bytes]:
    """Tells each block which of its runs repeat an earlier document's, and which share their mark with other content."""
    parts = [blocks.unpacked(body) for body in bodies]
    mark, content, ids = (np.concatenate(c) for c in zip(*parts))
    order, begin, group = _groups([mark, content], ids)
    out = np.zeros(len(order), np.uint8)
    out[order] = ids[order][begin][group] < ids[order]
    marks = mark[order][begin]
    shared = np.zeros(len(begin), bool)
    same = marks[1:] == marks[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    out[order[shared[group]]] |= SHARED
    for part in np.split(out, np.cumsum([len(p[0]) for p in parts])[:-1]):
        yield blocks.packed(part)


def _earlier(bodies: list[bytes]) -> Iterator[bytes]:
    """Tells each block which of its suffixes also start in an earlier document."""
    parts = [blocks.unpacked(body) for body in bodies]
    first, second, ids = (np.concatenate(c) for c in zip(*parts))
    order, begin, group = _groups([first, second], ids)
    out = np.zeros(len(order), bool)
    out[order] = ids[order][begin][group] < ids[order]
    for part in np.split(out, np.cumsum([len(p[0]) for p in parts])[:-1]):
        yield np.packbits(part).tobytes()


def _splitters(docs: DataFrame, width: int, ranges: int) -> np.ndarray:
    """``ranges - 1`` suffixes, as pairs of tokens, that cut the order of all suffixes into even ranges.

    They come from about ``SAMPLED_ROWS`` documents.  The sample decides only
    how even the ranges are, never which suffixes meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _Runs(pa.Table.from_batches([batch]), width)
            some = np.arange(0, len(runs.start), 16)
            _, first, second = runs.suffixes(some)
            pick = slice(None, None, 64)
            yield pa.record_batch({"a": pa.array(first[pick].view(np.int64)), "b": pa.array(second[pick].view(np.int64))})

    share = max(1, docs.count() // SAMPLED_ROWS)
    rows = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).limit(2 * SAMPLED_ROWS)
    pairs = rows.mapInArrow(run, "a long, b long").toPandas().to_numpy(np.int64).view(np.uint64).reshape(-1, 2)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    if not len(pairs):
        return np.zeros((0, 2), np.uint64)
    return np.unique(pairs[np.arange(1, ranges) * len(pairs) // ranges], axis=0)


def _range_edges(first: np.ndarray, second: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Where each range begins among sorted suffixes."""
    low, high = np.searchsorted(first, splitters[:, 0]), np.searchsorted(first, splitters[:, 0], "right")
    inner = [a + np.searchsorted(second[a:b], s) for a, b, s in zip(low, high, splitters[:, 1])]
    return np.array([0, *inner, len(first)], np.int64)


def remove_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Each document without the bytes of strings of ``width`` bytes that also start earlier.

    Reads ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the size of the
    text in UTF-8, the bytes removed, the number of unbroken runs of them, and
    the remaining bytes end to end.  A null text counts as empty.  Strings never
    cross documents.  Rows that share an id don't remove each other's strings;
    a null id counts as larger than any other.
    """
    if width < 2 * MARK:
        raise ValueError(f"width is at least {2 * MARK}")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = blocks.text_size(docs)
    least = docs.sparkSession.sparkContext.defaultParallelism * 4
    n_runs = max(least, int(total / (RUN_SLICE_MB * 1e6)))
    splitters = _splitters(docs, width, max(least, int(total / (SUFFIX_SLICE_MB * 1e6))))
    shift = 2 * n_runs

    def run_asks(runs: _Runs) -> tuple[_Firsts, list[tuple[int, np.ndarray]]]:
        """The block's distinct runs, and which of them go to each slice.

        Those whose mark has one content here are dealt by the mark.  A mark
        that has several is known to be shared; its runs are dealt by content,
        and one row tells the slice of the mark.
        """
        firsts = _Firsts([runs.mark, runs.content], runs.ids[runs.text], runs.text)
        mark, content = firsts.keys
        several = np.zeros(len(mark), bool)
        same = mark[1:] == mark[:-1]
        several[1:] |= same
        several[:-1] |= same
        own = np.where(several, n_runs, 0) + (
            (np.where(several, content, mark) >> np.uint64(32)) * np.uint64(n_runs) >> np.uint64(32)
        ).astype(np.int64)
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(2 * n_runs + 1))
        return firsts, [(int(s), order[edges[s] : edges[s + 1]]) for s in range(2 * n_runs)]

    def ask(docs: pa.Table) -> Iterator[tuple[int, bytes]]:
        firsts, parts = run_asks(_Runs(docs, width))
        mark, content = firsts.keys
        several = np.unique(mark[1:][mark[1:] == mark[:-1]])
        dealt = ((several >> np.uint64(32)) * np.uint64(n_runs) >> np.uint64(32)).astype(np.int64)
        for s, own in parts:
            told = several[dealt == s] if s < n_runs else several[:0]
            if len(own) or len(told):
                # The two made-up contents of such a mark differ, and come after any document.
                yield s, blocks.packed(
                    np.concatenate([mark[own], told, told]),
                    np.concatenate([content[own], told, ~told]),
                    np.concatenate([firsts.least[own], np.full(2 * len(told), LAST_ID)]),
                )

    def left(runs: _Runs, replies: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which runs repeat an earlier one, and which others need a look at their suffixes."""
        firsts, parts = run_asks(runs)
        verdict = np.zeros(len(firsts.least), np.uint8)
        for s, own in parts:
            if len(own):
                verdict[own] = blocks.unpacked(replies[s])[0][: len(own)] | (SHARED if s >= n_runs else 0)
        verdict = firsts.spread(verdict)
        repeated = firsts.repeats | (verdict & REPEATED > 0)
        return repeated, np.flatnonzero(~repeated & (runs.recurs | (verdict & SHARED > 0)))

    def sort(docs: pa.Table, replies: dict[int, bytes]) -> Iterator[tuple[int, bytes]]:
        runs = _Runs(docs, width)
        at, first, second = runs.suffixes(left(runs, replies)[1])
        text = np.searchsorted(runs.offsets, at, "right") - 1
        firsts = _Firsts([first, second], runs.ids[text], text)
        edges = _range_edges(*firsts.keys, splitters)
        for s in np.flatnonzero(np.diff(edges)):
            part = slice(edges[s], edges[s + 1])
            yield int(s), blocks.packed(*(key[part] for key in firsts.keys), firsts.least[part])

    def decide(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        runs = _Runs(docs, width)
        repeated, open_ = left(runs, replies)
        at, first, second = runs.suffixes(open_)
        text = np.searchsorted(runs.offsets, at, "right") - 1
        firsts = _Firsts([first, second], runs.ids[text], text)
        edges = _range_edges(*firsts.keys, splitters)
        earlier = np.zeros(len(firsts.least), bool)
        for s in np.flatnonzero(np.diff(edges)):
            reply = np.frombuffer(replies[shift + s], np.uint8)
            earlier[edges[s] : edges[s + 1]] = np.unpackbits(reply, count=edges[s + 1] - edges[s])
        at = at[firsts.spread(earlier) | firsts.repeats]
        del firsts, first, second, text
        change = np.zeros(len(runs.data) + 1, np.int32)
        np.add.at(change, runs.start[repeated], 1)
        np.add.at(change, (runs.start + runs.size - 1)[repeated] + width, -1)
        change[at] += 1
        change[at + width] -= 1
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = runs.offsets[:-1][runs.offsets[:-1] < len(gone)]
        begins[edge] = gone[edge]
        spans = np.searchsorted(np.flatnonzero(begins), runs.offsets)
        before = np.append(0, np.cumsum(gone, dtype=np.int32))[runs.offsets]
        buffers = [None, pa.py_buffer(runs.offsets - before), pa.py_buffer(np.ascontiguousarray(runs.data[~gone]))]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pa.array(np.diff(runs.offsets)),
                "n_removed": pa.array(np.diff(before)),
                "n_spans": pa.array(np.diff(spans)),
                "kept": pa.Array.from_buffers(pa.large_binary(), len(runs.ids), buffers).cast(pa.binary()),
            }
        )

    dealt = blocks.dealt(docs, total, BLOCK_MB)
    judged = blocks.answer(blocks.ask(dealt, ask), _judged)
    sorted_ = blocks.answer(blocks.ask_again(dealt, judged, sort), _earlier)
    replies = judged.unionByName(sorted_.withColumn("slice", F.col("slice") + shift))
    return blocks.settle(dealt, replies, decide, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
