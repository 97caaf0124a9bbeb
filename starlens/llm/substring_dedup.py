"""Passages that an earlier document already holds, removed word by word.

A window is a run of consecutive words of one document.  Words covered by a
window that also starts in a document with a smaller id are removed.

Most windows of a corpus occur once, so grouping them all would shuffle many
times the size of the texts.  A count-min sketch comes first: every block of
documents counts its windows in a few rows of hashed cells, and the slices of
those partial sketches are merged.  The merged counts never fall below the true
ones, so a window seen alone in any of its cells is unique and needs no further
look.  Only windows estimated as repeated are then grouped exactly, by a
128-bit hash.  The sketch has a fixed number of cells for each byte of input
and is never held in one place, so it is as selective on a large corpus as on
a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays, blocks

ROWS = 2
CELLS_PER_BYTE = 1.5
SLICE_BITS = 24
EXACT_SLICE_MB = 16
LAST_ID = np.iinfo(np.int64).max


class _Windows:
    """The windows of a block's texts, each with its hashes and the rank of its document's id."""

    def __init__(self, docs: pa.Table, width: int):
        letters, begin, self.first = arrays.find_words(docs["text"])
        self.at = np.flatnonzero(arrays.windows_inside(self.first, width))
        low, high = (arrays.word_hashes(letters, begin, seed) for seed in (1, 2))
        self.low = arrays.window_hashes(low, width, 0x9E3779B97F4A7C15)[self.at]
        self.high = arrays.window_hashes(high, width, 0xC2B2AE3D27D4EB4F)[self.at]
        ids = docs["doc_id"].fill_null(LAST_ID).to_numpy()
        self.ids = ids[arrays.text_of_word(self.first)[self.at]]

    def cells(self, row: int, bits: int) -> np.ndarray:
        return arrays.mix(self.low + np.uint64(row)) >> np.uint64(64 - bits)


def _counted(cells: np.ndarray, bits: int) -> Iterator[tuple[int, bytes]]:
    """A partial sketch row: by slice, the cells in use, each marked if it counts more than one window."""
    cells = np.sort(cells)
    new = np.append(True, cells[1:] != cells[:-1]) if len(cells) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    many = np.diff(np.append(at, len(cells))) > 1
    cells = cells[at]
    size = 1 << SLICE_BITS
    edges = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, size, dtype=np.uint64))
    for s in np.flatnonzero(np.diff(edges)):
        part = slice(edges[s], edges[s + 1])
        inside = (cells[part] & np.uint64(size - 1)).astype(np.uint32)
        steps = np.diff(inside, prepend=np.uint32(0)) << np.uint32(1) | many[part]
        yield int(s), blocks.packed(steps)


def _merged(bodies: list[bytes]) -> Iterator[bytes]:
    """Adds up the partial sketches of a slice; tells each block which of its cells count more than one window."""
    once, more, parts = np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool), []
    for body in bodies:
        (steps,) = blocks.unpacked(body)
        cells = np.cumsum(steps >> 1, dtype=np.uint32)
        more[cells[once[cells] | (steps & 1).astype(bool)]] = True
        once[cells] = True
        parts.append(cells)
    for cells in parts:
        yield np.packbits(more[cells]).tobytes()


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which positions of ``values`` hold one of the sorted ``chosen``."""
    if not len(chosen):
        return np.zeros(0, np.int64)
    # Most values aren't chosen; a small table of the low bits tells nearly all of those apart.
    low = np.uint64((1 << 22) - 1)
    table = np.zeros(1 << 22, bool)
    table[chosen & low] = True
    near = np.flatnonzero(table[values & low])
    at = np.minimum(np.searchsorted(chosen, values[near]), len(chosen) - 1)
    return near[chosen[at] == values[near]]


def _estimated(windows: _Windows, replies: dict[int, bytes], bits: int) -> np.ndarray:
    """The windows that count more than one in every row of the merged sketch."""
    left = np.arange(len(windows.at))
    slices = 1 << (bits - SLICE_BITS)
    for row in range(ROWS):
        cells = windows.cells(row, bits)
        distinct = np.sort(cells)
        distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(cells) else cells
        found = np.zeros(len(distinct), bool)
        edges = np.searchsorted(distinct, np.arange(slices + 1, dtype=np.uint64) << np.uint64(SLICE_BITS))
        for s in np.flatnonzero(np.diff(edges)):
            reply = np.frombuffer(replies[row * slices + s], np.uint8)
            found[edges[s] : edges[s + 1]] = np.unpackbits(reply, count=edges[s + 1] - edges[s])
        left = left[_among(cells[left], distinct[found])]
    return left


class _Keys:
    """The distinct windows among ``chosen``, in hash order, with the least id of a document that has them."""

    def __init__(self, windows: _Windows, chosen: np.ndarray):
        low, high, ids = windows.low[chosen], windows.high[chosen], windows.ids[chosen]
        self.order = np.lexsort((ids, high, low))
        low, high, ids = low[self.order], high[self.order], ids[self.order]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        self.low, self.high, self.least = low[new], high[new], ids[new]
        self.group = np.cumsum(new) - 1


def _exact(keys: _Keys, slices: int) -> Iterator[tuple[int, bytes]]:
    edges = blocks.cut(keys.low, slices)
    for s in np.flatnonzero(np.diff(edges)):
        part = slice(edges[s], edges[s + 1])
        yield int(s), blocks.packed(keys.low[part], keys.high[part], keys.least[part])


def _earlier(bodies: list[bytes]) -> Iterator[bytes]:
    """Tells each block which of its windows occur in a document with a smaller id than any of its own."""
    parts = [blocks.unpacked(body) for body in bodies]
    sizes = [len(part[0]) for part in parts]
    low, high, ids = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((ids, high, low))
    new = np.ones(len(low), bool)
    new[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
    earlier = np.zeros(len(low), bool)
    earlier[order] = ids[order][new][np.cumsum(new) - 1] < ids[order]
    for part in np.split(earlier, np.cumsum(sizes)[:-1]):
        yield np.packbits(part).tobytes()


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id holds.

    Reads ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns ``doc_id, n_words, n_removed, text``, where ``text`` is the kept
    words joined by one space.  A null or empty text has no words.  Rows that
    share an id count as one document's parts: they don't remove each other's
    words.  A null id counts as larger than any other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = blocks.text_size(docs)
    bits = max(SLICE_BITS + 3, int(np.ceil(np.log2(max(1, total * CELLS_PER_BYTE)))))
    slices = 1 << (bits - SLICE_BITS)
    exact = max(docs.sparkSession.sparkContext.defaultParallelism * 4, int(total / (EXACT_SLICE_MB * 1e6)))
    shift = ROWS * slices

    def sketch(docs: pa.Table) -> Iterator[tuple[int, bytes]]:
        windows = _Windows(docs, width)
        for row in range(ROWS):
            for s, body in _counted(windows.cells(row, bits), bits):
                yield row * slices + s, body

    def group(docs: pa.Table, replies: dict[int, bytes]) -> Iterator[tuple[int, bytes]]:
        windows = _Windows(docs, width)
        yield from _exact(_Keys(windows, _estimated(windows, replies, bits)), exact)

    def decide(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        windows = _Windows(docs, width)
        chosen = _estimated(windows, replies, bits)
        keys = _Keys(windows, chosen)
        edges = blocks.cut(keys.low, exact)
        earlier = np.zeros(len(keys.low), bool)
        for s in np.flatnonzero(np.diff(edges)):
            reply = np.frombuffer(replies[shift + s], np.uint8)
            earlier[edges[s] : edges[s + 1]] = np.unpackbits(reply, count=edges[s + 1] - edges[s])
        doomed = earlier[keys.group] | (windows.ids[chosen][keys.order] > keys.least[keys.group])
        first = windows.first
        total_words = int(first[-1])
        marked = np.zeros(total_words, bool)
        marked[windows.at[chosen[keys.order[doomed]]]] = True
        gone = arrays.covered(marked, width, total_words)
        removed = np.diff(np.append(0, np.cumsum(gone))[first])
        texts = []
        for text, a, b, n in zip(docs["text"].to_pylist(), first, first[1:], removed):
            words = (text or "").encode().split()
            if n:
                words = [w for w, out in zip(words, gone[a:b].tolist(), strict=True) if not out]
            texts.append(b" ".join(words).decode())
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": pa.array(np.diff(first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )

    dealt = blocks.dealt(docs, total)
    counted = blocks.answer(blocks.ask(dealt, sketch), _merged)
    grouped = blocks.answer(blocks.ask_again(dealt, counted, group), _earlier)
    replies = counted.unionByName(grouped.withColumn("slice", F.col("slice") + shift))
    return blocks.settle(dealt, replies, decide, "doc_id long, n_words long, n_removed long, text string")
