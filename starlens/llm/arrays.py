"""Texts of an Arrow batch as flat numpy arrays.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return.  A whole batch is split at once: no Python loop per word.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACES = b" \t\n\x0b\x0c\r"

# Words that are hashed together: few enough to stay in a processor's cache.
HASHED = 1 << 13


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset where each text starts.

    The offsets have one more entry than the column; a null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte as it is."""
    capital = data - np.uint8(65) < 26
    return data | (capital.view(np.uint8) << np.uint8(5))


@dataclass
class Words:
    """The words of several texts, in order.

    ``codes`` numbers each word by its place in ``vocabulary`` (the distinct
    words), and text ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """

    codes: np.ndarray
    first: np.ndarray
    vocabulary: pa.Array


def pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Codes and distinct values of the adjoining pieces of ``data`` that begin at ``starts``."""
    ends = np.append(starts, len(data)).astype(np.int64)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return values.indices.to_numpy(zero_copy_only=False), values.dictionary


def find_words(column, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words end to end, where each word begins there, and the number of words before each text."""
    data, offsets = text_bytes(column)
    if lower:
        data = lower_ascii(data)
    # Tab to carriage return are five neighbours.
    solid = (data != 32) & (data - np.uint8(9) > 4)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    at = np.flatnonzero(begins)
    return data[solid], np.flatnonzero(begins[solid]), np.searchsorted(at, offsets)


def split_words(column, lower: bool = False) -> Words:
    letters, begin, first = find_words(column, lower)
    codes, vocabulary = pieces(letters, begin)
    return Words(codes, first, vocabulary)


def word_hashes(letters: np.ndarray, begin: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of every word: its bytes, as random numbers, weighted by their place in the word."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    values = np.random.default_rng(seed).integers(0, 1 << 64, 257, np.uint64)
    factor = values[256] | np.uint64(1)
    sizes = np.diff(np.append(begin, len(letters)))
    edges = np.append(begin[::HASHED], len(letters))
    longest = int(np.diff(edges).max())
    # Letters are weighed by their place among those of several words; each sum is then brought back to its own word.
    ahead, back = _powers(factor, longest), _powers(np.uint64(pow(int(factor), -1, 1 << 64)), longest)
    out = np.empty(len(begin), np.uint64)
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        part = slice(i * HASHED, (i + 1) * HASHED)
        own = begin[part] - start
        out[part] = np.add.reduceat(values[letters[start:end]] * ahead[: end - start], own) * back[own]
    return mix(out + sizes.astype(np.uint64))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor``, from 1, modulo 2 ** 64."""
    powers = np.full(n, factor)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def digests(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each value."""
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values.to_pylist())), np.uint64)
    return both[::2], both[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int, factor: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values (order counts)."""
    n = max(0, len(values) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(factor)
        out += values[i : i + n]
    return mix(out)


def component_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes linked by the pairs ``a, b``, the least node that each is connected to."""
    label = np.arange(n)
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while np.any(label[label] != label):
            label = label[label]
    return label


def text_of_word(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows_inside(first: np.ndarray, width: int) -> np.ndarray:
    """Which of the windows over all words lie within a single text."""
    total = int(first[-1])
    inside = np.ones(max(0, total - width + 1), bool)
    for back in range(1, width):
        # A window that begins ``back`` words before the start of a text reaches into it.
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def covered(marked: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a marked window of ``width`` positions."""
    change = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(marked)
    change[at] += 1
    change[at + width] -= 1
    return np.cumsum(change[:total]) > 0


def release_memory() -> None:
    """Hands freed memory back to the machine; else idle workers hold on to the most that they ever needed."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
