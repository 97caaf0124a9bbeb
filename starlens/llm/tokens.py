"""Tokenizer files on the executors, and text cut where no token can cross."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

# Byte-level vocabularies write a byte as the character with its own number if
# that is printable, and the others, in order, as the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


@lru_cache(maxsize=4)
def load(definition: str):
    """A tokenizer from the text of its file, once per worker process; truncation and padding are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    """The text of a tokenizer file that the submitting machine can read; jobs carry it to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def vocabulary_bytes(definition: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    tokenizer = load(definition)
    hidden = [b for b in range(256) if b not in set(PRINTABLE)]
    as_byte = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
    out = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        known = all(c in as_byte for c in token)
        out[i] = bytes(as_byte[c] for c in token) if known else token.encode()
    return out


def safe_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that encoding the parts gives the ids of the whole.

    A token never crosses from a visible character to a space or line feed
    that is followed by another visible one; the space belongs to what follows
    it, and a line feed stands alone.  Visible here means printable ASCII or a
    character of two bytes from U+00C0 on, which leaves out all white space;
    around other characters the text stays in one part.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    ascii_ = (data > 32) & (data < 127)
    lead = (data >= 0xC3) & (data < 0xE0)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:] = ascii_[:-1]
    before[2:] |= lead[:-2]
    after[:-1] = (ascii_ | lead)[1:]
    line = data == 10
    cuts = ((data == 32) | line) & before & after
    starts = cuts.copy()
    starts[1:] |= (cuts & line)[:-1]
    edges = offsets[:-1]
    starts[edges[edges < n]] = True
    # White space at the end of a text doesn't see the first character of the next text.
    ends = offsets[1:-1] - 1
    ends = ends[(ends >= 0) & ((data[ends] == 32) | (data[ends] == 10))]
    own_start = np.isin(ends, edges)
    starts[ends[~own_start]] = False
    return np.flatnonzero(starts)
