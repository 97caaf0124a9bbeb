"""License texts and notices inside documents.

Templates are short texts.  Their winnowed fingerprints (the least hash of every
few neighbouring word n-grams) go into an inverted index that every task holds:
it grows with the templates, not with the documents.  The same fingerprints of a
document look up candidates; those that agree on a template and on the distance
between both texts make one candidate place.  There the words of the template
are aligned with the document's within a narrow band, which allows for words
that were changed, added or left out, and the alignment says how much of the
template the document holds, and where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm import arrays

NGRAM, WINNOW, BAND = 3, 2, 8
MIN_COVERAGE = 0.8
BATCH = 500

# Notices of common licenses and the titles of long license texts, as their publishers word them.
NOTICES = {
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "AGPL-3.0 title": "GNU Affero General Public License Version 3, 19 November 2007",
    "AGPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"
    ),
    "Apache-2.0 title": "Apache License Version 2.0, January 2004",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        'http://www.apache.org/licenses/LICENSE-2.0'
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "CC-BY": "Licensed under CC BY 4.0",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-2.0 title": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-3.0 title": "GNU General Public License Version 3, 29 June 2007",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-2.1 title": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "LGPL-3.0 title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "LGPL notice": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

# Words that tell licenses of one family apart, without punctuation; those in a row mean the same.
VERSIONS = [["2", "20", "v2"], ["21"], ["3", "30", "v3"]]
TELLING = [*VERSIONS, ["lesser"], ["affero"], ["bync"], ["bysa"], ["bynd"], ["byncsa"], ["byncnd"]]

_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _words(column) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word without case and punctuation, and the number of words before each text."""
    letters, begin, first = arrays.find_words(column, lower=True)
    if not len(begin):
        return np.zeros(0, np.uint64), first
    solid = _LETTER_OR_DIGIT[letters]
    kept = np.append(0, np.cumsum(solid))[np.append(begin, len(letters))]
    some = np.diff(kept) > 0
    hashes = np.zeros(len(begin), np.uint64)
    hashes[some] = arrays.word_hashes(letters[solid], kept[:-1][some], 1)
    return hashes, first


def winnowed(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the chosen n-grams and their hashes: the least of every ``WINNOW`` neighbours within a text.

    Any run of ``NGRAM + WINNOW - 1`` words that two texts share gives them a common fingerprint.
    """
    hashes = arrays.window_hashes(words, NGRAM, 0x9E3779B97F4A7C15)
    inside = arrays.windows_inside(first, NGRAM)
    last = np.uint64((1 << 64) - 1)
    around = np.append(np.where(inside, hashes, last), np.full(WINNOW, last))
    chosen = np.zeros(len(hashes) + WINNOW, bool)
    for at in range(0, len(hashes), 1 << 20):
        part = np.lib.stride_tricks.sliding_window_view(around[at : at + (1 << 20) + WINNOW - 1], WINNOW)
        chosen[at + np.arange(len(part)) + part.argmin(1)] = True
    at = np.flatnonzero(chosen[: len(hashes)] & inside)
    return at, hashes[at]


class Index:
    """Fingerprints of the templates, each with the templates and places that have it."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        words, first = _words(pa.array(templates.values(), pa.string()))
        self.words = [words[a:b] for a, b in zip(first, first[1:])]
        at, hashes = winnowed(words, first)
        order = np.argsort(hashes, kind="stable")
        text = np.searchsorted(first, at, "right") - 1
        self.hashes, self.text, self.place = hashes[order], text[order], (at - first[text])[order]

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each match as a position in ``hashes`` and one in the index."""
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        n = high - low
        where = np.repeat(np.arange(len(hashes)), n)
        return where, np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)


def band(size: int) -> int:
    """How far a template of so many words may drift; less than itself, so that copies side by side stay apart."""
    return min(BAND, max(1, size // 4))


def align(template: list[int], words: list[int], shift: int) -> tuple[int, int, int]:
    """The longest common subsequence near one diagonal: matched words, and the first and last of ``words`` in it.

    Word ``i`` of the template may match the words around ``i + shift`` that
    :func:`band` allows.  Among equals, the shortest span wins.
    """
    drift = band(len(template))
    width = 2 * drift + 1
    # By place in the band: (matches, start, end); starts count backwards so that greater is better throughout.
    best = [(0, 0, 0)] * (width + 1)
    for i, word in enumerate(template):
        new, before = [], (0, 0, 0)
        for d in range(width):
            j = i + shift + d - drift
            # The row above has the same word of the text one place further on.
            here = max(best[d + 1], before)
            if 0 <= j < len(words) and words[j] == word:
                n, start, _ = best[d]
                here = max(here, (n + 1, start if n else j - len(words), -j))
            new.append(here)
            before = here
        best = [*new, (0, 0, 0)]
    n, start, end = max(best)
    return (n, start + len(words), -end) if n else (0, 0, 0)


def _places(index: Index, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Candidates in a batch of texts: text, template and the shift between both."""
    at, hashes = winnowed(words, first)
    where, entry = index.hits(hashes)
    text = np.searchsorted(first, at[where], "right") - 1
    shifts = defaultdict(list)
    for t, template, shift in zip(text.tolist(), index.text[entry].tolist(), (at[where] - first[text] - index.place[entry]).tolist()):
        shifts[t, template].append(shift)
    for (t, template), found in shifts.items():
        found.sort()
        last = None
        for shift in found:
            if last is None or shift - last > band(len(index.words[template])):
                yield t, template, shift
                last = shift


def _telling() -> dict[int, int]:
    """What each word of :data:`TELLING` means, by its hash."""
    hashes, _ = _words(pa.array([" ".join(w for row in TELLING for w in row)]))
    return dict(zip(hashes.tolist(), (i for i, row in enumerate(TELLING) for _ in row)))


def scan(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Every place where a document holds at least ``min_coverage`` of a template.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id, template, coverage,
    n_matched, first_word, last_word``: the share and number of the template's
    words found in order, and the span from the first to the last of them,
    counted in words (runs of anything but white space) from zero.  Case and
    punctuation don't count.  ``templates`` (by default :data:`NOTICES`) have
    at least three words each.  Of places that overlap, the one with most words
    counts.  For :data:`NOTICES`, a place must also have the same
    :data:`TELLING` words as the template, so that a version or a family isn't
    taken for another; a template without one of :data:`VERSIONS` stands for all.  A null or empty text holds nothing; repeated rows report each on
    its own.
    """
    templates = NOTICES if templates is None else templates
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("template", T.StringType())])
    schema.add("coverage", "double").add("n_matched", "long").add("first_word", "long").add("last_word", "long")

    telling = _telling() if templates is NOTICES else {}

    def agree(template: list[int], words: list[int]) -> bool:
        own, other = ({telling[w] for w in side if w in telling} for side in (template, words))
        versions = set(range(len(VERSIONS)))
        return own == (other if own & versions else other - versions)

    def found(index: Index, column) -> Iterator[tuple]:
        words, first = _words(column)
        spans = defaultdict(list)
        for text, template, shift in _places(index, words, first):
            own = index.words[template]
            low = max(0, shift - BAND)
            near = words[first[text] + low : min(first[text + 1], first[text] + shift + len(own) + BAND)]
            n, a, b = align(own.tolist(), near.tolist(), shift - low)
            # Words that the alignment left out at the end may be the ones that tell.
            around = near[a : b + 1 + len(own) - n].tolist()
            if n >= min_coverage * len(own) and agree(own.tolist(), around):
                spans[text].append((-n, -n / len(own), a + low, b + low, template))
        for text, places in spans.items():
            taken = []
            for n, coverage, a, b, template in sorted(places):
                if all(b < c or a > d for c, d in taken):
                    taken.append((a, b))
                    yield text, index.names[template], -coverage, -n, a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)
        for whole in batches:
            for a in range(0, whole.num_rows, BATCH):
                batch = whole.slice(a, BATCH)
                if rows := list(found(index, batch["text"])):
                    text, *columns = zip(*rows)
                    kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
                    columns = [pa.array(c, k) for c, k in zip(columns, kinds)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), *columns], schema.names)

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(run, schema)
