"""Questions that blocks of documents put to the whole corpus.

Some decisions about a document need to know what other documents hold: does
this passage occur elsewhere, how often is this word used.  A row per passage
or word would make the shuffle many times larger than the texts.  Here the
documents are dealt into blocks of some megabytes, and each block sends one
packed question per slice of the key space.  A slice sees the questions of all
blocks about its keys, and replies to each of them.

* :func:`dealt` deals the documents out; the shuffled texts are reused by every
  later step of the same query.
* :func:`ask` makes the questions of each block.
* :func:`answer` settles a slice: keys are spread by hash, so slices are even,
  and a key that a third of all documents share comes once per block.
* :func:`settle` hands each block its documents together with the replies.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays

ASKED = "slice long, block long, body binary"
ANSWERED = "block long, slice long, body binary"

BLOCK_MB = 8
SUMMARY = -1


def text_size(docs: DataFrame, column: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]


def dealt(docs: DataFrame, total_bytes: int, block_mb: float = BLOCK_MB) -> DataFrame:
    """``docs``, which has the column ``text``, with a ``block`` number; each block lies in one partition.

    The number is a hash of the whole row, so a rerun of a lost task makes the
    same blocks, and repeated or null ids don't pile up.  Texts travel
    compressed; :func:`ask` and :func:`settle` open them again.
    """
    n = max(1, math.ceil(total_bytes / (block_mb * 1e6)))
    n = max(n, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    docs = docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(n)))
    schema = ", ".join(
        f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema.fields
    )

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            texts = pa.array([None if t is None else zstd.compress(t) for t in texts], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(close, schema).repartition(n, "block")


def opened(docs: pa.Table) -> pa.Table:
    """A block's documents with their texts as they were."""
    zstd = zstandard.ZstdDecompressor()
    texts = pa.array([None if t is None else zstd.decompress(t) for t in docs["text"].to_pylist()], pa.large_binary())
    return docs.set_column(docs.schema.get_field_index("text"), "text", texts.cast(pa.large_string()))


def packed(*arrays: np.ndarray) -> bytes:
    """Whole numbers in few bytes; each array comes back from :func:`unpacked` in the smallest type that holds it."""
    out = []
    for values in arrays:
        least = min(0, int(values.min())) if len(values) else 0
        most = int(values.max()) if len(values) else 0
        kind = np.result_type(np.min_scalar_type(most), np.min_scalar_type(least)) if least < 0 else np.min_scalar_type(most)
        body = pa.compress(np.ascontiguousarray(values, kind).tobytes(), "zstd", asbytes=True)
        out += [struct.pack("<IIc", len(body), len(values), kind.char.encode()), body]
    return b"".join(out)


def unpacked(body: bytes) -> list[np.ndarray]:
    out, at = [], 0
    while at < len(body):
        size, count, kind = struct.unpack_from("<IIc", body, at)
        kind, at = np.dtype(kind.decode()), at + 9
        out.append(np.frombuffer(pa.decompress(body[at : at + size], count * kind.itemsize, "zstd", asbytes=True), kind))
        at += size
    return out


def table(rows: Iterable[tuple], names: str) -> pa.Table:
    """Rows of (long, long, bytes) under the names of ``ASKED`` or ``ANSWERED``."""
    a, b, c = zip(*rows) if (rows := list(rows)) else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.table([pa.array(x, t) for x, t in zip((a, b, c), kinds)], [x.split()[0] for x in names.split(", ")])


def lean(result: pa.Table) -> pa.Table:
    """``result``, after what was used to make it has gone back to the machine."""
    arrays.release_memory()
    return result


def ask(blocks: DataFrame, question: Callable[[pa.Table], Iterable[tuple[int, bytes]]]) -> DataFrame:
    """``question`` gets a block's documents and yields (slice, body)."""

    def run(docs: pa.Table) -> pa.Table:
        block = docs["block"][0].as_py()
        return lean(table(((s, block, body) for s, body in question(opened(docs))), ASKED))

    return blocks.groupBy("block").applyInArrow(run, ASKED)


def ask_again(
    blocks: DataFrame, answers: DataFrame, question: Callable[[pa.Table, dict[int, bytes]], Iterable[tuple[int, bytes]]]
) -> DataFrame:
    """As :func:`ask`, for a question that builds on earlier replies."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return table((), ASKED)
        block = docs["block"][0].as_py()
        return lean(table(((s, block, body) for s, body in question(opened(docs), by_slice(replies))), ASKED))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, ASKED)


def answer(
    asked: DataFrame, reply: Callable[[list[bytes]], Iterable[bytes]], summary: bool = False
) -> DataFrame:
    """``reply`` gets the bodies that all blocks sent to a slice and yields one reply for each.

    With ``summary`` it yields one more, on the slice itself, which is filed
    under the block number ``SUMMARY``.
    """

    def run(asks: pa.Table) -> pa.Table:
        s, blocks = asks["slice"][0].as_py(), asks["block"].to_pylist() + [SUMMARY] * summary
        bodies = reply(asks["body"].to_pylist())
        return lean(table(((b, s, body) for b, body in zip(blocks, bodies, strict=True)), ANSWERED))

    return asked.groupBy("slice").applyInArrow(run, ANSWERED)


def by_slice(replies: pa.Table) -> dict[int, bytes]:
    return dict(zip(replies["slice"].to_pylist(), replies["body"].to_pylist()))


def settle(
    blocks: DataFrame, answers: DataFrame, decide: Callable[[pa.Table, dict[int, bytes]], pa.Table], schema: str
) -> DataFrame:
    """``decide`` gets a block's documents and the replies by slice, and returns the block's result rows."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        return lean(decide(opened(docs), by_slice(replies)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def cut(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each of ``slices`` equal ranges of the 64-bit keys begins in the sorted ``keys``."""
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
