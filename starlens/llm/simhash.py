"""Near copies by SimHash: fingerprints within a few bits, found through the anchors of a covering code.

A fingerprint has 64 bits.  Two that differ in at most three bits differ in at
most one bit of one of their halves of 31 bits.  The Hamming code of length 31
covers all values of a half: each lies within one bit of exactly one codeword,
its anchor.  A fingerprint is *at home* at the anchor of each half, and visits
all codewords within two bits (covering radius plus threshold).  So one of any
two close fingerprints visits the other's home, and only fingerprints that meet
at an anchor are compared.

Equal fingerprints are merged before that.  An anchor with very many distinct
fingerprints is cut into tiles, each compared in a task of its own.  What
leaves an anchor is a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays
from starlens.operators.graph import connected_components
from starlens.session import shared_dir

SEED = 42
MAX_BITS = 3
HALF = 31
TILE = 4096
ROWS_PER_SLICE = 500_000
BATCH = 500


def _shingle_hashes(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, and the number of shingles before each text."""
    letters, begin, first = arrays.find_words(column, lower=True)
    total = len(begin)
    joined = np.full(len(letters) + total, 32, np.uint8)
    sizes = np.diff(np.append(begin, len(letters)))
    joined[np.arange(len(letters)) + np.repeat(np.arange(total), sizes)] = letters
    starts = begin + np.arange(total)
    ends = starts + sizes
    # The last words of a text start no shingle, but a text of fewer words is one itself.
    n = np.diff(first)
    counts = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    bounds = np.append(0, np.cumsum(counts))
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    head = np.repeat(first[:-1], counts) + place
    tail = np.minimum(head + width, np.repeat(first[1:], counts)) - 1
    data = joined.tobytes()
    shingles = map(data.__getitem__, map(slice, starts[head].tolist(), ends[tail].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(head)), bounds


def _majorities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the bits that are set in over half of its hashes."""
    counts = np.diff(bounds)
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Eight counters of one byte each fit a number; they are emptied before they can overflow.
    runs = -(-counts[full] // 255)
    before = np.cumsum(runs) - runs
    at = np.repeat(bounds[full], runs) + 255 * (np.arange(runs.sum()) - np.repeat(before, runs))
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, at).view(np.uint8).reshape(-1, 8).astype(np.int64)
        set_ = 2 * np.add.reduceat(sums, before, 0) > counts[full][:, None]
        for byte in range(8):
            out[full] |= set_[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` without ``text``, with its SimHash ``_fingerprint`` (a long that holds the 64 bits)."""
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest) + "_fingerprint long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                _majorities(*_shingle_hashes(batch["text"][a : a + BATCH], width))
                for a in range(0, batch.num_rows, BATCH)
            ]
            bits = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in rest), pa.array(bits)], [*(f.name for f in rest), "_fingerprint"]
            )
        arrays.release_memory()

    return docs.mapInArrow(run, schema)


def _visited(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The home codeword of each value, and the other codewords within two bits (a row for each value).

    The positions (from 1) of a codeword's set bits give zero under exclusive or.
    """
    syndrome = np.zeros(len(half), np.uint64)
    for i in range(HALF):
        syndrome ^= ((half >> np.uint64(i)) & np.uint64(1)) * np.uint64(i + 1)
    bit = np.append(np.uint64(0), np.uint64(1) << np.arange(HALF, dtype=np.uint64))
    home = half ^ bit[syndrome]
    a = np.arange(1, HALF + 1, dtype=np.uint64)
    b = a[None, :] ^ syndrome[:, None]
    others = half[:, None] ^ bit[a][None, :] ^ bit[b]
    # Each pair of bits shows up twice; a codeword has no others this close.
    return home, np.where((a[None, :] < b) & (b != 0) & (syndrome[:, None] != 0), others, np.uint64(1 << 63))


def _at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            own = batch["_fingerprint"][at : at + 20_000].to_numpy().view(np.uint64)
            for side in (0, 1):
                half = (own >> np.uint64(HALF * side)) & np.uint64((1 << HALF) - 1)
                home, others = _visited(half)
                who, which = np.nonzero(others < np.uint64(1 << 63))
                anchors = np.concatenate([home, others[who, which]]) | np.uint64(side << HALF)
                yield pa.record_batch(
                    {
                        "anchor": pa.array(anchors.view(np.int64)),
                        "fingerprint": pa.array(np.concatenate([own, own[who]]).view(np.int64)),
                        "home": pa.array(np.arange(len(anchors)) < len(own)),
                    }
                )


def _forest(at: pa.Table, max_bits: int) -> pa.Table:
    """Links of the fingerprints at each anchor (and tile) of a slice, as few as connect what is close."""
    at = at.sort_by([("anchor", "ascending"), ("row", "ascending"), ("column", "ascending")])
    key = [at[name].to_numpy() for name in ("anchor", "row", "column")]
    own, home = at["fingerprint"].to_numpy().view(np.uint64), at["home"].to_numpy()
    new = np.ones(len(own), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in key], 0)
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(own))
    some = np.logical_or.reduceat(home, start) & (end - start > 1) if len(start) else np.zeros(0, bool)
    out = [np.zeros((0, 2), np.uint64)]
    for a, b in zip(start[some].tolist(), end[some].tolist()):
        here, living = own[a:b], own[a:b][home[a:b]]
        left, right = [], []
        for c in range(0, len(living), 256):
            i, j = np.nonzero(np.bitwise_count(living[c : c + 256, None] ^ here[None, :]) <= max_bits)
            i, j = living[c + i], here[j]
            left.append(i[i != j])
            right.append(j[i != j])
        left, right = np.concatenate(left), np.concatenate(right)
        if len(left):
            nodes, code = np.unique(np.append(left, right), return_inverse=True)
            label = arrays.component_labels(len(nodes), code[: len(left)], code[len(left) :])
            joined = np.flatnonzero(label != np.arange(len(nodes)))
            out.append(np.stack([nodes[joined], nodes[label[joined]]], 1))
    out = np.unique(np.concatenate(out), axis=0).view(np.int64)
    return pa.table({"a": pa.array(out[:, 0]), "b": pa.array(out[:, 1])})


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``_fingerprint`` at most ``max_bits`` apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is from 0 to {MAX_BITS}")
    spark = prints.sparkSession
    visits = prints.select("_fingerprint").mapInArrow(_at_anchors, "anchor long, fingerprint long, home boolean")
    visits = visits.checkpoint()
    n = max(spark.sparkContext.defaultParallelism, math.ceil(visits.count() / ROWS_PER_SLICE))
    crowded = visits.groupBy("anchor").count().filter(F.col("count") > TILE)
    crowded = crowded.select("anchor", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    visits = visits.join(crowded, "anchor", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    # Those at home fill the rows of a square of tiles, and the visitors its columns.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiles = visits.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    visitors = tiles.select("anchor", "fingerprint", F.lit(False).alias("home"), F.col("other").alias("row"), F.col("own").alias("column"))
    living = tiles.filter("home").select("anchor", "fingerprint", "home", F.col("own").alias("row"), F.col("other").alias("column"))
    both = living.unionByName(visitors)
    both = both.withColumn("slice", F.pmod(F.xxhash64("anchor", "row", "column"), F.lit(n)))
    return both.groupBy("slice").applyInArrow(lambda rows: _forest(rows, max_bits), "a long, b long").distinct()


def near_copies(docs: DataFrame, width: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id, fingerprint,
    component_id``: 16 hexadecimal digits, and the least ``doc_id`` that can be
    reached through fingerprints at most ``max_bits`` (0 to 3) apart, itself
    included.  Fingerprints come from shingles of ``width`` words, A to Z in
    lower case; a shorter text is one shingle, and a null, empty or blank one
    has the fingerprint zero.  Repeated rows each get their row.  A null id
    never names a group that has another id.
    """
    shared_dir(docs.sparkSession)
    own = fingerprints(docs.select("doc_id", "text"), width).checkpoint()
    distinct = own.groupBy("_fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(close_pairs(distinct, max_bits))
    distinct = distinct.join(groups.withColumnRenamed("node", "_fingerprint"), "_fingerprint", "left")
    distinct = distinct.withColumn("component", F.coalesce("component", "_fingerprint"))
    named = distinct.groupBy("component").agg(F.min("least").alias("component_id"))
    named = distinct.join(named, "component").select("_fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("_fingerprint"), 16, "0"))
    return own.join(named, "_fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
