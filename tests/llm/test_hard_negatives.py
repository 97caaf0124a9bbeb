import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _brute_force(rows, every):
    used = {}
    for i, vector, label, _ in sorted(rows, key=lambda r: repr((r[2], r[1]))):
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            used.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    for anchor, (label, vector) in used.items():
        if anchor % every:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, n == label) for i, (n, v) in used.items() if i != anchor]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, i) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p]
            for rank, (n, i) in enumerate(fits[:5], 1):
                yield (anchor, positive, rank, i, -p, -n)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: near ones, exact copies with other labels, ties, a rare label and unusable rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    out = [(i, (centres[i % 6] + rng.normal(size=4) / 3).round(2).tolist(), i % 4, None) for i in range(-40, 400)]
    out += [(i, [0.5, 0.5, 0.25, 1.0], i % 5, None) for i in range(400, 700)]
    out += [(700, [1.0, 0.0, 0.0, 0.0], 99, "x"), (710, [-1.0, 0.0, 0.1, 0.0], 99, "x"), (720, [0.0] * 4, 1, None)]
    out += [(730, None, 1, None), (740, [], 1, None), (750, [1.0, None, 1.0, 1.0], 1, None), (760, [math.nan] * 4, 1, None)]
    out += [(770, [math.inf] * 4, 1, None), (780, [1.0] * 4, None, None), (None, [1.0] * 4, 1, None)]
    return out + [out[50], out[50]]


def test_negatives_equal_sorting_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    want = sorted(_brute_force(rows, 10))
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_scores_beyond_double_precision(spark):
    rows = [(0, [3e6, 1e6 + 1 / 256], 0, None), (1, [3e6, 1e6], 0, None), (2, [3e6 - 1 / 256, 1e6], 1, None), (3, [1e300, 1e300], 1, None)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == sorted(r for r in _brute_force(rows[:3], 1) if r[0] == 0)


def test_tables_without_usable_rows(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine(frame.filter("label is null"), F.lit(True)).collect() == []
    assert hard_negatives.mine(frame.filter("label = 99 and vec_id = 700"), F.lit(True)).collect() == []


def test_every_query_block_meets_every_row_block(spark):
    import pyarrow as pa

    rows = spark.range(1000).withColumnRenamed("id", "vec_id")
    pairs = vectors.meet(rows.filter("vec_id < 90"), rows, 30, 200)
    count = lambda a, b: pa.table({"n": [a.num_rows * b.num_rows]})
    assert pairs.applyInArrow(count, "n long").agg(F.sum("n")).first()[0] == 90 * 1000
