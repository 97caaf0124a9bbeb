import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import nearest

SCHEMA = "vec_id long, embedding array<double>, score string"


def _exact(rows, k):
    used = {}
    for i, v, _ in sorted(rows, key=lambda r: repr(r[1])):
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            used.setdefault(i, v)
    ids, points = np.array(list(used)), np.array(list(used.values()))
    for i, v in used.items():
        if i % 5 == 0:
            scores = (np.array(v) * points).sum(1)
            order = [p for p in np.lexsort((ids, -scores)) if ids[p] != i][:k]
            yield from ((i, rank, int(ids[p]), float(scores[p])) for rank, p in enumerate(order, 1))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, of different lengths, with many copies of one and unusable rows."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 6))
    out = [(i, (centres[i % 40] * rng.uniform(0.5, 2) + rng.normal(size=6) / 5).tolist(), None) for i in range(-100, 3900)]
    out += [(i, centres[3].tolist(), "copy") for i in range(3900, 5200)]
    out += [(5200, None, None), (5205, [], None), (5210, [0.0] * 6, None), (5215, [1.0, None] * 3, None)]
    out += [(5220, [math.nan] * 6, None), (5225, [math.inf] * 6, None), (None, [1.0] * 6, None)]
    return out + [out[50], (45, [9.0] * 6, "same id")]


def test_small_tables_are_searched_exactly(spark, rows):
    found = nearest.search(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, 7)
    np.testing.assert_allclose(sorted(map(tuple, found.collect())), sorted(_exact(rows, 7)), rtol=1e-12)


def test_narrow_windows_find_most_neighbours(spark, rows, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    widths, found = [], nearest._found
    monkeypatch.setattr(nearest, "_found", lambda blocks, width, *rest: widths.append(width) or found(blocks, width, *rest))
    got = nearest.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 7).collect()
    want = list(_exact(rows, 7))
    assert len(got) == len(want) and widths[0] < 20
    assert len({(r[0], r[2]) for r in got} & {(r[0], r[2]) for r in want}) > 0.93 * len(want)


def test_tables_with_few_rows(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert nearest.search(frame.limit(0), F.lit(True)).collect() == []
    assert nearest.search(frame.filter("vec_id = 0"), F.lit(True)).collect() == []
    found = nearest.search(frame.filter("vec_id in (3900, 3901, 3902)"), F.lit(True), 20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [
        (3900, 1, 3901), (3900, 2, 3902), (3901, 1, 3900), (3901, 2, 3902), (3902, 1, 3900), (3902, 2, 3901),
    ]


def test_neighbouring_places_on_the_curve_are_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()
