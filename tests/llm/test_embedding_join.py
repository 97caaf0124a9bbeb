import numpy as np
import pytest

from starlens.llm import embedding_join


def _expected(rows, cosine):
    """Links, least reachable id and verdict of every row, from all pairs."""
    valid = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = np.eye(len(rows), dtype=bool)
    for i in valid:
        for j in valid:
            a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
            near[i, j] |= len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine
    label = np.array([i for i, _ in rows])
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return sorted((i, int(n.sum()) - 1, int(c), i == c) for (i, _), n, c in zip(rows, near, label))
        label = new


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    out = []
    for _ in range(40):
        centre = rng.normal(size=12)
        out += [(centre + rng.normal(size=12) * 0.12).astype(np.float32).tolist() for _ in range(rng.integers(1, 12))]
    out += out[:5] + [out[0]] * 30 + [[x * 4 for x in out[7]]]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 12, [nan] + [1.0] * 11, [inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 0.0], [1.0, 0.1], [-0.0, 1.0], [0.0, 1.0]]
    return list(enumerate(out + odd, 10))


@pytest.mark.parametrize("interval, leaf", [(embedding_join.INTERVAL, embedding_join.LEAF), (32, 4)])
def test_matches_all_pairs(spark, monkeypatch, rows, interval, leaf):
    monkeypatch.setattr(embedding_join, "INTERVAL", interval)
    monkeypatch.setattr(embedding_join, "LEAF", leaf)
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n int")
    got = embedding_join.similar_vectors(vectors.repartition(4), 0.95)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 0.95)


def test_tables_without_a_usable_vector(spark):
    schema = "vec_id long, embedding array<float>"
    assert embedding_join.similar_vectors(spark.createDataFrame([], schema)).collect() == []
    got = embedding_join.similar_vectors(spark.createDataFrame([(3, None), (4, [0.0])], schema))
    assert sorted(map(tuple, got.collect())) == [(3, 0, 3, True), (4, 0, 4, True)]


def test_distant_parts_are_skipped():
    """Two far clusters: only the parts at home in each are compared."""
    rng = np.random.default_rng(1)
    a = embedding_join._units(np.eye(1, 8) + rng.normal(size=(2000, 8)) * 0.01)
    b = embedding_join._units(-np.eye(1, 8) + rng.normal(size=(2000, 8)) * 0.01)
    left, _ = embedding_join.join_intervals(a, b, np.eye(8), 0.95)
    assert not len(left)
    left, right = embedding_join.join_intervals(a[:300], a[:300], np.eye(8), 0.95)
    assert len(left) == len(right) == 300 * 300
