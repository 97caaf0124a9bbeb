"""Graph communities and rating offsets against brute-force answers on made-up rows."""

import numpy as np
import pytest

from starlens.operators import graph


def test_components_match_union_find(spark):
    # Made-up links: two communities, a repeated review row and a lone pair.
    links = [("u1", "b3"), ("u1", "b2"), ("u2", "b2"), ("u3", "b5"), ("u3", "b4"), ("u4", "b9"), ("u1", "b3")]
    rows = [(u, b) for u, b in links] + [(None, "b7"), ("u9", None)]
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    got = sorted(map(tuple, graph.reviewer_components(df).collect()))
    assert got == [("b2", 2, 2, 4), ("b4", 2, 1, 2), ("b9", 1, 1, 1)]


def test_chain_needs_several_rounds(spark):
    # A chain b0-u0-b1-u1-...: labels must travel the whole length.
    rows = [(f"u{i}", f"b{i}") for i in range(12)] + [(f"u{i}", f"b{i + 1}") for i in range(11)]
    df = spark.createDataFrame(rows, "user_id string, business_id string")
    got = graph.reviewer_components(df).collect()
    assert len(got) == 1 and got[0].component == "b0" and got[0].n_users == 12 and got[0].n_businesses == 12


def _exact_biases(rows, reg):
    users = sorted({u for u, _, _ in rows})
    bizs = sorted({b for _, b, _ in rows})
    ui = {u: i for i, u in enumerate(users)}
    bi = {b: len(users) + i for i, b in enumerate(bizs)}
    n = len(users) + len(bizs)
    mu = sum(r for _, _, r in rows) / len(rows)
    a = np.eye(n) * reg
    y = np.zeros(n)
    for u, b, r in rows:
        i, j = ui[u], bi[b]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        y[i] += r - mu
        y[j] += r - mu
    x = np.linalg.solve(a, y)
    return {("user", u): x[ui[u]] for u in users} | {("business", b): x[bi[b]] for b in bizs}
