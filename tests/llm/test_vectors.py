"""Both searches against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from paylens.llm import hashed_neighbours, metric_tree


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(6)
    out = [(i, [float(np.float32(x)) for x in r.normal(size=24)]) for i in range(1500)]
    out += [(2000 + i, out[50][1]) for i in range(300)]  # one very common vector
    out += [(3000, None), (3050, []), (3100, [0.0] * 24), (3150, [None] + [1.0] * 23), (3200, [float("nan")] * 24)]
    return out + [(3250, [float("inf")] * 24), (3300, [1.0, 2.0]), (3350, [2.0, 1.0])]


def ranked(score, rows, own, k):
    return sorted(((-score(v), i) for i, v in rows if i != own))[:k]


def test_nearest_finds_most_neighbours(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got: dict = {}
    for r in hashed_neighbours.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    valid = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    hits = n = 0
    for own, q in valid:
        if own % 50:
            continue
        same = [(i, v) for i, v in valid if len(v) == len(q)]
        want = ranked(lambda v: float((q * v).sum() / np.sqrt((q * q).sum()) / np.sqrt((v * v).sum())), same, own, 5)
        hits += len({i for _, i in want} & {i for i, _ in got[own]})
        n += len(want)
        assert [s for _, s in got[own]] == sorted((s for _, s in got[own]), reverse=True)
    assert hits / n > 0.9
    assert [i for i, _ in got[50]] == [2000, 2001, 2002, 2003, 2004]
    assert set(got) == {i for i, _ in valid if i % 50 == 0}


def test_largest_products_are_exact(spark, rows):
    whole = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    df = spark.createDataFrame(whole + [(5000, None), (5100, [])], "vec_id long, vector array<long>").repartition(4)
    got: dict = {}
    for r in metric_tree.largest_products(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for own, q in whole:
        if own % 100 == 0:
            want = ranked(lambda v: sum(a * b for a, b in zip(q, v)), [(i, v) for i, v in whole if len(v) == len(q)], own, 10)
            assert got.get(own, []) == want


def test_empty_tables(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, vector array<long>")
    assert hashed_neighbours.nearest(df, df).count() == 0
    assert metric_tree.largest_products(df, df).count() == 0


def test_few_vectors_are_all_found(spark):
    """Opposite and unrelated directions too, though they share no bucket."""
    rows = [(0, [1.0, 0.0, 0.0]), (50, [-1.0, 0.0, 0.0]), (100, [0.0, -1.0, 0.1]), (150, [0.0, 0.0, 1.0]), (200, [1.0, 2.0]), (250, [-1.0, -2.0])]
    for component in ("float", "double"):
        df = spark.createDataFrame(rows, f"vec_id long, embedding array<{component}>")
        got = [(r.query_id, r.rank) for r in hashed_neighbours.nearest(df, df).collect()]
        assert sorted(got) == [(i, n) for i in (0, 50, 100, 150) for n in (1, 2, 3)] + [(200, 1), (250, 1)]


def test_large_tables_use_large_trees(spark):
    """Copies per row at 100 million vectors and a million queries."""
    assert -(-100_000_000 // metric_tree.TREE_ROWS) < 2000
    assert -(-1_000_000 // metric_tree.QUERY_ROWS) < 10
