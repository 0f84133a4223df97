"""Shops that share customers, counted one share of the shops at a time."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paylens.operators import customers, shared_customers


@pytest.mark.parametrize("at_once", [8, 8_000_000])
def test_pairs_are_counted_over_all_batches(monkeypatch, at_once):
    monkeypatch.setattr(shared_customers, "PAIRS_AT_ONCE", at_once)
    draw = np.random.default_rng(1)
    baskets = [draw.choice([-5, 2**40, *range(20)], draw.integers(1, 12), replace=False).tolist() for _ in range(60)]
    rows = [(own, b) for b in baskets if (own := [s for s in b if s % 2 == 0])]
    batch = lambda part: pa.record_batch([pa.array(c, pa.list_(pa.int64())) for c in zip(*part)], ["own", "others"])
    found = list(shared_customers.most_shared(iter([batch(rows[:9]), batch(rows[9:30]), batch(rows[30:])]), 3))
    pairs = Counter((a, b) for o, basket in rows for a in o for b in basket if a != b)
    want = []
    for shop in sorted({a for a, _ in pairs}):
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == shop)[:3]
        want += [(shop, b, -n, i) for i, (n, b) in enumerate(best, 1)]
    assert sorted(zip(*(c.to_pylist() for c in found[0].columns))) == sorted(want)


def test_lists_of_shops_are_shuffled_and_not_their_pairs(spark):
    pays = spark.range(200).selectExpr("id as seq", "id % 2 as user_id", "id as shop_id", "'' as pay_time")
    related = customers.related_shops(pays, k=2)
    assert related.count() == 400
    plan = related._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "own#" in plan.split("MapInArrow")[1].split("Exchange")[0]
