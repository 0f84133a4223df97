"""Copies per source against their rates, and the order of the result."""

from __future__ import annotations

import math

import pytest

from paylens.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "x" * 100, "big") for i in range(6000)] + [(10_000 + i, "x" * 100, "small") for i in range(600)]
    rows += [(20_000 + i, "x" * 100, None) for i in range(300)] + [(30_000, None, "silent"), (30_001, "", "silent"), (None, "no id", "big")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_weights_are_met(spark, docs):
    mixed = mixing.mix(docs, mixing.source_rates(docs, {"big": 1, "small": 1, "absent": 5}))
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(n) == {"big", "small", "silent"}
    assert abs(n["big"] - n["small"]) < 0.1 * n["big"]
    assert mixed.columns == ["doc_id", "text", "source", "copy_no"]


def test_default_lifts_small_sources_and_repeats_exactly(docs):
    rates = mixing.source_rates(docs)
    rate = {r.source: r.rate for r in rates.collect()}
    assert rate["big"] < 1 < rate["small"] < rate[None] and rate["silent"] == 1
    rows = [(r.doc_id, r.copy_no) for r in mixing.mix(docs, rates).collect()]
    assert rows == [(r.doc_id, r.copy_no) for r in mixing.mix(docs, rates).collect()]
    assert rows != sorted(rows, key=str) and len(set(rows)) == len(rows)


@pytest.mark.parametrize("rate", [0.01, 0.7, 3.0, 900.0])
def test_poisson_steps(spark, rate):
    steps = spark.range(1).select(mixing.poisson_steps(mixing.F.lit(rate)).alias("s")).first().s
    p = math.exp(-rate + 3 * math.log(rate) - math.lgamma(4))
    assert steps[3] - steps[2] == pytest.approx(p, abs=1e-12) and steps[-1] == pytest.approx(1, abs=1e-9)


def test_copies_invert_the_distribution(docs):
    rates = mixing.source_rates(docs, {"big": 1, "small": 1}).where("rate > 0")
    drawn = docs.where("doc_id < 11000").select("doc_id", "source", mixing.uniform(11, mixing.F.col("doc_id").cast("string")).alias("u"))
    copies: dict = {}
    for r in mixing.mix(docs, rates).collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    rate = {r.source: r.rate for r in rates.collect()}
    for r in drawn.collect():
        n, term = 0, math.exp(-rate[r.source])
        total = term
        while total <= r.u:
            n += 1
            term *= rate[r.source] / n
            total += term
        assert copies.get(r.doc_id, 0) == n


def test_empty_table(docs):
    none = docs.where("false")
    assert mixing.mix(none, mixing.source_rates(none)).count() == 0
