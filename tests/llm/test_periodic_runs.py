"""Periodic runs against a comparison at every distance."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import periodic_runs


def plain_runs(words, min_words, min_repeats):
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, min_repeats * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 3)])
def test_runs_match_a_comparison_at_every_distance(limits):
    r = random.Random(8)
    for _ in range(800):
        words = [r.randrange(r.choice([1, 2, 3])) for _ in range(r.randrange(60))]
        if words and r.random() < 0.5:
            start, period = r.randrange(len(words)), r.randrange(1, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)] if start + period <= len(words) else words
        assert periodic_runs.find_runs(np.array(words, np.int64), *limits) == plain_runs(words, *limits)


def test_collapsed_texts(spark, make_docs, prose):
    rows = [(i, prose(40, i)) for i in range(20)]
    rows += [(100, "a b c " + "x y " * 9 + "z"), (101, "no " * 7), (102, " no\tno\nno no no no no "), (103, "\x1cgo \x1cgo " * 4)]
    rows += [(104, None), (105, ""), (106, " \n "), (107, "w"), (None, "v " * 6), (101, "no " * 7)]
    rows += [(108, prose(3000, 1) + " tick tock" * 9000 + " " + prose(3000, 2)), (109, "ab " * 5), (110, "ha " * 6 + "ho " * 6)]
    docs = make_docs(rows).withColumn("runs", F.lit(0)).withColumn("n_words", F.lit("x"))
    got = sorted(((r.doc_id or -1, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect()), key=str)
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, 4) if len(words) < 5000 else [(3000, 18000, 2)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i or -1, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), runs))
    assert got == sorted(want, key=str)


def test_strongest_run_is_exact_and_first(spark):
    runs = [(0, 9, 2), (5, 13, 3), (20, 18, 4), (40, 9, 2)]
    df = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:long,length:long,period:long>>")
    best = [r.best for r in df.select(periodic_runs.strongest(F.col("runs")).alias("best")).collect()]
    assert (tuple(best[0]), best[1]) == ((0, 9, 2), None)


def test_empty_table(spark, make_docs):
    assert periodic_runs.collapse_runs(make_docs([(1, "a")]).limit(0)).count() == 0
