"""Exact duplicates against a plain grouping, with one text that a third of all rows carry."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.llm import copies


def test_summary_keeps_frequent_digests_and_stays_small():
    r = random.Random(5)
    rows = [b"hot"] * 700 + [b"warm"] * 300 + [b"%d" % r.randrange(900) for _ in range(2000)]
    r.shuffle(rows)
    counts: dict = {}
    for at in range(0, len(rows), 50):
        for digest, n in Counter(rows[at : at + 50]).items():
            counts[digest] = counts.get(digest, 0) + n
        counts = copies.reduced(counts, 20)
        assert len(counts) <= 20
    for digest, n in Counter(rows).items():
        assert n - len(rows) / 21 <= counts.get(digest, 0) <= n


@pytest.fixture(scope="module")
def rows(prose):
    out = [(i, prose(5, i % 150)) for i in range(300)] + [(1000 + i, "the same text") for i in range(200)]
    out += [(2000, None), (2001, ""), (2002, " "), (2003, "The same text"), (2004, prose(30000, 1)), (2005, prose(30000, 1))]
    return out + [(None, "the same text"), (None, "no id"), (None, "no id"), (7, "again"), (7, "again"), (7, "other")]


@pytest.mark.parametrize("counters", [2, 1024])
def test_copies_match_a_plain_grouping(spark, make_docs, rows, counters):
    groups: dict = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    got = copies.copies(spark, make_docs(rows), counters).collect()
    digest = {hashlib.sha256(t.encode()).digest(): (max((i for i in g if i is not None), default=None), len(g)) for t, g in groups.items()}
    assert len(got) == len(rows)
    for r in got:
        assert (r.keep_id, r.group_size) == digest[bytes(r.digest)]
        assert not r.kept or r.doc_id == r.keep_id
    assert Counter(r.digest for r in got if r.kept) == Counter(digest.keys())


@pytest.mark.parametrize("counters", [2, 1024])
def test_one_row_of_each_text_stays_with_its_columns(spark, make_docs, rows, counters):
    docs = make_docs(rows).withColumns({"digest": F.lit("x"), "row": F.lit(1), "last": F.lit("y"), "doc": F.lit("z")})
    got = copies.without_copies(spark, docs, counters)
    assert got.columns == docs.columns
    best: dict = {}
    for i, text in rows:
        best[text or ""] = max(best.get(text or "", -1), -1 if i is None else i)
    assert sorted((r.text or "", -1 if r.doc_id is None else r.doc_id) for r in got.collect()) == sorted(best.items())


def test_empty_table(spark, make_docs):
    docs = make_docs([(1, "a")]).limit(0)
    assert copies.copies(spark, docs).count() == 0
    assert copies.without_copies(spark, docs).count() == 0
