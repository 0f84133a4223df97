"""Toxicity learned from labelled sentences.  The insults are made-up stand-ins."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from paylens.llm import toxicity

INSULTS = ["grumblik", "snorfle", "blatherox"]


@pytest.fixture(scope="module")
def labelled(prose):
    r = random.Random(9)
    rows = []
    for i in range(900):
        words = prose(r.randrange(5, 60), i).split(" ")
        toxic = i % 4 == 0
        if toxic:
            words.insert(r.randrange(len(words)), r.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_and_disguised_insults(spark, make_docs, labelled):
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled] + [(5000, None), (5001, 1)], "doc_id long, toxic int")
    extra = [(2000, None), (2001, ""), (2002, "you snor-fle"), (2003, "you snoorfle"), (2004, "you s n o r f l e"), (2005, "kind words " * 30_000 + "grumblik")]
    docs = make_docs([(i, t) for i, t, _ in labelled] + extra + [(2001, "")])
    model = toxicity.fit(docs, labels)
    got = [(r.doc_id, r.score) for r in toxicity.score(docs, model).collect()]
    assert len(got) == len(labelled) + len(extra) + 1
    score = dict(got)
    right = [(score[i] >= 0.5) == bool(y) for i, _, y in labelled]
    assert sum(right) > 0.98 * len(right)
    assert score[2000] == score[2001] < 0.5
    assert all(score[i] >= 0.5 for i in (2002, 2003, 2004, 2005))
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, s in got if s < 0.5)


def test_without_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs([(1, "grumblik"), (2, None)])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in toxicity.score(docs, model).collect()] == [True, True]
    assert toxicity.score(make_docs([]), model).count() == 0


def test_kernel_favours_shared_letters_in_order():
    mark = toxicity.Words(["snorfle"])
    same, gapped, other = toxicity.Words(["snorfle", "snoxrfle", "elfrons"]).against(mark)[:, 0].tolist()
    assert same > gapped > 0.3 > other


def test_wrong_labels_do_not_make_insults_harmless(spark, make_docs, labelled):
    """One label in a hundred is wrong: toxic texts labelled clean."""
    labels = spark.createDataFrame([(i, 1 - y if i % 100 == 0 else y) for i, _, y in labelled], "doc_id long, toxic int")
    docs = make_docs([(i, t) for i, t, _ in labelled])
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = [(score[i] >= 0.5) == bool(y) for i, _, y in labelled]
    assert sum(right) > 0.98 * len(right)


def test_repeated_ids_are_learned_from_once(spark, make_docs, monkeypatch):
    seen: list[str] = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.extend(texts))
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int")
    toxicity.fit(make_docs([(i % 10, f"text {i}") for i in range(200)]), labels)
    assert 0 < len(seen) <= 10


def plain_triples(word):
    """Weight of every letter triple of ``word``, in order, gaps discounted."""
    codes = [int(toxicity.CODE[ord(c)]) for c in toxicity.START + word + toxicity.END]
    out: dict = {}
    for k in range(2, len(codes)):
        for i in range(max(0, k - toxicity.REACH + 1), k - 1):
            for j in range(i + 1, k):
                triple = codes[i], codes[j], codes[k]
                out[triple] = out.get(triple, 0.0) + toxicity.DECAY ** (k - i - 2) / float(toxicity.NORM[len(codes)])
    return out


def test_kernel_is_a_plain_sum_over_triples():
    left, right = ["snorfle", "a", "banana", "blatherox", "snoorfle"], ["snorfle", "nana", "blather", "xy"]
    got = toxicity.Words(left).against(toxicity.Words(right))
    for i, a in enumerate(map(plain_triples, left)):
        for j, b in enumerate(map(plain_triples, right)):
            assert got[i, j] == pytest.approx(sum(w * b.get(t, 0.0) for t, w in a.items()), abs=1e-5)


def test_long_words_are_not_remembered():
    """Text without spaces is one word."""
    scorer = toxicity.TextScorer(toxicity.ToxicityModel(np.zeros(toxicity.CODES**3, np.float32), -1.0, 1.0, 0.0))
    scorer(pa.array(["short words", "字" * 5000, None, "é" * 65]))
    assert set(scorer.known) == {"short", "words"}
