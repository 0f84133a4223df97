"""Base spans against the plain patterns; redaction and added spans.  All addresses and
numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from paylens.llm import pii


def luhn(d: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text: str) -> list[str]:
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


ODD = [
    None, "", "@", "a@b", "a@b.c", "a@b.c_d@e.f", "a@b.c@d.e", "x a.b+c@d-e.f.g. y", "é😀 me@host.org 😀 1.2.3.4 ñ",
    "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4", "99999999999999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111 2",
    "4111  1111 1111 1111", "+1 (476) 555-5473", "+1 (476) 555-5473 and +44 20 7946 0958.", "+1", "+12", "+1 2 3", "++12345678",
    "me@host.org", "\nme@host.org\n", "1" * 3000, "a" * 20000 + "@", "a." * 5000, "+1" + " " * 5000 + "2", "5 " * 9000, "a@b" + ".c" * 5000,
]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    parts = ["@", ".", "+", "-", " ", "(", ")", "1", "23", "4111111111111111", "a", "b.c", "é", "255", "\n", "_", "me@x.org", "+1 555 0100 22"]
    return list(enumerate(ODD + ["".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(400)]))


def test_base_spans_match_plain_patterns(make_docs, rows):
    docs = make_docs(rows)
    out = pii.with_spans(docs, pii.SpanJudge([], [], 1.0)).select("doc_id", pii._listed("base").alias("b"), pii._listed("spans").alias("s"))
    got = {r.doc_id: r for r in out.collect()}
    for i, t in rows:
        assert got[i].b == got[i].s == ",".join(plain_spans(t or "")), repr(t)[:80]


def test_redaction_replaces_spans_only(make_docs):
    docs = make_docs([(1, "é mail me@host.org or call +1 (476) 555-5473!"), (2, "nothing"), (3, None), (4, "4.4.4.4")])
    out = pii.with_spans(docs, pii.SpanJudge([], [], 1.0))
    got = {r.doc_id: r.t for r in out.select("doc_id", pii.redact(out["text"], out["spans"]).alias("t")).collect()}
    assert got == {1: "é mail [EMAIL] or call [PHONE]!", 2: "nothing", 3: None, 4: "[IP]"}


def test_trees_add_look_alikes_and_keep_base(spark, make_docs):
    r = random.Random(4)
    rows = []
    for i in range(600):
        phone = f"+1 ({r.randrange(200, 999)}) 555-{r.randrange(1000, 9999)}"
        number = f"{r.randrange(10**8)} {r.randrange(100)}"
        rows.append((i, r.choice([f"call {phone} now", f"sum {number} paid", f"write n{i}@mail.org today"])))
    looser = {1000: ("call (476) 555-5473 now", "phone:5:19"), 1001: ("write n7 [at] mail.org today", "email:6:22"), 1002: ("write n7[at]mail.org today", "email:6:20")}
    rows += [(i, t) for i, (t, _) in looser.items()]
    docs = make_docs(rows)
    judge = pii.fit_judge(docs)
    assert judge.trees and judge.threshold > 0
    got = {r.doc_id: r for r in pii.with_spans(docs, judge).select("doc_id", pii._listed("base").alias("b"), pii._listed("spans").alias("s")).collect()}
    for i, t in rows:
        assert got[i].b == ",".join(plain_spans(t))
        assert set(filter(None, got[i].b.split(","))) <= set(got[i].s.split(","))
        assert not t.startswith("sum") or got[i].s == ""
    assert {i: got[i].s for i in looser} == {i: s for i, (_, s) in looser.items()}


def test_numbers_that_fail_the_card_check_are_not_added(make_docs):
    """Trees that take every candidate still leave them alone."""
    docs = make_docs([(1, "no 4111 1111 1111 1112 here"), (2, "no 4111--1111--1111--1111 here"), (4, "no 4111.1111.1111.1112"), (3, "call (476) 555-5473")])
    out = pii.with_spans(docs, pii.SpanJudge([1.0], [1.0], 0.0)).select("doc_id", pii._listed("spans").alias("s"))
    assert {r.doc_id: r.s for r in out.collect()} == {1: "", 2: "card:3:25", 3: "phone:5:19", 4: ""}


def test_query_counts_and_digests(spark, make_docs, rows, tmp_path):
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in pii.run_personal_data(spark, str(tmp_path)).collect()}
    for i, t in rows:
        spans = plain_spans(t or "")
        counts = [sum(s.startswith(k + ":") for s in spans) for k in pii.KINDS]
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == counts, repr(t)[:80]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[i].spans.split(",")) | {""}
