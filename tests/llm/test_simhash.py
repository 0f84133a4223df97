"""Fingerprints against a plain bit count, links and components against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from paylens.llm import simhash


def plain_fingerprint(text: str) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(fps: dict[int, int]) -> dict[int, int]:
    root = {d: d for d in fps}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in fps:
        for b in fps:
            if a < b and (fps[a] ^ fps[b]).bit_count() <= 3:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in fps}


def test_near_duplicates_match_all_pairs(spark, make_docs, prose):
    r = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "ÉTÉ a b c d"), (7, "x " * 5000)]
    for k in range(40):
        base = prose(120, k).split(" ")
        for _ in range(r.randrange(1, 9)):
            own = list(base)
            for _ in range(r.randrange(3)):
                own[r.randrange(len(own))] = "changed"
            rows.append((len(rows) + 10, " ".join(own)))
    got = simhash.near_duplicates(spark, make_docs(rows)).collect()
    assert {r.doc_id: r.fp % 2**64 for r in got} == (fps := {i: plain_fingerprint(t or "") for i, t in rows})
    assert {r.doc_id: r.component_id for r in got} == (want := plain_components(fps))
    assert len(set(want.values())) < len(want) - 20


def test_one_large_group_is_split_without_losing_links(spark):
    r = random.Random(3)
    fps = {0: r.getrandbits(64)}
    for i in range(1, 700):  # a drifting group: neighbours are close, its ends are not
        fps[i] = fps[r.randrange(max(0, i - 5), i)] ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64))
    df = spark.createDataFrame([(v - (v >> 63 << 64),) for v in fps.values()], "fp long")
    pairs = [(x.a, x.b) for x in simhash.links(df, 3, block=32).collect()]
    assert len(pairs) < 60 * len(fps)
    graph = {v: v for v in fps.values()}

    def find(v):
        while graph[v] != v:
            v = graph[v]
        return v

    for a, b in pairs:
        a, b = a % 2**64, b % 2**64
        assert a == b or (find(a), graph.__setitem__(find(a), find(b)))
    want = plain_components(fps)
    assert len({find(v) for v in fps.values()}) == len(set(want.values()))


def test_close_pairs_are_exact():
    r = np.random.default_rng(1)
    left = r.integers(0, 2**63, 70).astype(np.uint64)
    right = np.concatenate([left[:30] ^ np.uint64(1 << 5), left[30:60] ^ np.uint64(0b11110000), left[60:]])
    i, j = simhash.close_pairs(left, right, 3)
    want = {(a, b) for a in range(70) for b in range(70) if (int(left[a]) ^ int(right[b])).bit_count() <= 3}
    assert set(zip(i.tolist(), j.tolist())) == want and len(want) >= 40


def test_empty_table(spark, make_docs):
    assert simhash.near_duplicates(spark, make_docs([])).count() == 0
