"""Repeated windows against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paylens.llm import substrings


def plain(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k : k + window])] > 1:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


@pytest.mark.parametrize("window", [35, 22])
def test_matches_a_count_of_every_window(make_docs, prose, window):
    r = random.Random(8)
    shared = [prose(n, 100 + n).split(" ") for n in (34, 35, 36, 60, 150)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "same " * 34), (6, "same " * 36), (7, "x y " * 60), (8, "ü ü b " * 50)]
    for i in range(60):
        words = prose(r.randrange(200), i).split(" ")
        for _ in range(r.randrange(3)):
            at = r.randrange(len(words) + 1)
            words[at:at] = r.choice(shared)
        rows.append((i + 20, r.choice([" ", "\n", "  \t"]).join(words)))
    rows += [(i + 500, rows[20][1]) for i in range(30)]
    got = {x.doc_id: (x.n_words, x.n_removed, x.text) for x in substrings.without_repeats(make_docs(rows), window).collect()}
    want = plain(rows, window)
    assert got == want
    assert 5 < sum(0 < n < all_ for all_, n, _ in want.values())


def test_cover_meets_every_difference():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(substrings.PERIOD))


def test_empty_table_and_short_window(make_docs):
    assert substrings.without_repeats(make_docs([])).count() == 0
    with pytest.raises(ValueError):
        substrings.without_repeats(make_docs([]), 21)
