"""Exact round trips and best segmentations."""

from __future__ import annotations

import itertools
import random

import numpy as np

from paylens.llm import pieces

TEXTS = [None, "", " ", "  a  b ", "hello world", "▁ literal ▁▁", "\0\n\t\r\n", "ß ñ 漢字 😀 ​", "a" * 5000, "  x", "x y " * 20_000]


def test_round_trip(make_docs):
    r = random.Random(1)
    texts = TEXTS + ["".join(r.choice("ab ▁é😀\n.,the ") for _ in range(r.randrange(60))) for _ in range(300)]
    vocabulary = pieces.load_vocabulary()
    rows = pieces.decode(pieces.encode(make_docs(list(enumerate(texts))), vocabulary), vocabulary).collect()
    got = {x.doc_id: x for x in rows}
    assert [got[i].text for i in range(len(texts))] == texts
    assert got[0].ids is None and got[1].ids == []
    assert pieces.encode(make_docs([]), vocabulary).count() == 0


def test_best_of_all_segmentations():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.9, "▁a": -3.1, "ba": -4.0, "aba": -6.2, "bab": -5.0}
    v = pieces.Vocabulary({p: (i, s) for i, (p, s) in enumerate(scores.items())}, [], len(scores), len(scores) + 1)
    names = list(scores)

    def best(text):
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(text)), n) for n in range(len(text)))
        splits = ([text[a:b] for a, b in zip((0, *c), (*c, len(text)))] for c in cuts)
        return max(sum(scores[p] for p in s) for s in splits if all(p in scores for p in s))

    for n in range(1, 9):
        for letters in itertools.product("ab", repeat=n):
            word = " " + "".join(letters)
            ids = v.encode_word(word)
            assert "".join(names[i] for i in ids) == word.replace(" ", "▁")
            assert abs(sum(scores[names[i]] for i in ids) - best(word.replace(" ", "▁"))) < 1e-9


def test_long_words_are_not_remembered():
    """Text without spaces is one word."""
    known: dict = {}
    vocabulary = pieces.load_vocabulary()
    text = "字" * 5000 + " short " + "a" * 70
    assert vocabulary.decode(np.frombuffer(vocabulary.encode(text, known), np.int32).tolist()) == text
    assert list(known) == [" short"]
