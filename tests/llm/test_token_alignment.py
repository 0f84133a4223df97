"""Alignment of two tokenizers against plain loops over whole texts."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.TokenizerPair.load()


def ends(tokens):
    total, out = 0, []
    for t in tokens:
        total += len(t)
        out.append(total)
    return out


@pytest.fixture(scope="module")
def plain():
    """Groups of one text, from the tokenizers' own files and whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        as_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}

    def groups(text):
        if not text:
            return []
        x = a.encode(" " + text, add_special_tokens=False).ids
        y = b.encode(text)
        as_a = [as_bytes[i] for i in x]
        as_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not b"".join(as_a) == b"".join(as_b) == (" " + text).encode():
            return []
        out, i, j = [], 0, 0
        for end in sorted(set(ends(as_a)) & set(ends(as_b))):
            k, m = ends(as_a).index(end) + 1, ends(as_b).index(end) + 1
            out.append((x[i:k], y[j:m]))
            i, j = k, m
        return out

    return groups


ODD = [
    "a▁b c", "<s> </s> <|endoftext|> <unk> <0x41>", "\x00 x", "  ", " ", "日本語 のテキスト", "x", "a \n b  c \t\n  d ", "\n a　 b\xa0 c\x1c d !\x1c\x1d",
    "a\n\n  b\n   c", "don't  stop", "é" * 90 + " " + "wörter" * 30, "1234567 89,10", "🙂🙂 ok",
]


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_words_apart_equal_whole_texts(tokenizers, plain, prose):
    texts = [*ODD, prose(60, 1), prose(60, 2)]
    aligner = token_alignment.Aligner(tokenizers)
    for text, (n_a, n_b, groups, pairs) in zip(texts * 2, aligner(texts) + aligner(texts)):
        want = plain(text)
        assert groups == written(want), text
        assert (n_a, n_b) == (sum(len(a) for a, _ in want), sum(len(b) for _, b in want))
        assert pairs.tolist() == [a[-1] * token_alignment.PAIR + b[-1] for a, b in want]
    assert all(len(w) <= token_alignment.KNOWN_CHARS for w in aligner.known)


def test_measures_count_the_whole_corpus(spark, make_docs, tokenizers, plain, prose):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, prose(30, i % 7)) for i in range(40)] + [(200 + i, "the same text") for i in range(60)]
    rows += [(300, None), (301, ""), (None, "the same text"), (200, "the same text"), (302, prose(9000, 3))]
    docs = make_docs(rows).withColumns({c: F.lit("x") for c in ("digest", "copies", "pairs", "portion")})
    aligned = [plain(t) if t != rows[-1][1] else None for _, t in rows]
    long = token_alignment.Aligner(tokenizers)([rows[-1][1]])[0]
    links = [[(a[-1], b[-1]) for a, b in g] if g is not None else [divmod(p, token_alignment.PAIR) for p in long[3].tolist()] for g in aligned]
    counts = Counter(p for own in links for p in own)
    highest: dict = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for (i, _), g, own in zip(rows, aligned, links):
        text = written(g) if g is not None else long[2]
        n_a, n_b = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g)) if g is not None else long[:2]
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        best = sum(counts[p] == highest[p[1]] for p in own)
        want.append((i, n_a, n_b, len(own), len(own), best, sum(counts[p] for p in own), digest))
    got = token_alignment.alignment(spark, docs, tokenizers).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark, make_docs, tokenizers):
    assert token_alignment.alignment(spark, make_docs([(1, "a")]).limit(0), tokenizers).count() == 0
    assert [tuple(r)[1:] for r in token_alignment.alignment(spark, make_docs([(1, "")]), tokenizers).collect()] == [(0, 0, 0, 0, 0, 0, "")]
