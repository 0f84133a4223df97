"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reads a text once and, at each position,
reports every piece that ends there by following its output links; each report relaxes the
best score of that position (Viterbi).  Characters that no piece covers become byte pieces,
so decoding gives back the exact text.  No piece reaches across a word's leading space, so
words are encoded apart and repeated words only once per task.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS, CACHED_CHARS = 400_000, 64  # words remembered, and the longest of them
BYTE_SCORE = -40.0  # below any mix of pieces, so bytes are the last resort


@dataclass
class Vocabulary:
    """Pieces with log probabilities, byte pieces by byte, and the id for what is unknown."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown: int
    size: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, (number, score) in self.pieces.items():
            found.add_word(piece, (len(piece), number, score))
        found.make_automaton()
        return found

    @cached_property
    def apart(self) -> re.Pattern:
        """Splits a text where no piece can reach across."""
        crosses = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        return re.compile(r"(?s).+" if crosses else " +[^ ]*")

    @cached_property
    def as_bytes(self) -> list[bytes]:
        out = [b""] * self.size
        for piece, (number, _) in self.pieces.items():
            out[number] = piece.replace(SPACE, " ").encode()
        for value, number in enumerate(self.byte_ids):
            out[number] = bytes([value])
        return out

    def encode_word(self, word: str) -> list[int]:
        """Ids of the best segmentation of ``word``, whose spaces are plain."""
        n = len(word)
        best = [0.0] + [-math.inf] * n
        back: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        at = 0
        # a literal space sign is no space, so no piece may match it
        text = word.replace(SPACE, "\0").replace(" ", SPACE)
        for end, (size, number, score) in self.automaton.iter(text):
            while at < end:
                at += 1
                if best[at - 1] + BYTE_SCORE > best[at]:
                    best[at], back[at] = best[at - 1] + BYTE_SCORE, (at - 1, -1)
            if best[end + 1 - size] + score > best[end + 1]:
                best[end + 1], back[end + 1] = best[end + 1 - size] + score, (end + 1 - size, number)
        while at < n:
            at += 1
            if best[at - 1] + BYTE_SCORE > best[at]:
                best[at], back[at] = best[at - 1] + BYTE_SCORE, (at - 1, -1)
        out: list[int] = []
        while n:
            start, number = back[n]
            if number >= 0:
                out.append(number)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in reversed(word[start:n].encode()))
            else:
                out.append(self.unknown)
            n = start
        return out[::-1]

    def encode(self, text: str, known: dict[str, bytes]) -> bytes:
        """Ids of ``text`` as 32-bit integers; ``known`` keeps words already
        encoded, but long ones only for this text."""
        if not text:
            return b""
        words = self.apart.findall(" " + text)
        new = set(words).difference(known)
        for w in new:
            known[w] = np.array(self.encode_word(w), np.int32).tobytes()
        ids = b"".join(map(known.__getitem__, words))
        for w in new:
            if len(w) > CACHED_CHARS:
                del known[w]
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.as_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a SentencePiece model file, by default ``piece_bpe_32k.model`` in the folder
    that ``TOKENIZER_DIR`` names.  A merge-trained model scores its pieces by rank; ranks
    become log probabilities by Zipf's law, as Viterbi adds scores up."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids if not special(i)}
    if all(s == int(s) for _, s in scores.values()):
        shift = math.log(math.log(len(scores) + 2))
        scores = {p: (i, -math.log(2 - s) - shift) for p, (i, s) in scores.items()}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary(scores, byte_ids if all(map(model.is_byte, byte_ids)) else [], model.unk_id(), len(ids))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: piece ids of the whole text.  A null text
    has null ids, an empty one none; further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for whole in batches:
            for at in range(0, len(whole), 256):
                b = whole.slice(at, 256)
                if len(known) > CACHED_WORDS:
                    known.clear()
                texts = b.column("text").to_pylist()
                rows = [vocabulary.encode(t or "", known) for t in texts]
                ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)), mask=pa.array([t is None for t in texts])
                )
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids, text)``: the texts that the ids of ``encoded`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                b = whole.slice(at, 256)
                texts = [None if ids is None else vocabulary.decode(ids) for ids in b.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def run_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    vocabulary = load_vocabulary()
    return decode(encode(read_table(spark, folder, "documents", ["doc_id", "text"]), vocabulary), vocabulary)
