"""How the tokens of two tokenizers correspond, measured over a whole corpus.

Documents are shuffled by their full text, and each distinct text is tokenized and aligned
once.  Wherever tokens of both end at the same byte, a group ends, and its last two tokens
are linked.  How often a pair of tokens is linked in the corpus counts every copy of a
text.  Texts are kept in portions of bounded size; a portion asks for the counts of its
distinct pairs, so a pair that every text has is still one row per portion.  The measures of
a text then join the ids of all documents that have it.

Tokens are compared by the bytes they stand for; a text that either tokenizer does not give
back exactly has no tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.session import fresh_path
from paylens.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
# How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PORTION_TOKENS = 4_000_000
SLICE_CHARS = 500_000  # tokenized at a time
KNOWN_WORDS, KNOWN_CHARS = 200_000, 64  # words remembered, and the longest of them
WORD = re.compile(r" +\s*\S*(?:(?! +\S)\s+\S*)*")  # up to the next space between two words
PAIR = 1 << 32  # a pair of ids (a, b) is one long, a * PAIR + b
ALIGNED = "digest binary, copies long, place long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


@lru_cache(1)
def _byte_tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    lines = (line.split() for line in ranks.splitlines())
    number = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokens = [b""] * (max(number.values()) + 1)
    for token, rank in number.items():
        tokens[rank] = token
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=number, special_tokens={}), tokens


@lru_cache(1)
def _piece_tokenizer(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    named = ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    return pieces, [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in named]


@dataclass(frozen=True)
class TokenizerPair:
    """The ranks of a byte-level vocabulary (a), which reads a text after a space, and a
    SentencePiece model (b), which adds that space itself.  Both files are read once and
    travel to the tasks.  Names of special tokens inside texts are plain text."""

    ranks: bytes
    model: bytes

    @classmethod
    def load(cls, folder: str | None = None, a: str = "byte_bpe_50k.tiktoken", b: str = "piece_bpe_32k.model") -> TokenizerPair:
        """Reads both files from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, a), "rb") as first, open(os.path.join(folder, b), "rb") as second:
            return cls(first.read(), second.read())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none for texts that one of them does not give back."""
        (first, as_a), (second, as_b) = _byte_tokenizer(self.ranks), _piece_tokenizer(self.model)
        a, b = [first.encode_ordinary(" " + t) for t in texts], second.encode(texts, num_threads=1)
        written = lambda rows, table: b"".join(map(table.__getitem__, chain.from_iterable(rows)))
        if written(a, as_a) == written(b, as_b) == "".join(" " + t for t in texts).encode() and all(texts):
            return a, b
        if len(texts) > 1:  # halves find the texts at fault
            half = len(texts) // 2
            left, right = self.encode(texts[:half]), self.encode(texts[half:])
            return left[0] + right[0], left[1] + right[1]
        return [[]], [[]]

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token of both."""
        tables = _byte_tokenizer(self.ranks)[1], _piece_tokenizer(self.model)[1]
        return tuple(np.fromiter(map(len, t), np.int64, len(t)) for t in tables)


def _joined(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each text's begin, with the end."""
    starts = np.concatenate([[0], np.cumsum(list(map(len, rows)))]).astype(np.int64)
    return np.fromiter(chain.from_iterable(rows), np.int64, int(starts[-1])), starts


@lru_cache(1)
def _names(count: int) -> np.ndarray:
    """Ids as text, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(count)] for mark in ",|;"], object)


def align(texts: list[str], tokenizers: TokenizerPair) -> list[tuple[bytes, str, bytes]]:
    """For each text the numbers of its tokens (two 32-bit integers), its groups as
    ``a1,a2|b1;a3|b2,b3`` and its linked pairs in order (64-bit integers)."""
    (a, a_starts), (b, b_starts) = map(_joined, tokenizers.encode(texts))
    size_a, size_b = tokenizers.sizes()
    # Texts stand one after another, and both sides cover the same bytes.
    end_a, end_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
    pairs = a[last_a] * PAIR + b[last_b]

    # Each group writes its a tokens, then its b tokens.
    names = _names(max(len(size_a), len(size_b)))
    mark_a, mark_b = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
    mark_a[last_a], mark_b[last_b] = 1, 2
    symbols = np.empty(len(a) + len(b), object)
    before = np.concatenate([[0], last_b + 1])
    symbols[np.arange(len(a)) + before[np.searchsorted(last_a, np.arange(len(a)))]] = names[mark_a, a]
    after = np.concatenate([last_a + 1, [0]])
    symbols[np.arange(len(b)) + after[np.searchsorted(last_b, np.arange(len(b)))]] = names[mark_b, b]

    counts = np.stack([np.diff(a_starts), np.diff(b_starts)], axis=1).astype(np.int32).tobytes()
    written, links, linked = symbols.tolist(), pairs.tobytes(), np.searchsorted(last_a, a_starts)
    ends, at = (a_starts + b_starts).tolist(), (8 * linked).tolist()
    return [
        (counts[8 * i : 8 * i + 8], "".join(written[ends[i] : ends[i + 1]])[:-1], links[at[i] : at[i + 1]])
        for i in range(len(texts))
    ]


@lru_cache(1)
def _aligner(tokenizers: TokenizerPair) -> Aligner:
    """One for all tasks of a worker."""
    return Aligner(tokenizers)


class Aligner:
    """Aligns texts word by word: no token of either tokenizer reaches from a word across
    the space after it, so both have tokens that end there.  Repeated words are aligned
    once, long ones each time, which bounds what is kept."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self.tokenizers = tokenizers
        self.known: dict[str, tuple[bytes, str, bytes]] = {}

    def __call__(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray]]:
        """For each text the numbers of its tokens, its groups and its linked pairs."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [WORD.findall(" " + t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, align([w[1:] for w in new], self.tokenizers)))
        out = []
        for words in split:
            counts, groups, pairs = zip(*map(self.known.__getitem__, words))
            n = np.frombuffer(b"".join(counts), np.int32).reshape(-1, 2)
            if n.all():
                out.append((*n.sum(0, dtype=np.int64).tolist(), ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)))
            else:  # a word that does not come back exactly leaves the text without tokens
                out.append((0, 0, "", np.empty(0, np.int64)))
        for word in new:
            if len(word) > KNOWN_CHARS:
                del self.known[word]
        return out


def _lists(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, dtype)]).astype(dtype)))


def aligned_texts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """One row per distinct text that is neither null nor empty: its digest, number of
    ``copies`` in ``docs``, place in the table, tokens, groups and distinct linked pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokens, aligner = TaskContext.get().partitionId() << 32, 0, _aligner(tokenizers)
        for whole in batches:
            sizes = np.cumsum(pc.binary_length(whole.column("text")).to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_CHARS)) + 1).tolist(), len(whole)]
            for at, end in zip(cuts, cuts[1:]):
                b = whole.slice(at, end - at)
                texts = b.column("text").to_pylist()
                n_a, n_b, groups, links = zip(*aligner(texts))
                tokens += sum(n_a)
                place = pa.array(np.full(len(b), task + tokens // PORTION_TOKENS))
                pairs, times = zip(*(np.unique(p, return_counts=True) for p in links))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(b.column("digest"), b.column("copies"), place, pa.array(n_a), pa.array(n_b)),
                        *(pa.array(list(map(len, links))), pa.array(groups), _lists(pairs, np.int64), _lists(times, np.int32)),
                    ],
                    ["digest", "copies", "place", "n_a", "n_b", "n_groups", "groups", "pairs", "times"],
                )

    texts = docs.where(F.col("text") != "").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(_digest().alias("digest"), "copies", "text").mapInArrow(run, ALIGNED)


def _digest() -> F.Column:
    return F.unhex(F.sha2("text", 256))


def in_portions(found: DataFrame) -> DataFrame:
    """``found`` with the portion of each text: about ``PORTION_TOKENS`` tokens that one task
    aligned, or several tasks in a row where tasks were small."""
    task = F.shiftright("place", 32)
    size = found.agg(F.sum("n_a").alias("tokens"), F.max(task).alias("last")).first()
    together = max(1, PORTION_TOKENS * ((size["last"] or 0) + 1) // max(1, size["tokens"] or 0))
    first = F.floor(task / F.lit(together)) * F.lit(1 << 32)
    return found.withColumn("portion", first + F.col("place").bitwiseAND(F.lit((1 << 32) - 1)))


def pair_counts(found: DataFrame) -> DataFrame:
    """``(portion, pair, n, best)`` for every distinct pair of every portion: ``n`` links in
    the whole corpus, and whether no other token of the first tokenizer is linked more
    often with the pair's second one."""
    linked = found.select("portion", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    own = linked.groupBy("portion", F.col("link.pairs").alias("pair")).agg(F.sum(F.col("link.times") * F.col("copies")).alias("n"))
    whole = own.groupBy("pair").agg(F.sum("n").alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % PAIR))
    return own.select("portion", "pair").join(whole.select("pair", "n", best.alias("best")), "pair")


def corpus_measures(found: DataFrame) -> DataFrame:
    """``(digest, n_best, count_sum)`` of every aligned text: how many of its links are the
    commonest of their second token, and the counts of all its links together."""

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pairs, times = (texts[c].combine_chunks() for c in ("pairs", "times"))
        at = np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy())
        often = times.flatten().to_numpy().astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pairs).to_numpy())])
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
        best = counts["best"].to_numpy()[at] if len(counts) else at
        n = counts["n"].to_numpy()[at] if len(counts) else at
        return pa.table({"digest": texts["digest"], "n_best": sums(often * best), "count_sum": sums(often * n)})

    texts = found.select("portion", "digest", "pairs", "times").groupBy("portion")
    counts = pair_counts(found).select(F.col("portion").alias("asked"), "pair", "n", "best").groupBy("asked")
    return texts.cogroup(counts).applyInArrow(run, "digest binary, n_best long, count_sum long")


def alignment(spark: SparkSession, docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every
    row of ``docs``; the last is the digest of its groups as text, empty without tokens.

    Null and empty texts have no tokens; repeated rows stay repeated and count each time; an
    empty table gives no rows; further columns are ignored.  Aligned texts are written once
    to the shared work folder and read from there."""
    path = fresh_path(spark, "aligned-texts")
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned_texts(docs, tokenizers).withColumn("groups", groups).write.parquet(path)
    found = in_portions(spark.read.parquet(path))
    own = found.select("digest", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.col("groups").alias("groups_sha256"))
    measures = own.join(corpus_measures(found), "digest")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text") != "", _digest()).alias("digest"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return rows.join(measures, "digest", "left").select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def run_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two tokenizers over every document."""
    return alignment(spark, read_table(spark, folder, "documents", ["doc_id", "text"]), TokenizerPair.load())
