"""Removal of passages that repeat anywhere in a corpus, word by word.

A word goes if a window of ``window`` consecutive words around it starts at another place
too, in any document.  Hashing every window would move the whole corpus several times, so
short anchors are hashed only where a word's place in its document, modulo a period, falls
in a difference cover: whatever the offsets of two equal windows, both have an anchor at
the same distance from their start.  Windows that hold a repeated anchor are then extended
to full length and compared by 96-bit hashes.

Documents are grouped into chunks of bounded size.  Chunks send their distinct hashes,
packed, to the task that owns that range of hashes, and get back one bit for each: whether
it occurs elsewhere.  A passage shared by a third of all documents is thus one hash per
chunk, and no pairs of places are ever formed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import read_table

PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every difference modulo 21 occurs between two of these
CHUNK_CHARS = 4_000_000
STEP_1, STEP_2 = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd factors of the two rolling hashes

HASHES = "part int, chunk int, high binary, low binary, twice binary"
FLAGS = "chunk int, part int, level int, bits binary"


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Chunk:
    """The words of a chunk's texts, one after another, as hashes."""

    def __init__(self, texts: pa.ChunkedArray, window: int) -> None:
        self.words = [(t.as_py() or b"").split() for t in texts.cast(pa.binary())]
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.window = window
        digest = xxhash.xxh64_intdigest
        self.hashes = np.fromiter((digest(w) for ws in self.words for w in ws), np.uint64, int(sizes.sum()))
        self.place = np.arange(len(self.hashes)) - np.repeat(self.starts, sizes)
        self.left = np.repeat(sizes, sizes) - self.place  # words from here to the end of the text
        self.long = np.repeat(sizes >= window, sizes)

    def spans(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of the ``length`` words from each place."""
        out = []
        for factor in (STEP_1, STEP_2):
            n = len(self.hashes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * _powers(factor, n), dtype=np.uint64)])
            x = (sums[at + length] - sums[at]) * _powers(pow(factor, -1, 2**64), n)[at]
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            out.append(x ^ (x >> np.uint64(29)))
        return out[0], (out[1] >> np.uint64(32)).astype(np.uint32)

    def anchors(self) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        length = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & self.long & (self.left >= length))
        return at, self.spans(at, length)

    def windows(self, anchors: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """All windows that hold one of ``anchors`` in their first ``PERIOD`` places."""
        inside = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(inside, anchors - np.minimum(self.place[anchors], PERIOD - 1), 1)
        np.add.at(inside, anchors + 1, -1)
        at = np.flatnonzero((np.cumsum(inside)[:-1] > 0) & (self.left >= self.window))
        return at, self.spans(at, self.window)

    def covered(self, windows: np.ndarray) -> np.ndarray:
        inside = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(inside, windows, 1)
        np.add.at(inside, windows + self.window, -1)
        return np.cumsum(inside)[:-1] > 0


def _distinct(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the number of each input among them, and their counts."""
    order = np.argsort(high, kind="stable")
    if ((np.diff(high[order]) == 0) & (np.diff(low[order]) != 0)).any():
        order = np.lexsort((low, high))
    a, b = high[order], low[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    number = np.empty(len(a), np.int64)
    number[order] = np.cumsum(new) - 1
    return a[new], b[new], number, np.bincount(number, minlength=int(new.sum()))


def _parts(high: np.ndarray, parts: int) -> np.ndarray:
    """Owner of each hash; rises with the hash."""
    return ((high >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _sent(chunk: int, hashes: tuple[np.ndarray, np.ndarray], parts: int) -> pa.Table:
    high, low, _, count = _distinct(*hashes)
    owners, first = np.unique(_parts(high, parts), return_index=True)
    rows = [slice(a, b) for a, b in zip(first, [*first[1:], len(high)])]
    return pa.table(
        {
            "part": pa.array(owners, pa.int32()),
            "chunk": pa.array([chunk] * len(rows), pa.int32()),
            "high": pa.array([high[r].tobytes() for r in rows], pa.binary()),
            "low": pa.array([low[r].tobytes() for r in rows], pa.binary()),
            "twice": pa.array([np.packbits(count[r] > 1).tobytes() for r in rows], pa.binary()),
        }
    )


def _repeated(hashes: tuple[np.ndarray, np.ndarray], flags: dict[int, bytes], parts: int) -> np.ndarray:
    """For each hash, whether its owner found it at another place."""
    high, _, number, _ = _distinct(*hashes)
    owner = _parts(high, parts)
    found = np.zeros(len(high), bool)
    for part, bits in flags.items():
        a, b = np.searchsorted(owner, [part, part + 1])
        found[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    return found[number]


def _answered(hashes: DataFrame, level: int) -> DataFrame:
    """One bit per hash and chunk: whether it occurs at two places or more.  Chunks without
    a repeated hash get no row."""

    def run(table: pa.Table) -> pa.Table:
        high = [np.frombuffer(x.as_py(), np.uint64) for x in table["high"]]
        low = [np.frombuffer(x.as_py(), np.uint32) for x in table["low"]]
        twice = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(h)) for x, h in zip(table["twice"], high)]
        _, _, number, count = _distinct(np.concatenate(high), np.concatenate(low))
        found = (count + np.bincount(number, np.concatenate(twice), len(count)) > 1)[number]
        rows = np.split(found, np.cumsum([len(h) for h in high])[:-1])
        some = [i for i, r in enumerate(rows) if r.any()]
        return pa.table(
            {
                "chunk": table["chunk"].take(pa.array(some, pa.int64())).cast(pa.int32()),
                "part": table["part"].take(pa.array(some, pa.int64())).cast(pa.int32()),
                "level": pa.array([level] * len(some), pa.int32()),
                "bits": pa.array([np.packbits(rows[i]).tobytes() for i in some], pa.binary()),
            }
        )

    return hashes.groupBy("part").applyInArrow(run, FLAGS)


def _flags(table: pa.Table, level: int) -> dict[int, bytes]:
    return {r["part"]: r["bits"] for r in table.to_pylist() if r["level"] == level}


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs``: the words outside
    every repeated window, joined by single spaces.

    Words are split at ASCII white space and compared unchanged.  Null and empty texts have
    no words; repeated rows repeat each other's windows; an empty table gives no rows;
    further columns are ignored.  ``window`` must exceed the period of the anchors."""
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words, not {window}")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_chunks = max(2 * tasks, chars // CHUNK_CHARS)
    parts = max(1, n_chunks // 4)  # owners hold more than a chunk, as they only compare hashes
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int")
    chunks = docs.select(chunk.alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), "text").groupBy("chunk")

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        return _sent(key[0].as_py(), Chunk(table["text"], window).anchors()[1], parts)

    def extended(c: Chunk, flags: pa.Table) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        at, hashes = c.anchors()
        return c.windows(at[_repeated(hashes, _flags(flags, 1), parts)])

    def windows(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        return _sent(key[0].as_py(), extended(Chunk(table["text"], window), flags)[1], parts)

    def kept(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        c = Chunk(table["text"], window)
        at, hashes = extended(c, flags)
        stay = ~c.covered(at[_repeated(hashes, _flags(flags, 2), parts)])
        own = [stay[s : s + len(w)] for s, w in zip(c.starts, c.words)]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array([len(w) for w in c.words], pa.int64()),
                "n_removed": pa.array([len(k) - int(k.sum()) for k in own], pa.int64()),
                "text": pa.array([b" ".join(compress(w, k.tolist())) for w, k in zip(c.words, own)], pa.binary()).cast(pa.string()),
            }
        )

    first = _answered(chunks.applyInArrow(anchors, HASHES), 1)
    second = _answered(chunks.cogroup(first.groupBy("chunk")).applyInArrow(windows, HASHES), 2)
    both = first.unionByName(second).groupBy("chunk")
    return chunks.cogroup(both).applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string")


def run_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat elsewhere, and a digest of the rest."""
    found = without_repeats(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
