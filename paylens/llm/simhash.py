"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

A fingerprint is 64 majority bits over the XXH64 values of a text's word shingles.  Two
texts link when their fingerprints differ in at most ``radius`` bits; a component is what
links reach.

Of ``radius + 2`` bit ranges, two linked fingerprints agree on two at least, so each
distinct fingerprint is filed under every pair of ranges.  Files are compared in blocks:
the bits of a block are stored as vertical planes, one machine word holding the same bit
of 64 fingerprints, and saturating carry-save counters raise 64 distances at a time.
Fingerprints whose distances to the whole block are beyond the radius are abandoned early.
A file larger than a block is cut into chunks whose pairs are separate work, so a group of
near copies of any size is shared between tasks; blocks return spanning stars, never all
their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.components import components
from paylens.session import fresh_path
from paylens.sources.tables import read_table

SEED = 42
BLOCK = 1024


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of a UTF-8 text: ASCII letters in lower case, words split at ASCII white
    space; a text of fewer words is one shingle, one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_digest
    values = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    total = np.zeros(64, np.int64)
    for at in range(0, len(values), 4096):  # bits of a very long text are counted in parts
        total += np.unpackbits(values[at : at + 4096], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(values)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``; ``fp`` holds the 64 bits as a signed
    long.  A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").cast(pa.binary())
            fps = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of machine words; word w of row b holds bit b of values 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` with at most ``radius`` bits between ``left[i]`` and ``right[j]``."""
    planes = bit_planes(right)
    alive = np.arange(len(left))
    rows = left
    # counters[c] has a lane's bit set once its distance exceeds c
    counters = [np.zeros((len(left), planes.shape[1]), np.uint64) for _ in range(radius + 1)]
    for b in range(64):
        flip = np.uint64(0) - ((rows >> np.uint64(b)) & np.uint64(1))
        carry = planes[b][None, :] ^ flip[:, None]
        for c in counters:
            full = c & carry
            c |= carry
            carry = full
        if b % 8 == 7:
            keep = (counters[-1] != ~np.uint64(0)).any(axis=1)
            if not keep.all():
                alive, rows, counters = alive[keep], rows[keep], [c[keep] for c in counters]
                if not len(alive):
                    break
    near = np.unpackbits((~counters[-1]).view(np.uint8), axis=1, bitorder="little")[:, : len(right)]
    i, j = np.nonzero(near)
    return alive[i], j


def stars(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of one block as stars: each linked value with the smallest of its component."""
    i, j = close_pairs(values, values, radius)
    i, j = i[i != j], j[i != j]
    root = np.arange(len(values))
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        new = np.minimum(new, new[new])
        if (new == root).all():
            break
        root = new
    own = root != np.arange(len(values))
    return values[own], values[root[own]]


def links(fps: DataFrame, radius: int = 3, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: links that connect all distinct ``fp`` values within ``radius`` bits."""
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    ranges = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(ranges, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = fps.select("fp").distinct().select(
        "fp",
        F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])).alias("file"),
    )
    sizes = files.groupBy("file").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp", F.lit(1)), chunks).cast("int")
    other = F.explode(F.sequence(F.lit(0), chunks - 1))
    parts = (
        files.join(sizes, "file")
        .select("file", "fp", own.alias("own"), other.alias("other"))
        .select(F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("work"), "fp")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            work = np.concatenate([work, b.column("work").to_numpy()])
            fp = np.concatenate([fp, b.column("fp").to_numpy().view(np.uint64)])
            done = 0
            for end in np.flatnonzero(np.diff(work)) + 1:  # small pieces of work share a block
                if end - done >= block:
                    yield _linked(fp[done:end], radius)
                    done = end
            work, fp = work[done:], fp[done:]
        yield _linked(fp, radius)

    return parts.repartition("work").sortWithinPartitions("work").mapInArrow(run, "a long, b long")


def _linked(fp: np.ndarray, radius: int) -> pa.RecordBatch:
    a, b = stars(np.unique(fp), radius) if len(fp) > 1 else (fp, fp)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``: the smallest ``doc_id``
    that links reach, itself included.

    Null and empty texts share the fingerprint 0 and link like others; repeated rows stay
    repeated; an empty table gives no rows; further columns are ignored.  Fingerprints are
    written once to the shared work folder and read from there."""
    path = fresh_path(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    fps = spark.read.parquet(path)
    firsts = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(spark, links(fps, radius)).withColumnRenamed("node", "fp")
    firsts = firsts.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    ids = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return fps.join(firsts.join(ids, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(spark, read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
