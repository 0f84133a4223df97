"""Stretches of text that repeat the same words over and over.

A run is a stretch of words whose word ``period`` places further on is always the same,
as long as it can be, with its smallest period.  Suffixes of a text are sorted, and classes
of suffixes are united in order of decreasing common prefix, like edges in Kruskal's
algorithm.  Each class keeps its positions in order.  When a union makes two positions
neighbours and they lie no further apart than their common prefix is long, they belong to
a run; the leftmost such pair of a run gives its exact start, length and period.

Only texts in which some words in a row occur twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 256  # texts taken together
FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def shortest_match(min_words: int, min_repeats: int) -> int:
    """Least common prefix of two positions one period apart in a run that counts."""
    return min(max(min_words, min_repeats * q) - q for q in range(1, min_words + 1))


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``codes`` in order and the rank of each, by doubling compared lengths."""
    n, size = len(codes), 1
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        np.cumsum(np.diff(key[order]) != 0, out=new[1:])
        rank[order] = new
        size *= 2
        if new[-1] == n - 1:
            return order, rank


def common_prefixes(codes: list[int], order: list[int], rank: list[int]) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it."""
    out = np.zeros(len(codes), np.int64)
    size, n = 0, len(codes)
    for i, r in enumerate(rank):
        if r == 0:
            size = 0
            continue
        j = order[r - 1]
        end = n - max(i, j)
        while size < end and codes[i + size] == codes[j + size]:
            size += 1
        out[r] = size
        size = max(0, size - 1)
    return out


def find_runs(codes: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``codes`` of at least ``min_words`` words
    and ``min_repeats`` periods (two at least), by start, then period."""
    if len(codes) < min_words:
        return []
    sorted_suffixes, ranks = suffix_order(codes)
    words, order = codes.tolist(), sorted_suffixes.tolist()
    prefixes = common_prefixes(words, order, ranks.tolist())
    edges = np.flatnonzero(prefixes >= shortest_match(min_words, min_repeats))
    edges = edges[np.argsort(-prefixes[edges], kind="stable")]
    above = list(range(len(order)))
    classes: dict[int, list[int]] = {}
    found: dict[tuple[int, int], int] = {}

    def root(r: int) -> int:
        while above[r] != r:
            above[r] = r = above[above[r]]
        return r

    for edge, common in zip(edges.tolist(), prefixes[edges].tolist()):
        few, many = root(edge - 1), root(edge)
        new, places = classes.pop(few, None) or [order[few]], classes.pop(many, None) or [order[many]]
        if len(new) > len(places):
            few, many, new, places = many, few, places, new
        joining = set(new)
        for place in new:
            insort(places, place)
        above[few] = many
        classes[many] = places
        for place in new:
            at = bisect_left(places, place)
            for low, high in zip(places[max(0, at - 1) : at + 1], places[max(1, at) : at + 2]):
                period = high - low
                if period > common or (low in joining) == (high in joining):
                    continue  # too far apart, or neighbours before
                if low and words[low - 1] == words[high - 1]:
                    continue  # their run starts further left
                if common + period >= max(min_words, min_repeats * period):
                    key = low, common + period
                    found[key] = min(period, found.get(key, period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _suspects(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which ``size`` words in a row occur twice, and a few more."""
    n = len(codes) - size + 1
    if n < 2:
        return np.empty(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k : k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = text[:n] == text[size - 1 :]
    keys = np.sort((text[:n][inside].astype(np.uint64) << np.uint64(40)) | (mixed[inside] >> np.uint64(24)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def _collapsed(rows: pa.RecordBatch, min_words: int, min_repeats: int) -> pa.RecordBatch:
    texts = pc.fill_null(rows.column("text"), "")
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    text = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    codes = words.dictionary_encode().indices.to_numpy()
    ends = np.searchsorted(text, np.arange(len(rows) + 1))
    stay = np.ones(len(words), bool)
    runs: list[tuple[int, int, int]] = []
    counts = np.zeros(len(rows), np.int32)
    for i in _suspects(codes, text, shortest_match(min_words, min_repeats)):
        own = find_runs(codes[ends[i] : ends[i + 1]], min_words, min_repeats)
        for start, length, period in own:
            stay[ends[i] + start + period : ends[i] + start + length] = False
        counts[i] = len(own)
        runs += own
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    offsets = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    kept = pa.ListArray.from_arrays(offsets(np.bincount(text[stay], minlength=len(rows))), words.filter(pa.array(stay)))
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(np.diff(ends)), pa.ListArray.from_arrays(offsets(counts), fields), pc.binary_join(kept, " ")],
        ["doc_id", "n_words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """``(doc_id, n_words, runs, text)`` for every row of ``docs``: its runs by start, then
    period, and the text with only the first period of each run, words joined by single
    spaces.

    Words are split at ASCII white space, numbered from 0 and compared unchanged.  Null and
    empty texts have no words; repeated rows stay repeated; an empty table gives no rows;
    further columns are ignored."""
    if min_repeats < 2:
        raise ValueError(f"a run has two periods at least, not {min_repeats}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                yield _collapsed(whole.slice(at, ROWS), min_words, min_repeats)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)


def strongest(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equals the first."""
    more = lambda x, best: x["length"] * best["period"] > best["length"] * x["period"]
    return F.aggregate(runs, F.get(runs, 0), lambda best, x: F.when(more(x, best), x).otherwise(best))
