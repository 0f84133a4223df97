"""Counts of the customers that shops share, for one share of the shops at a time.

A pair of shops is one 64-bit number, made of the two shops' numbers within the share, so
that pairs are counted by sorting plain arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PAIRS_AT_ONCE = 8_000_000  # pairs that are sorted together


class ShopNumbers:
    """Numbers shops from 0 in the order in which they turn up."""

    def __init__(self) -> None:
        self.ids = np.empty(0, np.int64)  # ascending
        self.numbers = np.empty(0, np.int64)

    def of(self, shops: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(shops, self.ids)
        at = np.searchsorted(self.ids, new)
        self.numbers = np.insert(self.numbers, at, np.arange(len(self.ids), len(self.ids) + len(new)))
        self.ids = np.insert(self.ids, at, new)
        return self.numbers[np.searchsorted(self.ids, shops)]


def _pairs(batch: pa.RecordBatch, numbers: ShopNumbers) -> Iterator[np.ndarray]:
    """Each shop of ``own`` with each of ``others`` in the same row, a bounded number at once."""
    own, others = batch.column("own"), batch.column("others")
    many = others.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(batch)), own.value_lengths().to_numpy())
    first, length = (np.cumsum(many) - many)[row], many[row]
    left, right = (numbers.of(c.flatten().to_numpy()) for c in (own, others))
    ends = np.cumsum(length)
    cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE // 4, ends[-1], PAIRS_AT_ONCE // 4))
    for part in np.split(np.arange(len(left)), cuts):
        n = length[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(left[part] << 32, n) | right[np.repeat(first[part], n) + within]


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts."""
    if len(counts) == 1:
        return counts[0]
    pairs, n = (np.concatenate(x) for x in zip(*counts))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(n[order], starts)


def most_shared(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """For every shop in ``own`` the ``k`` others that turn up with it in most rows, ties to the
    smaller id: ``shop_id, related_id, shared_users, position``."""
    numbers, waiting, counts = ShopNumbers(), [], []

    def count_waiting() -> None:
        pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
        counts.append((pairs, n))
        waiting.clear()
        while len(counts) > 1 and len(counts[-1][0]) * 2 > len(counts[-2][0]):
            counts[-2:] = [_added(counts[-2:])]

    for batch in batches:
        for pairs in _pairs(batch, numbers) if len(batch) else ():
            waiting.append(pairs)
            if sum(map(len, waiting)) >= PAIRS_AT_ONCE:
                count_waiting()
    if waiting:
        count_waiting()
    if not counts:
        return
    pairs, n = _added(counts)
    place = np.empty_like(numbers.numbers)  # of a number's shop among the ids in order
    place[numbers.numbers] = np.arange(len(place))
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    found = []
    for start, end in zip(starts, [*starts[1:], len(pairs)]):
        shop = place[pairs[start] >> 32]
        # Ascending: most customers first, then the smaller id.
        ranked = (-n[start:end] << 32) | place[pairs[start:end] & 0xFFFFFFFF]
        ranked = np.sort(np.partition(ranked, k)[: k + 1] if len(ranked) > k + 1 else ranked)
        ranked = ranked[(ranked & 0xFFFFFFFF) != shop][:k]
        found.append((np.full(len(ranked), shop), ranked))
    shops, ranked = (np.concatenate(x) for x in zip(*found))
    position = np.concatenate([np.arange(1, len(r) + 1, dtype=np.int32) for _, r in found])
    columns = [numbers.ids[shops], numbers.ids[ranked & 0xFFFFFFFF], -(ranked >> 32), position]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shop_id", "related_id", "shared_users", "position"])
