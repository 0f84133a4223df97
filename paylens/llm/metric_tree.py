"""Exact search for the largest inner products with M-trees.

A tree keeps vectors in pages under routing vectors.  Each entry knows its distance to the
routing vector above it and, for pages, the radius that covers everything below.  For a
query q and a point p within distance d of c, the inner product is at most q.c + |q| d, so
the search visits pages by that bound, best first, and stops when no page can beat the
results in hand.  Through the stored distance to the parent, most entries are ruled out
before their own inner product is computed.

Vectors are dealt to trees of bounded size and queries to blocks of bounded size; every
block meets every tree, and only its best results leave the task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.vectors import finite, matrix, merged
from paylens.sources.tables import read_table

TREE_ROWS, LEAST_ROWS = 65_536, 1024  # small trees only keep all tasks busy
QUERY_ROWS = 131_072
PAGE = 48


@dataclass
class Page:
    """Entries under one routing vector: points with ids, or routing vectors with pages."""

    points: np.ndarray
    to_parent: np.ndarray
    ids: np.ndarray | None = None
    radii: np.ndarray | None = None
    below: list[Page] = field(default_factory=list)


def build(ids: np.ndarray, points: np.ndarray, parent: np.ndarray) -> Page:
    """A tree over ``points`` whose entries store their distance to ``parent``."""
    to_parent = np.linalg.norm(points - parent, axis=1)
    if len(ids) <= PAGE or to_parent.max() == to_parent.min() == 0:
        return Page(points, to_parent, ids=ids)
    count = min(PAGE, -(-len(ids) // (PAGE // 2)))
    chosen = [int(np.argmax(to_parent))]
    gap = np.linalg.norm(points - points[chosen[0]], axis=1)
    near = np.zeros(len(ids), np.int64)
    while len(chosen) < count and gap.max() > 0:  # each next one farthest from those before
        chosen.append(int(np.argmax(gap)))
        own = np.linalg.norm(points - points[chosen[-1]], axis=1)
        near[own < gap] = len(chosen) - 1
        gap = np.minimum(gap, own)
    if len(chosen) == 1:
        return Page(points, to_parent, ids=ids)
    parts = [np.flatnonzero(near == i) for i in range(len(chosen))]
    below = [build(ids[p], points[p], points[c]) for p, c in zip(parts, chosen)]
    radii = np.array([gap[p].max() for p in parts])
    return Page(points[chosen], to_parent[chosen], radii=radii, below=below)


def search(root: Page, centre: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` largest inner products as ``(score, id)``, id ``own`` left out."""
    length = float(np.linalg.norm(query))
    best: list[tuple[int, int]] = []  # a heap of (score, -id): its first is the worst kept
    waiting = [(-np.inf, 0, root, float(centre @ query))]
    made = 1
    while waiting:
        bound, _, page, above = heapq.heappop(waiting)
        if len(best) == k and -bound < best[0][0]:
            break
        slack = 1 + 1e-9 * length * (1 + abs(above))  # covers rounding of the bounds
        reach = above + length * (page.to_parent + (0 if page.radii is None else page.radii)) + slack
        open_ = np.flatnonzero(reach >= best[0][0]) if len(best) == k else np.arange(len(reach))
        products = page.points[open_] @ query
        if page.radii is None:
            if len(best) == k:
                better = products >= best[0][0]
                open_, products = open_[better], products[better]
            for i, score in zip(page.ids[open_].tolist(), products.tolist()):
                if i != own and (len(best) < k or (score, -i) > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (int(score), -i))
        else:
            for i, product in zip(open_.tolist(), products.tolist()):
                made += 1
                heapq.heappush(waiting, (-(product + length * page.radii[i] + slack), made, page.below[i], product))
    return [(score, -i) for score, i in best]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest inner product with
    each row of ``queries``, itself left out; both tables hold ``vec_id`` and an integer
    array ``vector``.

    Null and empty vectors and those with null components take no part; vectors of
    different lengths are never compared; equal scores go to the smaller id; empty tables
    give no rows; further columns are ignored.  Inner products must stay below 2^53."""

    def valid(df: DataFrame) -> DataFrame:
        good = F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
        return df.where(good).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))

    vectors, queries = valid(vectors), valid(queries)
    rows, tasks = vectors.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees, blocks = max(-(-rows // TREE_ROWS), min(tasks, -(-rows // LEAST_ROWS))), -(-queries.count() // QUERY_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, n) - 1).cast("long")))
    one_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n)))
    size = F.size("vector").alias("size")
    held = vectors.select(size, one_of(trees).alias("tree"), every(blocks).alias("block"), "*")
    asked = queries.select(size, one_of(blocks).alias("block"), every(trees).alias("tree"), "*")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            points = matrix(left["vector"], float)
            centre = points.mean(0)
            root = build(left["vec_id"].to_numpy(), points, centre)
            for own, query in zip(right["vec_id"].to_pylist(), matrix(right["vector"], float)):
                rows.extend((own, i, score) for score, i in search(root, centre, query, own, k))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    keys = ("size", "tree", "block")
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    return merged(found, k)


def run_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest inner products of every hundredth vector, in steps of 1/1024."""
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding"]).where(finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = rows.select("vec_id", steps.alias("vector"))
    return largest_products(rows, rows.where("vec_id % 100 = 0"))
