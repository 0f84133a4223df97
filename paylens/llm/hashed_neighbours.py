"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Vectors of length one are projected on random directions, shifted and cut into cells of
equal width; a table files each vector under its cells in several directions.  A query
visits its own bucket and those next to it in the order in which they are likeliest to
hold neighbours: by the squared distances from the query to the cell borders it crosses.
Candidates of all tables are compared with the query exactly, inside the task that holds
the bucket; only the best leave it.  Buckets above ``BUCKET`` vectors are split, and their
queries go to every part.  Queries that meet fewer vectors than wanted, as in small tables,
are compared with all vectors of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.vectors import finite, matrix, merged
from paylens.session import fresh_path
from paylens.sources.tables import read_table

BUCKET, BLOCK = 1024, 16_384  # vectors that a query meets together


@dataclass
class Hashing:
    """``tables`` hash tables of ``directions`` projections each, cut into cells ``width``
    wide; a query visits ``probes`` buckets in each table."""

    tables: int = 3
    directions: int = 6
    width: float = 2.0
    probes: int = 140
    seed: int = 1

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Places of ``vectors`` along each direction, in cells."""
        rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
        directions = rng.normal(size=(vectors.shape[1], self.directions))
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return units @ directions / self.width + rng.uniform(0, 1, self.directions)

    def steps(self, cells: np.ndarray) -> np.ndarray:
        """For each query the most promising buckets, as steps from its own, best first."""
        moves = np.array(list(product((-1, 0, 1), repeat=self.directions)))
        past = cells - np.floor(cells)
        down, up = past**2, (1 - past) ** 2
        cost = down @ (moves < 0).T + up @ (moves > 0).T
        return moves[np.argsort(cost, axis=1, kind="stable")[:, : self.probes]]


def _filed(vectors: DataFrame, hashing: Hashing, probing: bool, component: str) -> DataFrame:
    """``(bucket, vec_id, vector)``: each vector in its bucket of every table, or in all
    buckets that it visits as a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.diff(whole.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                same = whole.filter(pa.array(sizes == size))
                for at in range(0, len(same), 256 if probing else 4096):
                    b = same.slice(at, 256 if probing else 4096)
                    rows = matrix(pa.chunked_array([b.column("vector")]), float)
                    for table in range(hashing.tables):
                        cells = hashing.cells(rows, table)
                        own = np.floor(cells).astype(np.int64)[:, None, :]
                        keys = own + hashing.steps(cells) if probing else own
                        packed = np.full(keys.shape[:2], table + hashing.tables * int(size), np.int64)
                        for d in range(hashing.directions):  # a shared key only adds candidates
                            packed = packed * 1_000_003 + keys[:, :, d]
                        take = pa.array(np.repeat(np.arange(len(b)), keys.shape[1]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(packed.ravel()), b.column("vec_id").take(take), b.column("vector").take(take)],
                            ["bucket", "vec_id", "vector"],
                        )

    return vectors.mapInArrow(run, f"bucket long, vec_id long, vector array<{component}>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, hashing: Hashing | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` vectors of largest cosine for each
    row of ``queries``, itself left out; both tables hold ``vec_id`` and ``embedding``.

    Null and zero vectors and those with null or non-finite components take no part;
    vectors of different lengths are never compared; equal cosines go to the smaller id;
    empty tables give no rows; further columns are ignored.  Results are written to the
    shared work folder and read from there."""
    hashing = hashing or Hashing()

    def valid(df: DataFrame) -> DataFrame:
        df = df.where(finite("embedding") & F.exists("embedding", lambda x: x != 0))
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{component}>").alias("vector"))

    stored = {df.schema["embedding"].dataType.elementType.simpleString() for df in (vectors, queries)}
    component = "float" if stored == {"float"} else "double"  # sent as stored, compared as double
    vectors, queries = valid(vectors), valid(queries)
    path = fresh_path(vectors.sparkSession, "neighbours")
    close = _compared(_filed(vectors, hashing, False, component), _filed(queries, hashing, True, component), BUCKET, k)
    close.write.parquet(path)
    close = vectors.sparkSession.read.parquet(path)
    full = close.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return close
    by_length = lambda df: df.select(F.size("vector").cast("long").alias("bucket"), "vec_id", "vector")
    short = by_length(short)
    alike = by_length(vectors).join(short.select("bucket").distinct(), "bucket", "left_semi")
    rest = _compared(alike, short, BLOCK, k)
    return close.join(full.select(F.col("vec_id").alias("query_id")), "query_id", "left_semi").unionByName(rest)


def _compared(filed: DataFrame, queries: DataFrame, rows: int, k: int) -> DataFrame:
    """The ``k`` vectors of largest cosine among those of ``filed`` in the buckets of each
    row of ``queries``; buckets are split into parts of about ``rows`` vectors."""
    sizes = filed.groupBy("bucket").agg(F.ceil(F.count("*") / rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    held = filed.join(sizes, "bucket").select("bucket", part.alias("part"), "vec_id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asked = queries.join(sizes, "bucket").select("bucket", every.alias("part"), "vec_id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(left) and len(right):
            ids, rows = left["vec_id"].to_numpy(), matrix(left["vector"], float)
            norms = np.sqrt((rows * rows).sum(1))
            asking, points = right["vec_id"].to_numpy(), matrix(right["vector"], float)
            for at in range(0, len(points), 1024):
                own, q = asking[at : at + 1024], points[at : at + 1024]
                lengths = np.sqrt((q * q).sum(1))
                rough = (q @ rows.T) / lengths[:, None] / norms
                rough[own[:, None] == ids] = -np.inf
                last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -2.0)
                i, j = np.nonzero(rough >= np.maximum(last, -2.0)[:, None] - 1e-12)
                # summed in the same order wherever the pair meets, so that ties stay ties
                exact = (q[i] * rows[j]).sum(1) / (lengths[i] * norms[j])
                order = np.lexsort((ids[j], -exact, i))
                i, j, exact = i[order], j[order], exact[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                best = place < k
                out.append((own[i[best]], ids[j[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    pairs = held.groupBy("bucket", "part").cogroup(asked.groupBy("bucket", "part"))
    found = pairs.applyInArrow(compare, "query_id long, vec_id long, score double")
    return merged(found.distinct(), k)


def run_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
