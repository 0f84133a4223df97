"""Exact duplicates of whole texts, with frequent texts kept out of the shuffle.

Texts are equal when their SHA-256 digests are.  Every task counts digests with a bounded
number of counters (Misra-Gries); the merged summaries name every digest that a large
share of rows carries, and never more digests than there are counters.  The row that stays
of each of them is found by an aggregate that combines inside the tasks, then broadcast, so
their copies are settled where they lie.  The remaining digests are shuffled as usual; none
of their groups can be large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.session import fresh_path
from paylens.sources.tables import read_table

COUNTERS = 1024


def reduced(counts: dict[bytes, int], counters: int) -> dict[bytes, int]:
    """At most ``counters`` of ``counts``, lowered by the greatest count left out.  Whatever
    is counted and reduced in turn, no count ends lower than its true value by more than
    all rows / (counters + 1)."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {digest: n - cut for digest, n in counts.items() if n > cut}


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``(digest)``: every digest that more than 2 / (counters + 1) of the rows carry, and at
    most ``counters`` digests in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for b in batches:
            for pair in b.column("digest").value_counts().to_pylist():
                counts[pair["values"]] = counts.get(pair["values"], 0) + pair["counts"]
            counts = reduced(counts, counters)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"])

    merged = digests.select("digest").mapInArrow(run, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.where(F.col("n") > F.lit(digests.count() / (counters + 1))).select("digest")


def _digested(docs: DataFrame) -> DataFrame:
    """Rows as ``(digest, doc_id, doc)``; ``doc`` holds all their own columns."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    return docs.select(digest, F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("doc"))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, doc_id, digest)`` of every row.  The numbers are written before they are
    used, so that no later pass deals them anew."""
    path = fresh_path(spark, "text-digests")
    _digested(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest").write.parquet(path)
    return spark.read.parquet(path)


def _winners(rows: DataFrame, counters: int) -> DataFrame:
    """``(digest, last, group_size)`` of frequent digests, at most ``counters`` rows."""
    alike = rows.join(F.broadcast(frequent(rows, counters)), "digest")
    return alike.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))


def copies(spark: SparkSession, docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs``: of equal
    texts the row with the largest ``doc_id`` stays.

    A null text counts as empty.  Rows without an id stay only if no equal text has one; of
    repeated rows one stays, and all share its ``keep_id``; an empty table gives no rows;
    further columns are ignored."""
    rows = _numbered(spark, docs)
    winners = F.broadcast(_winners(rows, counters))
    group = Window.partitionBy("digest")
    others = rows.join(winners.select("digest"), "digest", "left_anti").select(
        "digest", "row", "doc_id", F.max(F.struct("doc_id", "row")).over(group).alias("last"), F.count("*").over(group).alias("group_size")
    )
    settled = rows.join(winners, "digest").unionByName(others)
    kept = (F.col("row") == F.col("last.row")).alias("kept")
    return settled.select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", kept, "digest")


def without_copies(spark: SparkSession, docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rules as for ``copies``.
    Copies of frequent texts go before texts are shuffled."""
    winners = F.broadcast(_winners(_numbered(spark, docs), counters)).select("digest", F.col("last.doc_id").alias("last_id"))
    left = _digested(docs).join(winners.withColumn("known", F.lit(True)), "digest", "left")
    left = left.where(F.col("known").isNull() | F.col("doc_id").eqNullSafe(F.col("last_id")))
    return left.groupBy("digest").agg(F.max_by("doc", F.struct("doc_id")).alias("doc")).select("doc.*")


def run_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one of equal text that stays."""
    found = copies(spark, read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
