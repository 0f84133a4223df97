"""Tables that grow by whole loads and are merged when they are read.

A load is a Parquet folder ``loads/load=<number>`` that Spark writes and commits; it never
changes what is there.  Readers take the loads that are complete, so one that stops midway
changes nothing, and running it again adds the next number.  ``compact`` writes what the
loads so far amount to as ``merged/load=<number>``; from then on readers open that folder
and later loads only, which bounds their number.  Folders that are no longer read stay, for
readers under way; remove them by the retention rules of the store.

One job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.versions import folders, is_complete

LOAD = "load"  # column with the number of the load that a row came with


def _numbers(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Numbers of all folders of a kind, newest first."""
    return sorted((int(name.partition("=")[2]) for name in folders(spark, f"{root}/{kind}", f"{LOAD}=")), reverse=True)


def _next(spark: SparkSession, root: str) -> int:
    return 1 + max(_numbers(spark, root, "loads") + _numbers(spark, root, "merged"), default=0)


def _current(spark: SparkSession, root: str) -> dict[str, list[int]]:
    """Numbers of the folders that readers open; older ones are not even looked at."""
    done = lambda kind: lambda n: is_complete(spark, f"{root}/{kind}/{LOAD}={n}")
    merged = next(filter(done("merged"), _numbers(spark, root, "merged")), 0)
    later = filter(done("loads"), takewhile(lambda n: n > merged, _numbers(spark, root, "loads")))
    return {"merged": [merged] if merged else [], "loads": list(later)}


def add(df: DataFrame, root: str, options: dict[str, str] | None = None) -> None:
    """Append ``df`` as one load, written with Parquet ``options``."""
    df.write.options(**(options or {})).parquet(f"{root}/loads/{LOAD}={_next(df.sparkSession, root)}")


def read(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all current loads, each with its number in the column ``load``."""
    parts = [
        spark.read.option("basePath", f"{root}/{kind}").parquet(*[f"{root}/{kind}/{LOAD}={n}" for n in numbers])
        for kind, numbers in _current(spark, root).items()
        if numbers
    ]
    if not parts:
        raise FileNotFoundError(f"no complete load under {root}")
    return reduce(DataFrame.unionByName, parts)


def count(spark: SparkSession, root: str) -> int:
    """Number of folders that readers open."""
    return sum(map(len, _current(spark, root).values()))


def latest(spark: SparkSession, root: str, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, that of the last load which has the key; every load holds a key once.
    Filters on keys reach the scans.  ``columns`` are the others wanted, by default all."""
    rows = read(spark, root)
    rest = list(columns or [c for c in rows.columns if c not in (*keys, LOAD)])
    if count(spark, root) == 1:
        return rows.select(*keys, *rest)
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), LOAD).alias("last")).select(*keys, "last.*")


def compact(merged: DataFrame, root: str, options: dict[str, str] | None = None) -> None:
    """Write ``merged``, which is what all current loads amount to, as the folder that readers
    start from."""
    merged.write.options(**(options or {})).parquet(f"{root}/merged/{LOAD}={_next(merged.sparkSession, root)}")
