"""Job outputs that can be written again: each run writes a folder of its own, and readers
take the newest complete one, so a run that fails leaves the output before it readable."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders in ``root`` that start with ``prefix``, finished or not, in order;
    none if ``root`` does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = (s.getPath().getName() for s in store.listStatus(path)) if store.exists(path) else ()
    return sorted(n for n in names if n.startswith(prefix))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest version under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/run-{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:6]}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    runs = (f"{root.rstrip('/')}/{name}" for name in reversed(folders(spark, root, "run-")))
    newest = next((r for r in runs if is_complete(spark, r)), None)
    if newest is None:
        raise FileNotFoundError(f"no complete output under {root}")
    return spark.read.parquet(newest)
