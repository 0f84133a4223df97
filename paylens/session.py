"""Session helpers.

Jobs never create their own session; the caller owns it.  ``local_session`` is a
convenience for tests and command-line runs on one machine.  ``work_dir`` names the
shared folder where jobs write intermediate tables and streaming checkpoints: it is
``spark.checkpoint.dir`` of the session, which on a cluster must point at shared
storage (HDFS, S3, ...), never at a machine-local folder.  Only a local-mode session
without the setting gets a folder of its own.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_SHARE = 1_000_000  # a task sorts or aggregates them in some 350 MB


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, extra: dict[str, str] | None = None
) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI).
    ``extra`` adds or overrides settings."""
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return (
        builder.master(f"local[{cores}]")
        .appName("paylens")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own disk is it.
        path = tempfile.mkdtemp(prefix="paylens-work-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder, for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def deal_out(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """``df`` dealt out by ``keys`` in ``spark.sql.shuffle.partitions`` shares, or more if it
    has so many ``rows``, so that a share does not grow with the table.  Adaptive execution
    does not merge these, so aggregates over nearly unique keys stay small."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / ROWS_PER_SHARE)), *keys)
