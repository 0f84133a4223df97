"""The history load job.

Reads the payment log and the shop table, writes the payments that cannot enter the
history (unknown or null shop, no date) to a rejects folder, keeps the last payment
per user and day and adds the result to the history table as one load.  Re-running the
job, or running it again after it stopped midway, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import history
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version


def ingest(
    spark: SparkSession, shops: DataFrame, pays: DataFrame, table_root: str, rejects_path: str
) -> DataFrame:
    """Load ``pays`` into the history table at ``table_root``; return the table."""
    write_version(history.history_rejects(shops, pays), rejects_path)
    history.add_history(table_root, history.history_last_per_day(shops, pays), pays.count())
    return history.read_history(spark, table_root)


def run_history_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_path(spark, "history")
    return ingest(
        spark,
        tables.shops(spark, folder),
        tables.payments(spark, folder),
        f"{root}/table",
        f"{root}/rejects",
    )


def run_history_range(
    spark: SparkSession,
    folder: str,
    user_id: int = 12590929,
    start: str = "2016-02-01",
    end: str = "2016-04-30",
    inclusive_end: bool = False,
) -> DataFrame:
    """Build the history table from the folder's tables, then read one user's range.
    The defaults are an example search: one user over February to April 2016."""
    root = fresh_path(spark, "history")
    ingest(
        spark,
        tables.shops(spark, folder),
        tables.payments(spark, folder),
        f"{root}/table",
        f"{root}/rejects",
    )
    return history.history_range(spark, f"{root}/table", user_id, start, end, inclusive_end)
