"""The label job: scan the view and payment logs once and write the activity labels of
every user and shop as of a date, keyed by entity and id.

Each run writes a complete label set into its own folder named by the reference date,
so entities that went idle disappear with the new set and readers pick the date they
need.  Rows are range-partitioned by (entity, id), so every task writes a contiguous id
range and a lookup by id touches few row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import labels
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version


def write_labels(views: DataFrame, pays: DataFrame, root: str, as_of: str = labels.DEFAULT_AS_OF) -> str:
    rows = labels.activity_labels(views, pays, as_of)
    rows = rows.repartitionByRange("entity", "entity_id").sortWithinPartitions("entity", "entity_id")
    return write_version(rows, f"{root}/as_of={as_of}", ["entity"])


def write_label_report(views: DataFrame, pays: DataFrame, root: str) -> str:
    """The twelve fixed-cutoff counts, written once per run."""
    return write_version(labels.activity_label_report(views, pays), f"{root}/report", ["entity", "log"])


def run_activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    path = write_labels(
        tables.activity_log(spark, folder, "view"),
        tables.activity_log(spark, folder, "pay"),
        fresh_path(spark, "labels"),
    )
    return spark.read.parquet(path).select(
        "entity", "entity_id", "view_7d", "view_1m", "view_3m", "pay_7d", "pay_1m", "pay_3m"
    )


def run_activity_label_report(spark: SparkSession, folder: str) -> DataFrame:
    path = write_label_report(
        tables.activity_log(spark, folder, "view"),
        tables.activity_log(spark, folder, "pay"),
        fresh_path(spark, "label-report"),
    )
    return spark.read.parquet(path).select("entity", "log", "cutoff", "entity_id", "events")
