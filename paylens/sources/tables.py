"""Parquet tables of a data folder.

Every table lives in ``<folder>/<name>.parquet``.  Readers select only the columns a job
needs, so the Parquet scan prunes the rest and filters reach the scan as pushed
predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_COLUMNS = [
    "shop_id",
    "city_name",
    "location_id",
    "per_pay",
    "score",
    "comment_cnt",
    "shop_level",
    "cate_1_name",
    "cate_2_name",
    "cate_3_name",
]
PAY_COLUMNS = ["seq", "user_id", "shop_id", "pay_time"]
VIEW_COLUMNS = ["seq", "user_id", "shop_id", "view_time"]
MESSAGE_COLUMNS = ["partition_id", "msg_offset", "msg_key", "msg_value", "publish_time"]
VISIT_COLUMNS = [
    "visit_id",
    "ts",
    "visitor_id",
    "ip",
    "content_id",
    "dwell_seconds",
    "province",
    "country",
    "search_engine",
    "gender_id",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def shops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_info", SHOP_COLUMNS)


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_pay", PAY_COLUMNS)


def views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_view", VIEW_COLUMNS)


def visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visits", VISIT_COLUMNS)


def activity_log(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """The view log (``log='view'``) or payment log (``'pay'``) with its time column
    renamed to ``event_time``."""
    if log == "view":
        return views(spark, folder).withColumnRenamed("view_time", "event_time")
    if log == "pay":
        return payments(spark, folder).withColumnRenamed("pay_time", "event_time")
    raise ValueError(f"log must be 'view' or 'pay', not {log!r}")
