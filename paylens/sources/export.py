"""JSON export: one object per row, null fields omitted (Spark's ``to_json`` default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import fresh_path
from paylens.sources import tables


def to_json_rows(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines files under ``path``."""
    to_json_rows(df).write.text(path)


def run_export_json(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "export-json")
    export_json(tables.shops(spark, folder), path)
    return spark.read.text(path).withColumnRenamed("value", "json")
