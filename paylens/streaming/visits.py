"""Live visitor counts per second from the visit stream.

A visitor counts once per second and member (or content item), so the stream only has to
drop what it has seen: each new (second, member, visitor) is appended to a Parquet table by
Spark's own file sink, which commits every micro-batch exactly once, and visitors are
counted when the table is read.  State holds one small row per combination and no sets, so a
busy second of the whole site is shared between tasks.  The watermark is set on the visit's
second with an allowed lateness of ten minutes: older rows leave the state, which bounds
it, and visits arriving later than that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.operators.traffic import memberships

ALLOWED_LATENESS = "10 minutes"


def _seconds(visits: DataFrame, lateness: str) -> DataFrame:
    # Seconds are cut down and the watermark itself counts as late, so it waits one more.
    return visits.withColumn("sec_ts", F.date_trunc("second", F.col("ts"))).withWatermark("sec_ts", f"{lateness} 1 second")


def _seen_once(rows: DataFrame, key: str) -> DataFrame:
    new = rows.select("sec_ts", key, "visitor_id").dropDuplicates(["sec_ts", key, "visitor_id"])
    return new.select(F.unix_seconds("sec_ts").alias("second"), key, "visitor_id")


def dimension_visitors(visits: DataFrame, dims: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """``(second, dime_id, visitor_id)``, each once, for the whole site (0) and all members."""
    v = _seconds(visits.select("ts", "visitor_id", "province", "country", "search_engine"), lateness)
    return _seen_once(memberships(v, dims).withColumn("dime_id", F.col("dime_id").cast("int")), "dime_id")


def content_visitors(visits: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """``(second, content_id, visitor_id)``, each once."""
    v = visits.where(F.col("content_id").isNotNull()).select("ts", "visitor_id", "content_id")
    return _seen_once(_seconds(v, lateness), "content_id")


def start_per_second_table(visitors: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of visitors to the per-second table at ``root``."""
    return (
        visitors.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start(f"{root}/visitors")
    )


def per_second_uv(spark: SparkSession, root: str, key: str) -> DataFrame:
    """``(second, <key>, uv)`` of the per-second table at ``root``; a filter on seconds reaches
    the scan."""
    return spark.read.parquet(f"{root}/visitors").groupBy("second", key).agg(F.count("*").alias("uv"))
