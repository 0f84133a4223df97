"""Sinks for running totals.  Each micro-batch carries absolute totals of the keys that it
changed.  Totals only rise, so the greatest one of each key is the current one: a replayed
or late batch changes nothing, and a stream that starts again from the beginning with a new
checkpoint takes over as soon as it has caught up."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources import jdbc, loads

TOTAL, STAMP = "trade_count", "update_time"


class TotalsSink:
    """Appends the totals of every batch to a table of loads; reading takes the greatest
    total per key and the time when it was first stored.  After every ``merge_after``
    batches the table is merged into one folder, which bounds what readers open."""

    def __init__(self, spark: SparkSession, root: str, key: str, merge_after: int = 100):
        self.spark, self.root, self.key, self.merge_after = spark, root, key, merge_after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # At most one small row per key: a few files hold them.
        rows = batch.select(self.key, TOTAL).repartition(4).withColumn(STAMP, F.current_timestamp())
        loads.add(rows, self.root)
        if loads.count(self.spark, self.root) > self.merge_after:
            loads.compact(self.read().repartition(4), self.root)

    def read(self) -> DataFrame:
        order = F.struct(F.col(TOTAL), -F.unix_micros(STAMP))
        rows = loads.read(self.spark, self.root)
        return rows.groupBy(self.key).agg(F.max(TOTAL).alias(TOTAL), F.max_by(STAMP, order).alias(STAMP))


class JdbcCounterSink:
    """Keyed counter table in a relational database.  Each micro-batch's absolute totals
    are written in parallel to a staging table and merged into the target with one
    statement in one transaction: insert new keys, raise the count and stamp the
    update time of existing ones.  A replayed or late batch changes nothing."""

    def __init__(self, spark: SparkSession, url: str, table: str, key: str, driver: str | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.key = key
        self.driver = driver
        # A staging table of this sink's own, replaced by every batch.
        self.staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"

    def _props(self) -> dict:
        return {"driver": self.driver} if self.driver else {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(self.key, TOTAL)
        counts.write.jdbc(self.url, self.staging, mode="overwrite", properties=self._props())
        merge = jdbc.raise_totals_sql(self.url, self.table, self.staging, self.key, TOTAL, STAMP)
        jdbc.execute(self.spark, self.url, [merge], self.driver)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self._props())
