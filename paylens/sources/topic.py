"""The payment topic: keyed messages with value ``shop_id,pay_time``.

``read_topic`` subscribes to a Kafka topic (it needs the Kafka connector on the
classpath); ``read_message_files`` reads the same message rows from Parquet files as a
stream, which is how the topic is replayed from an archive and how it is tested.  Both
return ``partition_id, msg_offset, msg_key, msg_value, publish_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("partition_id", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
        StructField("publish_time", TimestampType()),
    ]
)


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("publish_time"),
    )


def read_message_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write ``msg_key`` / ``msg_value`` rows to a Kafka topic (batch write).  All
    messages of a key go through one task in ``seq`` order, so the topic keeps log order
    per key."""
    (
        messages.repartition("msg_key")
        .sortWithinPartitions("msg_key", "seq")
        .select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_files(messages: DataFrame, path: str, partitions: int = 64) -> None:
    """Write ``seq, msg_key, msg_value`` rows as message files, an archive that
    ``read_message_files`` replays.  A key keeps to one partition, where offsets follow
    ``seq``, so log order per key is kept."""
    (
        messages.select(
            F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int").alias("partition_id"),
            F.col("seq").cast("long").alias("msg_offset"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("publish_time"),
        )
        .repartition("partition_id")
        .sortWithinPartitions("partition_id", "msg_offset")
        .write.parquet(path)
    )
