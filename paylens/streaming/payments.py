"""Live payment counters from the payment topic.

Messages are decoded with fixed rules: the shop is the text of the value before its
first comma, trimmed, and must be a decimal integer; the key is the user id.  Messages
whose shop does not decode go to a quarantine table.  Counters are update-mode
aggregations per shop whose state is kept in the checkpoint; every micro-batch appends the
new absolute totals, so a restart resumes from the checkpoint and a replayed batch changes
nothing.  City totals are added up from shop totals when they are read.  Counter state is
bounded by the number of shops, so it needs no watermark; lateness is ignored on purpose,
every message counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions import blank_to_null, parse_ts19, trim_ctl
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.topic import publish_files
from paylens.sources.versions import folders, is_complete, write_version
from paylens.streaming.sinks import JdbcCounterSink, TotalsSink

_INTEGER = r"^[+-]?[0-9]+$"


def _integer(text) -> F.Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def decode(messages: DataFrame) -> DataFrame:
    """Adds ``user_id``, ``shop_id`` (null when the value does not decode) and ``pay_time``."""
    head = trim_ctl(F.substring_index(F.col("msg_value"), ",", 1))
    second = trim_ctl(F.get(F.split(F.col("msg_value"), ","), 1))
    return messages.select(
        "*",
        _integer(trim_ctl(F.col("msg_key"))).alias("user_id"),
        _integer(head).alias("shop_id"),
        F.when(F.length(second) == 19, parse_ts19(second)).alias("pay_time"),
    )


def payments(messages: DataFrame) -> DataFrame:
    return decode(messages).where(F.col("shop_id").isNotNull()).select(
        "partition_id", "msg_offset", "user_id", "shop_id", "pay_time", "publish_time"
    )


def rejects(messages: DataFrame) -> DataFrame:
    return decode(messages).where(F.col("shop_id").isNull()).select(
        "partition_id", "msg_offset", "msg_key", "msg_value"
    )


def shop_counts(decoded: DataFrame) -> DataFrame:
    return (
        decoded.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.count(F.lit(1)).alias("trade_count"))
    )


def shop_cities(shops: DataFrame) -> DataFrame:
    """Shop-to-city lookup of a shop snapshot: trimmed city, shops without one left out."""
    return shops.select("shop_id", blank_to_null("city_name").alias("city_name")).where(
        F.col("city_name").isNotNull()
    )


def city_counts(shop_totals: DataFrame, cities: DataFrame) -> DataFrame:
    """Total per city of the totals per shop, with the time of the latest change."""
    return (
        shop_totals.join(cities, "shop_id")
        .groupBy("city_name")
        .agg(F.sum("trade_count").alias("trade_count"), F.max("update_time").alias("update_time"))
    )


def without_city(decoded: DataFrame, cities: DataFrame) -> DataFrame:
    """Messages that count for no city: ``shop_id`` is null where the value does not decode;
    any other shop is unknown or has no city."""
    return decoded.join(cities, "shop_id", "left_anti").select(
        "partition_id", "msg_offset", "msg_key", "msg_value", "shop_id"
    )


@dataclass
class CounterJob:
    queries: list[StreamingQuery]
    shop_sink: TotalsSink | JdbcCounterSink
    cities: DataFrame
    rejects_path: str

    def shop_totals(self) -> DataFrame:
        return self.shop_sink.read()

    def city_totals(self) -> DataFrame:
        return city_counts(self.shop_totals(), self.cities)

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def snapshot_shops(spark: SparkSession, shops: DataFrame, root: str) -> DataFrame:
    """Materialise the shop table once at start under ``root``; a restart reuses the
    first complete snapshot, and an incomplete one is left alone for a new folder."""
    done = (path for name in folders(spark, root, "run-") if is_complete(spark, path := f"{root}/{name}"))
    return spark.read.parquet(next(done, None) or write_version(shops.select("shop_id", "city_name"), root))


def start_counters(
    spark: SparkSession,
    messages: DataFrame,
    shops: DataFrame,
    root: str,
    trigger: dict | None = None,
    shop_sink: TotalsSink | JdbcCounterSink | None = None,
) -> CounterJob:
    """Start the counter job over a message stream.  ``root`` (shared storage) holds the
    checkpoints, the shop snapshot and the quarantine table, and by default the counter
    table (pass a database sink to keep it in a database instead).  ``trigger`` defaults to a
    micro-batch every five seconds."""
    trigger = trigger or {"processingTime": "5 seconds"}
    decoded = decode(messages)
    # The snapshot grows with the shop table, so it is not hinted for broadcast; Spark
    # broadcasts it only when its measured size is under the broadcast threshold.
    cities = shop_cities(snapshot_shops(spark, shops, f"{root}/shop_snapshots"))
    shop_sink = shop_sink or TotalsSink(spark, f"{root}/merchant_trade", "shop_id")
    qs = [
        without_city(decoded, cities)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/rejects")
        .trigger(**trigger)
        .start(f"{root}/rejects"),
        shop_counts(decoded)
        .writeStream.outputMode("update")
        .foreachBatch(shop_sink)
        .option("checkpointLocation", f"{root}/_checkpoints/merchant_trade")
        .trigger(**trigger)
        .start(),
    ]
    return CounterJob(qs, shop_sink, cities, f"{root}/rejects")


def decode_to_table(messages: DataFrame, root: str, rejected: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded payments (or the rejected messages) to a Parquet table at ``root``."""
    out = rejects(messages) if rejected else payments(messages)
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start(f"{root}/data")
    )


def publish_payments(pays: DataFrame) -> DataFrame:
    """Messages for the payment topic: key = user id, value = ``shop_id,pay_time`` with
    nulls as empty text.  ``seq`` is kept so messages of one user follow log order."""
    value = F.concat(
        F.coalesce(F.col("shop_id").cast("string"), F.lit("")),
        F.lit(","),
        F.coalesce(F.col("pay_time"), F.lit("")),
    )
    return pays.select("seq", F.col("user_id").cast("string").alias("msg_key"), value.alias("msg_value"))


# ---------------------------------------------------------------- the same results in SQL
# The final tables of the stream jobs in plain SQL over the message table.

_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_FIRST_FIELD = _TRIM.format(c="split_part(msg_value, ',', 1)")
_SHOP = (
    f"case when regexp_matches({_FIRST_FIELD}, '^[+-]?[0-9]+$') "
    f"then try_cast({_FIRST_FIELD} as bigint) end"
)
_USER = (
    f"case when regexp_matches({_TRIM.format(c='msg_key')}, '^[+-]?[0-9]+$') "
    f"then try_cast({_TRIM.format(c='msg_key')} as bigint) end"
)
_SECOND_FIELD = _TRIM.format(c="split_part(msg_value, ',', 2)")
_PAY_TIME = (
    f"case when length({_SECOND_FIELD}) = 19 "
    f"then try_strptime({_SECOND_FIELD}, '%Y-%m-%d %H:%M:%S') end"
)

STREAM_PAYMENTS_SQL = f"""
select partition_id, msg_offset, {_USER} as user_id, {_SHOP} as shop_id, {_PAY_TIME} as pay_time, publish_time
from pay_messages where {_SHOP} is not null
"""

STREAM_PAYMENT_REJECTS_SQL = f"""
select partition_id, msg_offset, msg_key, msg_value from pay_messages where {_SHOP} is null
"""

STREAM_SHOP_COUNTS_SQL = f"""
select {_SHOP} as shop_id, count(*) as trade_count from pay_messages where {_SHOP} is not null group by 1
"""

STREAM_CITY_COUNTS_SQL = f"""
select c.city_name, count(*) as trade_count
from pay_messages m
join (select shop_id, nullif({_TRIM.format(c='city_name')}, '') as city_name from shop_info) c
  on c.shop_id = {_SHOP}
where c.city_name is not null group by 1
"""

PUBLISH_PAYMENTS_SQL = """
select seq, cast(user_id as varchar) as msg_key,
       coalesce(cast(shop_id as varchar), '') || ',' || coalesce(pay_time, '') as msg_value
from user_pay
"""


def run_publish_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the payment log as message files and returns the messages in them."""
    path = fresh_path(spark, "published-payments")
    publish_files(publish_payments(tables.payments(spark, folder)), path)
    return spark.read.parquet(path).select(F.col("msg_offset").alias("seq"), "msg_key", "msg_value")
