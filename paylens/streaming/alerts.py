"""Live fraud watch: payments by one user in two cities within an hour, a sign of a stolen
account.

The payment stream is joined with itself by user and time slot, so that a payment meets only
the same user's payments of its own and the neighbouring slot, however long that user's
history is.  A pair is reported in the batch that brings its second message.  Spark's file
sink commits every batch once, so a restart neither loses nor repeats an alert.

A message counts if its payment is at most three days older than the message.  A topic that
keeps its messages for a week can therefore deliver payment times up to ten days apart, in any
order; the watermark waits as long, and state older than that is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.streaming import payments as pay_stream

WINDOW_MINUTES = 60
MAX_DELAY_DAYS = 3  # from payment to message
RETENTION_DAYS = 7  # of the topic


def located_payments(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Payments that can be placed: ``user_id, shop_id, pay_time, city_name`` and ``paid_at``,
    the same moment as a UTC timestamp."""
    t = F.col("pay_time")
    second = F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    rows = pay_stream.payments(messages).withColumn("paid_at", F.timestamp_seconds(second))
    earliest = F.col("publish_time") - F.make_dt_interval(F.lit(MAX_DELAY_DAYS))
    return (
        rows.where(F.col("user_id").isNotNull() & F.col("paid_at").between(earliest, F.col("publish_time")))
        .select("user_id", "shop_id", "pay_time", "paid_at")
        .join(cities, "shop_id")
    )


def cross_city_pairs(payments: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Pairs of payments of one user in different cities, at most ``window_minutes`` apart, the
    earlier first and at equal times the smaller shop.  Equal payments count once.  Works on a
    stream and on a table alike."""
    once = (
        payments.withWatermark("paid_at", f"{MAX_DELAY_DAYS + RETENTION_DAYS} days")
        .dropDuplicates(["user_id", "shop_id", "paid_at"])
        .withColumn("slot", F.floor(F.unix_seconds("paid_at") / (window_minutes * 60)))
    )

    def side(name: str, slot) -> DataFrame:
        return once.select(
            F.col("user_id").alias(f"{name}_user"),
            F.col("shop_id").alias(f"{name}_shop"),
            F.col("pay_time").alias(f"{name}_time"),
            F.col("city_name").alias(f"{name}_city"),
            F.col("paid_at").alias(f"{name}_at"),
            slot.alias(f"{name}_slot"),
        )

    # The later payment lies in the slot of the earlier one or in the next.
    first = side("first", F.col("slot"))
    second = side("second", F.explode(F.array(F.col("slot"), F.col("slot") - 1)))
    found = first.join(
        second,
        F.expr(
            f"""first_user = second_user and first_slot = second_slot and first_city != second_city
            and second_at >= first_at and second_at <= first_at + interval {window_minutes} minutes
            and (second_at > first_at or second_shop > first_shop)"""
        ),
    )
    names = [f"{name}_{part}" for name in ("first", "second") for part in ("shop", "time", "city")]
    return found.select(F.col("first_user").alias("user_id"), *names)


def start_cross_city_alerts(
    spark: SparkSession,
    messages: DataFrame,
    shops: DataFrame,
    root: str,
    trigger: dict | None = None,
    window_minutes: int = WINDOW_MINUTES,
) -> StreamingQuery:
    """Append alerts to the Parquet table ``<root>/alerts``.  Cities come from a shop snapshot
    that is taken at the first start and kept under ``root``."""
    cities = pay_stream.shop_cities(pay_stream.snapshot_shops(spark, shops, f"{root}/shop_snapshots"))
    return (
        cross_city_pairs(located_payments(messages, cities), window_minutes)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start(f"{root}/alerts")
    )


# ---------------------------------------------------------------- the same result in SQL

CROSS_CITY_ALERTS_SQL = f"""
with paid as (
  select distinct m.user_id, m.shop_id, m.pay_time, c.city
  from ({pay_stream.STREAM_PAYMENTS_SQL}) m
  join (select shop_id, nullif(regexp_replace(city_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') as city
        from shop_info) c on c.shop_id = m.shop_id
  where m.user_id is not null and c.city is not null
    and epoch_us(m.pay_time) between epoch_us(m.publish_time) - 3 * 86400000000 and epoch_us(m.publish_time)
)
select a.user_id, a.shop_id as first_shop, a.pay_time as first_time, a.city as first_city,
       b.shop_id as second_shop, b.pay_time as second_time, b.city as second_city
from paid a join paid b on a.user_id = b.user_id and a.city != b.city
 and (b.pay_time > a.pay_time or (b.pay_time = a.pay_time and b.shop_id > a.shop_id))
 and b.pay_time <= a.pay_time + interval 60 minute
"""
