"""Forecast of every shop's daily customer flow, its number of payments.

A shop's level is the mean of two estimates: its own recent payments a day, and its payments
over a longer span, raised by the growth of all shops together.  The first follows shops
that change, the second is steadier for shops with few payments.  Weekday factors come from
all shops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import date_prefix
from paylens.functions.columns import parse_date_text
from paylens.sources import tables

LONG_DAYS, WEEKDAY_DAYS, RECENT_DAYS = 168, 56, 28  # whole weeks before the first day forecast


def _weekday_factors(flow: dict[dt.date, int], start: dt.date) -> list[float]:
    """Flow of each weekday, Monday first, relative to the mean day; 1 without payments."""
    sums = [0] * 7
    for back in range(1, WEEKDAY_DAYS + 1):
        day = start - dt.timedelta(days=back)
        sums[day.weekday()] += flow.get(day, 0)
    return [7 * s / sum(sums) if sum(sums) else 1.0 for s in sums]


def shop_flow_forecast(shops: DataFrame, pays: DataFrame, start: str = "2016-10-18", days: int = 14) -> DataFrame:
    """``(shop_id, day, flow)`` for every shop and each of ``days`` days from ``start`` on.
    Only payments dated before ``start`` are read; shops without any get 0."""
    first = parse_date_text(start)
    day = date_prefix("pay_time")
    # The bounds on the text reach the scan; the date decides.
    past = (
        pays.where((F.col("pay_time") >= str(first - dt.timedelta(days=LONG_DAYS))) & (F.col("pay_time") < str(first)))
        .where(F.col("shop_id").isNotNull())
        .select("shop_id", day.alias("day"))
        .where(F.col("day").isNotNull())
    )
    flow = {r["day"]: r["count"] for r in past.groupBy("day").count().collect()}  # one row a day
    recent_from = first - dt.timedelta(days=RECENT_DAYS)
    recent, total = sum(n for d, n in flow.items() if d >= recent_from), sum(flow.values())
    growth = recent / RECENT_DAYS / (total / LONG_DAYS) if total else 1.0
    level = F.col("recent") / RECENT_DAYS / 2 + F.col("total") / LONG_DAYS * growth / 2
    levels = (
        past.groupBy("shop_id")
        .agg(F.count_if(F.col("day") >= F.lit(recent_from)).alias("recent"), F.count(F.lit(1)).alias("total"))
        .select("shop_id", level.alias("level"))
    )
    weekday = _weekday_factors(flow, first)
    ahead = [first + dt.timedelta(days=i) for i in range(days)]
    each = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(weekday[d.weekday()]).alias("factor")) for d in ahead])
    return (
        shops.select("shop_id")
        .distinct()
        .join(levels, "shop_id", "left")
        .select("shop_id", F.coalesce("level", F.lit(0.0)).alias("level"), F.inline(each))
        .select("shop_id", "day", (F.col("level") * F.col("factor")).alias("flow"))
    )


def run_shop_flow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return shop_flow_forecast(tables.shops(spark, folder), tables.payments(spark, folder))
