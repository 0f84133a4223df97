"""Cross-city alerts against plain SQL, in any order of arrival and across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.topic import read_message_files
from paylens.streaming import alerts
from paylens.streaming.payments import shop_cities
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("place", ["folder", "odd_folder"])
def test_alerts_over_a_table(spark, request, place):
    path, con = request.getfixturevalue(place), request.getfixturevalue(place.replace("folder", "duck"))
    messages = tables.read_table(spark, path, "pay_messages", tables.MESSAGE_COLUMNS)
    found = alerts.cross_city_pairs(alerts.located_payments(messages, shop_cities(tables.shops(spark, path))))
    assert_same_rows(found, con, alerts.CROSS_CITY_ALERTS_SQL)


def test_alerts_come_once_whatever_the_order(spark):
    """Made-up payments of one user; each file arrives as a batch of its own, newest first,
    and the job is started anew for each."""
    shops = spark.createDataFrame([(1, "A"), (2, " B"), (3, "A"), (4, " ")], "shop_id bigint, city_name string")
    rows = [
        ("1", "1,2016-10-25 10:00:00", "2016-10-25 10:00:01"),
        ("1", "2,2016-10-25 11:00:00", "2016-10-25 11:00:00"),  # an hour later: both ends count
        ("1", "3,2016-10-25 11:00:00", "2016-10-27 11:00:00"),  # same time, larger shop, late message
        ("1", "2,2016-10-25 11:00:00", "2016-10-28 11:00:00"),  # sent again
        ("1", "1,2016-10-25 12:00:01", "2016-10-25 12:00:02"),  # a second too late
        ("1", "4,2016-10-25 11:00:00", "2016-10-25 12:00:02"),  # no city
        ("1", "1,2016-10-25 11:30:00", "2016-10-28 11:30:01"),  # more than three days late
        ("1", "1,2016-10-25 11:30:00", "2016-10-25 11:29:59"),  # from the future
        ("2", "1,2016-10-25 11:00:00", "2016-10-25 12:00:02"),  # another user
        (None, "1,2016-10-25 11:00:00", "2016-10-25 12:00:02"),
    ]
    root = fresh_path(spark, "alerts-test")
    for i, (key, value, at) in reversed(list(enumerate(rows))):
        message = spark.range(1).select(
            F.lit(0).alias("partition_id"), F.lit(i).cast("long").alias("msg_offset"), F.lit(key).cast("string").alias("msg_key"),
            F.lit(value).alias("msg_value"), F.lit(at).cast("timestamp").alias("publish_time"),
        )
        message.write.parquet(f"{root}/in/{i}")
        if i % 3 == 0:
            stream = read_message_files(spark, f"{root}/in/*", 1)
            alerts.start_cross_city_alerts(spark, stream, shops, root, {"availableNow": True}).awaitTermination()
    got = sorted((r.first_shop, str(r.first_time)[11:], r.second_shop, str(r.second_time)[11:]) for r in spark.read.parquet(f"{root}/alerts").collect())
    assert got == [(1, "10:00:00", 2, "11:00:00"), (2, "11:00:00", 3, "11:00:00")]
