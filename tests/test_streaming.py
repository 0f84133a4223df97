"""Stream jobs against batch twins: restarts, replays and late visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylens.session import fresh_path
from paylens.sources.topic import MESSAGE_SCHEMA, read_message_files
from paylens.streaming import payments as ps
from paylens.streaming import visits as vs
from paylens.sources import loads
from paylens.streaming.sinks import TotalsSink

T0 = dt.datetime(2016, 10, 25, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    return spark.createDataFrame(
        [(0, i, k, v, T0 + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(rows)], MESSAGE_SCHEMA
    )


# Made-up payment messages for the test, including malformed values.
FIRST = [("1", "7,2016-10-25 10:00:00"), (" 2 ", " 8 ,2016-10-25 10:00:01"), ("3", "abc,2016-10-25"), ("4", "")]
SECOND = [("1", "7,2016-10-25 10:00:00"), (None, "9"), ("5", "7, "), ("6", "8,2016-10-25 10:00:02,x"), ("7", None)]


def test_decode_rules(spark):
    out = {r.msg_offset: r for r in ps.decode(_messages(spark, FIRST + SECOND)).collect()}
    assert out[1].user_id == 2 and out[1].shop_id == 8
    assert out[0].pay_time == dt.datetime(2016, 10, 25, 10, 0, 0)
    assert out[2].shop_id is None and out[3].shop_id is None and out[8].shop_id is None
    assert out[5].shop_id == 9 and out[5].pay_time is None and out[5].user_id is None
    assert out[6].pay_time is None and out[7].shop_id == 8


def test_counters_survive_restart_and_replay(spark):
    root = fresh_path(spark, "counters-test")
    shops = spark.createDataFrame([(7, "北京 "), (8, "\t上海"), (10, None)], "shop_id bigint, city_name string")
    _messages(spark, FIRST).write.parquet(f"{root}/in/part-1")
    once = {"availableNow": True}
    job = ps.start_counters(spark, read_message_files(spark, f"{root}/in/*", 1), shops, f"{root}/job", once)
    job.await_all()
    first = {r.shop_id: r.trade_count for r in job.shop_totals().collect()}
    assert first == {7: 1, 8: 1}
    _messages(spark, SECOND).withColumn("msg_offset", F.col("msg_offset") + 100).write.parquet(f"{root}/in/part-2")
    job = ps.start_counters(spark, read_message_files(spark, f"{root}/in/*", 1), shops, f"{root}/job", once)
    job.await_all()
    shops_now = {r.shop_id: r.trade_count for r in job.shop_totals().collect()}
    assert shops_now == {7: 3, 8: 2, 9: 1}
    cities = {r.city_name: r.trade_count for r in job.city_totals().collect()}
    assert cities == {"北京": 3, "上海": 2}
    before = job.shop_totals().collect()
    replay = spark.createDataFrame([(7, 3)], "shop_id bigint, trade_count bigint")
    job.shop_sink(replay, 0)
    assert sorted(job.shop_totals().collect()) == sorted(before)
    rejects = [r.shop_id for r in spark.read.parquet(job.rejects_path).collect()]
    assert len(rejects) == 4 and rejects.count(None) == 3 and rejects.count(9) == 1


def test_visit_counts_drop_only_late_visits(spark):
    root = fresh_path(spark, "visits-test")
    schema = "visit_id bigint, ts timestamp, visitor_id bigint, content_id bigint"
    base = T0
    # Made-up visits in visit_id order; the last file holds one visit 30 minutes late.
    batches = [
        [(1, base, 100, 5), (2, base, 101, 5), (2, base, 101, 5), (3, base + dt.timedelta(seconds=1), 100, 5)],
        [(4, base + dt.timedelta(hours=1), 102, 6), (5, base + dt.timedelta(hours=1), 102, 6)],
        [(6, base + dt.timedelta(minutes=30), 103, 6), (7, base + dt.timedelta(hours=1, seconds=1), 104, 6)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/b{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    vs.start_per_second_table(vs.content_visitors(stream), f"{root}/out", {"availableNow": True}).awaitTermination()
    got = {(r.second, r.content_id): r.uv for r in vs.per_second_uv(spark, f"{root}/out", "content_id").collect()}
    s0 = int(base.timestamp())
    assert got[(s0, 5)] == 2
    assert got[(s0 + 1, 5)] == 1
    assert got[(s0 + 3600, 6)] == 1
    assert got[(s0 + 3601, 6)] == 1
    assert (s0 + 1800, 6) not in got or got[(s0 + 1800, 6)] == 1


def test_totals_keep_untouched_keys_and_folders_stay_bounded(spark):
    root = fresh_path(spark, "sink-test")
    sink = TotalsSink(spark, root, "k", merge_after=3)
    for n in range(9):
        sink(spark.createDataFrame([(2, 20 + n), (3 + n, 30)], "k int, trade_count bigint"), n)
        assert loads.count(spark, root) <= 3
    assert {r.k: r.trade_count for r in sink.read().collect()} == {2: 28} | {3 + n: 30 for n in range(9)}
