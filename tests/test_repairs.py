"""Rows that must not get lost: restarted streams, visits just in
time; and exact rounding and trimming."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylens.functions import cents_half_up, is_blank, trim_ctl
from paylens.operators import history, labels, traffic
from paylens.plans import traffic_rollup
from paylens.session import fresh_path
from paylens.sources import tables, topic
from paylens.sources.versions import read_latest, write_version
from paylens.streaming import payments
from paylens.streaming import visits as vs
from paylens.streaming.sinks import TotalsSink


def test_a_new_checkpoint_takes_over_and_old_batches_change_nothing(spark):
    sink = TotalsSink(spark, fresh_path(spark, "restart"), "k")
    for batch, rows in enumerate([[(1, 10)], [(1, 20), (2, 5)]]):
        sink(spark.createDataFrame(rows, "k int, trade_count bigint"), batch)
    sink(spark.createDataFrame([(1, 12), (3, 50)], "k int, trade_count bigint"), 0)
    assert {r.k: r.trade_count for r in sink.read().collect()} == {1: 20, 2: 5, 3: 50}


def test_a_visit_just_in_time_counts(spark):
    root = fresh_path(spark, "in-time")
    schema = "ts timestamp, visitor_id bigint, content_id bigint"
    now = dt.datetime(2016, 10, 25, 12, tzinfo=dt.timezone.utc)
    # Made-up visits; the third comes 599.7 seconds behind the first.
    files = [[(now + dt.timedelta(seconds=0.7), 1, 5)], [(now, 9, 6)], [(now - dt.timedelta(seconds=599), 2, 5)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    vs.start_per_second_table(vs.content_visitors(stream), f"{root}/out", {"availableNow": True}).awaitTermination()
    assert vs.per_second_uv(spark, f"{root}/out", "content_id").agg(F.sum("uv")).first()[0] == 3


def test_rounding_and_trimming_are_exact(spark):
    row = spark.range(1).select(
        cents_half_up(F.lit(10_000), F.lit(2_000_001)).alias("low"),
        cents_half_up(F.lit(1), F.lit(200)).alias("half"),
        cents_half_up(F.lit(1), F.lit(0)).alias("none"),
        trim_ctl(F.lit(" a \u0085")).alias("trimmed"),
        is_blank(F.lit("\u2028")).alias("blank"),
    ).first()
    assert (row.low, row.half, row.none) == (Decimal("0.00"), Decimal("0.01"), None)
    assert row.trimmed == "a \u0085" and row.blank is False


def test_time_bounds_reach_the_scan(spark, folder):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(pay_time,2016-09-30)" in plan(labels.run_user_activity_count(spark, folder))
    assert "GreaterThanOrEqual(ts," in plan(traffic.run_region_uv_range(spark, folder))


def test_jobs_run_twice_and_keep_the_last_good_output(spark, folder):
    v, detail = tables.visits(spark, folder), tables.read_table(spark, folder, "content_detail")
    dims, root = tables.read_table(spark, folder, "common_dimension"), fresh_path(spark, "twice")
    first, second = (traffic_rollup.write_daily_tables(v, dims, detail, root) for _ in range(2))
    count = lambda paths: {name: spark.read.parquet(p).count() for name, p in paths.items()}
    assert count(first) == count(second)
    write_version(spark.range(5), f"{root}/x")
    spark.createDataFrame([], "id long").write.parquet(f"{root}/x/run-9/half")  # a run that never ended
    assert read_latest(spark, f"{root}/x").count() == 5


def test_published_messages_can_be_replayed_in_order(spark, folder):
    path = fresh_path(spark, "published")
    messages = payments.publish_payments(tables.payments(spark, folder))
    topic.publish_files(messages, path)
    stream = topic.read_message_files(spark, path)
    assert stream.isStreaming
    rows = spark.read.parquet(path)
    assert rows.count() == messages.count()
    assert rows.groupBy("msg_key").agg(F.countDistinct("partition_id").alias("n")).where("n > 1").isEmpty()


def test_last_per_day_is_a_hash_aggregate(spark, folder):
    plan = history.history_last_per_day(tables.shops(spark, folder), tables.payments(spark, folder))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in text and "SortAggregate" not in text
