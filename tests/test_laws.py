"""Laws that tie the reports together."""

from __future__ import annotations

from pyspark.sql import functions as F
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.topic import read_message_files
from paylens.streaming import payments as ps


def test_stream_counts_do_not_depend_on_batching(spark, folder):
    msgs = tables.read_table(spark, folder, "pay_messages", tables.MESSAGE_COLUMNS)
    batch = {r.shop_id: r.trade_count for r in ps.shop_counts(ps.decode(msgs)).collect()}
    shops = tables.shops(spark, folder)
    for files in (1, 5):
        root = fresh_path(spark, f"split-{files}")
        msgs.repartition(files).write.parquet(f"{root}/in")
        job = ps.start_counters(
            spark, read_message_files(spark, f"{root}/in", 1), shops, f"{root}/job", {"availableNow": True}
        )
        job.await_all()
        assert {r.shop_id: r.trade_count for r in job.shop_sink.read().collect()} == batch
        rejects = spark.read.parquet(job.rejects_path).where("shop_id is null").count()
        decoded = ps.payments(msgs).count()
        assert rejects + decoded == msgs.count()
