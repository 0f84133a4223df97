"""Large logs: tasks that read them must not collect their rows in an aggregate, as almost every
row has a key of its own; rows are shuffled first and aggregated in the shares of the shuffle."""

import datetime as dt

from paylens import session
from paylens.operators import history, monitoring, winback
from paylens.plans import history_ingest

PAY = "seq long, user_id long, shop_id long, pay_time string"
VIEW = "seq long, user_id long, shop_id long, view_time string"
SHOP = "shop_id long, city_name string, cate_2_name string, per_pay int"


def _before_shuffle(df, key):
    """The part of the plan that runs before rows are dealt out by ``key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"Exchange hashpartitioning({key}#") == 1
    return plan.split(f"Exchange hashpartitioning({key}#")[1]


def test_history_is_shuffled_once_before_it_is_aggregated(spark):
    pays = spark.createDataFrame([(1, 1, 1, "2016-01-01 10:00:00"), (2, 1, 1, "2016-01-01 09:00:00")], PAY)
    shops = spark.createDataFrame([(1, "a", "b", 2)], SHOP)
    loaded = history.last_per_day(history.history_enrich(shops, pays))
    for df in (history.history_last_per_day(shops, pays), loaded):
        assert "Aggregate" not in _before_shuffle(df, "user_id")
        assert [(r.seq, r.row_key) for r in df.collect()] == [(2, "0000000120160101")]


def test_customers_are_shuffled_once_before_they_are_aggregated(spark):
    pays = spark.createDataFrame([(1, 1, 1, "2016-01-01 10:00:00")], PAY)
    months = winback.customer_months(pays, spark.createDataFrame([], VIEW), dt.date(2016, 10, 1))
    assert "Aggregate" not in _before_shuffle(months, "user_id")


def test_repeated_log_rows_are_found_in_one_shuffle(spark):
    log = spark.createDataFrame([(1, 1, None, None), (2, 1, None, None), (3, 2, None, None)], PAY.replace("pay_time", "event_time"))
    faults = monitoring.log_faults(log, spark.createDataFrame([(1,)], "shop_id long"), "pay")
    _before_shuffle(faults, "user_id")
    assert {r.seq: r.repeated for r in faults.collect()} == {1: False, 2: True, 3: False}


def test_longer_logs_are_dealt_out_in_more_shares(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_SHARE", 10)
    pays = spark.range(200).selectExpr("id as seq", "id as user_id", "1L as shop_id", "'2016-01-01 10:00:00' as pay_time")
    shops = spark.range(1, 2).selectExpr("id as shop_id", "'a' as city_name", "'b' as cate_2_name", "2 as per_pay")
    plan = history.history_last_per_day(shops, pays)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan
    root = session.fresh_path(spark, "history-shares")
    table = history_ingest.ingest(spark, shops, pays, f"{root}/t", f"{root}/r")
    assert table.count() == 200 and len(table.inputFiles()) > 8  # the session's shuffle partitions
    history.compact_history(spark, f"{root}/t")
    assert len(history.read_history(spark, f"{root}/t").inputFiles()) > 8
    assert [r.seq for r in history.history_range(spark, f"{root}/t", 7, "2016-01-01", "2016-01-02").collect()] == [7]
