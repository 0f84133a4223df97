from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.operators import history as h
from paylens.plans import history_ingest as job
from paylens.session import fresh_path
from paylens.sources import loads, tables
from paylens.sources.versions import read_latest
from tests.conftest import assert_same_rows, rows_of_spark

CASES = [
    ("history_row_keys", h.run_history_row_keys, h.HISTORY_ROW_KEYS_SQL),
    ("history_enrich", h.run_history_enrich, h.HISTORY_ENRICH_SQL),
    ("history_last_per_day", h.run_history_last_per_day, h.HISTORY_LAST_PER_DAY_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_folder, odd_duck, name, run, sql):
    assert_same_rows(run(spark, odd_folder), odd_duck, sql)


def test_row_key_examples(spark):
    pays = spark.createDataFrame(
        [(1, 12, 1, "2016-10-24 09:00:00"), (2, 123456789, 1, "2016-10-31 20:00:00"), (3, 7, 1, None)],
        "seq bigint, user_id bigint, shop_id bigint, pay_time string",
    )
    got = {r.seq: r.row_key for r in h.history_row_keys(pays).collect()}
    assert got == {1: "0000001220161024", 2: "12345678920161031", 3: None}


def test_ingest_equals_last_per_day_and_reruns_are_idempotent(spark, odd_folder, odd_duck):
    shops, pays = tables.shops(spark, odd_folder), tables.payments(spark, odd_folder)
    root = fresh_path(spark, "history-test")
    out = job.ingest(spark, shops, pays, f"{root}/t", f"{root}/r")
    assert_same_rows(out, odd_duck, h.HISTORY_LAST_PER_DAY_SQL)
    again = job.ingest(spark, shops, pays, f"{root}/t", f"{root}/r")
    assert_same_rows(again, odd_duck, h.HISTORY_LAST_PER_DAY_SQL)
    rejects = read_latest(spark, f"{root}/r")
    assert rejects.count() + h.history_enrich(shops, pays).count() == pays.count()


@pytest.fixture(scope="module")
def loaded(spark, folder):
    """A history table of three loads, the last one repeated."""
    shops, pays = tables.shops(spark, folder), tables.payments(spark, folder)
    records = h.history_enrich(shops, pays)
    root = fresh_path(spark, "history-loads")
    a = records.where(F.col("pay_date") < F.lit("2016-09-01"))
    b = records.where(F.col("pay_date") >= F.lit("2016-08-01"))
    for load in (a, b, b):
        h.upsert_history(spark, root, load)
    return root


def test_loads_equal_one_and_compaction_bounds_folders(spark, duck, loaded):
    assert_same_rows(h.read_history(spark, loaded), duck, h.HISTORY_LAST_PER_DAY_SQL)
    assert loads.count(spark, loaded) == 3
    h.compact_history(spark, loaded)
    assert loads.count(spark, loaded) == 1
    assert_same_rows(h.read_history(spark, loaded), duck, h.HISTORY_LAST_PER_DAY_SQL)


def test_a_later_load_replaces_compacted_records(spark):
    root = fresh_path(spark, "history-later")
    record = lambda seq, city: (1, dt.date(2016, 10, 1), seq, 7, None, city, None, 3, "k")
    schema = "user_id long, pay_date date, seq long, shop_id long, pay_time timestamp_ntz, city_name string, cate_2_name string, per_pay int, row_key string"
    for n, city in enumerate("abc"):  # the last load wins, even with a smaller seq
        h.upsert_history(spark, root, spark.createDataFrame([record(10 - n, city), record(1, "old")], schema))
        if n == 1:
            h.compact_history(spark, root)
    assert [r.city_name for r in h.read_history(spark, root).collect()] == ["c"]
    assert loads.count(spark, root) == 2


def test_a_load_that_stops_midway_changes_nothing(spark):
    root = fresh_path(spark, "stopped")
    loads.add(spark.createDataFrame([(1, 1)], "k int, v int"), root)
    spark.createDataFrame([(1, 9), (2, 9)], "k int, v int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/loads/load=2")
    assert [tuple(r) for r in loads.latest(spark, root, ["k"]).collect()] == [(1, 1)]
    loads.add(spark.createDataFrame([(2, 3)], "k int, v int"), root)  # run again
    assert sorted(tuple(r) for r in loads.latest(spark, root, ["k"]).collect()) == [(1, 1), (2, 3)]
    with pytest.raises(FileNotFoundError):
        loads.read(spark, fresh_path(spark, "absent"))


def test_range_reaches_the_scan_of_every_load(spark, duck, loaded):
    h.upsert_history(spark, loaded, h.read_history(spark, loaded).where("false"))
    user = duck.execute("select user_id from user_pay group by 1 order by count(*) desc limit 1").fetchone()[0]
    got = h.history_range(spark, loaded, user, "2016.02.01", "20160430")
    days = [r.pay_date.isoformat() for r in got.collect()]
    assert days == sorted(days)
    want = duck.execute(
        f"select count(*) from ({h.HISTORY_LAST_PER_DAY_SQL}) where user_id = {user} "
        "and pay_date >= date '2016-02-01' and pay_date < date '2016-04-30'"
    ).fetchone()[0]
    assert len(days) == want > 0
    inclusive = h.history_range(spark, loaded, user, "2016-02-01", "2016-04-30", inclusive_end=True)
    assert inclusive.count() >= len(days)
    plan = got._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all(f"EqualTo(user_id,{user})" in s and "LessThan(pay_date,2016-04-30)" in s for s in scans)
    assert rows_of_spark(h.history_range(spark, loaded, user, "2016-04-30", "2016-04-30")) == []
