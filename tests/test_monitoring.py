from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.operators import monitoring as m
from tests.conftest import assert_same_rows

CASES = [
    ("log_quality_report", m.run_log_quality_report, m.LOG_QUALITY_REPORT_SQL),
    ("shop_flow_alerts", m.run_shop_flow_alerts, m.SHOP_FLOW_ALERTS_SQL),
    ("visitor_households", m.run_visitor_households, m.VISITOR_HOUSEHOLDS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_folder, odd_duck, name, run, sql):
    assert_same_rows(run(spark, odd_folder), odd_duck, sql)


def test_a_closed_day_and_a_rush_are_reported(spark):
    start = dt.date(2016, 8, 1)
    flow = lambda i: {60: 0, 70: 40}.get(i, 5 + i % 2)
    rows = [(7, (start + dt.timedelta(days=i)).isoformat() + " 10:00:00") for i in range(80) for _ in range(flow(i))]
    got = m.shop_flow_alerts(spark.createDataFrame(rows, "shop_id long, pay_time string"), "2016-10-19").collect()
    assert [(r.day - start).days for r in sorted(got, key=lambda r: r.day)] == [60, 70]


def test_households_follow_chains_but_not_public_addresses(spark):
    chain = [(i, f"10.0.0.{i // 2}") for i in range(1, 40)] + [(i + 1, f"10.0.0.{i // 2}") for i in range(1, 40, 2)]
    public = [(i, "1.1.1.1") for i in range(0, 400, 10)] + [(i, ip) for i in (500, 501) for ip in (None, "", " \t")]
    visits = spark.createDataFrame(chain + public, "visitor_id long, ip string")
    got = {r.visitor_id: (r.household_id, r.household_size) for r in m.visitor_households(visits).collect()}
    assert all(got[i] == (1, 40) for i in range(1, 41))
    assert got[0] == (0, 1) and got[390] == (390, 1) and got[500] == (500, 1) and got[501] == (501, 1)


def test_faulty_rows_are_named(spark):
    rows = [(1, 5, 7, "2016-10-02 09:00:00"), (2, 5, 7, "2016-10-02 09:00:00"), (3, 5, None, "2016-10-01"), (4, 5, 9, None), (5, 5, 9, None)]
    log = spark.createDataFrame(rows, "seq long, user_id long, shop_id long, event_time string")
    shops = spark.createDataFrame([(7,)], "shop_id long")
    got = {r.seq: [f for f in m.FAULTS if r[f]] for r in m.log_faults(log, shops, "pay").collect()}
    assert got == {1: [], 2: ["repeated"], 3: ["no_shop", "late"], 4: ["unknown_shop"], 5: ["unknown_shop", "repeated"]}
    assert m.log_quality_report(m.log_faults(log, shops, "pay")).agg(F.sum("log_rows")).first()[0] == 5
