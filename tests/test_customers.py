from __future__ import annotations

import datetime as dt

import pytest

from paylens.operators import customers as c
from paylens.operators import forecast
from paylens.plans import session_job
from paylens.sources import tables
from tests.conftest import assert_same_rows

CASES = [
    ("shop_monthly_customers", c.run_shop_monthly_customers, c.SHOP_MONTHLY_CUSTOMERS_SQL),
    ("user_profiles", c.run_user_profiles, c.USER_PROFILES_SQL),
    ("related_shops", c.run_related_shops, c.RELATED_SHOPS_SQL),
    ("payment_lead_views", c.run_payment_lead_views, c.PAYMENT_LEAD_VIEWS_SQL),
    ("visit_sessions", session_job.run_visit_sessions, session_job.VISIT_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_sql(spark, folder, duck, name, run, sql):
    assert_same_rows(run(spark, folder), duck, sql)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_sql_on_dirty_rows(spark, odd_folder, odd_duck, name, run, sql):
    assert_same_rows(run(spark, odd_folder), odd_duck, sql)


def test_related_shops_same_when_customers_are_split(spark, folder):
    pays = tables.payments(spark, folder)
    assert sorted(c.related_shops(pays, shops_per_part=2).collect()) == sorted(c.related_shops(pays).collect())


def test_latest_view_up_to_the_payment_leads(spark):
    views = spark.createDataFrame(
        [
            (1, 7, 5, "2016-01-01 10:00:00"),
            (2, 7, 5, "2016-01-01 11:00:00"),
            (3, 7, 5, "2016-01-01 11:00:00.0"),
            (4, 7, 5, "2016-01-01 12:00:01"),
            (5, 7, 6, "2016-01-01 11:30:00"),
            (6, 7, 5, "2016-02-30 11:00:00"),
        ],
        "seq long, user_id long, shop_id long, view_time string",
    )
    pays = spark.createDataFrame(
        [(1, 7, 5, "2016-01-01 12:00:00"), (2, 7, 5, "2016-01-01 09:59:59"), (3, 7, 6, "2016-01-01 11:30:00"), (4, 8, 5, "2016-01-02 00:00:00")],
        "seq long, user_id long, shop_id long, pay_time string",
    )
    found = sorted(tuple(r) for r in c.payment_lead_views(views, pays).collect())
    assert found == [(1, 7, 5, 3, 3600), (3, 7, 6, 5, 0)]


def test_sessions_split_after_the_gap_only(spark):
    at = lambda *hms: dt.datetime(2016, 1, 1, *hms)
    visits = spark.createDataFrame(
        [
            (1, 9, at(23, 20), None, "a", None),
            (2, 9, at(23, 50), 4, "b", 20),
            (2, 9, at(23, 50), 4, "b", 20),
            (3, 9, at(23, 50), 6, None, 30),
            (4, 9, dt.datetime(2016, 1, 2, 0, 20, 1), None, None, None),
        ],
        "visit_id long, visitor_id long, ts timestamp, dwell_seconds int, search_engine string, content_id long",
    )
    sessions = session_job.visit_sessions(visits)
    assert sorted(tuple(r)[3:] for r in sessions.collect()) == [(1, 0, None, None, None), (3, 10, "a", None, 30)]
    assert sorted(tuple(r) for r in session_job.daily_sessions(sessions).collect()) == [
        (dt.date(2016, 1, 1), 1, 0),
        (dt.date(2016, 1, 2), 1, 1),
    ]


def test_sessions_run_across_midnight(spark):
    """Made-up visits every 20 minutes for two days are one session; a day later comes another."""
    start = dt.datetime(2016, 1, 1)
    rows = [(i, 9, start + dt.timedelta(minutes=20 * i), 1, "a" if i == 0 else None, i) for i in range(144)]
    rows.append((200, 9, start + dt.timedelta(days=3), None, "b", None))
    visits = spark.createDataFrame(rows, "visit_id long, visitor_id long, ts timestamp, dwell_seconds int, search_engine string, content_id long")
    got = sorted(tuple(r)[3:] for r in session_job.visit_sessions(visits).collect())
    assert got == [(1, 0, "b", None, None), (144, 144, "a", 0, 143)]


def test_forecast_beats_the_mean_of_the_fortnight_before(spark, folder):
    start = dt.date(2016, 10, 18)
    found = forecast.run_shop_flow_forecast(spark, folder).toPandas()
    shops = tables.shops(spark, folder).select("shop_id").toPandas()["shop_id"]
    assert len(found) == 14 * len(shops) and (found["flow"] >= 0).all()
    pays = tables.payments(spark, folder).toPandas()
    pays["day"] = pays["pay_time"].str[:10]
    counts = pays.groupby(["shop_id", "day"]).size()
    days = lambda first: [str(first + dt.timedelta(days=i)) for i in range(14)]
    table = counts.unstack(fill_value=0).reindex(index=shops, fill_value=0)
    truth = table.reindex(columns=days(start), fill_value=0)
    before = table.reindex(columns=days(start - dt.timedelta(days=14)), fill_value=0).mean(axis=1)
    found["day"] = found["day"].astype(str)
    ours = found.pivot(index="shop_id", columns="day", values="flow").reindex(shops)
    error = lambda off: ((off**2).mean(axis=1) ** 0.5).mean()
    assert error(truth - ours) < error(truth.sub(before, axis=0))


def test_forecast_ignores_later_payments_and_covers_new_shops(spark):
    shops = spark.createDataFrame([(1,), (2,)], "shop_id long")
    rows = [(i, 1, 1, f"{dt.date(2016, 10, 17) - dt.timedelta(days=i % 168)} 10:00:00") for i in range(336)]
    later = [(1000 + i, 1, 2, "2016-10-18 00:00:00") for i in range(50)]
    pays = spark.createDataFrame(rows + later, "seq long, user_id long, shop_id long, pay_time string")
    found = forecast.shop_flow_forecast(shops, pays).collect()
    assert {(r["shop_id"], round(r["flow"], 9)) for r in found} == {(1, 2.0), (2, 0.0)}
    assert len(found) == 28
