from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paylens.functions import blank_to_null, cents_half_up, date_prefix, is_blank, parse_ts19, utc_day


def test_time_and_date_parsing_is_strict_and_zone_free(spark):
    rows = [
        ("2016-10-03 23:32:17.0",),
        ("2016-02-30 10:00:00",),
        ("2016-10-03 25:00:00",),
        ("2016-10-03T23:32:17",),
        ("2016-1-03 23:32:17",),
        (None,),
        ("2016-03-13 02:30:00",),
    ]
    df = spark.createDataFrame(rows, "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_ts19("t").alias("p"), date_prefix("t").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.p for r in got] == [
        dt.datetime(2016, 10, 3, 23, 32, 17), None, None, None, None, None, dt.datetime(2016, 3, 13, 2, 30)
    ]
    assert [r.d for r in got] == [
        dt.date(2016, 10, 3), None, dt.date(2016, 10, 3), dt.date(2016, 10, 3), None, None, dt.date(2016, 3, 13)
    ]


def test_trimming_and_blanks(spark):
    # Made-up names with stray spaces, tabs and a non-breaking space (kept: above U+0020).
    df = spark.createDataFrame([(" 北京 ",), ("\t上海",), ("  ",), (None,), (" x",)], "s string")
    got = df.select(blank_to_null("s").alias("t"), is_blank("s").alias("b")).collect()
    assert [r.t for r in got] == ["北京", "上海", None, None, " x"]
    assert [r.b for r in got] == [False, False, True, True, False]


def test_half_up_cents(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (3, 8), (5, 0), (10**12, 3)], "n bigint, d bigint")
    got = [r.c for r in df.select(cents_half_up("n", "d").alias("c")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.13"), Decimal("0.38"), None, Decimal("333333333333.33")]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2016, 10, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(utc_day("ts")).first()[0] == dt.date(2016, 10, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
