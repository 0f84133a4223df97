"""Return scores and content recommendations: quality on what really happened, and rules on
small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from paylens.operators import recommendations, winback
from paylens.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def big() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_return_scores_beat_the_true_share(spark, big):
    scores = winback.run_customer_return_scores(spark, big)
    day = F.substring("pay_time", 1, 10)
    pays = tables.payments(spark, big)
    came = pays.where((day >= "2016-10-01") & (day < "2016-11-01")).select("user_id", F.lit(1).alias("came")).distinct()
    p = F.least(F.greatest("return_probability", F.lit(0.001)), F.lit(0.999))
    r = (
        scores.join(came, "user_id", "left")
        .agg(F.count("*").alias("n"), F.avg(-F.log(F.when(F.col("came") == 1, p).otherwise(1 - p))).alias("loss"), F.count("came").alias("came"))
        .first()
    )
    share = r.came / r.n
    print("return scores:", r.loss, "constant:", -share * math.log(share) - (1 - share) * math.log(1 - share))
    assert r.n == pays.where(day < "2016-10-01").select("user_id").distinct().count()
    assert r.loss < -share * math.log(share) - (1 - share) * math.log(1 - share)


def test_return_scores_of_few_or_no_customers(spark):
    pay, view = "seq long, user_id long, shop_id long, pay_time string", "seq long, user_id long, shop_id long, view_time string"
    start = dt.date(2016, 10, 1)
    rows = [(1, 7, None, "2016-09-30 23:59:59"), (2, 8, 1, "2016-10-01 00:00:00"), (3, 9, 1, None), (4, 9, 1, "2016-9-1")]
    for data, expected in ((rows, {7: 0.5}), ([], {})):
        months = winback.customer_months(spark.createDataFrame(data, pay), spark.createDataFrame([], view), start)
        assert {r.user_id: r.return_probability for r in winback.return_scores(months, start).collect()} == expected


def test_recommendations_beat_the_most_read_items(spark, big):
    got = recommendations.run_content_recommendations(spark, big)
    visits = tables.visits(spark, big).where("content_id is not null")
    later = visits.where("ts >= timestamp'2016-10-25 00:00:00+00:00'").select("visitor_id", "content_id").distinct()
    seen = recommendations.seen_items(tables.visits(spark, big), "2016-10-25 00:00:00")
    items = tables.read_table(spark, big, "content_detail", ["content_id"])
    # Without genders every visitor has the same taste, which leaves the most read items.
    plain = recommendations.recommend(seen.withColumn("gender_id", F.lit(None).cast("int")), items)
    hits, plain_hits = (x.join(later, ["visitor_id", "content_id"]).count() for x in (got, plain))
    print("recommendations opened:", hits, "most read:", plain_hits)
    assert hits > plain_hits
    assert got.join(seen, ["visitor_id", "content_id"], "left_semi").count() == 0
    shape = got.groupBy("visitor_id").agg(F.count("*").alias("n"), F.max("position").alias("last"), F.countDistinct("content_id").alias("items"))
    assert shape.where("n = 10 and last = 10 and items = 10").count() == seen.select("visitor_id").distinct().count()


def test_recommendations_rules(spark):
    """Visitor 1 has seen all but one listed item, 2 only a page without an item, 3 an item that
    is not listed; visits are delivered twice and one comes too late."""
    at, late = dt.datetime(2016, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2016, 10, 25, tzinfo=dt.timezone.utc)
    rows = [(at, 1, 10, 1), (at, 1, 11, 1), (at, 2, None, None), (at, 3, 99, 0), (late, 4, 10, None), (late, 2, 12, None)] * 2
    visits = spark.createDataFrame(rows, "ts timestamp, visitor_id long, content_id long, gender_id int")
    items = spark.createDataFrame([(10,), (11,), (12,)], "content_id long")
    seen = recommendations.seen_items(visits, "2016-10-25 00:00:00")
    got = {(r.visitor_id, r.position): r.content_id for r in recommendations.recommend(seen, items, 2).collect()}
    assert got == {(1, 1): 12, (2, 1): 10, (2, 2): 11, (3, 1): 10, (3, 2): 11}
    assert recommendations.recommend(seen.limit(0), items).count() == 0
