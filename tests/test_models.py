"""Held-out accuracy of the label models on the largest test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paylens.operators import models, traffic
from paylens.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def big() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_gender_model_beats_majority(spark, big):
    pred = models.run_visitor_gender_model(spark, big)
    truth = (
        tables.visits(spark, big).where(F.col("gender_id").isNotNull())
        .groupBy("visitor_id").agg(F.max("gender_id").alias("truth"))
    )
    held = pred.join(truth, "visitor_id").where(models.held_out("visitor_id"))
    r = held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("gender_id") == F.col("truth")).cast("double")).alias("acc"),
        F.avg("truth").alias("ones"),
    ).first()
    assert r.n >= 100
    assert r.acc > max(r.ones, 1 - r.ones)
    unlabelled = tables.visits(spark, big).groupBy("visitor_id").agg(F.max("gender_id").alias("g")).where("g is null")
    assert unlabelled.join(pred, "visitor_id", "left_anti").count() == 0
    assert pred.groupBy("visitor_id").count().where("count > 1").count() == 0


def test_channel_model_beats_half_and_majority(spark, big):
    pred = models.run_content_channel_model(spark, big)
    detail = tables.read_table(spark, big, "content_detail")
    truth = detail.where(F.col("channel_id").isNotNull()).select("content_id", F.col("channel_id").alias("truth"))
    held = pred.join(truth, "content_id")
    n = held.count()
    acc = held.where(F.col("channel_id") == F.col("truth")).count() / n
    top = held.groupBy("truth").count().agg(F.max("count")).first()[0] / n
    assert n >= 100 and acc >= 0.5 and acc > top
    ids = {r.id for r in tables.read_table(spark, big, "common_channel").collect()}
    assert {r.channel_id for r in pred.select("channel_id").distinct().collect()} <= ids
    assert pred.count() == detail.where(F.col("channel_id").isNull() | models.held_out("content_id")).count()


def test_classified_traffic_covers_every_visit(spark, folder):
    out = {r.label_id: r for r in models.run_classified_gender_traffic(spark, folder).collect()}
    known = {r.label_id: r for r in traffic.run_gender_breakdown(spark, folder).collect()}
    visits = traffic.distinct_visits(tables.visits(spark, folder)).count()
    assert sum(r.pv for r in out.values()) == visits
    assert all(out[k].pv >= known[k].pv for k in known)


def test_gender_predictions_do_not_depend_on_row_order(spark, folder):
    v, detail, channels = tables.visits(spark, folder), *(tables.read_table(spark, folder, t) for t in ("content_detail", "common_channel"))
    shuffled = v.orderBy(F.xxhash64("visit_id", "ts")).repartition(5)
    first, second = ({r.visitor_id: r.gender_id for r in models.visitor_gender_model(x, detail, channels).collect()} for x in (v, shuffled))
    assert first == second
