from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.operators import labels as lb
from tests.conftest import assert_same_rows

CASES = [
    ("events_after_cutoff", lb.run_events_after_cutoff, lb.EVENTS_AFTER_CUTOFF_SQL),
    ("user_activity_count", lb.run_user_activity_count, lb.USER_ACTIVITY_COUNT_SQL),
    ("shop_activity_count", lb.run_shop_activity_count, lb.SHOP_ACTIVITY_COUNT_SQL),
    ("activity_label_report", lb.run_activity_label_report, lb.ACTIVITY_LABEL_REPORT_SQL),
    ("activity_labels", lb.run_activity_labels, lb.ACTIVITY_LABELS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_folder, odd_duck, name, run, sql):
    assert_same_rows(run(spark, odd_folder), odd_duck, sql)


def _log(spark, rows, time_col):
    return spark.createDataFrame(
        [(i, u, s, t) for i, (u, s, t) in enumerate(rows)],
        f"seq bigint, user_id bigint, shop_id bigint, {time_col} string",
    ).withColumnRenamed(time_col, "event_time")


PAYS = [
    (1, 1, "2016-10-24 23:00:00"),
    (1, 1, "2016-10-25 18:00:00"),
    (1, 2, "2016-10-25 09:00:00"),
    (2, 1, "2016-10-25 12:00:00"),
    (2, 4, "2016-09-30 10:00:00"),
    (2, 3, "2016-07-31 08:00:00"),
    (123456789, 2, "2016-10-31 20:00:00"),
    (3, 99, "2016-10-30 11:00:00"),
    (5, None, None),
]
VIEWS = [
    (1, 1, "2016-10-25 08:00:00"),
    (1, 5, "2016-10-01 08:00:00"),
    (4, 5, "2016-08-01 00:00:00.0"),
]


def test_labels_on_boundary_dates(spark):
    out = lb.activity_labels(_log(spark, VIEWS, "view_time"), _log(spark, PAYS, "pay_time"))
    got = {
        (r.entity, r.entity_id): (r.view_7d, r.view_1m, r.view_3m, r.pay_7d, r.pay_1m, r.pay_3m)
        for r in out.collect()
    }
    assert got[("user", 1)] == (1, 2, 2, 2, 3, 3)
    assert got[("user", 2)] == (0, 0, 0, 1, 1, 2)
    assert got[("user", 3)][3:] == (1, 1, 1)
    assert got[("user", 123456789)][3:] == (1, 1, 1)
    assert got[("user", 4)] == (0, 0, 1, 0, 0, 0)
    assert ("user", 5) not in got
    assert all(k[1] is not None for k in got)


def test_report_counts_grow_as_cutoff_moves_back(spark, folder):
    out = lb.run_activity_label_report(spark, folder)
    by = {}
    for r in out.collect():
        by.setdefault((r.entity, r.log, r.entity_id), {})[str(r.cutoff)] = r.events
    for counts in by.values():
        seq = [counts.get(c, 0) for c in lb.REPORT_CUTOFFS]
        assert seq == sorted(seq)


def test_labels_scan_each_log_once(spark, folder):
    plan = lb.run_activity_labels(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("user_pay.parquet") == 1
    assert plan.count("user_view.parquet") == 1


def test_label_windows_nest(spark, folder):
    out = lb.run_activity_labels(spark, folder)
    bad = out.where(
        (F.col("view_7d") > F.col("view_1m"))
        | (F.col("view_1m") > F.col("view_3m"))
        | (F.col("pay_7d") > F.col("pay_1m"))
        | (F.col("pay_1m") > F.col("pay_3m"))
    )
    assert bad.count() == 0


def test_label_job_writes_what_the_transform_computes(spark, folder):
    from paylens.plans import label_job
    from tests.conftest import rows_of_spark

    written = label_job.run_activity_labels(spark, folder)
    direct = lb.run_activity_labels(spark, folder)
    assert sorted(rows_of_spark(written), key=str) == sorted(rows_of_spark(direct), key=str)
    report = label_job.run_activity_label_report(spark, folder)
    assert report.count() == lb.run_activity_label_report(spark, folder).count()
