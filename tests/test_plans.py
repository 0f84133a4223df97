"""Plan shapes that matter at scale: pruned scans, pushed filters, per-task top-k and
aggregation before the shop join."""

from __future__ import annotations

from paylens.operators import history, traffic


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filters_push_to_the_scan(spark, folder):
    plan = _plan(history.run_history_enrich(spark, folder))
    assert "ReadSchema: struct<seq:bigint,user_id:bigint,shop_id:bigint,pay_time:string>" in plan


def test_lookups_are_broadcast(spark, folder):
    plan = _plan(traffic.run_dimension_breakdown(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_traffic_reports_read_the_visits_once(spark, folder):
    dims = traffic._dims(spark, folder)
    reports = [
        traffic.traffic_daily_rollup(traffic.tables.visits(spark, folder), dims),
        traffic.run_dimension_breakdown(spark, folder),
        traffic.run_heat_scale(spark, folder),
        traffic.run_region_geo_enrich(spark, folder),
        traffic.run_traffic_snapshots(spark, folder),
    ]
    for df in reports:
        scans = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "visit_id#" in line and "Relation" in line]
        assert len(scans) == 1
    assert "search_engine" not in _plan(reports[2]).partition("ReadSchema")[2].partition(">")[0]
