from __future__ import annotations

import math

import pytest

from paylens.operators import traffic as t
from tests.conftest import assert_same_rows, rows_of_duck

CASES = [
    ("traffic_daily_rollup", lambda s, f: t.traffic_daily_rollup(t.tables.visits(s, f), t._dims(s, f)),
     t.TRAFFIC_DAILY_ROLLUP_SQL, False),
    ("daily_site_traffic", t.run_daily_site_traffic, t.DAILY_SITE_TRAFFIC_SQL, False),
    ("content_daily_rollup", t.run_content_daily_rollup, t.CONTENT_DAILY_ROLLUP_SQL, False),
    ("dimension_breakdown", t.run_dimension_breakdown, t.DIMENSION_BREAKDOWN_SQL, True),
    ("gender_breakdown", t.run_gender_breakdown, t.GENDER_BREAKDOWN_SQL, False),
    ("channel_breakdown", t.run_channel_breakdown, t.CHANNEL_BREAKDOWN_SQL, False),
    ("top_content", t.run_top_content, t.TOP_CONTENT_SQL, True),
    ("content_rank_labels", t.run_content_rank_labels, t.CONTENT_RANK_LABELS_SQL, False),
    ("series_extrema", t.run_series_extrema, t.SERIES_EXTREMA_SQL, False),
    ("share_of_total", t.run_share_of_total, t.SHARE_OF_TOTAL_SQL, False),
    ("heat_scale", t.run_heat_scale, t.HEAT_SCALE_SQL, False),
    ("region_geo_enrich", t.run_region_geo_enrich, t.REGION_GEO_ENRICH_SQL, False),
    ("dimension_alias", t.run_dimension_alias, t.DIMENSION_ALIAS_SQL, False),
    ("metric_series", t.run_metric_series, t.METRIC_SERIES_SQL, False),
    ("event_time_buckets", t.run_event_time_buckets, t.EVENT_TIME_BUCKETS_SQL, False),
    ("stream_start_time", t.run_stream_start_time, t.STREAM_START_TIME_SQL, False),
    ("region_uv_range", t.run_region_uv_range, t.REGION_UV_RANGE_SQL, False),
    ("top_content_range", t.run_top_content_range, t.TOP_CONTENT_RANGE_SQL, False),
]


@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_folder, odd_duck, name, run, sql, ordered):
    assert_same_rows(run(spark, odd_folder), odd_duck, sql, ordered)


def test_approx_visitors_within_five_percent(spark, folder, duck):
    got = {(r.dime_id, r.day.isoformat()): r.uv for r in t.run_approx_daily_visitors(spark, folder).collect()}
    exact = {(r[0], r[1]): r[3] for r in rows_of_duck(duck, t.TRAFFIC_DAILY_ROLLUP_SQL)}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= math.ceil(0.05 * e), (k, got[k], e)


def test_snapshots_match_single_second_queries(spark, folder):
    snaps = t.run_traffic_snapshots(spark, folder).orderBy("second").limit(40).collect()
    assert snaps
    v = t.tables.visits(spark, folder)
    dims = t._dims(spark, folder)
    dim_s = t.per_second_dimension_uv(v, dims).cache()
    con_s = t.per_second_content_uv(v).cache()
    detail = t._detail(spark, folder)
    for snap in snaps[:8]:
        area = t.region_uv_range(dim_s, dims, snap.second, snap.second).collect()
        want_area = sorted([(r.dime_id, r.name, r.uv) for r in area], key=lambda x: (-x[2], x[0]))
        assert [(a.dime_id, a.name, a.uv) for a in snap.area] == want_area
        content = t.top_content_range(con_s, detail, snap.second, snap.second).collect()
        want_content = sorted([(r.content_id, r.uv) for r in content], key=lambda x: (-x[1], x[0]))
        assert [(c.content_id, c.uv) for c in snap.content] == want_content
    assert all(s.area is not None and s.content is not None for s in snaps)


def test_clean_empty_table_start_time(spark, folder):
    v = t.tables.visits(spark, folder).limit(0)
    out = t.stream_start_time(t.per_second_dimension_uv(v, t._dims(spark, folder))).collect()
    assert out[0].start_second == 0
