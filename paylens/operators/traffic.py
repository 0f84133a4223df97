"""Web-traffic reports: page views (pv), distinct visitors (uv), visiting IPs (ip) and
dwell time, per day, per dimension member, per content item and per label.

The visit log is delivered at least once, so visits are first reduced to one row per
``visit_id`` (a shuffle on a near-unique key, free of skew).  A visit then belongs to
the site total (``dime_id`` 0) and to the province, country and search-engine members
of ``common_dimension`` whose value equals its trimmed field.  Equal visits are combined
before each becomes several rows, and only the wanted types are looked up.

Daily tables hold exact distinct counts.  Reports sum them over days, so a visitor seen
on two days counts twice; the daily tables keep the exact distinct counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import blank_to_null, cut_text, trim_ctl, utc_day, utc_epoch_second
from paylens.session import deal_out, fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version

MEMBER_TYPES = (("province", "province"), ("country", "country"), ("Search-engine", "search_engine"))
ALL_TYPES = ("total", *(t for t, _ in MEMBER_TYPES))
HOME_COUNTRY = "中国"  # China: the home country, left out of the map's colour scale
# Default second range of the live-traffic queries: the whole of October 2016 (UTC).
OCTOBER_2016 = (1475280000, 1477958399)


def distinct_visits(visits: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per visit: repeated deliveries of a visit_id are identical copies, so a
    ``distinct`` over the columns a report needs removes them.  It plans as a hash
    aggregate on those columns (no sort), partially applied in every task.  A table
    without ``visit_id`` holds every visit once already."""
    cols = columns or visits.columns
    if "visit_id" not in visits.columns:
        return visits.select(*cols)
    if "visit_id" not in cols:
        cols = ["visit_id", *cols]
    return visits.select(*cols).distinct()


def memberships(visits: DataFrame, dims: DataFrame, types: Sequence[str] = ALL_TYPES, items: bool = False) -> DataFrame:
    """Each visit once for the site total (dime_id 0) and once per matching member, as far as
    ``types`` names them; with ``items`` also once for its content item, whose id is then in
    ``item_id`` while ``dime_id`` is null.  One pass, no union of copies of the input."""
    no_item = F.lit(None).cast("long").alias("item_id")
    columns = {"total": F.lit(None).cast("string")} | {t: trim_ctl(c) for t, c in MEMBER_TYPES}
    fields = [F.struct(F.lit(t).alias("type"), columns[t].alias("value"), no_item) for t in types]
    if items:
        fields.append(F.struct(F.lit("item").alias("type"), columns["total"].alias("value"), F.col("content_id").alias("item_id")))
    members = dims.where(F.col("type").isin(list(types))).select("type", "value", F.col("id").alias("member_id"))
    rows = (
        visits.select("*", F.inline(F.array(*fields)))
        .join(members, ["type", "value"], "left")
        .withColumn("dime_id", F.when(F.col("type") == "total", 0).otherwise(F.col("member_id")))
        .where(F.col("dime_id").isNotNull() | F.col("item_id").isNotNull())
        .drop("type", "value", "member_id")
    )
    return rows if items else rows.drop("item_id")


def _traffic_aggs(with_time: bool = False) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("pv"),
        F.countDistinct("visitor_id").alias("uv"),
        F.countDistinct("ip").alias("ip"),
    ]
    if with_time:
        aggs.append(F.coalesce(F.sum("dwell_seconds"), F.lit(0)).cast("long").alias("time"))
    return aggs


def traffic_daily_rollup(visits: DataFrame, dims: DataFrame, types: Sequence[str] = ALL_TYPES) -> DataFrame:
    """``dime_id, day, pv, uv, ip, time`` per UTC day for the members of ``types``, by default
    the site total and every member.  All visits of one visitor from one address and region
    on one day are one row before they are looked up."""
    fields = [c for t, c in MEMBER_TYPES if t in types]
    alike = (
        distinct_visits(visits, ["ts", "visitor_id", "ip", *fields, "dwell_seconds"])
        .groupBy(utc_day("ts").alias("day"), "visitor_id", "ip", *fields)
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("dwell_seconds").alias("dwell_seconds"))
    )
    return (
        memberships(alike, dims, types)
        .transform(deal_out, "dime_id", "day", "visitor_id", "ip")  # a task would hold every member of its visits
        .groupBy("dime_id", "day")
        .agg(
            F.sum("visits").alias("pv"),
            F.countDistinct("visitor_id").alias("uv"),
            F.countDistinct("ip").alias("ip"),
            F.coalesce(F.sum("dwell_seconds"), F.lit(0)).alias("time"),
        )
        .select(F.col("dime_id").cast("int"), "day", "pv", "uv", "ip", "time")
    )


def daily_site_traffic(visits: DataFrame) -> DataFrame:
    return (
        distinct_visits(visits, ["ts", "visitor_id", "ip", "dwell_seconds"])
        .withColumn("day", utc_day("ts"))
        .groupBy("day")
        .agg(*_traffic_aggs(with_time=True))
    )


def gender_daily(visits: DataFrame) -> DataFrame:
    return (
        distinct_visits(visits, ["ts", "visitor_id", "ip", "gender_id"])
        .where(F.col("gender_id").isNotNull())
        .withColumn("day", utc_day("ts"))
        .groupBy(F.col("gender_id").alias("label_id"), "day")
        .agg(*_traffic_aggs())
    )


def daily_label_traffic(tuples: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Daily pv, uv, ip per label from (key, day, visitor_id, ip, visits) tuples joined to
    a key-to-label table."""
    return (
        tuples.join(labels, tuples.columns[0])
        .groupBy(F.col(label_col).alias("label_id"), "day")
        .agg(
            F.sum("visits").alias("pv"),
            F.countDistinct("visitor_id").alias("uv"),
            F.countDistinct("ip").alias("ip"),
        )
    )


def visit_tuples(visits: DataFrame, key: str) -> DataFrame:
    """Distinct visits collapsed to (key, day, visitor_id, ip) with their count.  Repeated
    visits by one visitor from one address on one day become one row before any join, so
    a very busy visitor or item costs a join no more rows than its distinct tuples."""
    cols = list(dict.fromkeys(["ts", "visitor_id", "ip", key]))
    group = [F.col(key), utc_day("ts").alias("day")] + [F.col(c) for c in ("visitor_id", "ip") if c != key]
    return (
        distinct_visits(visits, cols)
        .where(F.col(key).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def channel_daily(visits: DataFrame, detail: DataFrame) -> DataFrame:
    """Daily traffic per content channel; items without a detail row or channel drop out."""
    channels = detail.where(F.col("channel_id").isNotNull()).select("content_id", "channel_id")
    return daily_label_traffic(visit_tuples(visits, "content_id"), channels, "channel_id")


def content_daily_rollup(visits: DataFrame) -> DataFrame:
    return (
        distinct_visits(visits, ["ts", "visitor_id", "content_id"])
        .where(F.col("content_id").isNotNull())
        .withColumn("day", utc_day("ts"))
        .groupBy("content_id", "day")
        .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("visitor_id").alias("uv"))
    )


def member_totals(daily: DataFrame, dims: DataFrame, types: Sequence[str]) -> DataFrame:
    """``type, dime_id, name, pv, uv, ip`` summed over days, per member of ``types``."""
    members = dims.where(F.col("type").isin(list(types))).select("type", F.col("id").alias("dime_id"), F.col("value").alias("name"))
    return (
        daily.groupBy("dime_id")
        .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"), F.sum("ip").alias("ip"))
        .join(members, "dime_id")
        .select("type", F.col("dime_id").cast("int"), "name", "pv", "uv", "ip")
    )


def dimension_breakdown(daily: DataFrame, dims: DataFrame, dim_type: str) -> DataFrame:
    """Summed pv, uv, ip per member of one type, largest uv first (ties by id)."""
    return member_totals(daily, dims, [dim_type]).drop("type").orderBy(F.desc("uv"), F.asc("dime_id"))


def label_breakdown(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """Summed pv, uv, ip per label present in the label lookup, with its name."""
    names = labels.select(F.col("id").alias("label_id"), F.col("value").alias("name"))
    return (
        daily.groupBy("label_id")
        .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"), F.sum("ip").alias("ip"))
        .join(names, "label_id")
        .select(F.col("label_id").cast("int"), "name", "pv", "uv", "ip")
    )


def top_content(visits: DataFrame, detail: DataFrame, k: int = 10) -> DataFrame:
    """Items with most visitors; the detail join comes first, so items without a detail
    row cannot take a place."""
    summed = (
        content_daily_rollup(visits)
        .groupBy("content_id")
        .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
    )
    return (
        summed.join(detail.select("content_id", "url", "title"), "content_id")
        .orderBy(F.desc("uv"), F.asc("content_id"))
        .limit(k)
        .select("content_id", "pv", "uv", "url", "title")
    )


def content_rank_labels(top: DataFrame, width: int = 22) -> DataFrame:
    """Chart labels for a ranking: ascending by uv, each ``title : uv``."""
    w = Window.orderBy(F.asc("uv"), F.desc("content_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "content_id",
        "uv",
        F.concat(cut_text(F.coalesce("title", F.lit("")), width), F.lit(" : "), F.col("uv").cast("string")).alias(
            "label"
        ),
    )


def series_extrema(site: DataFrame) -> DataFrame:
    """Greatest and smallest daily pv, uv and ip with the earliest day holding each."""
    long = site.unpivot("day", ["pv", "uv", "ip"], "metric", "value")
    agg = long.groupBy("metric").agg(
        F.max("value").alias("max_value"),
        F.min_by("day", F.struct(-F.col("value"), F.col("day"))).alias("max_day"),
        F.min("value").alias("min_value"),
        F.min_by("day", F.struct(F.col("value"), F.col("day"))).alias("min_day"),
    )
    pairs = F.array(
        F.struct(F.lit("max").alias("extreme"), F.col("max_value").alias("value"), F.col("max_day").alias("day")),
        F.struct(F.lit("min").alias("extreme"), F.col("min_value").alias("value"), F.col("min_day").alias("day")),
    )
    return agg.select("metric", F.explode(pairs).alias("x")).select(
        "metric", "x.extreme", F.col("x.value").cast("long").alias("value"), "x.day"
    )


def share_of_total(gender: DataFrame, channel: DataFrame) -> DataFrame:
    both = gender.select(F.lit("gender").alias("breakdown"), "label_id", "name", "uv").unionByName(
        channel.select(F.lit("channel").alias("breakdown"), "label_id", "name", "uv")
    )
    total = F.sum("uv").over(Window.partitionBy("breakdown"))
    return both.withColumn("share", F.try_divide(F.col("uv") * 100.0, total.cast("double")))


def heat_scale(totals: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Visitors of each member in ``totals`` as a share of the greatest of its type; the home
    country is left out of the maximum and shown as ``-``."""
    is_home = (F.col("type") == "country") & (F.col("name") == home)
    m = F.max(F.when(~is_home, F.col("uv"))).over(Window.partitionBy("type"))
    return totals.select(
        "type",
        "dime_id",
        F.when(is_home, F.lit("-")).otherwise(F.col("name")).alias("name"),
        "uv",
        F.when(m > 0, F.col("uv") / m).alias("scale"),
    )


def region_geo_enrich(totals: DataFrame, points: DataFrame) -> DataFrame:
    """Visitors of each member in ``totals`` with the coordinates of its name, null if unknown."""
    geo = points.select(F.col("place_name").alias("name"), "longitude", "latitude")
    return totals.join(geo, "name", "left").select("type", "dime_id", "name", "uv", "longitude", "latitude")


def dimension_alias(visits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Country traffic with other spellings mapped to the canonical name."""
    names = aliases.select(F.col("alias").alias("country"), "canonical")
    return (
        distinct_visits(visits, ["visitor_id", "country"])
        .select("visit_id", "visitor_id", blank_to_null("country").alias("country"))
        .join(names, "country", "left")
        .groupBy(F.coalesce("canonical", "country").alias("country"))
        .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("visitor_id").alias("uv"))
    )


def metric_series(site: DataFrame) -> DataFrame:
    """Daily metrics in long form with the overall maximum on every row.  The window has
    no partition key, but the series holds four rows per day, so it stays tiny."""
    long = site.unpivot("day", ["pv", "uv", "ip", "time"], "metric", "value").select(
        "metric", "day", F.col("value").cast("long").alias("value")
    )
    return long.withColumn("overall_max", F.max("value").over(Window.partitionBy()))


def event_time_buckets(visits: DataFrame, shift_seconds: int = -86400) -> DataFrame:
    """Shifted UTC day and second of day, and the unshifted stamp yyyyMMddHHmmssSSS."""
    us = F.unix_micros("ts")
    shifted_s = F.floor((us + F.lit(shift_seconds * 1_000_000)) / 1_000_000).cast("long")
    s = F.floor(us / 1_000_000).cast("long")
    sod = F.pmod(s, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    stamp = F.concat(
        F.date_format(utc_day("ts"), "yyyyMMdd"),
        two(F.floor(sod / 3600)),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        two(F.pmod(sod, F.lit(60))),
        F.lpad(F.floor(F.pmod(us, F.lit(1_000_000)) / 1000).cast("string"), 3, "0"),
    )
    return distinct_visits(visits, ["ts"]).select(
        "visit_id",
        F.date_from_unix_date(F.floor(shifted_s / 86400).cast("int")).alias("day"),
        F.pmod(shifted_s, F.lit(86400)).cast("int").alias("second_of_day"),
        stamp.alias("stamp"),
    )


def approx_daily_visitors(visits: DataFrame, dims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct visitors per member and day: a fixed-size sketch per group
    instead of a distinct set, merged across tasks.  Duplicate deliveries cannot add to a
    distinct count, so the log is not deduplicated first."""
    v = visits.select("visitor_id", "province", "country", "search_engine", utc_day("ts").alias("day"))
    return (
        memberships(v, dims)
        .groupBy("dime_id", "day")
        .agg(F.approx_count_distinct("visitor_id", rsd).alias("uv"))
        .select(F.col("dime_id").cast("int"), "day", "uv")
    )


# ---------------------------------------------------------------- per-second tables


def per_second_dimension_uv(visits: DataFrame, dims: DataFrame) -> DataFrame:
    """Distinct visitors per epoch second and member (0 = whole site), every visit counted."""
    v = visits.select(
        "visitor_id", "province", "country", "search_engine", utc_epoch_second("ts").alias("second")
    )
    return (
        memberships(v, dims)
        .groupBy("second", "dime_id")
        .agg(F.countDistinct("visitor_id").alias("uv"))
        .select("second", F.col("dime_id").cast("int"), "uv")
    )


def per_second_content_uv(visits: DataFrame) -> DataFrame:
    return (
        visits.where(F.col("content_id").isNotNull())
        .groupBy(utc_epoch_second("ts").alias("second"), "content_id")
        .agg(F.countDistinct("visitor_id").alias("uv"))
    )


def per_second_uv(visits: DataFrame, dims: DataFrame) -> DataFrame:
    """``(second, dime_id, item_id, uv)``: the rows of both per-second tables from one pass
    over the visits; members have no ``item_id``, content items no ``dime_id``."""
    v = visits.select("visitor_id", "content_id", "province", "country", "search_engine", utc_epoch_second("ts").alias("second"))
    return memberships(v, dims, items=True).groupBy("second", "dime_id", "item_id").agg(F.countDistinct("visitor_id").alias("uv"))


def visits_between(visits: DataFrame, start: int, end: int) -> DataFrame:
    """Visits from epoch second ``start`` to ``end``, both whole; the bounds reach the scan."""
    return visits.where((F.col("ts") >= F.timestamp_seconds(F.lit(start))) & (F.col("ts") < F.timestamp_seconds(F.lit(end + 1))))


def stream_start_time(per_second: DataFrame) -> DataFrame:
    return per_second.agg(F.coalesce(F.min("second"), F.lit(0)).cast("long").alias("start_second"))


def region_uv_range(per_second: DataFrame, dims: DataFrame, start: int, end: int) -> DataFrame:
    names = dims.select(F.col("id").alias("dime_id"), F.col("value").alias("name"))
    return (
        per_second.where(F.col("second").between(start, end))
        .groupBy("dime_id")
        .agg(F.sum("uv").alias("uv"))
        .join(names, "dime_id")
        .select(F.col("dime_id").cast("int"), "name", "uv")
    )


def top_content_range(per_second: DataFrame, detail: DataFrame, start: int, end: int, k: int = 15) -> DataFrame:
    """Top items by visitors in the range; ranking happens before the detail join, so
    items without a detail row shorten the list."""
    top = (
        per_second.where(F.col("second").between(start, end))
        .groupBy("content_id")
        .agg(F.sum("uv").alias("uv"))
        .orderBy(F.desc("uv"), F.asc("content_id"))
        .limit(k)
    )
    return top.join(detail.select("content_id", "url", "title"), "content_id").select(
        "content_id", "uv", "url", "title"
    )


def traffic_snapshots(per_second: DataFrame, dims: DataFrame, detail: DataFrame, k: int = 15) -> DataFrame:
    """Per second of ``per_second_uv``: the member list and the top-k content list, each sorted
    by uv descending then id.  Lists are bounded: members by the lookup, content by k.  Members
    without a name and items without a detail row keep their second but not a place in its
    lists."""
    is_item = F.col("item_id").isNotNull()
    rank = F.row_number().over(Window.partitionBy("second", is_item).orderBy(F.desc("uv"), F.asc("item_id")))
    rows = (
        per_second.withColumn("rank", rank)
        .where(~is_item | (F.col("rank") <= k))
        .join(dims.select(F.col("id").alias("dime_id"), F.col("value").alias("name")), "dime_id", "left")
        .join(detail.select(F.col("content_id").alias("item_id"), "content_id", "url", "title"), "item_id", "left")
    )
    member = F.struct((-F.col("uv")).alias("order"), F.col("dime_id").cast("int").alias("dime_id"), "name", "uv")
    item = F.struct((-F.col("uv")).alias("order"), "content_id", "uv", "url", "title")
    without_order = lambda x, *names: F.struct(*[x[n].alias(n) for n in names])
    lists = rows.groupBy("second").agg(
        F.sort_array(F.collect_list(F.when(F.col("name").isNotNull(), member))).alias("members"),
        F.sort_array(F.collect_list(F.when(F.col("content_id").isNotNull(), item))).alias("items"),
    )
    return lists.select(
        "second",
        F.transform("members", lambda x: without_order(x, "dime_id", "name", "uv")).alias("area"),
        F.transform("items", lambda x: without_order(x, "content_id", "uv", "url", "title")).alias("content"),
    )


# ---------------------------------------------------------------- queries over a folder


def _dims(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "common_dimension", ["id", "type", "value"])


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "content_detail", ["content_id", "url", "title", "channel_id"])


def run_content_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the daily content table and returns it."""
    daily = content_daily_rollup(tables.visits(spark, folder))
    return spark.read.parquet(write_version(daily, fresh_path(spark, "content-daily")))


def run_daily_site_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return daily_site_traffic(tables.visits(spark, folder))


def run_dimension_breakdown(spark: SparkSession, folder: str, dim_type: str = "province") -> DataFrame:
    dims = _dims(spark, folder)
    return dimension_breakdown(traffic_daily_rollup(tables.visits(spark, folder), dims, [dim_type]), dims, dim_type)


def _regions(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of provinces and countries, from one rollup."""
    dims, types = _dims(spark, folder), ["province", "country"]
    return member_totals(traffic_daily_rollup(tables.visits(spark, folder), dims, types), dims, types)


def _gender(spark: SparkSession, folder: str) -> DataFrame:
    return label_breakdown(
        gender_daily(tables.visits(spark, folder)), tables.read_table(spark, folder, "common_gender")
    )


def _channel(spark: SparkSession, folder: str) -> DataFrame:
    return label_breakdown(
        channel_daily(tables.visits(spark, folder), _detail(spark, folder)),
        tables.read_table(spark, folder, "common_channel"),
    )


def run_gender_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _gender(spark, folder)


def run_channel_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _channel(spark, folder)


def run_top_content(spark: SparkSession, folder: str) -> DataFrame:
    return top_content(tables.visits(spark, folder), _detail(spark, folder))


def run_content_rank_labels(spark: SparkSession, folder: str) -> DataFrame:
    return content_rank_labels(run_top_content(spark, folder))


def run_series_extrema(spark: SparkSession, folder: str) -> DataFrame:
    return series_extrema(daily_site_traffic(tables.visits(spark, folder)))


def run_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return share_of_total(_gender(spark, folder), _channel(spark, folder))


def run_heat_scale(spark: SparkSession, folder: str) -> DataFrame:
    return heat_scale(_regions(spark, folder))


def run_region_geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return region_geo_enrich(_regions(spark, folder), tables.read_table(spark, folder, "geo_points"))


def run_dimension_alias(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_alias(tables.visits(spark, folder), tables.read_table(spark, folder, "name_aliases"))


def run_metric_series(spark: SparkSession, folder: str) -> DataFrame:
    return metric_series(daily_site_traffic(tables.visits(spark, folder)))


def run_event_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return event_time_buckets(tables.visits(spark, folder))


def run_approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_visitors(tables.visits(spark, folder), _dims(spark, folder))


def run_stream_start_time(spark: SparkSession, folder: str) -> DataFrame:
    # The site total has a row for every second with a visit, so the first visit decides.
    return stream_start_time(tables.visits(spark, folder).select(utc_epoch_second("ts").alias("second")))


def run_region_uv_range(
    spark: SparkSession, folder: str, start_second: int = OCTOBER_2016[0], end_second: int = OCTOBER_2016[1]
) -> DataFrame:
    dims = _dims(spark, folder)
    return region_uv_range(
        per_second_dimension_uv(visits_between(tables.visits(spark, folder), start_second, end_second), dims),
        dims,
        start_second,
        end_second,
    )


def run_top_content_range(
    spark: SparkSession, folder: str, start_second: int = OCTOBER_2016[0], end_second: int = OCTOBER_2016[1]
) -> DataFrame:
    return top_content_range(
        per_second_content_uv(visits_between(tables.visits(spark, folder), start_second, end_second)),
        _detail(spark, folder),
        start_second,
        end_second,
    )


def run_traffic_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    dims = _dims(spark, folder)
    return traffic_snapshots(per_second_uv(tables.visits(spark, folder), dims), dims, _detail(spark, folder))


# ---------------------------------------------------------------- the same results in SQL
# The same reports in plain SQL over tables named like the Parquet files.

_T = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DAY = "cast(timezone('UTC', ts) as date)"
_SECOND = "(epoch_us(ts) // 1000000)"
_V = "(select * from visits qualify row_number() over (partition by visit_id order by visit_id) = 1)"


def _members_sql(src: str) -> str:
    parts = [f"select 0 as dime_id, * from {src}"]
    for t, c in MEMBER_TYPES:
        parts.append(
            f"select d.id, v.* from {src} v join common_dimension d "
            f"on d.type = '{t}' and d.value = {_T.format(c='v.' + c)}"
        )
    return "\nunion all\n".join(parts)


TRAFFIC_DAILY_ROLLUP_SQL = f"""
with v as {_V}, m as ({_members_sql('v')})
select cast(dime_id as integer) as dime_id, {_DAY} as day, count(*) as pv,
       count(distinct visitor_id) as uv, count(distinct ip) as ip,
       cast(coalesce(sum(dwell_seconds), 0) as bigint) as time
from m group by 1, 2
"""

DAILY_SITE_TRAFFIC_SQL = f"""
select day, pv, uv, ip, time from ({TRAFFIC_DAILY_ROLLUP_SQL}) where dime_id = 0
"""

CONTENT_DAILY_ROLLUP_SQL = f"""
select content_id, {_DAY} as day, count(*) as pv, count(distinct visitor_id) as uv
from {_V} where content_id is not null group by 1, 2
"""

DIMENSION_BREAKDOWN_SQL = f"""
select cast(r.dime_id as integer) as dime_id, d.value as name, cast(sum(pv) as bigint) as pv,
       cast(sum(uv) as bigint) as uv, cast(sum(ip) as bigint) as ip
from ({TRAFFIC_DAILY_ROLLUP_SQL}) r join common_dimension d on d.id = r.dime_id and d.type = 'province'
group by 1, 2 order by uv desc, dime_id
"""

_GENDER_DAILY = f"""
select gender_id as label_id, {_DAY} as day, count(*) as pv, count(distinct visitor_id) as uv,
       count(distinct ip) as ip
from {_V} where gender_id is not null group by 1, 2
"""

_CHANNEL_DAILY = f"""
select c.channel_id as label_id, {_DAY} as day, count(*) as pv, count(distinct visitor_id) as uv,
       count(distinct ip) as ip
from {_V} v join content_detail c on c.content_id = v.content_id
where c.channel_id is not null group by 1, 2
"""


def _label_sql(daily: str, lookup: str) -> str:
    return f"""
select cast(x.label_id as integer) as label_id, l.value as name, cast(sum(pv) as bigint) as pv,
       cast(sum(uv) as bigint) as uv, cast(sum(ip) as bigint) as ip
from ({daily}) x join {lookup} l on l.id = x.label_id group by 1, 2
"""


GENDER_BREAKDOWN_SQL = _label_sql(_GENDER_DAILY, "common_gender")
CHANNEL_BREAKDOWN_SQL = _label_sql(_CHANNEL_DAILY, "common_channel")

TOP_CONTENT_SQL = f"""
select c.content_id, cast(sum(pv) as bigint) as pv, cast(sum(uv) as bigint) as uv, d.url, d.title
from ({CONTENT_DAILY_ROLLUP_SQL}) c join content_detail d on d.content_id = c.content_id
group by c.content_id, d.url, d.title order by uv desc, c.content_id limit 10
"""

CONTENT_RANK_LABELS_SQL = f"""
select cast(row_number() over (order by uv, content_id desc) as integer) as position, content_id, uv,
       case when length(coalesce(title, '')) > 22 then substr(title, 1, 22) || '...' else coalesce(title, '') end
       || ' : ' || cast(uv as varchar) as label
from ({TOP_CONTENT_SQL})
"""

SERIES_EXTREMA_SQL = f"""
with s as ({DAILY_SITE_TRAFFIC_SQL}),
l as (select 'pv' as metric, day, pv as value from s union all select 'uv', day, uv from s
      union all select 'ip', day, ip from s)
select metric, 'max' as extreme, value, min(day) as day from l
where (metric, value) in (select metric, max(value) from l group by metric) group by metric, value
union all
select metric, 'min' as extreme, value, min(day) as day from l
where (metric, value) in (select metric, min(value) from l group by metric) group by metric, value
"""

SHARE_OF_TOTAL_SQL = f"""
with b as (
  select 'gender' as breakdown, label_id, name, uv from ({GENDER_BREAKDOWN_SQL})
  union all
  select 'channel', label_id, name, uv from ({CHANNEL_BREAKDOWN_SQL})
)
select breakdown, label_id, name, uv,
       case when sum(uv) over (partition by breakdown) = 0 then null
            else 100.0 * uv / sum(uv) over (partition by breakdown) end as share
from b
"""


def _breakdown_sql(dim_type: str) -> str:
    return DIMENSION_BREAKDOWN_SQL.replace("d.type = 'province'", f"d.type = '{dim_type}'")


HEAT_SCALE_SQL = f"""
with b as (
  select 'province' as type, dime_id, name, uv from ({_breakdown_sql('province')})
  union all
  select 'country', dime_id, name, uv from ({_breakdown_sql('country')})
)
select type, dime_id, case when type = 'country' and name = '{HOME_COUNTRY}' then '-' else name end as name, uv,
       case when m > 0 then uv / m end as scale
from (select *, max(case when not (type = 'country' and name = '{HOME_COUNTRY}') then uv end)
                 over (partition by type) as m from b)
"""

REGION_GEO_ENRICH_SQL = f"""
with b as (
  select 'province' as type, dime_id, name, uv from ({_breakdown_sql('province')})
  union all
  select 'country', dime_id, name, uv from ({_breakdown_sql('country')})
)
select b.type, b.dime_id, b.name, b.uv, g.longitude, g.latitude
from b left join geo_points g on g.place_name = b.name
"""

DIMENSION_ALIAS_SQL = f"""
select coalesce(a.canonical, v.country) as country, count(*) as pv, count(distinct visitor_id) as uv
from (select visitor_id, nullif({_T.format(c='country')}, '') as country from {_V}) v
left join name_aliases a on a.alias = v.country
group by 1
"""

METRIC_SERIES_SQL = f"""
with s as ({DAILY_SITE_TRAFFIC_SQL}),
l as (select 'pv' as metric, day, pv as value from s union all select 'uv', day, uv from s
      union all select 'ip', day, ip from s union all select 'time', day, time from s)
select metric, day, value, max(value) over () as overall_max from l
"""

EVENT_TIME_BUCKETS_SQL = f"""
select visit_id,
       cast(timezone('UTC', ts) - interval 86400 second as date) as day,
       cast(floor(extract(epoch from (timezone('UTC', ts) - interval 86400 second))) as bigint) % 86400 as second_of_day,
       strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') || lpad(cast((epoch_us(ts) % 1000000) // 1000 as varchar), 3, '0')
         as stamp
from {_V}
"""

_PER_SECOND_DIM = f"""
with m as ({_members_sql('visits')})
select {_SECOND} as second, cast(dime_id as integer) as dime_id, count(distinct visitor_id) as uv
from m group by 1, 2
"""

_PER_SECOND_CONTENT = f"""
select {_SECOND} as second, content_id, count(distinct visitor_id) as uv
from visits where content_id is not null group by 1, 2
"""

STREAM_START_TIME_SQL = f"select coalesce(min(second), 0) as start_second from ({_PER_SECOND_DIM})"

REGION_UV_RANGE_SQL = f"""
select cast(p.dime_id as integer) as dime_id, d.value as name, cast(sum(uv) as bigint) as uv
from ({_PER_SECOND_DIM}) p join common_dimension d on d.id = p.dime_id
where second between {OCTOBER_2016[0]} and {OCTOBER_2016[1]} group by 1, 2
"""

TOP_CONTENT_RANGE_SQL = f"""
select t.content_id, t.uv, d.url, d.title from (
  select content_id, cast(sum(uv) as bigint) as uv from ({_PER_SECOND_CONTENT})
  where second between {OCTOBER_2016[0]} and {OCTOBER_2016[1]}
  group by 1 order by uv desc, content_id limit 15
) t join content_detail d on d.content_id = t.content_id
"""
