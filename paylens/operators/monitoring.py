"""Watching over the logs and the shops: faulty log rows per day, days on which a shop's
customer flow breaks with its own history, and visitors who belong to one household."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import blank_to_null, date_prefix
from paylens.operators.components import components
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version

FAULTS = ("no_shop", "unknown_shop", "repeated", "late")
HISTORY_DAYS = 28


# ---------------------------------------------------------------- faulty log rows


def log_faults(log: DataFrame, shops: DataFrame, name: str) -> DataFrame:
    """``log, seq, day`` and one flag per fault for every row of a log with the columns
    ``seq, user_id, shop_id, event_time``.

    ``repeated``: an earlier row says the same; ``late``: an earlier row is of a later day.
    A row is late if it comes after the first row of any later day, so the first row of
    each day is all that has to be compared."""
    same = ("user_id", "shop_id", "time")
    rows = log.select("seq", "user_id", "shop_id", F.substring("event_time", 1, 19).alias("time"), date_prefix("event_time").alias("day"))
    first = F.min("seq").over(Window.partitionBy(*same)).alias("first_seq")  # the log is shuffled once
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = rows.where("day is not null").groupBy("day").agg(F.min("seq").alias("first"))
    days = days.select("day", F.min("first").over(later).alias("later_seq"))
    known = shops.select("shop_id", F.lit(True).alias("known"))
    found = rows.select("*", first).join(days, "day", "left").join(known, "shop_id", "left")
    flags = {
        "no_shop": F.col("shop_id").isNull(),
        "unknown_shop": F.col("shop_id").isNotNull() & F.col("known").isNull(),
        "repeated": F.coalesce(F.col("seq") > F.col("first_seq"), F.lit(False)),
        "late": F.coalesce(F.col("seq") > F.col("later_seq"), F.lit(False)),
    }
    return found.select(F.lit(name).alias("log"), "seq", "day", *[flags[f].alias(f) for f in FAULTS])


def log_quality_report(faults: DataFrame) -> DataFrame:
    """Rows and faults of each kind per log and day; rows without a valid day come under null."""
    counts = [F.count_if(F.col(f)).alias(f) for f in FAULTS]
    return faults.groupBy("log", "day").agg(F.count(F.lit(1)).alias("log_rows"), *counts)


# ---------------------------------------------------------------- unusual customer flow


def shop_flow_alerts(pays: DataFrame, until: str = "2016-10-31") -> DataFrame:
    """``shop_id, day, flow, usual, deviation``: days up to ``until`` whose number of payments
    is more than three standard deviations from the mean of the 28 days before.

    Days without payments count as 0.  A day is judged if the shop's first payment is 28 days
    older and those days have 28 payments at least.  Whole numbers are compared, so rounding
    decides nothing."""
    last = dt.date.fromisoformat(until)
    day = date_prefix("pay_time").alias("day")
    flows = pays.where(F.col("shop_id").isNotNull()).groupBy("shop_id", day).agg(F.count(F.lit(1)).alias("flow"))
    flows = flows.where(F.col("day") <= F.lit(last))
    span = flows.groupBy("shop_id").agg(F.min("day").alias("first"))
    days = span.select("shop_id", "first", F.explode(F.sequence("first", F.lit(last))).alias("day"))
    flow = F.coalesce("flow", F.lit(0)).alias("flow")
    before = Window.partitionBy("shop_id").orderBy("day").rowsBetween(-HISTORY_DAYS, -1)
    judged = (
        days.join(flows, ["shop_id", "day"], "left")
        .select("shop_id", "first", "day", flow)
        .select("*", F.sum("flow").over(before).alias("total"), F.sum(F.col("flow") * F.col("flow")).over(before).alias("squares"))
        .where((F.date_diff("day", "first") >= HISTORY_DAYS) & (F.col("total") >= HISTORY_DAYS))
    )
    apart = HISTORY_DAYS * F.col("flow") - F.col("total")  # both sides times the number of days
    spread = HISTORY_DAYS * F.col("squares") - F.col("total") * F.col("total")
    return judged.where(apart * apart > 9 * spread).select(
        "shop_id", "day", "flow", (F.col("total") / HISTORY_DAYS).alias("usual"), (F.sqrt(spread) / HISTORY_DAYS).alias("deviation")
    )


# ---------------------------------------------------------------- households


def visitor_households(visits: DataFrame, max_visitors: int = 10) -> DataFrame:
    """``visitor_id, household_id, household_size``: visitors linked by shared addresses,
    directly or through others; the household is named after its smallest visitor.

    An address with more than ``max_visitors`` visitors is a proxy or public network and
    links nobody, nor does a blank one."""
    seen = visits.where(blank_to_null("ip").isNotNull()).select("ip", "visitor_id").distinct()
    shared = seen.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.min("visitor_id").alias("b")).where(F.col("n").between(2, max_visitors))
    links = seen.join(shared, "ip").select(F.col("visitor_id").alias("a"), "b")
    roots = components(visits.sparkSession, links).withColumnRenamed("node", "visitor_id")
    everyone = visits.select("visitor_id").distinct().join(roots, "visitor_id", "left")
    everyone = everyone.select("visitor_id", F.coalesce("root", "visitor_id").alias("household_id"))
    sizes = everyone.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return everyone.join(sizes, "household_id").select("visitor_id", "household_id", "household_size")


# ---------------------------------------------------------------- queries over a folder


def run_log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the faulty rows of both logs and returns the counts per day."""
    shops = tables.shops(spark, folder)
    pay, view = (log_faults(tables.activity_log(spark, folder, log), shops, log) for log in ("pay", "view"))
    root = fresh_path(spark, "log-quality")
    everything = spark.read.parquet(write_version(pay.unionByName(view), f"{root}/rows"))
    faulty = everything.where(F.col("day").isNull() | F.greatest(*FAULTS))
    write_version(faulty, f"{root}/faulty")
    return log_quality_report(everything)


def run_shop_flow_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return shop_flow_alerts(tables.payments(spark, folder))


def run_visitor_households(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_households(tables.read_table(spark, folder, "visits", ["visitor_id", "ip"]))


# ---------------------------------------------------------------- the same results in SQL

_DAY = "try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::date"

LOG_QUALITY_REPORT_SQL = f"""
with logs as (
  select 'pay' as log, seq, user_id, shop_id, substr(pay_time, 1, 19) as time, {_DAY.format(c="pay_time")} as day from user_pay
  union all
  select 'view', seq, user_id, shop_id, substr(view_time, 1, 19), {_DAY.format(c="view_time")} from user_view
), judged as (
  select *, row_number() over (partition by log, user_id, shop_id, time order by seq) > 1 as repeated,
         coalesce(max(day) over (partition by log order by seq rows between unbounded preceding and 1 preceding) > day, false) as late
  from logs
)
select log, day, count(*) as log_rows, count(*) filter (shop_id is null) as no_shop,
       count(*) filter (shop_id is not null and shop_id not in (select shop_id from shop_info)) as unknown_shop,
       count(*) filter (repeated) as repeated, count(*) filter (late) as late
from judged group by log, day
"""

SHOP_FLOW_ALERTS_SQL = f"""
with flows as (
  select shop_id, day, count(*) as flow from (select shop_id, {_DAY.format(c="pay_time")} as day from user_pay)
  where shop_id is not null and day <= date '2016-10-31' group by shop_id, day
), days as (
  select shop_id, first, unnest(generate_series(first, date '2016-10-31', interval 1 day))::date as day
  from (select shop_id, min(day) as first from flows group by shop_id)
), filled as (
  select d.*, coalesce(f.flow, 0) as flow from days d left join flows f on d.shop_id = f.shop_id and d.day = f.day
), judged as (
  select f.shop_id, f.day, any_value(f.first) as first, any_value(f.flow) as flow, sum(h.flow)::bigint as total,
         sum(h.flow * h.flow)::bigint as squares
  from filled f join filled h on f.shop_id = h.shop_id and h.day between f.day - 28 and f.day - 1 group by f.shop_id, f.day
)
select shop_id, day, flow, total / 28 as usual, sqrt(28 * squares - total * total) / 28 as deviation
from judged
where day - first >= 28 and total >= 28 and (28 * flow - total) * (28 * flow - total) > 9 * (28 * squares - total * total)
"""

VISITOR_HOUSEHOLDS_SQL = """
with recursive seen as (
  select distinct ip, visitor_id from visits where regexp_matches(ip, '[^\\x00-\\x20]')
), links as (
  select distinct a.visitor_id as a, b.visitor_id as b from seen a join seen b on a.ip = b.ip
  where a.ip in (select ip from seen group by ip having count(*) <= 10)
), reached as (
  select distinct visitor_id as a, visitor_id as b from visits
  union select r.a, l.b from reached r join links l on r.b = l.a
), home as (select a as visitor_id, min(b) as household_id, count(*) as household_size from reached group by a)
select * from home
"""
