"""The session job: browsing sessions per visitor, and sessions and bounces per day.

Repeated deliveries of a visit count once.  A session ends where its visitor pauses for
longer than the gap, so it may cross midnight; it belongs to the day it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.columns import utc_day
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version


def _numbered(rows: DataFrame, keys: tuple[str, ...], gap_minutes: int) -> DataFrame:
    """``rows``, each with a ``first`` and ``last`` visit, with the number of their session
    within ``keys``: a new one begins after every pause longer than the gap."""
    order = Window.partitionBy(*keys).orderBy("first")
    pause = F.unix_micros("first.ts") - F.lag(F.unix_micros("last.ts")).over(order)
    begins = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("begins", begins).withColumn("session", F.sum("begins").over(so_far))


def visit_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session with its length, dwell time, entry and exit page.

    Visits are first joined into sessions within each visitor's day, which spreads a very busy
    visitor over many tasks; the few sessions of each day are then joined across midnight."""
    once = visits.select("visit_id", "visitor_id", "ts", "dwell_seconds", "search_engine", "content_id").distinct()
    visit = F.struct("ts", "visit_id", "search_engine", "content_id")
    rows = once.select(
        "visitor_id", utc_day("ts").alias("day"), visit.alias("first"), visit.alias("last"),
        F.lit(1).cast("long").alias("pv"), F.col("dwell_seconds").cast("long"),
    )
    for keys in (("visitor_id", "day"), ("visitor_id",)):
        rows = (
            _numbered(rows, keys, gap_minutes)
            .groupBy(*keys, "session")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("pv").alias("pv"),
                F.coalesce(F.sum("dwell_seconds"), F.lit(0)).alias("dwell_seconds"),
            )
        )
    return rows.select(
        "visitor_id",
        F.col("first.ts").alias("session_start"),
        F.col("last.ts").alias("session_end"),
        "pv",
        "dwell_seconds",
        "first.search_engine",
        F.col("first.content_id").alias("entry_content"),
        F.col("last.content_id").alias("exit_content"),
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions and bounces (sessions of one visit) per UTC day of their start."""
    return sessions.groupBy(utc_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("pv") == 1).alias("bounces")
    )


def write_sessions(visits: DataFrame, out: str, gap_minutes: int = 30) -> dict[str, str]:
    """Writes the ``sessions`` table and from it the ``daily`` summary; returns their paths."""
    sessions = write_version(visit_sessions(visits, gap_minutes), f"{out}/sessions")
    daily = write_version(daily_sessions(visits.sparkSession.read.parquet(sessions)), f"{out}/daily")
    return {"sessions": sessions, "daily": daily}


def run_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    paths = write_sessions(tables.visits(spark, folder), fresh_path(spark, "visit-sessions"))
    return spark.read.parquet(paths["sessions"])


# The same sessions in SQL, over a table named visits.
VISIT_SESSIONS_SQL = """
with once as (
  select distinct visit_id, visitor_id, ts, dwell_seconds, search_engine, content_id from visits
), paused as (
  select *, coalesce(ts - lag(ts) over w > interval 30 minutes, true) as started
  from once window w as (partition by visitor_id order by ts, visit_id)
), numbered as (
  select *, sum(started::int) over (partition by visitor_id order by ts, visit_id rows unbounded preceding) as session
  from paused
), placed as (
  select *, row_number() over (partition by visitor_id, session order by ts, visit_id) as place,
         count(*) over (partition by visitor_id, session) as pv
  from numbered
)
select visitor_id, min(ts) as session_start, max(ts) as session_end, count(*) as pv,
       cast(coalesce(sum(dwell_seconds), 0) as bigint) as dwell_seconds,
       max(search_engine) filter (place = 1) as search_engine,
       max(content_id) filter (place = 1) as entry_content, max(content_id) filter (place = pv) as exit_content
from placed group by visitor_id, session
"""
