"""The daily traffic job.

Writes the four daily tables the dashboards read: traffic per dimension member (site
total, provinces, countries, search engines), per gender label, per content channel and
per content item.
Repeated deliveries are removed once; the visits left are written to the output folder, and
each table then reads only the columns it needs from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import traffic
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version


def write_daily_tables(visits: DataFrame, dims: DataFrame, detail: DataFrame, out: str) -> dict[str, str]:
    """Write the ``dimension``, ``gender``, ``channel`` and ``content`` daily tables under
    ``out``; returns the path of each."""
    # Repeats are rare: dealt out first, visits are compared in the small shares of the shuffle.
    once = write_version(traffic.distinct_visits(visits.repartition("visit_id")).drop("visit_id"), f"{out}/visits_once")
    visits = visits.sparkSession.read.parquet(once)
    daily = {
        "dimension": traffic.traffic_daily_rollup(visits, dims),
        "gender": traffic.gender_daily(visits),
        "channel": traffic.channel_daily(visits, detail),
        "content": traffic.content_daily_rollup(visits),
    }
    return {name: write_version(df, f"{out}/{name}") for name, df in daily.items()}


def run_traffic_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    paths = write_daily_tables(
        tables.visits(spark, folder),
        tables.read_table(spark, folder, "common_dimension"),
        tables.read_table(spark, folder, "content_detail"),
        fresh_path(spark, "traffic-daily"),
    )
    return spark.read.parquet(paths["dimension"])
