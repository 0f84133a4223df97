"""Recent-activity labels: how often each user and shop viewed or paid recently.

The twelve labels (two entities, two logs, three windows) need only one scan per log:
both logs are unioned with a ``log`` tag and one grouping-sets aggregate counts every
(entity, window) pair with conditional counts.  Grouping by shop is skew-safe
because the aggregate is partial per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import date_prefix, parse_date_text
from paylens.sources import tables

# The label job's fixed cutoffs: 7 days, one month and three months before 2016-10-31.
REPORT_CUTOFFS = ("2016-10-24", "2016-09-30", "2016-07-31")
DEFAULT_AS_OF = "2016-10-31"


def dated_events(log_df: DataFrame) -> DataFrame:
    """``seq, user_id, shop_id, event_date`` of a log with an ``event_time`` column;
    rows without a readable date are dropped."""
    return log_df.select(
        "seq", "user_id", "shop_id", date_prefix("event_time").alias("event_date")
    ).where(F.col("event_date").isNotNull())


def events_after_cutoff(log_df: DataFrame, cutoff: str) -> DataFrame:
    return dated_events(_text_after(log_df, cutoff)).where(F.col("event_date") > F.to_date(F.lit(cutoff)))


def _text_after(log_df: DataFrame, cutoff: str) -> DataFrame:
    """Rows whose time text sorts after the cutoff date: all later ones and the day itself.
    Times start with the date, so this plain comparison loses none and reaches the scan."""
    return log_df.where(F.col("event_time") > parse_date_text(cutoff).isoformat())


def user_activity_count(log_df: DataFrame, cutoff: str) -> DataFrame:
    return (
        events_after_cutoff(log_df, cutoff)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def shop_activity_count(log_df: DataFrame, cutoff: str) -> DataFrame:
    """Events per shop id, the null shop id forming its own row."""
    return (
        events_after_cutoff(log_df, cutoff)
        .groupBy("shop_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _both_logs(views: DataFrame, pays: DataFrame) -> DataFrame:
    def tagged(df: DataFrame, log: str) -> DataFrame:
        return dated_events(df).select(F.lit(log).alias("log"), "user_id", "shop_id", "event_date")

    return tagged(views, "view").unionByName(tagged(pays, "pay"))


def activity_label_report(
    views: DataFrame, pays: DataFrame, cutoffs: Sequence[str] = REPORT_CUTOFFS
) -> DataFrame:
    """All twelve counts of the label job in long form:
    ``entity, log, cutoff, entity_id, events`` for each entity with events after a cutoff."""
    first = min(cutoffs)
    events = _both_logs(_text_after(views, first), _text_after(pays, first)).where(
        F.col("event_date") > F.to_date(F.lit(first))
    )
    counts = [
        F.count_if(F.col("event_date") > F.to_date(F.lit(c))).alias(f"c{i}")
        for i, c in enumerate(cutoffs)
    ]
    agg = events.groupingSets(
        [["log", "user_id"], ["log", "shop_id"]], "log", "user_id", "shop_id"
    ).agg(F.grouping("shop_id").alias("by_user"), *counts)
    stacked = agg.select(
        F.when(F.col("by_user") == 1, F.lit("user")).otherwise(F.lit("shop")).alias("entity"),
        "log",
        F.when(F.col("by_user") == 1, F.col("user_id")).otherwise(F.col("shop_id")).alias("entity_id"),
        F.explode(
            F.array(
                *[
                    F.struct(F.to_date(F.lit(c)).alias("cutoff"), F.col(f"c{i}").alias("events"))
                    for i, c in enumerate(cutoffs)
                ]
            )
        ).alias("x"),
    )
    return stacked.select(
        "entity", "log", "x.cutoff", "entity_id", "x.events"
    ).where(F.col("events") > 0)


def activity_labels(views: DataFrame, pays: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user and per shop: views and payments in the last 7 days, month and three
    months up to ``as_of``, zeros filled; entities idle for three months give no row."""
    end = F.to_date(F.lit(as_of))
    starts = {
        "7d": F.date_sub(end, 7),
        "1m": F.add_months(end, -1),
        "3m": F.add_months(end, -3),
    }
    d = F.col("event_date")
    early = (parse_date_text(as_of) - timedelta(days=93)).isoformat()  # before any three months
    events = _both_logs(_text_after(views, early), _text_after(pays, early)).where((d > starts["3m"]) & (d <= end))
    counts = [
        F.count_if((F.col("log") == log) & (d > start)).alias(f"{log}_{name}")
        for log in ("view", "pay")
        for name, start in starts.items()
    ]
    agg = events.groupingSets([["user_id"], ["shop_id"]], "user_id", "shop_id").agg(
        F.grouping("shop_id").alias("by_user"), *counts
    )
    by_user = F.col("by_user") == 1
    return agg.where(by_user | F.col("shop_id").isNotNull()).select(
        F.when(by_user, F.lit("user")).otherwise(F.lit("shop")).alias("entity"),
        F.when(by_user, F.col("user_id")).otherwise(F.col("shop_id")).alias("entity_id"),
        "view_7d",
        "view_1m",
        "view_3m",
        "pay_7d",
        "pay_1m",
        "pay_3m",
    )


# ---------------------------------------------------------------- queries over a folder


def run_events_after_cutoff(
    spark: SparkSession, folder: str, log: str = "pay", cutoff: str = "2016-09-30"
) -> DataFrame:
    return events_after_cutoff(tables.activity_log(spark, folder, log), cutoff)


def run_user_activity_count(
    spark: SparkSession, folder: str, log: str = "pay", cutoff: str = "2016-09-30"
) -> DataFrame:
    return user_activity_count(tables.activity_log(spark, folder, log), cutoff)


def run_shop_activity_count(
    spark: SparkSession, folder: str, log: str = "pay", cutoff: str = "2016-09-30"
) -> DataFrame:
    return shop_activity_count(tables.activity_log(spark, folder, log), cutoff)


def run_activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    return activity_labels(
        tables.activity_log(spark, folder, "view"), tables.activity_log(spark, folder, "pay")
    )


def run_activity_label_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity_label_report(
        tables.activity_log(spark, folder, "view"), tables.activity_log(spark, folder, "pay")
    )


# ---------------------------------------------------------------- the same results in SQL

_DATE = "try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::date"
_BOTH = f"""
select 'view' as log, user_id, shop_id, {_DATE.format(t="view_time")} as d from user_view
union all
select 'pay' as log, user_id, shop_id, {_DATE.format(t="pay_time")} as d from user_pay
"""

EVENTS_AFTER_CUTOFF_SQL = f"""
select seq, user_id, shop_id, {_DATE.format(t="pay_time")} as event_date from user_pay
where {_DATE.format(t="pay_time")} > date '2016-09-30'
"""

USER_ACTIVITY_COUNT_SQL = f"""
select user_id, count(*) as events from user_pay
where {_DATE.format(t="pay_time")} > date '2016-09-30' group by user_id
"""

SHOP_ACTIVITY_COUNT_SQL = f"""
select shop_id, count(*) as events from user_pay
where {_DATE.format(t="pay_time")} > date '2016-09-30' group by shop_id
"""

ACTIVITY_LABEL_REPORT_SQL = f"""
with e as ({_BOTH}), c(cutoff) as (
  values (date '2016-10-24'), (date '2016-09-30'), (date '2016-07-31')
)
select 'user' as entity, log, cutoff, user_id as entity_id, count(*) as events
from e join c on e.d > c.cutoff group by log, cutoff, user_id
union all
select 'shop' as entity, log, cutoff, shop_id as entity_id, count(*) as events
from e join c on e.d > c.cutoff group by log, cutoff, shop_id
"""

ACTIVITY_LABELS_SQL = f"""
with e as (select * from ({_BOTH}) where d > date '2016-07-31' and d <= date '2016-10-31'),
k as (
  select 'user' as entity, user_id as entity_id, log, d from e
  union all
  select 'shop', shop_id, log, d from e where shop_id is not null
)
select entity, entity_id,
  count(*) filter (where log = 'view' and d > date '2016-10-24') as view_7d,
  count(*) filter (where log = 'view' and d > date '2016-09-30') as view_1m,
  count(*) filter (where log = 'view') as view_3m,
  count(*) filter (where log = 'pay' and d > date '2016-10-24') as pay_7d,
  count(*) filter (where log = 'pay' and d > date '2016-09-30') as pay_1m,
  count(*) filter (where log = 'pay') as pay_3m
from k group by entity, entity_id
"""
