"""Customer reports: loyalty per shop and month, profiles, related shops and the views that
lead to payments.

The payment log is reduced to distinct keys before anything is grouped by a single user or
shop, so a busy shop or customer is spread over many tasks first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import blank_to_null, date_prefix, parse_ts19
from paylens.operators.shared_customers import most_shared
from paylens.sources import tables

SHOPS_PER_PART = 1000  # shops in one list of a customer's shops
PAIRS_PER_SHARE = 16_000_000  # pairs of shops with a common customer that a task counts, on average


def shop_monthly_customers(pays: DataFrame) -> DataFrame:
    """Per shop and month: distinct customers, those who never paid there before, and those
    who also paid there the month before.  Months of one customer and shop travel as one
    small set, so the log is shuffled once."""
    month = F.trunc(date_prefix("pay_time"), "month")
    seen = (
        pays.where(F.col("shop_id").isNotNull())
        .select("shop_id", "user_id", month.alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("shop_id", "user_id")
        .agg(F.collect_set("month").alias("months"))
    )
    return (
        seen.select("shop_id", "months", F.explode("months").alias("month"))
        .groupBy("shop_id", "month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("month") == F.array_min("months")).alias("new_customers"),
            F.count_if(F.array_contains("months", F.add_months("month", -1))).alias("retained"),
        )
    )


def user_profiles(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """One row per user with a payment at a known shop: payments, spend, active days and the
    shop, city and category paid at most (ties to the smallest id or first name).

    The log shrinks to one row per user, shop and day; that table is then partitioned by
    user once, which serves the totals, the three rankings and their joins."""
    dim = shops.select(
        F.col("shop_id").alias("top_shop"),
        F.coalesce("per_pay", F.lit(0)).cast("long").alias("per_pay"),
        blank_to_null("city_name").alias("top_city"),
        blank_to_null("cate_2_name").alias("top_category"),
    )
    cells = (
        pays.where(F.col("shop_id").isNotNull())
        .groupBy("user_id", F.col("shop_id").alias("top_shop"), date_prefix("pay_time").alias("pay_date"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(dim, "top_shop")
        .repartition("user_id")
    )

    def favourite(name: str) -> DataFrame:
        order = Window.partitionBy("user_id").orderBy(F.desc("n"), name)
        counted = cells.where(F.col(name).isNotNull()).groupBy("user_id", name).agg(F.sum("n").alias("n"))
        return counted.withColumn("place", F.row_number().over(order)).where("place = 1").select("user_id", name)

    profiles = cells.groupBy("user_id").agg(
        F.sum("n").alias("payments"),
        F.countDistinct("pay_date").alias("active_days"),
        F.sum(F.col("n") * F.col("per_pay")).alias("total_pay"),
        F.min("pay_date").alias("first_date"),
        F.max("pay_date").alias("last_date"),
    )
    for name in ("top_shop", "top_city", "top_category"):
        profiles = profiles.join(favourite(name), "user_id", "left")
    return profiles


def related_shops(pays: DataFrame, k: int = 10, shops_per_part: int = SHOPS_PER_PART) -> DataFrame:
    """For every shop the ``k`` others with which it shares most paying customers, ties to
    the smaller id.

    Shops are dealt out in shares.  Each share gets, for every customer of its shops, the list
    of all shops where that customer paid, and counts and ranks its pairs at once: lists are
    shuffled, not pairs, of which there are many times more.  The number of shares follows from
    the number of pairs.  Customers of very many shops have their lists split."""
    paid = pays.where(F.col("shop_id").isNotNull()).select("user_id", F.col("shop_id").cast("long")).distinct()
    sizes = paid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = sizes.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0
    shares = max(int(pays.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_PER_SHARE))
    parts = F.ceil(F.col("n") / shops_per_part).cast("int")
    paid = paid.join(sizes.select("user_id", parts.alias("parts")), "user_id")

    def lists(number: Column | int, name: str, shops: str) -> DataFrame:
        dealt = F.pmod(F.xxhash64("shop_id"), number).cast("int").alias(name)
        return paid.groupBy("user_id", dealt).agg(F.collect_list("shop_id").alias(shops))

    met = lists(F.lit(shares), "share", "own").join(lists(F.col("parts"), "part", "others"), "user_id")
    return (
        met.select("share", "own", "others")
        .repartitionById(shares, "share")
        .select("own", "others")
        .mapInArrow(lambda rows: most_shared(rows, k), "shop_id long, related_id long, shared_users long, position int")
    )


def _second(text: str) -> Column:
    """Seconds since 1970 of a time text, whatever the session's time zone."""
    t = parse_ts19(text)
    return F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def payment_lead_views(views: DataFrame, pays: DataFrame) -> DataFrame:
    """Each payment with the same customer's latest view of that shop up to then.  Both logs
    are sorted together once per customer, shop and day, and the latest view is carried
    forward; payments without a view that day take the last one of earlier days.  A customer
    with a very long history at one shop is thus shared between tasks."""
    pair = ("user_id", "shop_id")

    def events(log: DataFrame, time: str, paid: bool) -> DataFrame:
        at = log.where(F.col("shop_id").isNotNull()).select("seq", *pair, _second(time).alias("at"), F.lit(paid).alias("paid"))
        return at.where("at is not null").withColumn("day", F.floor(F.col("at") / 86400))

    seen, paid = events(views, "view_time", False), events(pays, "pay_time", True)
    view = F.struct("at", "seq")
    today = Window.partitionBy(*pair, "day").orderBy("at", "paid", "seq").rowsBetween(Window.unboundedPreceding, 0)
    found = seen.unionByName(paid).withColumn("view", F.last(F.when(~F.col("paid"), view), ignorenulls=True).over(today)).where("paid")
    last = seen.groupBy(*pair, "day").agg(F.max("at").alias("at"), F.max_by("seq", view).alias("seq")).select(*pair, "day", view.alias("last"))
    earlier = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = last.unionByName(paid.select(*pair, "day", F.lit(None).cast("struct<at:bigint,seq:bigint>").alias("last")).distinct())
    days = days.groupBy(*pair, "day").agg(F.max("last").alias("last")).withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    view = F.coalesce("view", "before")
    return (
        found.join(days.select(*pair, "day", "before").where("before is not null"), [*pair, "day"], "left")
        .select("seq", *pair, view["seq"].alias("view_seq"), (F.col("at") - view["at"]).alias("lag_seconds"))
        .where("view_seq is not null")
    )


# ---------------------------------------------------------------- queries over a folder


def run_shop_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    return shop_monthly_customers(tables.payments(spark, folder))


def run_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return user_profiles(tables.shops(spark, folder), tables.payments(spark, folder))


def run_related_shops(spark: SparkSession, folder: str) -> DataFrame:
    return related_shops(tables.payments(spark, folder))


def run_payment_lead_views(spark: SparkSession, folder: str) -> DataFrame:
    return payment_lead_views(tables.views(spark, folder), tables.payments(spark, folder))


# ---------------------------------------------------------------- the same results in SQL

_PAY_DATE = "try_strptime(substr(pay_time, 1, 10), '%Y-%m-%d')::date"
_TRIM = "nullif(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"

SHOP_MONTHLY_CUSTOMERS_SQL = f"""
with paid as (
  select distinct shop_id, user_id, date_trunc('month', {_PAY_DATE})::date as month
  from user_pay where shop_id is not null and {_PAY_DATE} is not null
), ordered as (
  select *, lag(month) over (partition by shop_id, user_id order by month) as before from paid
)
select shop_id, month, count(*) as customers, count(*) filter (before is null) as new_customers,
       count(*) filter (before = month - interval 1 month) as retained
from ordered group by shop_id, month
"""

USER_PROFILES_SQL = f"""
with p as (
  select user_id, s.shop_id, {_PAY_DATE} as pay_date, coalesce(per_pay, 0) as per_pay,
         {_TRIM.format(c="city_name")} as city, {_TRIM.format(c="cate_2_name")} as category
  from user_pay p join shop_info s on p.shop_id = s.shop_id
), shop as (
  select user_id, shop_id, row_number() over (partition by user_id order by count(*) desc, shop_id) as place
  from p group by user_id, shop_id
), city as (
  select user_id, city, row_number() over (partition by user_id order by count(*) desc, city) as place
  from p where city is not null group by user_id, city
), category as (
  select user_id, category, row_number() over (partition by user_id order by count(*) desc, category) as place
  from p where category is not null group by user_id, category
), total as (
  select user_id, count(*) as payments, count(distinct pay_date) as active_days,
         cast(sum(per_pay) as bigint) as total_pay, min(pay_date) as first_date, max(pay_date) as last_date
  from p group by user_id
)
select t.*, s.shop_id as top_shop, c.city as top_city, g.category as top_category
from total t
left join shop s on t.user_id = s.user_id and s.place = 1
left join city c on t.user_id = c.user_id and c.place = 1
left join category g on t.user_id = g.user_id and g.place = 1
"""

RELATED_SHOPS_SQL = """
with paid as (select distinct user_id, shop_id from user_pay where shop_id is not null),
shared as (
  select a.shop_id, b.shop_id as related_id, count(*) as shared_users
  from paid a join paid b on a.user_id = b.user_id and a.shop_id != b.shop_id group by all
)
select *, row_number() over (partition by shop_id order by shared_users desc, related_id) as position
from shared qualify position <= 10
"""

PAYMENT_LEAD_VIEWS_SQL = """
with v as (
  select user_id, shop_id, try_strptime(substr(view_time, 1, 19), '%Y-%m-%d %H:%M:%S') as moment, max(seq) as seq
  from user_view where shop_id is not null group by all having moment is not null
), p as (
  select *, try_strptime(substr(pay_time, 1, 19), '%Y-%m-%d %H:%M:%S') as moment from user_pay
)
select p.seq, p.user_id, p.shop_id, v.seq as view_seq, date_diff('second', v.moment, p.moment) as lag_seconds
from p asof join v on p.user_id = v.user_id and p.shop_id = v.shop_id and p.moment >= v.moment
"""
