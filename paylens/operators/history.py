"""Purchase history: one enriched record per user and day, searchable by user and date.

Each payment is enriched with its shop's city, level-2 category and spend level and a
sortable key (user id padded to eight digits, then yyyyMMdd).  Because that key has no
shop or time of day, a user's payments on one day overwrite each other and the one
written last in the log wins.  ``last_per_day`` expresses that as a ``max_by(seq)``
aggregate.  Few users pay twice a day, so rows are shuffled before they are aggregated:
tasks that read the log keep nothing, and the others hold one shuffle partition each.

The table grows by loads: each is written once, sorted by user and day and with Bloom
filters on the user, and the last load of a user and day wins when the table is read.  A
search for one user and a range of days reaches the scan of every load, where statistics
and Bloom filters skip the row groups of other users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import blank_to_null, date_prefix, parse_date_text, parse_ts19, row_key
from paylens.session import deal_out
from paylens.sources import loads, tables

HISTORY_COLUMNS = [
    "user_id",
    "pay_date",
    "seq",
    "shop_id",
    "pay_time",
    "city_name",
    "cate_2_name",
    "per_pay",
    "row_key",
]
HISTORY_KEYS = ["user_id", "pay_date"]
# What is not known from the keys, as the row key is.
DETAILS = [c for c in HISTORY_COLUMNS if c not in (*HISTORY_KEYS, "row_key")]
SEARCHABLE = {"parquet.bloom.filter.enabled#user_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def history_row_keys(pays: DataFrame) -> DataFrame:
    """``seq, user_id, row_key`` for every payment; the key is null without a time."""
    day = F.regexp_replace(F.substring("pay_time", 1, 10), "-", "")
    return pays.select(
        "seq", "user_id", F.concat(F.format_string("%08d", F.col("user_id")), day).alias("row_key")
    )


def _shop_columns(shops: DataFrame) -> DataFrame:
    return shops.select(
        "shop_id",
        blank_to_null("city_name").alias("city_name"),
        "cate_2_name",
        F.coalesce("per_pay", F.lit(0)).alias("per_pay"),
    )


def _joined(shops: DataFrame, pays: DataFrame) -> DataFrame:
    dim = _shop_columns(shops).withColumn("known", F.lit(True))
    return pays.join(dim, "shop_id", "left").withColumn("pay_date", date_prefix("pay_time"))


def history_enrich(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """Payments with a known shop and a valid date, enriched for the history table."""
    return (
        _joined(shops, pays)
        .where(F.col("known") & F.col("pay_date").isNotNull())
        .select(
            "seq",
            "user_id",
            "shop_id",
            "pay_date",
            parse_ts19("pay_time").alias("pay_time"),
            "city_name",
            "cate_2_name",
            "per_pay",
            row_key("user_id", F.col("pay_date")).alias("row_key"),
        )
    )


def history_rejects(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """Payments that cannot enter the history, with the reason."""
    j = _joined(shops, pays)
    reason = (
        F.when(F.col("shop_id").isNull(), F.lit("null shop"))
        .when(F.col("known").isNull(), F.lit("unknown shop"))
        .when(F.col("pay_date").isNull(), F.lit("no date"))
    )
    return j.select("seq", "user_id", "shop_id", "pay_time", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def last_per_day(records: DataFrame) -> DataFrame:
    """One record per (user_id, pay_date): the one with the greatest ``seq``.  Each user's
    records end up in one partition."""
    return (
        records.select(*HISTORY_KEYS, *DETAILS)
        .repartition("user_id")
        .groupBy(*HISTORY_KEYS)
        .agg(F.max_by(F.struct(*DETAILS), F.col("seq")).alias("r"))
        .select(*HISTORY_KEYS, "r.*", row_key("user_id", F.col("pay_date")).alias("row_key"))
    )


def history_last_per_day(shops: DataFrame, pays: DataFrame) -> DataFrame:
    """``last_per_day`` of the enriched payments.  The log is reduced while its rows are
    ids and times only, which a hash aggregate can do; shop columns join afterwards."""
    known = pays.join(shops.select("shop_id"), "shop_id", "left_semi")
    dated = known.select("user_id", "shop_id", "seq", date_prefix("pay_time").alias("pay_date"), parse_ts19("pay_time").alias("pay_time"))
    last = (
        deal_out(dated.where(F.col("pay_date").isNotNull()), *HISTORY_KEYS, rows=pays.count())
        .groupBy(*HISTORY_KEYS)
        .agg(F.max_by("shop_id", "seq").alias("shop_id"), F.max_by("pay_time", "seq").alias("pay_time"), F.max("seq").alias("seq"))
    )
    return last.join(_shop_columns(shops), "shop_id").withColumn("row_key", row_key("user_id", F.col("pay_date"))).select(*HISTORY_COLUMNS)


def upsert_history(spark: SparkSession, root: str, records: DataFrame) -> None:
    """Load enriched records into the history table at ``root``, creating it if absent.
    Within the load the last record per user and day wins; it then replaces that of earlier
    loads, and all other records are kept."""
    loads.add(last_per_day(records).sortWithinPartitions(*HISTORY_KEYS), root, SEARCHABLE)


def _by_user(records: DataFrame, rows: int) -> DataFrame:
    """Each user in one file, where the rows of few users share a row group."""
    return deal_out(records.select(*HISTORY_COLUMNS), "user_id", rows=rows).sortWithinPartitions(*HISTORY_KEYS)


def add_history(root: str, records: DataFrame, rows: int = 0) -> None:
    """``upsert_history`` for records that hold each user and day once.  ``rows`` says how many
    they are at most; many are sorted in more shares."""
    loads.add(_by_user(records, rows), root, SEARCHABLE)


def compact_history(spark: SparkSession, root: str) -> None:
    """Merge all loads so far into one folder; run it after every few dozen loads."""
    loads.compact(_by_user(read_history(spark, root), loads.read(spark, root).count()), root, SEARCHABLE)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    rows = loads.latest(spark, root, HISTORY_KEYS, DETAILS)
    return rows.select(*HISTORY_KEYS, *DETAILS, row_key("user_id", F.col("pay_date")).alias("row_key"))


def history_range(
    spark: SparkSession, root: str, user_id: int, start: str, end: str, inclusive_end: bool = False
) -> DataFrame:
    """One user's records with ``start <= pay_date < end`` (``<= end`` when inclusive),
    in date order.  Dates may be written yyyy-MM-dd, yyyy.MM.dd or yyyyMMdd."""
    low, high = F.lit(parse_date_text(start)), F.lit(parse_date_text(end))
    before_end = F.col("pay_date") <= high if inclusive_end else F.col("pay_date") < high
    found = read_history(spark, root).where((F.col("user_id") == user_id) & (F.col("pay_date") >= low) & before_end)
    return found.orderBy("pay_date")


# ---------------------------------------------------------------- queries over a folder


def run_history_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return history_row_keys(tables.payments(spark, folder))


def run_history_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return history_enrich(tables.shops(spark, folder), tables.payments(spark, folder))


def run_history_last_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return history_last_per_day(tables.shops(spark, folder), tables.payments(spark, folder))


# ---------------------------------------------------------------- the same results in SQL

_PAY_DATE = "try_strptime(substr(pay_time, 1, 10), '%Y-%m-%d')::date"
_TRIM = "nullif(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"

HISTORY_ROW_KEYS_SQL = """
select seq, user_id, printf('%08d', user_id) || replace(substr(pay_time, 1, 10), '-', '') as row_key
from user_pay
"""

HISTORY_ENRICH_SQL = f"""
select p.seq, p.user_id, p.shop_id, {_PAY_DATE} as pay_date,
       try_strptime(substr(pay_time, 1, 19), '%Y-%m-%d %H:%M:%S') as pay_time,
       {_TRIM.format(c="s.city_name")} as city_name, s.cate_2_name, coalesce(s.per_pay, 0) as per_pay,
       printf('%08d', p.user_id) || strftime({_PAY_DATE}, '%Y%m%d') as row_key
from user_pay p join shop_info s on p.shop_id = s.shop_id
where {_PAY_DATE} is not null
"""

HISTORY_LAST_PER_DAY_SQL = f"""
select user_id, pay_date, seq, shop_id, pay_time, city_name, cate_2_name, per_pay, row_key from (
  select *, row_number() over (partition by user_id, pay_date order by seq desc) as rn
  from ({HISTORY_ENRICH_SQL})
) where rn = 1
"""
