"""SQL over registered views with bound named parameters.

Analysts query the shop and log tables by name; parameters are bound by Spark
(``:name`` markers), never pasted into the statement text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.sources import tables

# Payments and distinct payers per city for shops at or above a spend level, since a day.
CITY_PAYMENTS_STATEMENT = """
SELECT regexp_replace(s.city_name, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '') AS city_name,
       count(*) AS payments,
       count(DISTINCT p.user_id) AS payers
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
WHERE s.per_pay >= :min_per_pay AND substr(p.pay_time, 1, 10) >= :since
GROUP BY 1
"""


def register_views(spark: SparkSession, folder: str, names: Sequence[str] = ("shop_info", "user_pay", "user_view")) -> None:
    for name in names:
        tables.read_table(spark, folder, name).createOrReplaceTempView(name)


def query(spark: SparkSession, statement: str, **params) -> DataFrame:
    return spark.sql(statement, args=params)


def run_sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    register_views(spark, folder)
    return query(spark, CITY_PAYMENTS_STATEMENT, min_per_pay=10, since="2016-10-01")


SQL_OVER_VIEWS_SQL = """
select regexp_replace(s.city_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') as city_name,
       count(*) as payments, count(distinct p.user_id) as payers
from user_pay p join shop_info s on p.shop_id = s.shop_id
where s.per_pay >= 10 and substr(p.pay_time, 1, 10) >= '2016-10-01'
group by 1
"""
