"""Chance that a customer pays again in the coming month, so that offers reach those about to
leave.

Every customer is described by what the logs say up to a day: how often and how recently they
paid and viewed shops.  A logistic regression learns from the month before that day, where
it is known who came back, and then scores the coming month.  The logs are read once for both
months and reduced to one row per customer and month before anything is learnt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import date_prefix, parse_date_text
from paylens.session import deal_out, fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version

RECENT_DAYS = (7, 30, 90)


def customer_months(pays: DataFrame, views: DataFrame, start: dt.date) -> DataFrame:
    """One row per customer and first day of a month, ``start`` and a month earlier, for those
    who had paid before that day: numbers that describe the customer up to then, and
    ``returned``, whether they paid from then until ``start``."""
    log = (
        pays.select("user_id", date_prefix("pay_time").alias("day"), F.lit(True).alias("paid"))
        .unionByName(views.select("user_id", date_prefix("view_time").alias("day"), F.lit(False).alias("paid")))
        .where(F.col("day") < F.lit(start))
        .transform(deal_out, "user_id", rows=pays.count() + views.count())  # serves both aggregates
        .groupBy("user_id", "day")
        .agg(F.count_if("paid").alias("pays"), F.count_if(~F.col("paid")).alias("views"))
    )
    firsts = F.array(F.lit(start), F.add_months(F.lit(start), -1))
    rows = log.select("*", F.explode(firsts).alias("month")).withColumn("age", F.date_diff("month", "day"))
    before = F.col("age") > 0
    counts = [
        F.log1p(F.sum(F.when(before & (F.col("age") <= days), F.col(kind)).otherwise(0))).alias(f"{kind}_{days}")
        for kind in ("pays", "views")
        for days in (*RECENT_DAYS, 100_000)
    ]
    paid_before = before & (F.col("pays") > 0)
    return (
        rows.groupBy("user_id", "month")
        .agg(
            F.max(F.when(~before & (F.col("pays") > 0), 1).otherwise(0)).alias("returned"),
            F.log1p(F.count_if(paid_before)).alias("days_paid"),
            F.log(F.min(F.when(paid_before, F.col("age")))).alias("last_paid"),
            F.log(F.max(F.when(paid_before, F.col("age")))).alias("first_paid"),
            *counts,
        )
        .where("last_paid is not null")
        .withColumn("pace", F.col("days_paid") - F.col("first_paid"))
    )


def return_scores(months: DataFrame, start: dt.date) -> DataFrame:
    """``user_id, return_probability`` for every customer of ``customer_months``.  Where the
    month before shows only one outcome, or no customers, all get its smoothed share."""
    known, asked = months.where(F.col("month") < F.lit(start)), months.where(F.col("month") == F.lit(start))
    total = known.agg(F.count("*").alias("n"), F.count_if(F.col("returned") == 1).alias("came")).first()
    if total.came in (0, total.n):
        return asked.select("user_id", F.lit((total.came + 1) / (total.n + 2)).alias("return_probability"))
    inputs = [c for c in months.columns if c not in ("user_id", "month", "returned")]
    learner = LogisticRegression(labelCol="returned", maxIter=100, regParam=1e-4)
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), learner]).fit(known)
    return model.transform(asked).select("user_id", vector_to_array("probability")[1].alias("return_probability"))


def run_customer_return_scores(spark: SparkSession, folder: str, start: str = "2016-10-01") -> DataFrame:
    day = parse_date_text(start)
    months = customer_months(tables.payments(spark, folder), tables.views(spark, folder), day)
    # Written once, as the model passes over them many times.
    path = write_version(months, fresh_path(spark, "customer-months"))
    return return_scores(spark.read.parquet(path), day)
