"""The batch merchant job.

Reads the shop and payment text logs with their fixed schemas, types them (blank
numbers 0, bad ids rejected) and writes three reports: the ten shops with the highest
average daily turnover, total turnover per shop and the top shops per city and
category segment.  The payment text is read once and reduced to one row per shop; that
small table is written to the output folder, and all three reports come from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import merchants
from paylens.sources.text import read_payment_text, read_shop_text
from paylens.sources.versions import write_version


def run(spark: SparkSession, shop_path: str, pay_path: str, out: str) -> DataFrame:
    """Run the job; returns the written top-10 table."""
    shops, rejects = read_shop_text(spark, shop_path)
    pays = read_payment_text(spark, pay_path).select("shop_id", F.col("pay_text").alias("pay_time"))
    write_version(rejects, f"{out}/shop_rejects")
    shops = spark.read.parquet(write_version(shops, f"{out}/shops_typed"))
    stats = spark.read.parquet(write_version(merchants.shop_pay_stats(pays), f"{out}/shop_pay_stats"))
    best = merchants.highest_average(merchants.average_turnover(shops, stats))
    top = write_version(best, f"{out}/top_shops_avg_daily")
    write_version(merchants.highest_total(merchants.turnover(shops, stats)), f"{out}/shops_by_total_turnover")
    write_version(merchants.top_of_segments(shops, stats), f"{out}/top_shops_per_segment")
    return spark.read.parquet(top).orderBy(F.desc("average"), "shop_id")
