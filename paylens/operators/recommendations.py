"""Content items that a visitor has not seen yet and is likely to open next.

Two things tell most about the next item: how many visitors an item has, and whether it is
read more by one gender.  Visitors whose gender is unknown get a likelihood from the items they
have seen.  It is rounded to quarters, so every visitor belongs to one of five tastes, and each
taste has one ranked list of items.  A visitor who has seen n items finds the ``k`` best unseen
ones within the first ``k + n`` of that list, so the work grows with the visits and
not with visitors times items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version

TASTES = 5
SMOOTHING = 20  # visitors of average taste added to each item
HEAD = 100  # places per taste that are sent to every task


def seen_items(visits: DataFrame, start: str) -> DataFrame:
    """``visitor_id, content_id, gender_id``, each visitor and item once, of visits before
    ``start`` (UTC).  Visits without an item stay, as their visitors get recommendations too."""
    early = visits.where(F.col("ts") < F.lit(f"{start}+00:00").cast("timestamp"))
    return early.groupBy("visitor_id", "content_id").agg(F.max("gender_id").alias("gender_id"))


def item_tastes(seen: DataFrame, items: DataFrame) -> DataFrame:
    """Per item of ``items`` or ``seen``: its visitors, ``ones`` (how much more than average it
    is read by visitors of gender 1), ``zeros`` (of gender 0) and ``evidence``, thousandths of
    the logarithm of their ratio, whole so that sums don't depend on row order."""
    one, zero = F.count_if(F.col("gender_id") == 1), F.count_if(F.col("gender_id") == 0)
    read = seen.where("content_id is not null").groupBy("content_id")
    counted = read.agg(F.count("*").alias("readers"), one.alias("n1"), zero.alias("n0"))
    total = counted.agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0")).first()
    share = ((total.n1 or 0) + 1) / ((total.n1 or 0) + (total.n0 or 0) + 2)
    listed = items.select("content_id", F.lit(True).alias("listed"))
    ratio = (F.col("n1") + SMOOTHING * share) / (F.col("n1") + F.col("n0") + SMOOTHING)
    return (
        counted.join(listed, "content_id", "full")
        .na.fill(0, ["readers", "n1", "n0"])
        .select(
            "content_id",
            "readers",
            F.col("listed").isNotNull().alias("listed"),
            (ratio / share).alias("ones"),
            ((1 - ratio) / (1 - share)).alias("zeros"),
        )
        .withColumn("evidence", F.round(1000 * F.log(F.col("ones") / F.col("zeros"))).cast("long"))
    )


def visitor_tastes(seen: DataFrame, tastes: DataFrame) -> DataFrame:
    """``visitor_id, taste, n_seen``: taste runs from 0 (gender 0) to ``TASTES - 1`` (gender 1)."""
    likely = 1 / (1 + F.exp(-F.coalesce(F.sum("evidence"), F.lit(0)) / 1000))
    return (
        seen.join(tastes.select("content_id", "evidence"), "content_id", "left")
        .groupBy("visitor_id")
        .agg(F.max("gender_id").alias("gender_id"), likely.alias("likely"), F.count("content_id").alias("n_seen"))
        .select("visitor_id", F.round(F.coalesce("gender_id", "likely") * (TASTES - 1)).cast("int").alias("taste"), "n_seen")
    )


def recommend(seen: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``visitor_id, position, content_id``: for every visitor of ``seen`` the ``k`` best items of
    ``items`` that they have not seen, or all of them if fewer; ties go to the smaller id."""
    tastes = item_tastes(seen, items)
    visitors = visitor_tastes(seen, tastes)
    deepest = k + (visitors.agg(F.max("n_seen")).first()[0] or 0)
    leaning = F.col("taste") / (TASTES - 1)
    by_score = Window.partitionBy("taste").orderBy(F.desc("score"), "content_id")
    # Spark cuts each task's share of a list at the deepest place before it merges them.
    ranked = (
        tastes.where("listed")
        .select("content_id", "readers", "ones", "zeros", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1))).alias("taste"))
        .withColumn("score", F.col("readers") * (leaning * F.col("ones") + (1 - leaning) * F.col("zeros")))
        .select("taste", "content_id", F.row_number().over(by_score).alias("place"))
        .where(F.col("place") <= deepest)
    )
    wanted = visitors.select("visitor_id", "taste", F.explode(F.sequence(F.lit(1), (F.col("n_seen") + k).cast("int"))).alias("place"))
    # Every visitor asks for the first places, so these few rows go to every task.
    top, rest = F.col("place") <= HEAD, F.col("place") > HEAD
    offers = wanted.where(top).join(F.broadcast(ranked.where(top)), ["taste", "place"])
    offers = offers.unionByName(wanted.where(rest).join(ranked.where(rest), ["taste", "place"]))
    new = offers.join(seen.select("visitor_id", "content_id"), ["visitor_id", "content_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("visitor_id").orderBy("place"))
    return new.select("visitor_id", position.alias("position"), "content_id").where(F.col("position") <= k)


def run_content_recommendations(spark: SparkSession, folder: str, start: str = "2016-10-25 00:00:00", k: int = 10) -> DataFrame:
    seen = seen_items(tables.visits(spark, folder), start)
    # Written once, as several passes read it.
    path = write_version(seen, fresh_path(spark, "seen-items"))
    return recommend(spark.read.parquet(path), tables.read_table(spark, folder, "content_detail", ["content_id"]), k)
