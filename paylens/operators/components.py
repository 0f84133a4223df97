"""Connected components of a graph whose edges live in a DataFrame.

Edges shrink to stars by two alternating steps: every node hands its larger neighbours to
its smallest one, then its smaller neighbours and itself.  Each step is an aggregate with
map-side combine and an equi-join, so a node with very many neighbours is split by
adaptive execution, and neither edges nor components reach the driver.  Every pass is
written to the shared work folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import fresh_path


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``, both long: the root is the
    smallest node reachable.  Loops, repeated and reversed edges change nothing; no edges
    give no rows; rows with a null end are ignored."""
    lower, upper = F.least("a", "b").alias("v"), F.greatest("a", "b").alias("u")
    stars = _written(spark, edges.where("a != b").select(upper, lower).distinct())
    while not _settled(stars):
        stars = _written(spark, _to_smaller(_to_larger(stars)))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _written(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = fresh_path(spark, "stars")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _settled(stars: DataFrame) -> bool:
    """True once every node that has a smaller neighbour has exactly one, a root."""
    ups = stars.groupBy("u").agg(F.count("*").alias("n"))
    if not ups.where("n > 1").isEmpty():
        return False
    return stars.select("v").join(ups.select(F.col("u").alias("v")), "v", "left_semi").isEmpty()


def _to_larger(stars: DataFrame) -> DataFrame:
    both = stars.select("u", "v").unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
