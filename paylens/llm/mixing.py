"""Mixing sources to target weights by Poisson replication.

Every source gets the repetition rate that brings its characters to the wanted share while
the total stays about the same.  A document's number of copies inverts the Poisson
distribution of that rate at a uniform number hashed from its id, so the same seed always
gives the same mixture and no task needs to know about another.  Copies are then shuffled
globally by a hash of document and copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import read_table

BROADCAST_STEPS = 2_000_000  # probabilities of all sources together, 16 MB
TAIL = 40  # entries of a distribution beyond mean plus ten deviations


def uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) from a hash of ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(2**53))


def _last_step(rate: Column) -> Column:
    return F.ceil(rate + 10 * F.sqrt(rate) + TAIL)


def poisson_steps(rate: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events at ``rate``, as far as double precision
    tells them from 1."""
    last = _last_step(rate).cast("int")
    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + F.exp(log))).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), first, step, lambda done: done["steps"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """``(source, rate)``: mean copies of each source's documents.

    ``weights`` are the wanted shares of characters, in any unit; sources that it does not
    name get rate 0.  Without weights, each source's share is raised to the power
    ``flatten`` and scaled again, which lifts small sources.  Null is a source of its own;
    a source without characters keeps rate 1."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(flatten))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        wanted = F.coalesce(F.when(F.col("source").isNotNull(), F.element_at(table, F.col("source"))), F.lit(0.0)).cast("double")
    sizes = sizes.withColumn("wanted", F.when(F.col("chars") > 0, wanted).otherwise(0.0))
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("wanted").alias("wanted")).first()
    scale = (total["chars"] or 0.0) / (total["wanted"] or 1.0)
    rate = F.when(F.col("chars") > 0, F.col("wanted") * scale / F.col("chars")).otherwise(1.0)
    return sizes.select("source", rate.alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 11, number: str | None = "copy_no") -> DataFrame:
    """``docs`` repeated by the rate of their source and shuffled globally, with the number
    of each copy, from 1, in the column ``number`` (None adds none).

    Rows without a ``doc_id`` are hashed by their text; repeated rows get the same number of
    copies; an empty table stays empty; further columns stay, but one named as ``number``
    is replaced."""
    steps = rates.select("source", F.when(F.col("rate") > 0, poisson_steps(F.col("rate"))).alias("steps")).alias("r")
    if (rates.agg(F.sum(_last_step(F.col("rate")))).first()[0] or 0) <= BROADCAST_STEPS:
        steps = F.broadcast(steps).alias("r")
    # A document travels as one column, so its own column names cannot clash with these.
    own = F.struct(*[c for c in docs.columns if c != number])
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.col("text")).alias("key"), "source", own.alias("doc")).alias("d")
    copies = F.coalesce(F.size(F.filter("steps", lambda p: p <= uniform(seed, "key"))), F.lit(0))
    mixed = (
        rows.join(steps, F.col("d.source").eqNullSafe(F.col("r.source")))
        .select("key", "doc", copies.alias("copies"))
        .where("copies > 0")
        .select("key", "doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc", "copy", F.xxhash64(F.lit(seed + 1), "key", "copy").alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
    )
    return mixed.select("doc.*", *([F.col("copy").alias(number)] if number else []))


def run_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, small sources lifted, in training order."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, source_rates(docs))
