"""Prepares a text corpus for training: toxic documents go, one document of each group of
near copies stays, personal data is masked, sources are mixed and texts become piece ids.

Each stage takes the documents that the one before it kept, as ``(spark, docs, folder)``,
and returns a DataFrame that is written to the shared work folder before the next one
starts.  A job that loses executors therefore repeats at most the current stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import mixing, pieces, pii, simhash, toxicity
from paylens.session import fresh_path
from paylens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the folder's labels."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id; of several with
    that id, or none, always the same one.  Rows are compared by numbers of their own, so
    texts that share an id, or have none, stay unless they are near copies.  The numbers are
    written before they are used, so that no later pass deals them anew."""
    path = fresh_path(spark, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(spark, rows.select(F.col("number").alias("doc_id"), "doc.text"))
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc"), "number")
    ranked = rows.select("number", order.alias("place")).join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
    first = ranked.groupBy("component_id").agg(F.min("place").alias("place")).select("place.number")
    return rows.join(first, "number", "left_semi").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = pii.with_spans(rows, pii.fit_judge(docs))
    masked = found.select("doc", pii.redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return masked.select(*[new.get(f.name, F.col("doc")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in training order."""
    return mixing.mix(docs, mixing.source_rates(docs), number=None)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, in the order given."""
    return pieces.encode(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
