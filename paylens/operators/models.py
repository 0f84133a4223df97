"""Label models: fill in the gender of visitors and the channel of content items that
have no label, so the gender and channel reports can cover every visit.

Both models are Spark ML pipelines trained and applied on executors; nothing is
collected to the driver except the fixed channel lookup (twelve ids) used to name
feature columns.  Labelled rows whose id ends in 0 (``id % 10 == 0``) are held out from
training and scored like unlabelled ones, so accuracy can be measured on them.

* Gender: a visitor's features are the shares of its visits that went to each content
  channel (plus unknown channel) and the log of its visit count; a logistic regression
  separates the two labels.
* Channel: an item's title and url become word tokens and character bigrams (titles
  are mostly unsegmented Chinese), hashed into a term-frequency vector for a
  multinomial naive Bayes model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import traffic
from paylens.session import fresh_path
from paylens.sources import tables
from paylens.sources.versions import write_version

HOLDOUT_MOD = 10


def held_out(id_col: str) -> F.Column:
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MOD)) == 0


# ---------------------------------------------------------------- gender of visitors


def visitor_features(visits: DataFrame, detail: DataFrame, channel_ids: list[int]) -> DataFrame:
    """Per visitor: ``label`` (its gender, null when unknown) and channel-share features.
    Visits are counted per (visitor, item) before the item join, so a visitor's repeated
    views of one item reach the join as one row."""
    per_item = (
        traffic.distinct_visits(visits, ["visitor_id", "content_id", "gender_id"])
        .groupBy("visitor_id", "content_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("gender_id").alias("gender_id"))
    )
    v = per_item.join(detail.select("content_id", "channel_id"), "content_id", "left")
    counts = [
        F.sum(F.when(F.col("channel_id") == F.lit(c), F.col("n")).otherwise(0)).alias(f"ch_{c}")
        for c in channel_ids
    ] + [F.sum(F.when(F.col("channel_id").isNull(), F.col("n")).otherwise(0)).alias("ch_none")]
    per = v.groupBy("visitor_id").agg(F.max("gender_id").alias("gender_id"), F.sum("n").alias("n"), *counts)
    share_cols = [f"ch_{c}" for c in channel_ids] + ["ch_none"]
    return per.select(
        "visitor_id",
        F.col("gender_id").cast("double").alias("label"),
        F.log1p("n").alias("log_visits"),
        *[(F.col(c) / F.col("n")).alias(c) for c in share_cols],
    )


def _gender_pipeline(feature_cols: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, labelCol="label", featuresCol="features"),
        ]
    )


def visitor_gender_model(visits: DataFrame, detail: DataFrame, channels: DataFrame) -> DataFrame:
    """``visitor_id, gender_id`` for every visitor without a label and every held-out one."""
    channel_ids = sorted(r.id for r in channels.select("id").collect())
    feats = visitor_features(visits, detail, channel_ids)
    feature_cols = [c for c in feats.columns if c not in ("visitor_id", "label")]
    train = feats.where(F.col("label").isNotNull() & ~held_out("visitor_id"))
    model = _gender_pipeline(feature_cols).fit(train)
    score = feats.where(F.col("label").isNull() | held_out("visitor_id"))
    return model.transform(score).select("visitor_id", F.col("prediction").cast("int").alias("gender_id"))


def classified_gender_traffic(
    visits: DataFrame, detail: DataFrame, channels: DataFrame, genders: DataFrame
) -> DataFrame:
    """Gender traffic with every visitor classified: known labels kept, the rest predicted.
    One visitor-to-gender table meets the visit tuples in a single join."""
    predicted = visitor_gender_model(visits, detail, channels).withColumnRenamed("gender_id", "predicted")
    known = (
        visits.where(F.col("gender_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max("gender_id").alias("known"))
    )
    labels = known.join(predicted, "visitor_id", "full").select(
        "visitor_id", F.coalesce("known", "predicted").alias("gender_id")
    )
    daily = traffic.daily_label_traffic(traffic.visit_tuples(visits, "visitor_id"), labels, "gender_id")
    return traffic.label_breakdown(daily, genders)


# ---------------------------------------------------------------- channel of content


def _item_tokens(detail: DataFrame) -> DataFrame:
    title = F.coalesce(F.col("title"), F.lit(""))
    text = F.lower(F.concat_ws(" ", title, F.coalesce(F.col("url"), F.lit(""))))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    chars = F.filter(F.split(F.regexp_replace(F.lower(title), r"[\s\p{P}\p{S}]+", ""), ""), lambda c: F.length(c) > 0)
    return detail.select("content_id", "channel_id", words.alias("words"), chars.alias("chars"))


def content_channel_model(detail: DataFrame, channels: DataFrame) -> DataFrame:
    """``content_id, channel_id`` for every item without a channel and every held-out one."""
    items = _item_tokens(detail).withColumn("channel_key", F.col("channel_id").cast("string"))
    stages = [
        StringIndexer(inputCol="channel_key", outputCol="label"),
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, chars, bigrams) AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(smoothing=0.5, modelType="multinomial", labelCol="label", featuresCol="features"),
    ]
    known = channels.select(F.col("id").alias("channel_id"))
    train = (
        items.where(F.col("channel_id").isNotNull() & ~held_out("content_id"))
        .join(known, "channel_id", "left_semi")
    )
    model = Pipeline(stages=stages).fit(train)
    # The classifier predicts label indexes; map them back to channel ids.
    ids = F.array(*[F.lit(int(x)) for x in model.stages[0].labelsArray[0]])
    score = items.where(F.col("channel_id").isNull() | held_out("content_id")).withColumn(
        "channel_key", F.lit(None).cast("string")
    )
    scorer = PipelineModel(stages=model.stages[1:])
    return scorer.transform(score).select(
        "content_id", F.element_at(ids, F.col("prediction").cast("int") + 1).alias("channel_id")
    )


# ---------------------------------------------------------------- queries over a folder


def run_visitor_gender_model(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_gender_model(
        tables.visits(spark, folder),
        tables.read_table(spark, folder, "content_detail"),
        tables.read_table(spark, folder, "common_channel"),
    )


def run_content_channel_model(spark: SparkSession, folder: str) -> DataFrame:
    return content_channel_model(
        tables.read_table(spark, folder, "content_detail"),
        tables.read_table(spark, folder, "common_channel"),
    )


def run_classified_gender_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the classified gender traffic table and returns it."""
    traffic_table = classified_gender_traffic(
        tables.visits(spark, folder),
        tables.read_table(spark, folder, "content_detail"),
        tables.read_table(spark, folder, "common_channel"),
        tables.read_table(spark, folder, "common_gender"),
    )
    return spark.read.parquet(write_version(traffic_table, fresh_path(spark, "classified-gender")))
