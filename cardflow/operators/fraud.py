"""Fraud review labels, review conflicts, and a fraud classifier.

Reviews arrive days or weeks after a transaction; a transaction may be
reviewed more than once and the latest review counts.  The classifier is a
Spark ML pipeline trained on message fields only (never the review), so it
can score transactions as they stream in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum
from cardflow.schema import TXN_KEY

# Model inputs.  Hour of day, a missing key and the partition were tried and
# carried no signal on the reviewed transactions.
FEATURES = ["log_amount", "no_amount", "negative_amount", "n_cards", "no_cards", "n_users",
            "no_country"]


def normalised_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a null position read as the first user and a trimmed, lower-case outcome."""
    return reviews.select(
        "review_id", "topic", "partition", "offset",
        F.coalesce(F.col("pos"), F.lit(0)).alias("pos"),
        "reviewed_at", F.lower(F.trim(F.col("outcome"))).alias("outcome"), "is_fraud")


def current_labels(reviews: DataFrame) -> DataFrame:
    """Per reviewed transaction: the latest review (ties: larger id) and the review count.

    ``max_by`` over a (time, id) struct is a partial aggregate, so a
    transaction reviewed many times never gathers its reviews in one task.
    """
    r = normalised_reviews(reviews)
    order = F.struct(F.col("reviewed_at"), F.col("review_id"))
    latest = r.groupBy(*TXN_KEY).agg(
        F.max_by(F.struct("is_fraud", "review_id", "reviewed_at"), order).alias("l"),
        F.count(F.lit(1)).alias("reviews"))
    return latest.select(*TXN_KEY, F.col("l.is_fraud").alias("is_fraud"),
                         F.col("l.review_id").alias("review_id"),
                         F.col("l.reviewed_at").alias("reviewed_at"), "reviews")


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Transactions whose reviews hold both fraud and legitimate verdicts."""
    r = normalised_reviews(reviews)
    out = r.groupBy(*TXN_KEY).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("is_fraud").alias("verdicts"),
        F.array_join(F.array_sort(F.collect_set("outcome")), ",").alias("outcomes"),
        F.min("reviewed_at").alias("first_at"),
        F.max("reviewed_at").alias("last_at"))
    return out.where(F.col("verdicts") >= 2).drop("verdicts")


def loss_by_country(labelled: DataFrame) -> DataFrame:
    """Review and fraud figures per nationality, unreviewed transactions included.

    ``labelled`` has one row per transaction with nationality, tran_amount and
    is_fraud, which is null without a clear review.
    """
    is_fraud = F.col("is_fraud") == 1
    return (labelled.groupBy("nationality")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count("is_fraud").alias("reviewed"),
                 F.count_if(is_fraud).alias("frauds"),
                 money_sum(F.when(is_fraud, F.col("tran_amount"))).alias("fraud_amount"))
            .select("nationality", "transactions", "reviewed", "frauds",
                    F.when(F.col("reviewed") > 0, F.col("frauds") / F.col("reviewed"))
                    .alias("fraud_rate"), "fraud_amount"))


def transaction_features(flat: DataFrame) -> DataFrame:
    """Numeric features of a transaction from its message fields.

    ``flat`` holds flat rows plus ``n_users``, the users in the message.
    """
    amount = F.col("tran_amount")
    n_cards = F.coalesce(F.size("tran_card_type"), F.lit(0))
    return flat.select(
        *TXN_KEY,
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))), F.lit(0.0)).alias("log_amount"),
        amount.isNull().cast("double").alias("no_amount"),
        F.coalesce(amount < 0, F.lit(False)).cast("double").alias("negative_amount"),
        F.greatest(n_cards, F.lit(0)).cast("double").alias("n_cards"),
        (n_cards <= 0).cast("double").alias("no_cards"),
        F.col("n_users").cast("double").alias("n_users"),
        F.col("nationality").isNull().cast("double").alias("no_country"))


def fraud_pipeline() -> Pipeline:
    """Assemble, scale and fit a class-weighted logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=100, regParam=0.01, probabilityCol="prob"),
    ])


def with_class_weights(labelled: DataFrame) -> DataFrame:
    """Weight each class by the inverse of its share, so rare fraud is not ignored."""
    shares = labelled.agg(F.avg("label").alias("p"))
    return labelled.crossJoin(F.broadcast(shares)).withColumn(
        "weight", F.when(F.col("label") == 1, 0.5 / F.col("p")).otherwise(0.5 / (1 - F.col("p")))
    ).drop("p")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with FEATURES and a 0/1 ``label``.

    Without rows of both labels there is nothing to learn, and every transaction
    gets the same score of 0.5.
    """
    labels = labelled.agg(F.count_distinct("label")).first()[0]
    if labels < 2:
        labelled = labelled.sparkSession.createDataFrame(
            [(label, *[0.0] * len(FEATURES)) for label in (0.0, 1.0)], ["label", *FEATURES])
    return fraud_pipeline().fit(with_class_weights(labelled))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Rows with ``score``, the modelled probability of fraud."""
    scored = model.transform(features)
    return scored.withColumn("score", vector_to_array(F.col("prob")).getItem(1)).drop(
        "raw", "features", "rawPrediction", "prob", "prediction")

