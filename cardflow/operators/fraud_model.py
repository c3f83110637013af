"""A fraud model learnt from labelled transactions, and scores of later ones.

Logistic regression over the amount, the hour, the category and whether the
merchant has a place. It reads nothing that is known only later, and gives
every transaction a score, whatever is missing in it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The amount counts on a scale of doublings, cut off where hardly any purchase lies.
MAX_DOUBLINGS = 20.0


def _features(silver: DataFrame) -> DataFrame:
    """Key, time, label and the model's inputs, none of them null."""
    doublings = F.log2(F.greatest("amt", F.lit(0.01)))
    return silver.select(
        "trans_num", "transaction_timestamp", F.col("is_fraud").cast("double").alias("label"),
        F.coalesce(F.least(doublings, F.lit(MAX_DOUBLINGS)), F.lit(0.0)).alias("doublings"),
        F.coalesce(F.hour("transaction_timestamp").cast("string"), F.lit("none")).alias("hour"),
        F.concat_ws(" ", F.lit("in"), F.trim("category")).alias("category"),
        (F.col("merch_lat").isNull() | F.col("merch_long").isNull()).cast("double").alias("placeless"))


def train(silver: DataFrame, until: datetime) -> PipelineModel:
    """Learn from labelled transactions before ``until``.

    Two made-up transactions that differ in their label alone are added, so
    that there is a model even where no fraud, or nothing at all, is known.
    """
    known = _features(silver).where((F.col("transaction_timestamp") < F.lit(until)) & F.col("label").isNotNull())
    known = known.unionByName(silver.sparkSession.createDataFrame(
        [(None, None, label, 0.0, "none", "in", 0.0) for label in (0.0, 1.0)], known.schema.simpleString().removeprefix("struct<")[:-1]))
    texts = ["hour", "category"]
    steps = [
        StringIndexer(inputCols=texts, outputCols=[f"{c}_number" for c in texts], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_number" for c in texts], outputCols=[f"{c}_flags" for c in texts], handleInvalid="keep"),
        VectorAssembler(inputCols=["doublings", "placeless", *[f"{c}_flags" for c in texts]], outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(known)


def score(silver: DataFrame, model: PipelineModel, since: datetime) -> DataFrame:
    """``trans_num`` and ``fraud_score`` (0 to 1, higher is likelier fraud) of every transaction from ``since`` on."""
    later = _features(silver).where(F.col("transaction_timestamp") >= F.lit(since)).drop("label")
    return model.transform(later).select("trans_num", vector_to_array("probability")[1].alias("fraud_score"))


def share_ranked(scores: DataFrame, silver: DataFrame) -> float:
    """Share of all pairs of a fraud and another transaction in which the fraud scores higher; equal scores count half."""
    judged = scores.join(silver.select("trans_num", F.col("is_fraud").cast("double").alias("label")), "trans_num").where("label is not null")
    measure = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", metricName="areaUnderROC", numBins=0)
    return measure.evaluate(judged)
