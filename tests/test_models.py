"""The predictive views rank held-out (later) orders better than chance."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ecomstar import jobs
from ecomstar.plans.layers import star_from_folder


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(df)


def test_low_score_model_auc(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    out = jobs.low_score_model(spark, path)
    assert out.columns == ["FeedbackID", "p_low"]
    labels = star_from_folder(spark, path).dim_feedbacks.select(
        "FeedbackID", (F.col("FeedbackScore") <= 2).cast("double").alias("y")
    )
    scored = out.join(labels, "FeedbackID")
    assert scored.count() >= 1000
    assert scored.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    assert _auc(scored, "p_low", "y") >= 0.58


def test_late_delivery_model_auc(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    out = jobs.late_delivery_model(spark, path)
    known = out.where(F.col("late").isNotNull()).withColumn("late", F.col("late").cast("double"))
    assert known.count() > 500
    assert _auc(known, "p_late", "late") >= 0.58
