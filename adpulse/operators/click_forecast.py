"""Which users will break the daily click limit, judged from their morning.

The forecast is a logistic regression on what a user did with one ad before
noon (UTC).  It is trained on whole past days.  The activity comes from one
aggregate, so the same columns can be kept up to date by a stream.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def daily_activity(clicks: DataFrame) -> DataFrame:
    """Per user, day and ad: all ``clicks``, those of the ``morning`` and in how many ``hours`` of it they fell.

    ``clicks`` needs ``click_date``, ``click_ms``, ``user_id`` and ``ad_id``; it can be a stream.
    """
    hour = F.floor(F.pmod("click_ms", F.lit(24 * HOUR_MS)) / HOUR_MS).cast("int")
    morning = hour < 12
    hours = F.bit_or(F.when(morning, F.call_function("shiftleft", F.lit(1), hour)).otherwise(0))
    return clicks.groupBy("user_id", "click_date", "ad_id").agg(
        F.count("*").alias("clicks"), F.count_if(morning).alias("morning"), F.bit_count(hours).alias("hours"))


def fit_forecast(activity: DataFrame, threshold: int = 50) -> PipelineModel:
    """Train on whole days of :func:`daily_activity`.

    Equal mornings are counted first, so the training rows are few however
    many users there are.  Two certain cases are added: nobody without clicks is
    heavy, and everybody over the limit by noon is.  So a model also
    comes out of days without any heavy clicker, or without any clicks.
    """
    heavy = (F.col("clicks") > threshold).cast("double").alias("heavy")
    mornings = activity.where("morning > 0").groupBy("morning", "hours", heavy).agg(F.count("*").cast("double").alias("times"))
    certain = activity.sparkSession.createDataFrame(
        [(0, 0, 0.0, 1.0), (threshold + 1, 1, 1.0, 1.0)], "morning long, hours int, heavy double, times double")
    stages = [VectorAssembler(inputCols=["log_morning", "hours"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="heavy", weightCol="times", regParam=1e-4)]
    return Pipeline(stages=stages).fit(_scaled(mornings.unionByName(certain)))


def _scaled(activity: DataFrame) -> DataFrame:
    return activity.withColumn("log_morning", F.log1p("morning"))


def score_mornings(activity: DataFrame, model: PipelineModel) -> DataFrame:
    """Per user, day and ad with a click before noon, a ``score`` from 0 to 1; works on streams too."""
    scored = model.transform(_scaled(activity.where("morning > 0")))
    return scored.select("user_id", "click_date", "ad_id", vector_to_array("probability")[1].alias("score"))
