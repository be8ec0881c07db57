"""Which accounts will stay but use far fewer seats."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators.evaluation import roc_auc
from retentia.operators.survival import linear_encoding, linear_inputs
from retentia.sources.tables import latest_usage

#: Seats in use below this share of those before are a contraction.
KEPT_SHARE = 0.7
#: Months that must be reported afterwards to tell.
MIN_MONTHS = 2
LABEL = "contracted_90d"
Model = tuple[PipelineModel, LogisticRegressionModel]


def with_contraction(snapshot: DataFrame, usage: DataFrame, churn_events: DataFrame, snap: dt.date,
                     days: int = config.HORIZON_DAYS) -> DataFrame:
    """Add ``contracted_90d`` to the feature rows of ``snap``.

    It is 1 if every month reported in the ``days`` after the snapshot has fewer
    than ``KEPT_SHARE`` of the seats in use in the three months before, so one low
    month is no contraction. It is null for accounts that churned in that time, had
    no seats in use before, or report fewer than ``MIN_MONTHS`` months.
    """
    within = lambda date: F.col(date).between(F.date_add(F.lit(snap), 1), F.date_add(F.lit(snap), days))
    later = (latest_usage(usage.where(within("month_start"))).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_months"), F.max("seats_active").alias("_most_seats")))
    left = churn_events.where(within("churn_date")).select("customer_id", F.lit(True).alias("_left"))
    known = (F.col("u3m_seats_active") > 0) & (F.col("_months") >= MIN_MONTHS) & F.col("_left").isNull()
    shrunk = F.col("_most_seats") < KEPT_SHARE * F.col("u3m_seats_active")
    return (snapshot.join(later, "customer_id", "left").join(left, "customer_id", "left")
            .select(*snapshot.columns, F.when(known, shrunk.cast("int")).alias(LABEL)))


def fit_contraction(labelled: DataFrame) -> Model | None:
    """A logistic model of accounts with an outcome; None unless some contracted and some did not."""
    known = linear_inputs(labelled.where(F.col(LABEL).isNotNull()))
    if known.select(LABEL).distinct().count() < 2:
        return None
    encoding = linear_encoding().fit(known)
    return encoding, LogisticRegression(featuresCol="account", labelCol=LABEL, regParam=0.01, maxIter=100).fit(encoding.transform(known))


def predict_contraction(model: Model | None, rows: DataFrame) -> DataFrame:
    """Add ``contraction_probability_90d``, the chance that the account contracts if it stays; null without a model."""
    name = "contraction_probability_90d"
    if model is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    encoding, logistic = model
    return logistic.transform(encoding.transform(linear_inputs(rows))).select(*rows.columns, vector_to_array("probability")[1].alias(name))


def contraction_figures(predicted: DataFrame) -> dict[str, float | None]:
    """Accounts with an outcome, how many contracted, the mean prediction, and how well it ranks them."""
    known = predicted.where(F.col(LABEL).isNotNull() & F.col("contraction_probability_90d").isNotNull())
    totals = known.agg(F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum(LABEL), F.lit(0)).alias("contracted"),
                       F.avg("contraction_probability_90d").alias("mean_probability")).first()
    return totals.asDict() | {"roc_auc": roc_auc(known, LABEL, "contraction_probability_90d").first()["roc_auc"]}


def save_contraction(spark: SparkSession, model: Model | None, figures: dict[str, float | None], path: str) -> None:
    """Store the model, if there is one, with its validation figures."""
    if model is not None:
        model[0].write().save(f"{path}/encoding")
        model[1].write().save(f"{path}/logistic")
    spark.createDataFrame([(json.dumps(figures),)], "figures string").coalesce(1).write.text(f"{path}/figures")
