"""What comes before the loss of an account: when it will leave, and whether it cuts its seats first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import contraction, features, survival
from retentia.session import cut_lineage
from retentia.sources.sinks import mark_complete, new_version, output_table
from retentia.sources.tables import load_warehouse

FIT_DATE = dt.date(2024, 12, 31)


def churn_timing_model_job(spark: SparkSession, warehouse_dir: str, fit_date: dt.date = FIT_DATE,
                           valid_date: dt.date = config.VALID_DATE, score_date: dt.date = config.SCORE_DATE) -> DataFrame:
    """Survival probabilities and median time to churn at ``valid_date`` and ``score_date``.

    The model learns from accounts alive at ``fit_date`` and what became of them
    up to ``valid_date``. It is checked against what happened afterwards, and
    saved with the figures, before the current accounts are scored.
    """
    t = load_warehouse(spark, warehouse_dir)
    panel = cut_lineage(features.feature_snapshots(t, [fit_date, valid_date, score_date]), "timing-snapshots")
    at = lambda snap: panel.where(F.col("snapshot_date") == F.lit(snap))
    model = survival.fit_survival(survival.observed_days(at(fit_date), t["churn_events"], fit_date, valid_date))
    validated = cut_lineage(survival.predict_survival(model, at(valid_date)), "timing-validation")
    path = new_version(output_table(spark, "churn_timing_models", warehouse_dir))
    survival.save_survival(spark, model, survival.validation_figures(validated, t["churn_events"], valid_date), path)
    mark_complete(spark, path)
    return validated.unionByName(survival.predict_survival(model, at(score_date)))


def seat_contraction_job(spark: SparkSession, warehouse_dir: str, fit_date: dt.date = config.TRAIN_DATE,
                         valid_date: dt.date = config.VALID_DATE, score_date: dt.date = config.SCORE_DATE) -> DataFrame:
    """Chance that each account stays but cuts its seats, at ``valid_date`` with the outcome and at ``score_date``.

    The model is checked against the outcomes of ``valid_date``, and saved with
    the figures, before the current accounts are scored.
    """
    t = load_warehouse(spark, warehouse_dir)
    panel = cut_lineage(features.feature_snapshots(t, [fit_date, valid_date, score_date]), "contraction-snapshots")
    at = lambda snap: panel.where(F.col("snapshot_date") == F.lit(snap))
    labelled = lambda snap: contraction.with_contraction(at(snap), t["usage_monthly"], t["churn_events"], snap)
    model = contraction.fit_contraction(cut_lineage(labelled(fit_date), "contraction-outcomes"))
    validated = cut_lineage(contraction.predict_contraction(model, labelled(valid_date)), "contraction-validation")
    path = new_version(output_table(spark, "seat_contraction_models", warehouse_dir))
    contraction.save_contraction(spark, model, contraction.contraction_figures(validated), path)
    mark_complete(spark, path)
    current = contraction.predict_contraction(model, at(score_date).withColumn(contraction.LABEL, F.lit(None).cast("int")))
    return validated.unionByName(current).select("customer_id", "snapshot_date", F.col("u3m_seats_active").alias("seats_before"),
                                                 contraction.LABEL, "contraction_probability_90d")
