"""Scorer evaluation jobs on the out-of-time validation snapshot.

The fixed scorer is evaluated on the labelled valid snapshot, which makes each
metric exactly reproducible; the trained model uses the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia import config
from retentia.operators import evaluation, features, scoring
from retentia.session import cut_lineage
from retentia.sources.tables import load_warehouse


def scored_valid_snapshot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Labelled valid snapshot with the fixed scorer's unrounded ``p``."""
    t = load_warehouse(spark, warehouse_dir)
    return cut_lineage(scoring.fixed_scorer(features.feature_snapshot(t, config.VALID_DATE, True)), "valid_scored")


def roc_auc_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """ROC AUC of the fixed scorer on the valid snapshot."""
    return evaluation.roc_auc(scored_valid_snapshot(spark, warehouse_dir))


def average_precision_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Average precision of the fixed scorer on the valid snapshot."""
    return evaluation.average_precision(scored_valid_snapshot(spark, warehouse_dir))


def validation_metrics_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Out-of-time summary of the fixed scorer."""
    t = load_warehouse(spark, warehouse_dir)
    train = features.alive_accounts(t, config.TRAIN_DATE)
    valid = scored_valid_snapshot(spark, warehouse_dir)
    return evaluation.validation_metrics(train, valid, config.TRAIN_DATE, config.VALID_DATE)


def lift_table_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Lift by score decile of the fixed scorer."""
    return evaluation.lift_table(scored_valid_snapshot(spark, warehouse_dir))


def top_coverage_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Share of churn caught in the riskiest 20%."""
    return evaluation.top_coverage(evaluation.lift_table(scored_valid_snapshot(spark, warehouse_dir)))


def reliability_table_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Calibration table of the fixed scorer."""
    return evaluation.reliability_table(scored_valid_snapshot(spark, warehouse_dir))
