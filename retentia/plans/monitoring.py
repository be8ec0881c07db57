"""Monthly checks of the churn model's inputs and of the scores it publishes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import drift, features
from retentia.plans.publish import publish_scored, read_published
from retentia.plans.scoring import month_ends, scored_customers_fixed
from retentia.session import cut_lineage, small_tasks
from retentia.sources.sinks import output_table, write_version
from retentia.sources.tables import load_warehouse


def feature_drift_job(spark: SparkSession, warehouse_dir: str, baseline: dt.date = config.TRAIN_DATE,
                      last: dt.date = config.SCORE_DATE) -> DataFrame:
    """Stability index of every model feature at each month end since the training snapshot."""
    dates = month_ends(baseline + dt.timedelta(days=1), last)
    snapshots = features.feature_snapshots(load_warehouse(spark, warehouse_dir), [baseline, *dates])
    with small_tasks(spark):
        return drift.feature_drift(cut_lineage(snapshots, "drift-snapshots"), baseline, dates)


def scored_table_drift_job(spark: SparkSession, warehouse_dir: str, before: dt.date = dt.date(2026, 5, 31),
                           after: dt.date = config.SCORE_DATE) -> DataFrame:
    """Publish the scored tables of two dates and report how accounts moved between their risk bands.

    The accounts that entered or left the at-risk list are written as a table of
    their own, ``at_risk_changes``, one slice for each pair of dates.
    """
    root = output_table(spark, "scored_customers", warehouse_dir)
    for date in (before, after):
        publish_scored(scored_customers_fixed(spark, warehouse_dir, date), root, date)
    published = read_published(spark, root)
    of = lambda date: published.where(F.col("scored_at") == F.lit(date))
    matched = cut_lineage(drift.matched_scores(of(before), of(after)), "matched-scores")
    write_version(matched.where("at_risk_before <> at_risk_after"), output_table(spark, "at_risk_changes", warehouse_dir),
                  f"{before}-{after}")
    return drift.band_transitions(matched)
