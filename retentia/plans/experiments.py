"""What outreach and discounts achieve: a controlled experiment, and an estimate from past contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retentia import config
from retentia.operators import experiments, uplift
from retentia.plans.scoring import scored_customers_fixed
from retentia.sources.sinks import complete_versions, output_table, write_version
from retentia.sources.tables import load_warehouse, read_table

SEED = 20251231
ARMS = "customer_id long, risk_band string, revenue_at_risk decimal(14,2), arm string"


def holdout_experiment_job(spark: SparkSession, warehouse_dir: str, snap: dt.date = config.VALID_DATE, seed: int = SEED) -> DataFrame:
    """Arms and 90-day survival of the accounts at risk on ``snap``.

    The first run draws and stores the arms. Later ones read them back, whatever
    has changed in the tables since, because the experiment is already under way.
    Each run writes the survival rate of either arm and their difference.
    """
    name = f"{snap}-{seed}"
    root = output_table(spark, "holdout_arms", warehouse_dir)
    drawn = complete_versions(spark, root).get(name)
    if drawn:
        arms = spark.read.schema(ARMS).parquet(drawn)
    else:
        arms = write_version(experiments.draw_holdout(scored_customers_fixed(spark, warehouse_dir, snap), seed), root, name)
    outcomes = experiments.with_outcome(arms, read_table(spark, warehouse_dir, "churn_events"), snap)
    write_version(experiments.arm_survival(outcomes), output_table(spark, "holdout_survival", warehouse_dir), name)
    return outcomes


def discount_effect_job(spark: SparkSession, warehouse_dir: str, last_start: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """How far a discount changed first-year churn, by segment; later contracts have no full year to look back on."""
    return uplift.discount_effect(uplift.first_contracts(load_warehouse(spark, warehouse_dir), last_start))
