"""Retention-offer jobs: each values offers for every scored account.

Like the report jobs, each rebuilds the fixed-scorer scored table at the score
date unless a scored table is passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import offers
from retentia.operators.reports import at_risk
from retentia.plans.scoring import scored_customers_fixed


def _scored(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None) -> DataFrame:
    return scored if scored is not None else scored_customers_fixed(spark, warehouse_dir)


def annual_churn_risk_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """12-month churn probability per account."""
    return offers.annual_churn_risk(_scored(spark, warehouse_dir, scored))


def discount_uplift_report(spark: SparkSession, warehouse_dir: str, d: float = 0.15,
                           scored: DataFrame | None = None) -> DataFrame:
    """Share of risk a 15% discount removes per account."""
    return offers.discount_uplift(_scored(spark, warehouse_dir, scored), d)


def offer_economics_report(spark: SparkSession, warehouse_dir: str, d: float = 0.15,
                           horizon: int = config.OFFER_HORIZON_MONTHS, scored: DataFrame | None = None) -> DataFrame:
    """Offer economics of a 15% discount over 12 months per account."""
    return offers.offer_economics(_scored(spark, warehouse_dir, scored), d, horizon)


def breakeven_discount_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Break-even discount per account."""
    return offers.breakeven_discount(_scored(spark, warehouse_dir, scored))


def offer_recommendation_report(spark: SparkSession, warehouse_dir: str, d: float = 0.15,
                                scored: DataFrame | None = None) -> DataFrame:
    """Recommendation and rationale for a 15% discount per account."""
    return offers.offer_recommendation(_scored(spark, warehouse_dir, scored), d)


def offer_curve_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Offer economics at every whole percent 0-40 per account."""
    return offers.offer_curve(_scored(spark, warehouse_dir, scored))


def optimal_offer_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Best whole-percent discount per account."""
    return offers.optimal_offer(_scored(spark, warehouse_dir, scored))


def recoverable_value_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Value recoverable by the best coarse-grid offers to at-risk accounts."""
    return offers.recoverable_value(_scored(spark, warehouse_dir, scored))


def offer_report_job(spark: SparkSession, warehouse_dir: str, discount: float = 0.20, horizon: int = 24,
                     scored: DataFrame | None = None, requests: DataFrame | None = None) -> DataFrame:
    """Full offer results for a batch of requests; by default one request per
    at-risk account at the given discount and horizon."""
    s = _scored(spark, warehouse_dir, scored)
    if requests is None:
        requests = s.where(at_risk()).select(
            "customer_id", F.lit(float(discount)).alias("discount"), F.lit(int(horizon)).alias("horizon"))
    return offers.offer_report(s, requests)


def portfolio_what_if_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Portfolio totals with one discount offered to every account, 0-40%."""
    return offers.portfolio_what_if(_scored(spark, warehouse_dir, scored))


def retention_offer_worklist_report(spark: SparkSession, warehouse_dir: str,
                                    scored: DataFrame | None = None) -> DataFrame:
    """At-risk accounts by revenue at risk with their best offer."""
    return offers.retention_worklist(_scored(spark, warehouse_dir, scored))
