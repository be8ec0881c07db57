"""Measuring what outreach does: a random part of the at-risk list is left alone and compared with the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia import config
from retentia.functions.ordering import global_row_number

WITHHELD, OUTREACH = "withheld", "outreach"
#: One in so many at-risk accounts gets no outreach.
WITHHOLD_ONE_IN = 5


def draw_holdout(scored: DataFrame, seed: int) -> DataFrame:
    """customer_id, risk_band, revenue_at_risk and arm of every at-risk account.

    Exactly one in ``WITHHOLD_ONE_IN`` accounts, rounded down, is withheld: those
    that come first by a hash of their id and the seed. So the draw depends on
    nothing else, neither on their attributes nor on the order of the rows.
    """
    at_risk = scored.where(F.col("churn_probability_90d") >= config.AT_RISK_THRESHOLD).select(
        "customer_id", "risk_band", "revenue_at_risk", F.xxhash64(F.lit(seed), "customer_id").alias("draw"))
    numbered = global_row_number(at_risk, [F.col("draw"), F.col("customer_id")], "place")
    withheld = F.floor(at_risk.agg(F.count(F.lit(1))).scalar() / WITHHOLD_ONE_IN)
    return numbered.select("customer_id", "risk_band", "revenue_at_risk",
                           F.when(F.col("place") <= withheld, WITHHELD).otherwise(OUTREACH).alias("arm"))


def with_outcome(arms: DataFrame, churn_events: DataFrame, snap: dt.date, days: int = config.HORIZON_DAYS) -> DataFrame:
    """Add ``survived_90d``: 0 if the account churned within ``days`` after ``snap``, else 1."""
    left = F.col("churn_date").between(F.date_add(F.lit(snap), 1), F.date_add(F.lit(snap), days))
    return (arms.join(churn_events.select("customer_id", "churn_date"), "customer_id", "left")
            .select(*arms.columns, F.when(left, 0).otherwise(1).alias("survived_90d")))


def arm_survival(outcomes: DataFrame) -> DataFrame:
    """One row: accounts and survival rate of each arm, and what outreach adds; null for an arm without accounts."""
    of = lambda arm, value: F.when(F.col("arm") == arm, value)
    rates = {arm: F.avg(of(arm, F.col("survived_90d"))) for arm in (OUTREACH, WITHHELD)}
    return outcomes.agg(*[F.count(of(arm, F.lit(1))).alias(f"{arm}_accounts") for arm in rates],
                        *[rate.alias(f"{arm}_survival") for arm, rate in rates.items()],
                        (rates[OUTREACH] - rates[WITHHELD]).alias("difference"))
