"""Looking back at past scores: were the reasons right, and did late facts matter?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia import config


def reason_audit(scored: DataFrame, churn_events: DataFrame, snap: dt.date, days: int = config.HORIZON_DAYS) -> DataFrame:
    """Predicted against recorded reasons of the accounts that left within ``days`` after ``snap``.

    ``affinity`` tells how much more often the two go together than by chance,
    among accounts with a recorded reason. Recorded reasons count in lower case
    and without outer spaces; an empty one is none.
    """
    recorded = F.nullif(F.trim(F.lower("churn_reason")), F.lit(""))
    left = churn_events.where(F.col("churn_date").between(F.date_add(F.lit(snap), 1), F.date_add(F.lit(snap), days)))
    pairs = (scored.join(left.select("customer_id", recorded.alias("recorded_reason")), "customer_id")
             .groupBy(F.col("primary_reason").alias("predicted_reason"), "recorded_reason")
             .agg(F.count(F.lit(1)).alias("accounts"), F.avg(F.col("churn_probability_90d").cast("double")).alias("mean_probability")))
    # One row for each pair of reasons from here on.
    known = pairs.where("recorded_reason is not null")
    predicted = known.groupBy("predicted_reason").agg(F.sum("accounts").alias("a"))
    said = known.groupBy("recorded_reason").agg(F.sum("accounts").alias("b"))
    n = known.agg(F.sum("accounts")).scalar()
    affinity = F.when(F.col("recorded_reason").isNotNull(), F.col("accounts") * n / (F.col("a") * F.col("b")))
    return (pairs.join(predicted, "predicted_reason", "left").join(said, "recorded_reason", "left")
            .select("predicted_reason", "recorded_reason", "accounts", "mean_probability", affinity.alias("affinity")))


def arrived_before(tables: dict[str, DataFrame], cutoff: dt.datetime) -> dict[str, DataFrame]:
    """The tables as they stood at ``cutoff`` (UTC); those without an arrival time are whole."""
    known = F.col("loaded_at") < F.lit(cutoff.isoformat(sep=" ") + "+00:00").cast("timestamp")
    return {name: df.where(known) if "loaded_at" in df.columns else df for name, df in tables.items()}


def score_changes(known: DataFrame, complete: DataFrame) -> DataFrame:
    """Probability, band and revenue at risk of each account under both scorings."""
    side = lambda scored, name: scored.select("customer_id", *[F.col(c).alias(f"{alias}_{name}") for c, alias in (
        ("p", "churn_probability"), ("risk_band", "risk_band"), ("revenue_at_risk", "revenue_at_risk"))])
    both = side(known, "known").join(side(complete, "complete"), "customer_id")
    return both.select("customer_id", *[f"{c}_{name}" for c in ("churn_probability", "risk_band", "revenue_at_risk")
                                        for name in ("known", "complete")])
