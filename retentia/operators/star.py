"""BI star schema: date and customer dimensions and the scored-account fact.

Dimensions are small (months, accounts) and facts are one row per account or
per month, so every join here is keyed and at most one row per key on the
dimension side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.operators.reports import histogram_bin, histogram_label


def dim_date(first_month: F.Column, last_month: F.Column, source: DataFrame) -> DataFrame:
    """Gapless month calendar between two month columns of a one-row aggregate
    of ``source``: year, quarter, month names, sort key and fiscal year
    (April-March, named for the year it ends in)."""
    bounds = source.agg(first_month.alias("lo"), last_month.alias("hi"))
    months = bounds.select(F.explode(
        F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("interval 1 month")))
        .otherwise(F.array().cast("array<date>"))).alias("date_key"))
    year = F.year("date_key")
    month = F.month("date_key")
    fiscal_end_year = F.when(month >= 4, year + 1).otherwise(year)
    return months.select(
        "date_key",
        year.cast("int").alias("year"),
        F.concat(F.lit("Q"), F.quarter("date_key").cast("string")).alias("quarter"),
        month.cast("int").alias("month_num"),
        F.date_format("date_key", "MMM").alias("month_name"),
        F.date_format("date_key", "yyyy-MM").alias("month_label"),
        (year * 100 + month).cast("int").alias("month_sort"),
        F.concat(F.lit("FY"), F.lpad((fiscal_end_year % 100).cast("string"), 2, "0")).alias("fiscal_year"),
    )


def dim_date_from_subscriptions(subs: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar from the month of the first subscription start to ``as_of``."""
    return dim_date(F.min(F.trunc("start_date", "month")), F.trunc(F.lit(as_of), "month"), subs)


def current_subscription(subs: DataFrame) -> DataFrame:
    """Each account's subscription with the latest start, then the largest id."""
    cols = [c for c in subs.columns if c != "customer_id"]
    pick = F.max_by(F.struct(*cols), F.struct("start_date", "subscription_id"))
    return subs.groupBy("customer_id").agg(pick.alias("_s")).select("customer_id", "_s.*")


def dim_customer(customers: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per customer with billing cycle, seats and status of its current
    subscription (NULL without one) and its signup month."""
    current = current_subscription(subs).select("customer_id", "billing_cycle", "seats_licensed", "status")
    return (customers.join(current, "customer_id", "left")
            .select("customer_id", "company_name", "segment", "industry", "acquisition_channel",
                    "city", "state", "billing_cycle", "seats_licensed", "status",
                    F.trunc("signup_date", "month").alias("signup_month")))


def fact_scored(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Scored accounts for BI: reasons flattened to three label and impact
    columns, a month date key and the 20-bin risk bucket with its sort key."""
    p = F.col("churn_probability_90d")
    reason_cols = []
    for i in range(1, 4):
        r = F.get(F.col("reasons"), i - 1)
        reason_cols += [r.getField("label").alias(f"reason_{i}"),
                        r.getField("impact_pp").alias(f"reason_{i}_impact_pp")]
    sort_key = F.floor(p * F.lit(bins)).cast("int")
    return scored.select(
        "customer_id", "segment", "tier", "state", "arr", "mrr", "churn_probability_90d",
        "churn_probability_12m", "risk_band", "revenue_at_risk", "price_sensitivity",
        "primary_reason", *reason_cols,
        F.trunc("scored_at", "month").alias("date_key"),
        histogram_label(histogram_bin(p, bins), bins).alias("risk_bucket"),
        sort_key.alias("risk_bucket_sort"),
    )
