"""Subscription churn history: monthly churn and cohort retention.

Both reports are interval questions over subscriptions. Rather than joining
every subscription to every month it overlaps (a theta join that grows with
subscriptions x months), each subscription emits two deltas - it enters in its
start month and leaves after its end month - and a running sum over the short
month spine recovers the active counts. All per-subscription work is a partial
aggregate down to one row per month (or per cohort and exit month); the only
unpartitioned window runs over those few hundred rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.numeric import pct_decimal, round_half_up

MONTH = "month_start"


def _month(c: str | F.Column) -> F.Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _month_deltas(subs: DataFrame) -> DataFrame:
    """Per month: change in active subscriptions/MRR and churn ending in it."""
    start_m = _month("start_date")
    end_m = _month("end_date")
    # A subscription is active from its start month through its end month.
    # One whose end month precedes its start month is never active, so it
    # neither starts nor leaves.
    leaves = F.col("end_date").isNotNull() & (end_m >= start_m)
    starts = F.col("end_date").isNull() | (end_m >= start_m)
    events = subs.select(
        F.explode(F.array(
            F.struct(F.when(starts, start_m).alias("m"), F.lit(1).alias("d_n"), F.col("mrr").alias("d_mrr"),
                     F.lit(0).alias("c_n"), F.lit(0).cast("decimal(12,2)").alias("c_mrr")),
            F.struct(F.when(leaves, F.add_months(end_m, 1)).alias("m"), F.lit(-1).alias("d_n"),
                     (-F.col("mrr")).alias("d_mrr"), F.lit(0).alias("c_n"),
                     F.lit(0).cast("decimal(12,2)").alias("c_mrr")),
            F.struct(end_m.alias("m"), F.lit(0).alias("d_n"), F.lit(0).cast("decimal(12,2)").alias("d_mrr"),
                     F.lit(1).alias("c_n"), F.col("mrr").alias("c_mrr")),
        )).alias("e"))
    return (events.where(F.col("e.m").isNotNull())
            .groupBy(F.col("e.m").alias(MONTH))
            .agg(F.sum("e.d_n").alias("d_n"), F.sum("e.d_mrr").alias("d_mrr"),
                 F.sum("e.c_n").alias("churned_accounts"), F.sum("e.c_mrr").alias("churned_mrr")))


def _month_spine(subs: DataFrame, last_month: F.Column) -> DataFrame:
    bounds = subs.agg(F.min(_month("start_date")).alias("lo"), last_month.alias("hi"))
    return bounds.select(F.explode(
        F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("interval 1 month")))
        .otherwise(F.array().cast("array<date>"))).alias(MONTH))


def _monthly_activity(subs: DataFrame, last_month: F.Column) -> DataFrame:
    spine = _month_spine(subs, last_month)
    deltas = _month_deltas(subs)
    # The spine and deltas hold one row per month; the window is over months only.
    running = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    # Deltas dated before the spine (none by construction) would be lost here.
    return (spine.join(F.broadcast(deltas), MONTH, "left")
            .withColumn("active_accounts", F.sum(F.coalesce("d_n", F.lit(0))).over(running).cast("bigint"))
            .withColumn("active_mrr", F.sum(F.coalesce("d_mrr", F.lit(0))).over(running))
            .withColumn("churned_accounts", F.coalesce("churned_accounts", F.lit(0)).cast("bigint"))
            .withColumn("churned_mrr", F.coalesce("churned_mrr", F.lit(0))))


def monthly_churn(subs: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly logo and revenue churn from the month of the first start to the
    month of the latest end (or ``as_of`` for open subscriptions).

    A churner counts as active in its last month; months with nobody active
    are dropped. Percentages are exact decimals rounded half away from zero.
    """
    last = F.max(_month(F.coalesce(F.col("end_date"), F.lit(as_of))))
    m = _monthly_activity(subs, last).where(F.col("active_accounts") > 0)
    return m.select(
        MONTH,
        "active_accounts",
        round_half_up("active_mrr", 0).alias("active_mrr"),
        "churned_accounts",
        round_half_up("churned_mrr", 0).alias("churned_mrr"),
        pct_decimal("churned_accounts", "active_accounts", 2).alias("logo_churn_pct"),
        pct_decimal("churned_mrr", F.when(F.col("active_mrr") != 0, F.col("active_mrr")), 2)
        .alias("revenue_churn_pct"),
    )


def fact_monthly(subs: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly churn keyed by ``date_key`` up to the month of ``as_of``.

    Keeps months with nobody active; rates are fractions over denominators
    floored at 1, the revenue rate over MRR rounded half to even to whole rupees.
    """
    m = _monthly_activity(subs, F.trunc(F.lit(as_of), "month"))
    active_mrr = F.bround(F.col("active_mrr"), 0).cast("double")
    churned_mrr = F.bround(F.col("churned_mrr"), 0).cast("double")
    return m.select(
        F.col(MONTH).alias("date_key"),
        "active_accounts",
        active_mrr.alias("active_mrr"),
        "churned_accounts",
        churned_mrr.alias("churned_mrr"),
        (F.col("churned_accounts") / F.greatest(F.col("active_accounts"), F.lit(1))).alias("logo_churn_rate"),
        (churned_mrr / F.greatest(active_mrr, F.lit(1.0))).alias("revenue_churn_rate"),
    )


def _cohort_exits(subs: DataFrame) -> DataFrame:
    """Subscriptions per (cohort month, last retained offset).

    A subscription of cohort c is retained at offset m while its end date is on
    or after c + m months, i.e. while m <= months from c to its end month.
    Open subscriptions get a NULL offset (retained forever).
    """
    cohort = _month("start_date")
    last_offset = F.when(F.col("end_date").isNotNull(),
                         F.months_between(_month("end_date"), cohort).cast("int"))
    return (subs.groupBy(cohort.alias("cohort_month"), last_offset.alias("last_offset"))
            .agg(F.count(F.lit(1)).alias("n")))


def _retention(subs: DataFrame, as_of: dt.date, max_offset: int) -> DataFrame:
    exits = _cohort_exits(subs)
    grid = exits.select(
        "cohort_month", "last_offset", "n",
        F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("months_since_signup"))
    grid = grid.where(F.add_months("cohort_month", F.col("months_since_signup")) <= F.lit(as_of))
    retained = F.col("last_offset").isNull() | (F.col("last_offset") >= F.col("months_since_signup"))
    cells = (grid.groupBy("cohort_month", "months_since_signup")
             .agg(F.sum(F.when(retained, F.col("n")).otherwise(0)).cast("bigint").alias("retained")))
    sizes = exits.groupBy("cohort_month").agg(F.sum("n").cast("bigint").alias("cohort_size"))
    return cells.join(sizes, "cohort_month")


def cohort_retention(subs: DataFrame, as_of: dt.date, max_offset: int = 23) -> DataFrame:
    """Retention triangle: cohorts by start month, offsets 0..``max_offset``
    that ``as_of`` has reached, with the retained share in percent (1 dp)."""
    r = _retention(subs, as_of, max_offset)
    return r.select(
        "cohort_month", "cohort_size",
        F.col("months_since_signup").cast("int").alias("months_since_signup"),
        "retained",
        pct_decimal("retained", "cohort_size", 1).alias("retention_pct"),
    )


def fact_cohort(subs: DataFrame, as_of: dt.date, max_offset: int = 24) -> DataFrame:
    """Cohort retention for BI: offsets 0..24 and retention as a fraction."""
    r = _retention(subs, as_of, max_offset)
    return r.select(
        "cohort_month",
        F.col("months_since_signup").cast("int").alias("months_since_signup"),
        "cohort_size", "retained",
        (F.col("retained") / F.col("cohort_size")).alias("retention_rate"),
    )
