"""Analyst questions over the raw subscription, usage and ticket tables.

Joins between accounts and their facts are made after reducing the facts to
at most one row per account and day or month, so an account holding a large
share of all tickets contributes a bounded number of rows to any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.numeric import dec, pct_decimal, round_half_up
from retentia.functions.ordering import global_row_number
from retentia.sources.tables import latest_usage, unique_tickets

TICKET_BUCKETS = (("0 tickets", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6+", 6, None))


def support_load_vs_churn(subs: DataFrame, tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Subscriptions bucketed by tickets in the 91 days up to their end (or
    ``as_of``), with mean account CSAT and churn rate per bucket."""
    cleaned = unique_tickets(tickets)
    daily = cleaned.groupBy("customer_id", "created_at").agg(F.count(F.lit(1)).alias("n"))
    csat = cleaned.groupBy("customer_id").agg(
        F.try_divide(dec(F.sum("csat_score"), 20, 0), dec(F.count("csat_score"), 20, 0)).alias("csat"))
    s = subs.select("subscription_id", "customer_id", "status",
                    F.coalesce(F.col("end_date"), F.lit(as_of)).alias("_e"))
    in_range = (F.col("created_at") >= F.date_sub(F.col("_e"), 90)) & (F.col("created_at") <= F.col("_e"))
    counted = (s.join(daily, (s["customer_id"] == daily["customer_id"]) & in_range, "left")
               .groupBy(s["subscription_id"])
               .agg(F.coalesce(F.sum(daily["n"]), F.lit(0)).alias("tickets_90d")))
    per_sub = (s.join(counted, "subscription_id").join(csat, "customer_id", "left"))
    bucket = None
    order = None
    for i, (name, lo, hi) in enumerate(TICKET_BUCKETS, start=1):
        cond = F.col("tickets_90d") >= lo if hi is None else F.col("tickets_90d").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    g = per_sub.groupBy(bucket.alias("ticket_bucket"), order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.try_divide(dec(F.sum("csat"), 38, 16), dec(F.count("csat"), 20, 0)).alias("_csat"),
        F.count(F.when(F.col("status") == F.lit("Churned"), F.lit(1))).alias("_churned"))
    return g.select("ticket_bucket", F.col("bucket_order").cast("int"), "accounts",
                    round_half_up("_csat", 2, 10).alias("avg_csat"),
                    pct_decimal("_churned", "accounts", 1).alias("churn_rate_pct"))


def ntile_of(rn: F.Column, n: F.Column, tiles: int) -> F.Column:
    """Tile 1..tiles of row ``rn`` of ``n``: sizes differ by at most one,
    larger tiles first (as ``ntile``)."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((rn - big - 1) / q) + 1).cast("int")


def discount_quintiles(subs: DataFrame) -> DataFrame:
    """Five equal-count discount groups with logo and revenue churn."""
    n = subs.agg(F.count(F.lit(1))).scalar()
    ranked = global_row_number(subs.select("subscription_id", "discount_pct", "status", "mrr"),
                               [F.col("discount_pct").asc(), F.col("subscription_id").asc()], "_rn")
    churned = F.col("status") == F.lit("Churned")
    g = ranked.groupBy(ntile_of(F.col("_rn"), n, 5).alias("discount_quintile")).agg(
        F.min("discount_pct").alias("_min"), F.max("discount_pct").alias("_max"),
        F.count(F.lit(1)).alias("accounts"), F.count(F.when(churned, F.lit(1))).alias("_churned"),
        F.sum("mrr").alias("_mrr"), F.sum(F.when(churned, F.col("mrr"))).alias("_lost"))
    return g.select(
        "discount_quintile",
        round_half_up("_min", 1, 6).alias("min_discount"),
        round_half_up("_max", 1, 6).alias("max_discount"),
        "accounts",
        pct_decimal("_churned", "accounts", 1).alias("logo_churn_pct"),
        pct_decimal(F.coalesce("_lost", F.lit(0)), F.when(F.col("_mrr") != 0, F.col("_mrr")), 1)
        .alias("revenue_churn_pct"),
        round_half_up("_lost", 0).alias("mrr_lost"))


def silent_decliners(usage: DataFrame, subs: DataFrame, customers: DataFrame, tickets: DataFrame,
                     quiet_since: dt.date, n: int = 50) -> DataFrame:
    """Active accounts whose latest logins are under half of those three
    reported months earlier and who raised no ticket since ``quiet_since``;
    the ``n`` with the highest MRR."""
    cleaned = latest_usage(usage)
    # Per-account windows: an account holds one row per reported month.
    w = Window.partitionBy("customer_id").orderBy("month_start")
    lagged = cleaned.select("customer_id", "month_start", "logins",
                            F.lag("logins", 3).over(w).alias("logins_3m_ago"))
    latest = (lagged.where(F.col("logins_3m_ago").isNotNull())
              .groupBy("customer_id")
              .agg(F.max_by(F.struct("logins", "logins_3m_ago"), F.col("month_start")).alias("_u"))
              .select("customer_id", F.col("_u.logins").alias("logins_now"), "_u.logins_3m_ago"))
    # One row per account, so that an account with very many tickets is no burden on the join.
    heard = tickets.where(F.col("created_at") >= F.lit(quiet_since)).select("customer_id").distinct()
    active = subs.where(F.col("status") == F.lit("Active")).select("customer_id", "subscription_id", "mrr")
    found = (latest.where(F.col("logins_now") < F.col("logins_3m_ago") * F.lit(0.5))
             .join(active, "customer_id")
             .join(customers.select("customer_id", "company_name"), "customer_id")
             .join(heard, "customer_id", "left_anti"))
    change = F.try_divide(dec(F.col("logins_now") - F.col("logins_3m_ago"), 20, 0) * 100,
                          dec(F.col("logins_3m_ago"), 20, 0))
    return (found.select("customer_id", "subscription_id", "company_name", "mrr",
                         F.col("logins_3m_ago").cast("int"), F.col("logins_now").cast("int"),
                         round_half_up(change, 0, 10).alias("pct_change"))
            .orderBy(F.col("mrr").desc(), F.col("customer_id").asc(), F.col("subscription_id").asc())
            .limit(n))


def net_revenue_retention(usage: DataFrame, subs: DataFrame, months: int = 12) -> DataFrame:
    """Per start-month cohort: MRR of subscriptions with usage in month 12
    against month 0 of the cohort."""
    cleaned = latest_usage(usage).select("customer_id", "month_start")
    s = subs.select("customer_id", "end_date", "mrr", F.trunc("start_date", "month").alias("cohort_month"))
    pairs = (cleaned.join(s, "customer_id")
             .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("month_start"))))
    m0 = F.col("month_start") == F.col("cohort_month")
    m12 = F.col("month_start") == F.add_months(F.col("cohort_month"), months)
    g = (pairs.where(m0 | m12).groupBy("cohort_month")
         .agg(F.sum(F.when(m0, F.col("mrr"))).alias("_m0"), F.sum(F.when(m12, F.col("mrr"))).alias("_m12"),
              F.count(F.when(m0, F.lit(1))).alias("_n0"), F.count(F.when(m12, F.lit(1))).alias("_n12")))
    return (g.where((F.col("_n0") > 0) & (F.col("_n12") > 0))
            .select("cohort_month",
                    round_half_up("_m0", 0).alias("starting_mrr"),
                    round_half_up("_m12", 0).alias("mrr_12m_later"),
                    pct_decimal("_m12", F.when(F.col("_m0") != 0, F.col("_m0")), 1).alias("nrr_pct")))
