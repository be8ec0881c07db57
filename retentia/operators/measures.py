"""BI measures: the dashboard's DAX measures as grouped DataFrame operations.

A measure under a report filter context becomes a ``groupBy`` over the slicing
columns of a (pre-filtered) fact. Ratios are unrounded fractions and NULL on a
zero denominator. Time-intelligence measures run over the monthly fact, which
holds one row per month, so their ordered windows are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia import config
from retentia.functions.numeric import ratio

def _at_risk() -> F.Column:
    return F.col("churn_probability_90d") >= F.lit(config.AT_RISK_THRESHOLD)


def _month_index(c: str = "date_key") -> F.Column:
    return F.year(c) * 12 + F.month(c)


def period_churn(monthly: DataFrame, dates: DataFrame) -> DataFrame:
    """Logo and revenue churn as ratios of summed monthly figures, per calendar
    quarter (``2025-Q2``) and per fiscal year (``FY26``)."""
    joined = monthly.join(dates, "date_key")
    quarter = F.concat(F.col("year").cast("string"), F.lit("-"), F.col("quarter"))
    by_period = (joined.select(
        F.explode(F.array(
            F.struct(F.lit("quarter").alias("period_type"), quarter.alias("period")),
            F.struct(F.lit("fiscal_year").alias("period_type"), F.col("fiscal_year").alias("period")),
        )).alias("p"), "churned_accounts", "active_accounts", "churned_mrr", "active_mrr"))
    return (by_period.groupBy(F.col("p.period_type").alias("period_type"), F.col("p.period").alias("period"))
            .agg(ratio(F.sum("churned_accounts").cast("double"), F.sum("active_accounts").cast("double"))
                 .alias("logo_churn"),
                 ratio(F.sum("churned_mrr"), F.sum("active_mrr")).alias("revenue_churn")))


def rolling_churn(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Unweighted mean of the monthly logo churn rate over a month and the
    ``months - 1`` calendar months before it that exist."""
    w = Window.orderBy(_month_index()).rangeBetween(-(months - 1), 0)
    return monthly.select("date_key", F.avg("logo_churn_rate").over(w).alias(f"logo_churn_{months}m"))


def churn_vs_last_month(monthly: DataFrame) -> DataFrame:
    """Logo churn rate minus the previous calendar month's (0 when missing)."""
    prev = Window.orderBy(_month_index()).rangeBetween(-1, -1)
    return monthly.select(
        "date_key",
        (F.col("logo_churn_rate") - F.coalesce(F.max("logo_churn_rate").over(prev), F.lit(0.0)))
        .alias("churn_change"))


def pooled_retention(cohort: DataFrame) -> DataFrame:
    """Retained over cohort size, both summed across cohorts, per offset."""
    return (cohort.groupBy("months_since_signup")
            .agg(ratio(F.sum("retained").cast("double"), F.sum("cohort_size").cast("double"))
                 .alias("retention")))


def cohort_matrix(cohort: DataFrame, max_offset: int = 24) -> DataFrame:
    """Cohort rows by offset columns ``m0..m<max_offset>`` of retention rate."""
    offsets = list(range(max_offset + 1))
    wide = cohort.groupBy("cohort_month").pivot("months_since_signup", offsets).agg(F.first("retention_rate"))
    return wide.select("cohort_month", *[F.col(str(m)).cast("double").alias(f"m{m}") for m in offsets])


def customer_measures(fact: DataFrame, by: list[str]) -> DataFrame:
    """Active customers, at-risk customers and the at-risk share of the base."""
    return (fact.groupBy(*by)
            .agg(F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct(F.when(_at_risk(), F.col("customer_id"))).alias("at_risk_customers"))
            .withColumn("at_risk_pct_of_base",
                        ratio(F.col("at_risk_customers").cast("double"), F.col("active_customers").cast("double"))))


def revenue_measures(fact: DataFrame, by: list[str]) -> DataFrame:
    """ARR, MRR, mean MRR, revenue at risk, at-risk ARR and RaR share of ARR."""
    return (fact.groupBy(*by)
            .agg(F.sum("arr").cast("double").alias("arr"),
                 F.sum("mrr").cast("double").alias("mrr"),
                 (F.sum("mrr") / F.count("mrr")).cast("double").alias("average_mrr"),
                 F.sum("revenue_at_risk").cast("double").alias("revenue_at_risk"),
                 F.sum(F.when(_at_risk(), F.col("arr"))).cast("double").alias("arr_in_at_risk"))
            .withColumn("rar_pct_of_arr", ratio(F.col("revenue_at_risk"), F.col("arr"))))


def risk_concentration(fact: DataFrame, by: list[str]) -> DataFrame:
    """Mean predicted churn and the High/Critical share of revenue at risk."""
    high = F.col("risk_band").isin("High", "Critical")
    return (fact.groupBy(*by)
            .agg(F.avg(F.col("churn_probability_90d").cast("double")).alias("predicted_churn"),
                 F.sum(F.when(high, F.col("revenue_at_risk")).otherwise(0)).alias("_high"),
                 F.sum("revenue_at_risk").alias("_all"))
            .select(*by, "predicted_churn",
                    ratio(F.col("_high").cast("double"), F.col("_all").cast("double")).alias("risk_concentration")))


def top_accounts_share(fact: DataFrame, by: list[str], n: int = 20) -> DataFrame:
    """Share of revenue at risk held by the top ``n`` accounts of each group,
    every account tied at the cut included.

    The cut (the n-th largest value) is found with a per-group top-n window
    over the at most ``n`` ranks, which Spark evaluates with a bounded
    per-group buffer (window group limit) rather than sorting whole groups.
    """
    if not by:
        whole = top_accounts_share(fact.withColumn("_whole", F.lit(1)), ["_whole"], n)
        return whole.drop("_whole")
    keyed = fact.select(*by, F.col("revenue_at_risk").alias("v"))
    rank_w = Window.partitionBy(*by).orderBy(F.col("v").desc())
    cut = (keyed.withColumn("_r", F.row_number().over(rank_w)).where(F.col("_r") <= n)
           .groupBy(*by).agg(F.min("v").alias("_cut")))
    # ``cut`` has one row per group; NULL group values must match too.
    k, c_ = keyed.alias("k"), cut.alias("c")
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"c.{c}")) for c in by]
    totals = k.join(F.broadcast(c_), cond, "left").select(*[F.col(f"k.{c}").alias(c) for c in by], "k.v", "c._cut")
    return (totals.groupBy(*by)
            .agg(F.sum(F.when(F.col("v") >= F.col("_cut"), F.lit(1)).otherwise(0)).cast("bigint")
                 .alias("top_accounts"),
                 F.sum(F.when(F.col("v") >= F.col("_cut"), F.col("v"))).alias("_top"),
                 F.sum("v").alias("_all"))
            .select(*by, "top_accounts",
                    ratio(F.coalesce(F.col("_top"), F.lit(0)).cast("double"), F.col("_all").cast("double"))
                    .alias("top_share")))


def measure_matrix(fact: DataFrame, rows: list[str], col: str, values: list[str],
                   measures: dict[str, F.Column]) -> DataFrame:
    """Pivot ``measures`` into one column per (value, measure)."""
    wide = fact.groupBy(*rows).pivot(col, values).agg(*[m.alias(name) for name, m in measures.items()])
    return wide


def segment_tier_matrix(fact: DataFrame) -> DataFrame:
    """Segment rows by tier columns of mean risk and summed revenue at risk."""
    tiers = ["Starter", "Growth", "Business", "Enterprise"]
    wide = measure_matrix(
        fact.where(F.col("tier").isin(*tiers)), ["segment"], "tier", tiers,
        {"risk": F.avg(F.col("churn_probability_90d").cast("double")),
         "rar": F.sum(F.col("revenue_at_risk")).cast("double")})
    # Segments whose accounts all sit in other tiers still get a row.
    segments = fact.select("segment").distinct().alias("s")
    wide = segments.join(wide.alias("w"), F.col("s.segment").eqNullSafe(F.col("w.segment")), "left") \
        .select(F.col("s.segment").alias("segment"), *[F.col(f"w.`{c}`").alias(c) for c in wide.columns
                                                      if c != "segment"])
    out = [F.col("segment")]
    for t in tiers:
        for m in ("risk", "rar"):
            out.append(F.col(f"{t}_{m}").cast("double").alias(f"{t.lower()}_{m}"))
    return wide.select(*out)
