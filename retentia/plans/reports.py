"""Risk reports, BI measures and the star-schema export over the scored table.

Every job rebuilds the scored account table at the score date from the raw
tables with the fixed scorer (see :mod:`retentia.plans.scoring`) and reports on
it; ``scored`` can also be passed in to report on a published table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import churn_history, measures, offers, reports, star
from retentia.plans.scoring import scored_customers_fixed
from retentia.sources.sinks import mark_complete, new_version, output_table
from retentia.sources.tables import read_table


def _scored(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None) -> DataFrame:
    return scored if scored is not None else scored_customers_fixed(spark, warehouse_dir)


def portfolio_kpis_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """One-row portfolio summary (report rounding)."""
    return reports.portfolio_kpis(_scored(spark, warehouse_dir, scored))


def dashboard_kpis_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Dashboard headline totals plus the value recoverable by best offers."""
    s = _scored(spark, warehouse_dir, scored)
    recoverable = offers.recoverable_value(s).select("recoverable_value").scalar()
    return reports.dashboard_totals(s).withColumn("recoverable_value", recoverable)


def risk_band_summary_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Accounts and money per risk band with shares."""
    return reports.risk_bands(_scored(spark, warehouse_dir, scored))


def risk_band_summary_dense_report(spark: SparkSession, warehouse_dir: str,
                                   scored: DataFrame | None = None) -> DataFrame:
    """All four bands, zero-filled, unrounded."""
    return reports.risk_bands_dense(_scored(spark, warehouse_dir, scored))


def churn_reason_summary_report(spark: SparkSession, warehouse_dir: str,
                                scored: DataFrame | None = None) -> DataFrame:
    """At-risk accounts by primary churn reason."""
    return reports.churn_reasons(_scored(spark, warehouse_dir, scored))


def segment_tier_risk_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Risk and revenue per segment and tier."""
    return reports.segment_risk(_scored(spark, warehouse_dir, scored))


def action_list_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Ranked work list of at-risk accounts with names and reasons."""
    return reports.action_list(_scored(spark, warehouse_dir, scored), read_table(spark, warehouse_dir, "customers"))


def risk_histogram_report(spark: SparkSession, warehouse_dir: str, bins: int = 20,
                          scored: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of churn probability."""
    return reports.risk_histogram(_scored(spark, warehouse_dir, scored), bins)


def action_page_report(spark: SparkSession, warehouse_dir: str, segment: str | None = "SMB",
                       band: str | None = None, reason: str | None = None, search: str | None = "12",
                       sort: str = "mrr", limit: int = 50, offset: int = 0,
                       scored: DataFrame | None = None) -> DataFrame:
    """One filtered, searched and sorted page of at-risk accounts."""
    return reports.action_page(_scored(spark, warehouse_dir, scored), limit, offset, segment, band, reason,
                               search, sort)


def customer_detail_report(spark: SparkSession, warehouse_dir: str, ids: list[int] | None = None,
                           scored: DataFrame | None = None) -> DataFrame:
    """Scored rows of requested ids; by default the large enterprise account,
    the first account of the customers table and an id that does not exist."""
    if ids is None:
        first = read_table(spark, warehouse_dir, "customers").select("customer_id").limit(1)
        wanted = spark.createDataFrame([(500000,), (1,)], "customer_id long").unionByName(first)
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "customer_id long")
    return reports.customer_detail(_scored(spark, warehouse_dir, scored), wanted)


def filter_options_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Filter list values: segments, reasons and bands."""
    return reports.filter_options(_scored(spark, warehouse_dir, scored))


def risk_pareto_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Riskiest accounts carrying 80% of revenue at risk."""
    return reports.risk_pareto(_scored(spark, warehouse_dir, scored), read_table(spark, warehouse_dir, "customers"))


def risk_band_profile_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Behaviour profile of each risk band."""
    return reports.risk_band_profile(_scored(spark, warehouse_dir, scored))


def fact_scored_table(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Scored-account fact for BI."""
    return star.fact_scored(_scored(spark, warehouse_dir, scored))


def customer_measures_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Customer measures per segment."""
    return measures.customer_measures(star.fact_scored(_scored(spark, warehouse_dir, scored)), ["segment"])


def revenue_measures_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Revenue measures per segment and tier."""
    return measures.revenue_measures(star.fact_scored(_scored(spark, warehouse_dir, scored)), ["segment", "tier"])


def risk_concentration_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Predicted churn and High/Critical share of revenue at risk per state."""
    return measures.risk_concentration(star.fact_scored(_scored(spark, warehouse_dir, scored)), ["state"])


def top_accounts_share_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Top-20 accounts' share of revenue at risk per segment."""
    return measures.top_accounts_share(star.fact_scored(_scored(spark, warehouse_dir, scored)), ["segment"], 20)


def segment_tier_matrix_report(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Segment x tier matrix of mean risk and revenue at risk."""
    return measures.segment_tier_matrix(star.fact_scored(_scored(spark, warehouse_dir, scored)))


def risk_histogram_approx_quantiles_report(spark: SparkSession, warehouse_dir: str,
                                           scored: DataFrame | None = None) -> DataFrame:
    """Approximate deciles of the stored probability (Greenwald-Khanna sketch,
    1/1000 relative rank error), mergeable across partitions."""
    s = _scored(spark, warehouse_dir, scored)
    qs = [i / 10 for i in range(1, 10)]
    arr = s.agg(F.percentile_approx(F.col("churn_probability_90d").cast("double"), qs, 1000).alias("v"))
    return arr.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("p_quantile"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.p_quantile").alias("p_quantile"))


def bi_star_export_job(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF,
                       scored: DataFrame | None = None) -> DataFrame:
    """Write the BI star schema (three dimensions, three facts) and report the
    rows written per table. Readers get it once all its tables have passed the
    check of references."""
    subs = read_table(spark, warehouse_dir, "subscriptions")
    customers = read_table(spark, warehouse_dir, "customers")
    plans = read_table(spark, warehouse_dir, "plans")
    s = _scored(spark, warehouse_dir, scored)
    tables = {
        "dim_date": star.dim_date_from_subscriptions(subs, as_of),
        "dim_customer": star.dim_customer(customers, subs),
        "dim_plan": plans,
        "fact_scored": star.fact_scored(s),
        "fact_monthly": churn_history.fact_monthly(subs, as_of),
        "fact_cohort": churn_history.fact_cohort(subs, as_of, 24),
    }
    star_path = new_version(output_table(spark, "bi_star", warehouse_dir))
    counts, written = [], {}
    for name, df in tables.items():
        path = f"{star_path}/{name}"
        df.write.parquet(path)
        written[name] = spark.read.parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    # Referential check of the written star: every scored fact's month and
    # tier must exist in its dimension (anti joins against small dimensions).
    facts = written["fact_scored"]
    dangling = (facts.join(written["dim_date"], "date_key", "left_anti").count()
                + facts.where(F.col("tier").isNotNull())
                .join(written["dim_plan"].select("tier"), "tier", "left_anti").count())
    if dangling:
        raise ValueError(f"{dangling} scored facts reference a missing date or tier")
    mark_complete(spark, star_path)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
