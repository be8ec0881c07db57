"""Churn history jobs over the subscriptions table.

Each job takes a Spark session and the folder holding the warehouse tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables; the test suite runs them in DuckDB as an independent
check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import churn_history, cube, measures, star
from retentia.sources.sinks import output_table, write_version
from retentia.sources.tables import load_warehouse, read_table


def _subs(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_table(spark, warehouse_dir, "subscriptions")


def monthly_churn_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Monthly active and churned subscriptions and MRR with churn rates."""
    return churn_history.monthly_churn(_subs(spark, warehouse_dir), as_of)


def cohort_retention_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Retention triangle by start month, offsets 0-23."""
    return churn_history.cohort_retention(_subs(spark, warehouse_dir), as_of, 23)


def fact_monthly_table(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Gapless monthly churn fact for BI."""
    return churn_history.fact_monthly(_subs(spark, warehouse_dir), as_of)


def fact_cohort_table(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Cohort retention fact for BI, offsets 0-24."""
    return churn_history.fact_cohort(_subs(spark, warehouse_dir), as_of, 24)


def dim_date_table(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Month calendar from the first subscription start to ``as_of``."""
    return star.dim_date_from_subscriptions(_subs(spark, warehouse_dir), as_of)


def dim_customer_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Customer dimension with the account's current subscription attributes."""
    return star.dim_customer(read_table(spark, warehouse_dir, "customers"), _subs(spark, warehouse_dir))


def period_churn_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Logo and revenue churn per calendar quarter and per fiscal year."""
    subs = _subs(spark, warehouse_dir)
    return measures.period_churn(churn_history.fact_monthly(subs, as_of),
                                 star.dim_date_from_subscriptions(subs, as_of))


def rolling_logo_churn_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Three-month rolling mean of the monthly logo churn rate."""
    return measures.rolling_churn(churn_history.fact_monthly(_subs(spark, warehouse_dir), as_of), 3)


def churn_vs_last_month_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Month-on-month change of the logo churn rate."""
    return measures.churn_vs_last_month(churn_history.fact_monthly(_subs(spark, warehouse_dir), as_of))


def pooled_retention_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Retention pooled over cohorts for each month offset."""
    return measures.pooled_retention(churn_history.fact_cohort(_subs(spark, warehouse_dir), as_of, 24))


def cohort_retention_matrix_report(spark: SparkSession, warehouse_dir: str,
                                   as_of: dt.date = config.AS_OF) -> DataFrame:
    """Cohort x offset retention matrix, columns m0..m24."""
    return measures.cohort_matrix(churn_history.fact_cohort(_subs(spark, warehouse_dir), as_of, 24), 24)


MONTHLY_CHURN_SQL = """
WITH bounds AS (
  SELECT date_trunc('month', min(start_date))::DATE AS lo,
         date_trunc('month', max(coalesce(end_date, DATE '2026-06-30')))::DATE AS hi
  FROM subscriptions
), months AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month_start FROM bounds
), per_month AS (
  SELECT m.month_start,
         count(*) FILTER (WHERE s.start_date <= last_day(m.month_start)
                          AND (s.end_date IS NULL OR s.end_date >= m.month_start)) AS active_accounts,
         sum(s.mrr) FILTER (WHERE s.start_date <= last_day(m.month_start)
                            AND (s.end_date IS NULL OR s.end_date >= m.month_start)) AS active_mrr,
         count(*) FILTER (WHERE date_trunc('month', s.end_date) = m.month_start) AS churned_accounts,
         coalesce(sum(s.mrr) FILTER (WHERE date_trunc('month', s.end_date) = m.month_start), 0) AS churned_mrr
  FROM months m CROSS JOIN subscriptions s
  GROUP BY m.month_start
)
SELECT month_start, active_accounts,
       round(active_mrr, 0)::DECIMAL(20,0) AS active_mrr,
       churned_accounts,
       round(churned_mrr, 0)::DECIMAL(20,0) AS churned_mrr,
       round(100.0 * churned_accounts::DECIMAL(20,0) / active_accounts, 2)::DECIMAL(10,2) AS logo_churn_pct,
       round(100 * churned_mrr::DECIMAL(22,2) / nullif(active_mrr, 0), 2)::DECIMAL(10,2) AS revenue_churn_pct
FROM per_month
WHERE active_accounts > 0
ORDER BY month_start
"""

COHORT_RETENTION_SQL = """
WITH cohorts AS (
  SELECT date_trunc('month', start_date)::DATE AS cohort_month, end_date FROM subscriptions
), offsets AS (SELECT unnest(range(0, 24)) AS m)
SELECT c.cohort_month,
       count(*) AS cohort_size,
       o.m::INTEGER AS months_since_signup,
       count(*) FILTER (WHERE c.end_date IS NULL
                        OR c.end_date >= (c.cohort_month + to_months(o.m::INTEGER))::DATE) AS retained,
       round(100.0 * count(*) FILTER (WHERE c.end_date IS NULL
                        OR c.end_date >= (c.cohort_month + to_months(o.m::INTEGER))::DATE)::DECIMAL(20,0)
             / count(*), 1)::DECIMAL(10,1) AS retention_pct
FROM cohorts c CROSS JOIN offsets o
WHERE (c.cohort_month + to_months(o.m::INTEGER))::DATE <= DATE '2026-06-30'
GROUP BY c.cohort_month, o.m
"""


def active_accounts_approx_report(spark: SparkSession, warehouse_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct accounts with logins each month (HyperLogLog++,
    relative standard deviation ``rsd``), for very large usage tables: one
    mergeable sketch per month instead of a distinct set."""
    usage = read_table(spark, warehouse_dir, "usage_monthly")
    return (usage.where(F.col("logins") > 0).groupBy("month_start")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_accounts_approx")))


def portfolio_cube_job(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Store the monthly usage summaries and report active accounts and logins for every period and slice."""
    t = load_warehouse(spark, warehouse_dir)
    summaries = cube.monthly_summaries(t["usage_monthly"], cube.account_slices(t))
    return cube.portfolio_cube(write_version(summaries, output_table(spark, "usage_summaries", warehouse_dir)))
