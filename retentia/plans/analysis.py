"""Analyst question jobs over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retentia import config
from retentia.operators import analysis
from retentia.sources.tables import read_table


def support_load_vs_churn_report(spark: SparkSession, warehouse_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Churn rate and CSAT by recent support load."""
    return analysis.support_load_vs_churn(read_table(spark, warehouse_dir, "subscriptions"),
                                          read_table(spark, warehouse_dir, "support_tickets"), as_of)


def discount_quintiles_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Churn by discount quintile."""
    return analysis.discount_quintiles(read_table(spark, warehouse_dir, "subscriptions"))


def silent_decliners_report(spark: SparkSession, warehouse_dir: str,
                            quiet_since: dt.date = config.QUIET_SINCE) -> DataFrame:
    """Top 50 active accounts whose usage halved without support contact."""
    return analysis.silent_decliners(read_table(spark, warehouse_dir, "usage_monthly"),
                                     read_table(spark, warehouse_dir, "subscriptions"),
                                     read_table(spark, warehouse_dir, "customers"),
                                     read_table(spark, warehouse_dir, "support_tickets"), quiet_since)


def net_revenue_retention_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Twelve-month revenue retention per start-month cohort."""
    return analysis.net_revenue_retention(read_table(spark, warehouse_dir, "usage_monthly"),
                                          read_table(spark, warehouse_dir, "subscriptions"))


SUPPORT_LOAD_VS_CHURN_SQL = """
WITH t AS (SELECT DISTINCT * FROM support_tickets),
csat AS (SELECT customer_id, avg(csat_score) AS csat FROM t GROUP BY customer_id),
per_sub AS (
  SELECT s.subscription_id, s.status,
         (SELECT count(*) FROM t WHERE t.customer_id = s.customer_id
            AND t.created_at BETWEEN coalesce(s.end_date, DATE '2026-06-30') - INTERVAL 90 DAY
                                 AND coalesce(s.end_date, DATE '2026-06-30')) AS n,
         c.csat
  FROM subscriptions s LEFT JOIN csat c USING (customer_id)
), b AS (
  SELECT *, CASE WHEN n = 0 THEN '0 tickets' WHEN n <= 2 THEN '1-2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS ticket_bucket,
            CASE WHEN n = 0 THEN 1 WHEN n <= 2 THEN 2 WHEN n <= 5 THEN 3 ELSE 4 END AS bucket_order
  FROM per_sub
)
SELECT ticket_bucket, bucket_order::INTEGER AS bucket_order, count(*) AS accounts,
       round(avg(csat), 2)::DECIMAL(10,2) AS avg_csat,
       round(100.0 * count(*) FILTER (WHERE status = 'Churned') / count(*), 1)::DECIMAL(10,1) AS churn_rate_pct
FROM b GROUP BY ticket_bucket, bucket_order
"""

NET_REVENUE_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT customer_id, month_start FROM usage_monthly),
pairs AS (
  SELECT date_trunc('month', s.start_date)::DATE AS cohort_month, u.month_start, s.mrr
  FROM u JOIN subscriptions s USING (customer_id)
  WHERE s.end_date IS NULL OR s.end_date >= u.month_start
), m AS (
  SELECT cohort_month,
         sum(mrr) FILTER (WHERE month_start = cohort_month) AS m0,
         sum(mrr) FILTER (WHERE month_start = cohort_month + INTERVAL 12 MONTH) AS m12
  FROM pairs GROUP BY cohort_month
)
SELECT cohort_month, round(m0, 0)::DECIMAL(20,0) AS starting_mrr, round(m12, 0)::DECIMAL(20,0) AS mrr_12m_later,
       round(100 * m12::DECIMAL(22,2) / nullif(m0, 0), 1)::DECIMAL(10,1) AS nrr_pct
FROM m WHERE m0 IS NOT NULL AND m12 IS NOT NULL
"""
