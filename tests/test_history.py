"""Churn history: SQL cross-checks and hand-built interval cases."""

from __future__ import annotations

import datetime as dt

from conftest import assert_frames_equal, duck
from pyspark.sql import functions as F

from retentia.operators import churn_history
from retentia.plans import history
from retentia.schemas import SUBSCRIPTIONS

D = dt.date


def test_monthly_churn_matches_sql(spark, medium):
    got = history.monthly_churn_report(spark, medium).toPandas()
    want = duck(medium).execute(history.MONTHLY_CHURN_SQL).df()
    assert_frames_equal(got, want, ["month_start"])


def test_cohort_retention_matches_sql(spark, medium):
    got = history.cohort_retention_report(spark, medium).toPandas()
    want = duck(medium).execute(history.COHORT_RETENTION_SQL).df()
    assert_frames_equal(got, want, ["cohort_month", "months_since_signup"])


def test_monthly_churn_on_odd_rows_matches_sql(spark, odd):
    got = history.monthly_churn_report(spark, odd).toPandas()
    want = duck(odd).execute(history.MONTHLY_CHURN_SQL).df()
    assert_frames_equal(got, want, ["month_start"])


def _subs(spark, rows):
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def test_churner_is_active_in_last_month_and_gap_months(spark):
    rows = [
        # id, customer, plan, start, end, status, mrr, discount, cycle, seats
        (1, 10, 1, D(2024, 1, 15), D(2024, 2, 10), "Churned", 100, 0, "Monthly", 1),
        (2, 11, 1, D(2024, 5, 1), None, "Active", 50, 0, "Monthly", 1),
        (3, 12, 1, D(2024, 5, 3), D(2024, 5, 20), "Churned", 30, 0, "Monthly", 1),  # starts and ends in one month
    ]
    from decimal import Decimal
    rows = [r[:6] + (Decimal(r[6]), Decimal(r[7])) + r[8:] for r in rows]
    subs = _subs(spark, rows)
    m = {r["month_start"]: r for r in churn_history.monthly_churn(subs, D(2024, 6, 30)).collect()}
    assert m[D(2024, 2, 1)]["active_accounts"] == 1 and m[D(2024, 2, 1)]["churned_accounts"] == 1
    # March and April have nobody active: dropped here, kept by the BI fact.
    assert D(2024, 3, 1) not in m and D(2024, 4, 1) not in m
    assert m[D(2024, 5, 1)]["active_accounts"] == 2 and m[D(2024, 5, 1)]["churned_accounts"] == 1
    assert float(m[D(2024, 5, 1)]["logo_churn_pct"]) == 50.0
    fact = {r["date_key"]: r for r in churn_history.fact_monthly(subs, D(2024, 6, 30)).collect()}
    assert fact[D(2024, 3, 1)]["active_accounts"] == 0 and fact[D(2024, 3, 1)]["logo_churn_rate"] == 0.0
    assert max(fact) == D(2024, 6, 1)


def test_retention_never_rises(spark, medium):
    rows = history.cohort_retention_report(spark, medium).orderBy("cohort_month", "months_since_signup").collect()
    last = {}
    for r in rows:
        prev = last.get(r["cohort_month"])
        assert prev is None or r["retained"] <= prev
        last[r["cohort_month"]] = r["retained"]


def test_fact_cohort_offsets_reach_as_of(spark, medium):
    df = history.fact_cohort_table(spark, medium)
    assert df.agg(F.max("months_since_signup")).first()[0] == 24
    late = df.where(F.add_months("cohort_month", F.col("months_since_signup")) > F.lit(D(2026, 6, 30))).count()
    assert late == 0


def test_dim_date_fiscal_year(spark, medium):
    rows = {r["date_key"]: r for r in history.dim_date_table(spark, medium).collect()}
    assert rows[D(2025, 4, 1)]["fiscal_year"] == "FY26"
    assert rows[D(2026, 3, 1)]["fiscal_year"] == "FY26"
    assert rows[D(2025, 3, 1)]["month_name"] == "Mar" and rows[D(2025, 3, 1)]["quarter"] == "Q1"
    months = sorted(rows)
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(months, months[1:]))


def test_reporting_views_answer_sql(spark, small):
    from retentia.plans import views
    names = views.register_views(spark, small)
    assert len(names) == 7
    total = spark.sql("SELECT sum(accounts) FROM v_risk_bands").first()[0]
    assert total == spark.sql("SELECT active_customers FROM v_portfolio_kpis").first()[0]
    assert spark.sql("SELECT count(*) FROM v_monthly_churn WHERE active_accounts <= 0").first()[0] == 0
