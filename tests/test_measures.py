"""BI measures on small facts with missing groups, ties and empty cells; expected values worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import exp

import pytest

from retentia.operators import measures


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(1, "SMB", "Starter", "0.5000", "High", 100, 60), (2, "SMB", "Starter", "0.1000", "Low", 300, 20),
            (3, "SMB", "Growth", "0.1500", "Medium", None, 20), (4, None, "Growth", "0.9000", "Critical", 50, 0),
            (5, "Enterprise", None, "0.0100", "Low", 0, 0)]
    return spark.createDataFrame(
        [(i, seg, tier, Decimal(p), band, None if m is None else Decimal(m), None if m is None else Decimal(12 * m),
          Decimal(rar)) for i, seg, tier, p, band, m, rar in rows],
        "customer_id long, segment string, tier string, churn_probability_90d decimal(6,4), risk_band string, "
        "mrr decimal(12,2), arr decimal(14,2), revenue_at_risk decimal(14,2)")


def by_first(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_customer_measures(fact):
    assert by_first(measures.customer_measures(fact, ["segment"])) == {
        "SMB": (3, 2, pytest.approx(2 / 3)), None: (1, 1, 1.0), "Enterprise": (1, 0, 0.0)}


def test_revenue_measures_skip_missing_revenue_and_zero_totals(fact):
    got = by_first(measures.revenue_measures(fact, ["segment"]))
    assert got["SMB"] == (4800.0, 400.0, 200.0, 100.0, 1200.0, pytest.approx(100 / 4800))
    assert got[None] == (600.0, 50.0, 50.0, 0.0, 600.0, 0.0)
    assert got["Enterprise"] == (0.0, 0.0, 0.0, 0.0, None, None)


def test_risk_concentration(fact):
    assert by_first(measures.risk_concentration(fact, ["segment"])) == {
        "SMB": (pytest.approx(0.25), 0.6), None: (pytest.approx(0.9), None), "Enterprise": (pytest.approx(0.01), None)}


def test_top_accounts_share_includes_ties_at_the_cut(fact):
    got = by_first(measures.top_accounts_share(fact, ["segment"], 2))
    assert got == {"SMB": (3, 1.0), None: (1, None), "Enterprise": (1, None)}
    assert by_first(measures.top_accounts_share(fact, ["segment"], 1))["SMB"] == (1, 0.6)


def test_segment_tier_matrix_keeps_segments_without_a_tier(fact):
    got = {r["segment"]: r for r in measures.segment_tier_matrix(fact).collect()}
    assert (got["SMB"]["starter_risk"], got["SMB"]["starter_rar"]) == (pytest.approx(0.3), 80.0)
    assert got[None]["growth_risk"] == pytest.approx(0.9) and got[None]["starter_risk"] is None
    assert set(got["Enterprise"].asDict().values()) == {"Enterprise", None}


@pytest.fixture(scope="module")
def monthly(spark):
    rows = [(dt.date(2025, 3, 1), 10, 1, 0.1), (dt.date(2025, 4, 1), 10, 2, 0.2), (dt.date(2025, 6, 1), 30, 2, 0.6)]
    return spark.createDataFrame(
        [(d, active, churned, 100.0 * active, 50.0 * churned, rate) for d, active, churned, rate in rows],
        "date_key date, active_accounts long, churned_accounts long, active_mrr double, "
        "churned_mrr double, logo_churn_rate double")


def test_period_churn_divides_sums(spark, monthly):
    dates = spark.createDataFrame(
        [(dt.date(2025, 3, 1), 2025, "Q1", "FY25"), (dt.date(2025, 4, 1), 2025, "Q2", "FY26"),
         (dt.date(2025, 6, 1), 2025, "Q2", "FY26")], "date_key date, year int, quarter string, fiscal_year string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in measures.period_churn(monthly, dates).collect()}
    assert got == {("quarter", "2025-Q1"): (0.1, 0.05), ("quarter", "2025-Q2"): (0.1, 0.05),
                   ("fiscal_year", "FY25"): (0.1, 0.05), ("fiscal_year", "FY26"): (0.1, 0.05)}


def test_month_measures_follow_the_calendar(monthly):
    rolling = by_first(measures.rolling_churn(monthly))
    assert rolling[dt.date(2025, 4, 1)] == (pytest.approx(0.15),)
    assert rolling[dt.date(2025, 6, 1)] == (pytest.approx(0.4),)  # May is missing, March too early
    change = by_first(measures.churn_vs_last_month(monthly))
    assert change[dt.date(2025, 4, 1)] == (pytest.approx(0.1),)
    assert change[dt.date(2025, 6, 1)] == (pytest.approx(0.6),)


def test_pooled_retention_weighs_cohorts_by_size(spark):
    cohort = spark.createDataFrame([(0, 10, 10), (1, 10, 5), (1, 90, 90), (2, 0, 0)],
                                   "months_since_signup int, cohort_size long, retained long")
    assert by_first(measures.pooled_retention(cohort)) == {0: (1.0,), 1: (0.95,), 2: (None,)}
