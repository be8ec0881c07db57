"""Reports on an account with more tickets in a quarter than five digits hold.

Accounts 12 and 13 are made up for these tests. Both raise 100,001 tickets; 12
stays and 13 leaves within 90 days of the validation date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from inspect import signature

import pytest
from conftest import table
from pyspark.sql import functions as F

from retentia.plans import experiments, offers, reports, scoring
from retentia.schemas import SOURCE_SCHEMAS

TICKETS = 100_001


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("busy"))
    start, at = dt.date(2024, 1, 15), dt.datetime(2026, 7, 1)
    rows = {
        "plans": [dict(plan_id=1, plan_name="Growth", tier="Growth", base_price_per_seat=Decimal("10.00"), features_available=10)],
        "customers": [dict(customer_id=c, company_name=f"Busy {c}", signup_date=start, segment="SMB") for c in (12, 13)],
        "subscriptions": [dict(subscription_id=c, customer_id=c, plan_id=1, start_date=start, status="Active", mrr=Decimal("900.00"),
                               discount_pct=Decimal("0.00"), billing_cycle="Monthly", seats_licensed=10) for c in (12, 13)],
        "usage_monthly": [], "invoices": [],
        "churn_events": [dict(customer_id=13, churn_date=dt.date(2026, 1, 31), churn_reason="Support")],
    }
    for name, given in rows.items():
        table(spark, name, given).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    given = {"ticket_id": F.col("id"), "customer_id": 12 + F.col("id") % 2, "severity": F.lit("Low"), "is_escalated": F.lit(0),
             "created_at": F.when(F.col("id") % 2 == 0, F.lit(dt.date(2026, 6, 15))).otherwise(F.lit(dt.date(2025, 12, 15))),
             "loaded_at": F.lit(at)}
    spark.range(2 * TICKETS).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                      for f in SOURCE_SCHEMAS["support_tickets"]]).write.parquet(f"{root}/support_tickets.parquet")
    return root


@pytest.fixture(scope="module")
def busy_scored(spark, busy_dir):
    return scoring.scored_customers_fixed(spark, busy_dir)


CASES = [
    (reports.action_list_report, dict(customer_id=12, t90_tickets=TICKETS, priority_rank=1)),
    (reports.bi_star_export_job, dict(table_name="fact_scored", row_count=1)),
    (offers.breakeven_discount_report, dict(customer_id=12)),
    (offers.annual_churn_risk_report, dict(customer_id=12)),
    (reports.action_page_report, dict(customer_id=12, total=1)),
    (scoring.reason_audit_job, dict(recorded_reason="support", accounts=1)),
    (reports.churn_reason_summary_report, dict(accounts=1, rank_by_risk=1)),
    (reports.customer_detail_report, dict(customer_id=12, t90_tickets=TICKETS, tier="Growth")),
    (reports.customer_measures_report, dict(segment="SMB", at_risk_customers=1)),
    (reports.dashboard_kpis_report, dict(active_customers=1, at_risk_customers=1)),
    (reports.fact_scored_table, dict(customer_id=12, risk_band="Critical")),
    (offers.discount_uplift_report, dict(customer_id=12)),
    (reports.filter_options_report, dict(kind="segment", value="SMB")),
    (experiments.holdout_experiment_job, dict(customer_id=13, survived_90d=0)),
    (offers.offer_curve_report, dict(customer_id=12, discount_pct=40)),
    (offers.offer_economics_report, dict(customer_id=12, annual_revenue=10800.0)),
    (offers.offer_recommendation_report, dict(customer_id=12)),
    (offers.optimal_offer_report, dict(customer_id=12)),
    (offers.offer_report_job, dict(customer_id=12, annual_revenue=21600.0)),
    (reports.portfolio_kpis_report, dict(active_customers=1, at_risk_customers=1)),
    (offers.retention_offer_worklist_report, dict(customer_id=12, priority_rank=1)),
    (offers.portfolio_what_if_report, dict(discount_pct=40)),
    (offers.recoverable_value_report, dict(at_risk_accounts=1)),
    (reports.revenue_measures_report, dict(segment="SMB", arr=10800.0)),
]


@pytest.mark.parametrize("job, expected", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_report_holds_an_account_with_very_many_tickets(spark, busy_dir, request, job, expected):
    # Jobs at another date than the score date make their own scored table.
    given = {"scored": request.getfixturevalue("busy_scored")} if "scored" in signature(job).parameters else {}
    rows = [row.asDict() for row in job(spark, busy_dir, **given).collect()]
    assert any(expected.items() <= {k: v for k, v in row.items() if k in expected}.items() for row in rows), rows[:3]
