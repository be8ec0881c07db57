"""Features and scores of made-up accounts, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import table

from retentia import config
from retentia.operators import features, scoring
from retentia.schemas import FEATURE_COLUMNS

SNAP = dt.date(2025, 6, 30)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def warehouse(spark):
    early, late = dt.datetime(2025, 4, 3), dt.datetime(2025, 5, 9)
    month = lambda start, logins, days, seats, used, calls, at=early: dict(
        customer_id=1, month_start=day(start), logins=logins, active_days=days, seats_active=seats, features_used=used,
        features_available=99, api_calls=calls, loaded_at=at)
    ticket = lambda i, date, severity, hours, csat, escalated: dict(
        ticket_id=i, customer_id=1, created_at=day(date), severity=severity, resolution_hours=hours and Decimal(hours),
        csat_score=csat, is_escalated=escalated, loaded_at=early)
    invoice = lambda i, date, late, status: dict(invoice_id=i, customer_id=1, invoice_date=day(date), amount=Decimal("1.00"),
                                                 days_late=late, status=status, loaded_at=early)
    subscription = lambda i, customer, start, mrr, **more: dict(
        subscription_id=i, customer_id=customer, plan_id=1, start_date=day(start), status="Active", mrr=Decimal(mrr),
        discount_pct=Decimal("12.50"), billing_cycle="Monthly", seats_licensed=10) | more
    return {
        "plans": table(spark, "plans", [dict(plan_id=1, plan_name="G", tier="Growth", base_price_per_seat=Decimal("5.00"),
                                             features_available=20)]),
        "customers": table(spark, "customers", [dict(customer_id=i, company_name="A", signup_date=day("2024-01-01"),
                                                     segment="SMB", state=" Goa") for i in (1, 2, 3)]),
        "subscriptions": table(spark, "subscriptions", [
            subscription(1, 1, "2024-01-01", "70.00"), subscription(2, 1, "2025-06-30", "100.00"),
            subscription(3, 1, "2025-07-01", "900.00"), subscription(4, 2, "2025-06-30", "3.00", seats_licensed=0),
            subscription(5, 3, "2024-01-01", "3.00")]),
        # Customer 3 left on the day of the snapshot.
        "churn_events": table(spark, "churn_events", [dict(customer_id=3, churn_date=SNAP), dict(customer_id=1, churn_date=day("2025-09-28"))]),
        "usage_monthly": table(spark, "usage_monthly", [
            month("2024-12-01", 99, 20, 9, 9, 9),
            month("2025-01-01", 10, 5, 4, 6, 100), month("2025-02-01", 20, 5, 6, 6, 200),
            month("2025-03-01", 1000, 22, 99, 20, 99), month("2025-03-01", 30, 5, 8, 6, 300, late),
            month("2025-04-01", 30, 10, 5, 8, 1000), month("2025-04-01", 30, 10, 5, 8, 1000),
            month("2025-06-01", 0, 0, 0, 0, 0), month("2025-07-01", 500, 22, 10, 20, 5)]),
        "support_tickets": table(spark, "support_tickets", [
            ticket(1, "2024-06-30", "High", "1.0", 1, 1), ticket(2, "2024-07-01", "High", "100.0", 2, 1),
            ticket(3, "2025-04-01", "High", None, 3, 1), ticket(4, "2025-04-02", " high", "10.0", None, 1),
            ticket(5, "2025-06-30", "CRITICAL", "4.5", 5, 1), ticket(5, "2025-06-30", "CRITICAL", "4.5", 5, 1),
            ticket(6, "2025-06-30", "Low", None, 4, 0), ticket(7, "2025-07-01", "High", "9.0", 1, 1)]),
        "invoices": table(spark, "invoices", [
            invoice(1, "2025-01-01", 90, "Failed"), invoice(2, "2025-01-02", 3, "Paid Late"), invoice(3, "2025-03-01", 0, "Paid"),
            invoice(3, "2025-03-01", 0, "Paid"), invoice(4, "2025-04-01", -2, "Paid"), invoice(5, "2025-06-30", 10, " failed"),
            invoice(6, "2025-07-01", 50, "Failed")]),
    }


WORKED = dict(
    segment="SMB", industry=None, acquisition_channel=None, state=" Goa", billing_cycle="Monthly", tier="Growth",
    mrr=Decimal("100.00"), arr=Decimal("1200.00"), discount_pct=Decimal("12.50"), seats_licensed=10, features_available=20,
    tenure_months=17.9,                                     # 546 days
    u3m_logins=30, u3m_active_days=10, u3m_seats_active=2.5, u3m_api_calls=1000,  # April and June; May is missing
    u1m_logins=0, u1m_active_days=0, u1m_seats_active=0.0,
    seat_utilisation=0.25, feature_adoption=0.2, logins_per_seat_3m=3.0, active_day_rate_3m=10 / 66,
    login_trend_pct=-0.5, seat_trend_pct=(2.5 - 6) / 6,     # 60 logins and 6 seats in January to March, as restated
    months_since_activity=3.0,                              # 90 days since April 1
    t90_tickets=3, t90_high_sev=2, t90_escalations=2, t90_avg_csat=4.5, t90_avg_resolution_h=7.25,
    t365_tickets=5, t365_avg_csat=3.5, tickets_per_seat_90d=0.3,
    p180_invoices=4, p180_late=2, p180_failed=1, p180_avg_days_late=2.75, p180_max_days_late=10, late_payment_rate_180d=0.5,
    churned_90d=1)

SILENT = WORKED | dict(
    mrr=Decimal("3.00"), arr=Decimal("36.00"), seats_licensed=0, months_since_activity=99.0, t90_avg_csat=4.0, t365_avg_csat=4.0,
    churned_90d=0, **{c: 0 for c in FEATURE_COLUMNS if c.startswith(("u3m", "u1m", "p180", "late")) or c in (
        "seat_utilisation", "feature_adoption", "logins_per_seat_3m", "active_day_rate_3m", "login_trend_pct", "seat_trend_pct",
        "t90_tickets", "t90_high_sev", "t90_escalations", "t90_avg_resolution_h", "t365_tickets", "tickets_per_seat_90d")})


@pytest.mark.parametrize("others", [[], ["2025-01-31", "2025-04-30", "2025-05-31", "2025-07-31", "2026-08-31"]])
def test_features_of_worked_accounts(warehouse, others):
    """The same values come out whether the date is built alone or among others."""
    rows = features.feature_snapshots(warehouse, [SNAP, *map(day, others)], True).where(f"snapshot_date = '{SNAP}'").collect()
    got = {r["customer_id"]: r.asDict() for r in rows}
    assert got.keys() == {1, 2}
    for customer, want in ((1, WORKED), (2, SILENT)):
        assert {c: got[customer][c] for c in want} == pytest.approx(want), customer


def test_every_month_end_equals_a_snapshot_of_its_own(spark, odd):
    from retentia.plans.scoring import month_ends
    from retentia.sources.tables import load_warehouse
    t = load_warehouse(spark, odd)
    together = features.feature_snapshots(t, month_ends(day("2023-06-30"), day("2026-03-31")), True).cache()
    assert together.select("snapshot_date").distinct().count() == 34
    for date in ("2023-06-30", "2024-02-29", "2026-03-31"):
        one, alone = together.where(f"snapshot_date = '{date}'"), features.feature_snapshot(t, date, True)
        assert one.count() > 0 and one.exceptAll(alone).count() == 0 and alone.exceptAll(one).count() == 0
    together.unpersist()


def test_history_is_written_by_date_and_replaced(spark, small):
    from retentia.plans.scoring import snapshot_panel_history_job
    from retentia.sources.sinks import complete_versions, output_table
    dates = day("2021-12-31"), day("2022-08-31")
    rows = snapshot_panel_history_job(spark, small, *dates).count()
    again = snapshot_panel_history_job(spark, small, *dates)
    paths = complete_versions(spark, output_table(spark, "snapshot_history", small))
    assert len(paths) == 9 and "2022-02-28" in paths
    stored = spark.read.schema(again.schema).parquet(*paths.values())
    assert 0 < stored.count() == rows and stored.exceptAll(again).count() == 0


def test_score_of_a_worked_account(spark):
    values = dict(
        seat_utilisation=0.5, feature_adoption=0.4, login_trend_pct=0.0, months_since_activity=5.0, active_day_rate_3m=0.5,
        t90_tickets=10.0, t90_high_sev=2.0, t90_avg_csat=3.0, t90_avg_resolution_h=50.0, late_payment_rate_180d=0.4,
        p180_failed=1.0, discount_pct=20.0, tenure_months=20.0)
    # -2.2 - 1.0 - 0.6 + 0.6 - 0.6 + 0.8 + 0.7 + 0.45 + 0.2 + 1.0 + 0.6 + 0.6 - 0.4 = 0.15
    others = dict(segment="SMB", industry=None, state=None, tier="Growth", billing_cycle="Monthly", mrr=Decimal("100.00"),
                  arr=Decimal("1200.00"), seats_licensed=10)
    snapshot = spark.createDataFrame([tuple([1, *values.values(), *others.values()])],
                                     "customer_id long, " + ", ".join(f"{c} double" for c in values)
                                     + ", segment string, industry string, state string, tier string, billing_cycle string, "
                                       "mrr decimal(12,2), arr decimal(14,2), seats_licensed int")
    # Seats in use are above their healthy value already, so that driver must not move.
    healthy = values | dict(late_payment_rate_180d=0.0, discount_pct=0.0, t90_tickets=0.0, t90_avg_csat=5.0, seat_utilisation=0.1)
    drivers = spark.createDataFrame([(name, float(q), healthy[name]) for name, q, _, _ in config.DRIVERS],
                                    "driver string, quantile double, healthy_value double")
    row = scoring.score_and_explain_fixed(snapshot, drivers, SNAP).first()
    assert row["churn_probability_90d"] == Decimal("0.5374")    # 1 / (1 + exp(-0.15))
    assert row["churn_probability_12m"] == Decimal("0.9542")    # 1 - 0.46257^4
    assert row["risk_band"] == "Critical"
    assert (row["gross_margin_arr"], row["revenue_at_risk"]) == (Decimal("936.00"), Decimal("1145.00"))
    assert [(r["feature"], r["impact_pp"]) for r in row["reasons"]] == [
        ("late_payment_rate_180d", 23.8), ("t90_avg_csat", 21.7), ("t90_tickets", 19.4)]
    assert row["primary_reason"] == "Paying late"
    assert row["price_sensitivity"] == Decimal("0.484")         # (0.2380 + 0.1481) / 0.7971
