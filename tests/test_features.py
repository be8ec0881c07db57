"""Point-in-time features on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from retentia.operators import features
from retentia.sources.tables import load_warehouse


def test_facts_after_snapshot_change_nothing(spark, small):
    snap = dt.date(2025, 9, 30)
    t = load_warehouse(spark, small)
    base = features.feature_snapshot(t, snap, False)
    later = dict(t)
    # Copies of every fact moved a day past the snapshot (made up for the test).
    later["support_tickets"] = t["support_tickets"].unionByName(
        t["support_tickets"].withColumn("ticket_id", F.col("ticket_id") + 10**12)
        .withColumn("created_at", F.date_add(F.lit(snap), 1)))
    later["invoices"] = t["invoices"].unionByName(
        t["invoices"].withColumn("invoice_id", F.col("invoice_id") + 10**12)
        .withColumn("invoice_date", F.date_add(F.lit(snap), 1)))
    later["usage_monthly"] = t["usage_monthly"].unionByName(
        t["usage_monthly"].withColumn("month_start", F.lit(dt.date(2025, 10, 1))))
    again = features.feature_snapshot(later, snap, False)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_window_edges_and_labels(spark):
    from decimal import Decimal
    snap = dt.date(2025, 6, 30)
    spark_ = spark
    t = {
        "plans": spark_.createDataFrame([(1, "Starter", "Starter", Decimal("300.00"), 12)],
                                        "plan_id smallint, plan_name string, tier string, "
                                        "base_price_per_seat decimal(10,2), features_available smallint"),
        "customers": spark_.createDataFrame(
            [(1, "A", dt.date(2024, 1, 1), "SMB", None, None, None, None),
             (2, "B", dt.date(2024, 1, 1), "SMB", None, None, None, None),
             (3, "C", dt.date(2024, 1, 1), "SMB", None, None, None, None),
             (4, "D", dt.date(2024, 1, 1), "SMB", None, None, None, None)],
            "customer_id long, company_name string, signup_date date, segment string, industry string, "
            "acquisition_channel string, city string, state string"),
        "subscriptions": spark_.createDataFrame(
            [(i, i, 1, dt.date(2024, 1, 1), None, "Active", Decimal("100.00"), Decimal("0.00"), "Monthly", 0)
             for i in (1, 2, 3, 4)],
            "subscription_id long, customer_id long, plan_id smallint, start_date date, end_date date, "
            "status string, mrr decimal(12,2), discount_pct decimal(5,2), billing_cycle string, seats_licensed int"),
        # Churn on snap (not alive), on snap + 90 (label 1), on snap + 91 (label 0).
        "churn_events": spark_.createDataFrame(
            [(2, snap, None), (3, snap + dt.timedelta(days=90), None), (4, snap + dt.timedelta(days=91), None)],
            "customer_id long, churn_date date, churn_reason string"),
        "usage_monthly": spark_.createDataFrame([], "customer_id long, month_start date, logins int, "
                                                    "active_days smallint, seats_active int, features_used smallint, "
                                                    "features_available smallint, api_calls long, loaded_at timestamp"),
        # Tickets on snap - 90 (out), on snap (in) and a day later (out).
        "support_tickets": spark_.createDataFrame(
            [(1, 1, snap - dt.timedelta(days=90), None, " high", None, None, 0, dt.datetime(2025, 7, 1)),
             (2, 1, snap, None, "CRITICAL ", None, None, 1, dt.datetime(2025, 7, 1)),
             (3, 1, snap + dt.timedelta(days=1), None, "High", None, None, 1, dt.datetime(2025, 7, 2))],
            "ticket_id long, customer_id long, created_at date, category string, severity string, "
            "resolution_hours decimal(8,1), csat_score smallint, is_escalated smallint, loaded_at timestamp"),
        "invoices": spark_.createDataFrame([], "invoice_id long, customer_id long, invoice_date date, "
                                               "amount decimal(12,2), days_late int, status string, loaded_at timestamp"),
    }
    rows = {r["customer_id"]: r for r in features.feature_snapshot(t, snap, True).collect()}
    assert set(rows) == {1, 3, 4}
    assert rows[3]["churned_90d"] == 1 and rows[4]["churned_90d"] == 0
    one = rows[1]
    assert one["t90_tickets"] == 1 and one["t90_high_sev"] == 1 and one["t365_tickets"] == 2
    assert one["t90_avg_csat"] == 4.0 and one["t90_avg_resolution_h"] == 0.0
    # Zero seats count as one seat; no usage means recency 99 and zero trends.
    assert one["tickets_per_seat_90d"] == 1.0 and one["months_since_activity"] == 99.0
    assert one["login_trend_pct"] == 0.0 and one["p180_invoices"] == 0


def test_invalid_snapshot_date_rejected():
    with pytest.raises(ValueError):
        features.as_snapshot_date("2025-02-30")


def test_many_snapshots_in_one_pass_equal_single_builds(spark, odd):
    t = load_warehouse(spark, odd)
    dates = [dt.date(2025, 9, 30), dt.date(2025, 12, 31), dt.date(2026, 6, 30)]
    together = features.feature_snapshots(t, dates, True)
    apart = features.feature_snapshot(t, dates[0], True)
    for d in dates[1:]:
        apart = apart.unionByName(features.feature_snapshot(t, d, True))
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0
