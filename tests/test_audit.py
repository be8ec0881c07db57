"""Audits of past scores, on made-up rows that are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import table
from pyspark.sql import functions as F

from retentia.operators.audit import arrived_before, reason_audit

SNAP = dt.date(2025, 12, 31)


def test_reasons_that_go_together(spark):
    rows = [(1, "Paying late", "Price "), (2, "Paying late", " price"), (3, "Paying late", "Bug"), (4, "Gone quiet recently", "bug"),
            (5, "Gone quiet recently", "  "), (6, "Gone quiet recently", None)]
    scored = spark.createDataFrame([(i, reason, Decimal(i) / 10) for i, reason, _ in rows] + [(7, "Paying late", Decimal("0.9"))],
                                   "customer_id long, primary_reason string, churn_probability_90d decimal(6,4)")
    churn = table(spark, "churn_events", [dict(customer_id=i, churn_date=SNAP + dt.timedelta(days=90), churn_reason=said) for i, _, said in rows]
                  + [dict(customer_id=7, churn_date=SNAP + dt.timedelta(days=91), churn_reason="bug")])
    got = {(r[0], r[1]): tuple(r)[2:] for r in reason_audit(scored, churn, SNAP).collect()}
    assert got == {
        ("Paying late", "price"): (2, pytest.approx(0.15), pytest.approx(2 * 4 / (3 * 2))),
        ("Paying late", "bug"): (1, pytest.approx(0.3), pytest.approx(1 * 4 / (3 * 2))),
        ("Gone quiet recently", "bug"): (1, pytest.approx(0.4), pytest.approx(1 * 4 / (1 * 2))),
        ("Gone quiet recently", None): (2, pytest.approx(0.55), None)}


def test_only_facts_loaded_in_time_are_known(spark):
    times = [dt.datetime(2026, 1, 7, 23, 59, 59), dt.datetime(2026, 1, 8)]
    invoices = spark.createDataFrame([(i, str(at)) for i, at in enumerate(times)], "invoice_id long, at string").select(
        "invoice_id", F.col("at").cast("timestamp").alias("loaded_at"))
    plans = spark.range(2)
    known = arrived_before({"invoices": invoices, "plans": plans}, dt.datetime(2026, 1, 8))
    assert [r["invoice_id"] for r in known["invoices"].collect()] == [0] and known["plans"].count() == 2


def test_late_facts_change_only_accounts_that_have_some(spark, odd):
    from retentia.plans.scoring import late_arrival_job, scored_customers_fixed
    from retentia.sources.tables import load_warehouse
    changes = late_arrival_job(spark, odd).toPandas().set_index("customer_id")
    stored = scored_customers_fixed(spark, odd, SNAP).toPandas().set_index("customer_id").loc[changes.index]
    assert (changes["revenue_at_risk_complete"] == stored["revenue_at_risk"]).all() and len(changes) == len(stored) > 0
    assert (changes["risk_band_complete"] == stored["risk_band"]).all()
    late = set()
    for name in ("usage_monthly", "support_tickets", "invoices"):
        rows = load_warehouse(spark, odd)[name].where("loaded_at >= '2026-01-08'").select("customer_id").distinct()
        late |= {r[0] for r in rows.collect()}
    moved = changes[changes["churn_probability_known"] != changes["churn_probability_complete"]]
    assert 0 < len(moved) and set(moved.index) <= late
