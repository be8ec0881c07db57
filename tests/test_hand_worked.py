"""Reports and merges on small made-up tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import table
from pyspark.sql import functions as F

from retentia.functions.numeric import pct_decimal
from retentia.operators import analysis, churn_history
from retentia.streaming.merge import merge_day_batches


def usage(spark, rows):
    filled = dict(active_days=1, seats_active=1, features_used=1, features_available=2, api_calls=1)
    return table(spark, "usage_monthly", [
        filled | dict(customer_id=c, month_start=m, logins=n, loaded_at=at) for c, m, n, at in rows])


def test_percentages_keep_the_scale_of_single_probabilities(spark):
    row = spark.createDataFrame([(Decimal("0.0049"), Decimal("1"))], "p decimal(6,4), n decimal(6,0)")
    assert row.select(pct_decimal("p", "n", 1)).first()[0] == Decimal("0.5")


def test_subscription_that_ends_before_it_starts_is_never_active(spark):
    sub = dict(customer_id=1, plan_id=1, status="Churned", mrr=Decimal("10.00"))
    subs = table(spark, "subscriptions", [
        sub | dict(subscription_id=1, start_date=dt.date(2025, 5, 3), end_date=dt.date(2025, 3, 31)),
        sub | dict(subscription_id=2, start_date=dt.date(2025, 1, 5), end_date=dt.date(2025, 6, 30))])
    deltas = churn_history._month_deltas(subs).agg(F.sum("d_n"), F.sum("d_mrr")).first()
    assert tuple(deltas) == (0, 0)


def test_silent_decliners(spark):
    months = [dt.date(2026, m, 1) for m in (3, 4, 5, 6)]
    at = dt.datetime(2026, 7, 2)
    logins = {1: (10, 9, 8, 4), 2: (10, 9, 8, 5), 3: (10, 9, 8, 1), 4: (10, 9, 1, 1)}
    use = usage(spark, [(c, m, n, at) for c, ns in logins.items() for m, n in zip(months, ns)])
    subs = table(spark, "subscriptions", [
        dict(subscription_id=10 + c, customer_id=c, status="Churned" if c == 4 else "Active", mrr=Decimal(c)) for c in logins])
    customers = table(spark, "customers", [dict(customer_id=c, company_name=f"C{c}") for c in logins])
    tickets = table(spark, "support_tickets", [dict(ticket_id=i, customer_id=3, created_at=dt.date(2026, 5, 1)) for i in range(9)])
    found = analysis.silent_decliners(use, subs, customers, tickets, dt.date(2026, 3, 31)).collect()
    # 2 fell by exactly half, 3 raised tickets, 4 has left.
    assert [(r["customer_id"], r["logins_3m_ago"], r["logins_now"], int(r["pct_change"])) for r in found] == [(1, 10, 4, -60)]


def test_day_merged_in_two_halves_gives_all_its_rows(spark, tmp_path):
    month, day = dt.date(2026, 1, 1), dt.datetime(2026, 2, 3)
    rows = [(c, month, c, day + dt.timedelta(hours=2 * c)) for c in range(1, 11)]
    paths = str(tmp_path / "store"), str(tmp_path / "ledger")
    merge_day_batches(spark, usage(spark, rows[:5]), *paths)
    merged = merge_day_batches(spark, usage(spark, rows + [(1, month, 99, day + dt.timedelta(days=2))]), *paths)
    assert {r["customer_id"]: r["logins"] for r in merged.collect()} == {c: c for c in range(2, 11)} | {1: 99}
