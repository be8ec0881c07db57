"""The effect of discounts on churn, recovered from made-up contracts in which it is known."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from conftest import table

from retentia.operators.uplift import discount_effect, first_contracts

SCHEMA = ("customer_id long, segment string, industry string, acquisition_channel string, state string, tier string, "
          "billing_cycle string, seats_licensed int, start_month string, discounted int, churned int")


def test_a_planted_effect_is_recovered_under_confounding(spark):
    """Small accounts on monthly plans churn more and get more discounts; a discount takes 8 points off."""
    rng, rows = random.Random(4), []
    for i in range(10_000):
        segment, cycle, seats = rng.choice(["SMB", "Enterprise"]), rng.choice(["Monthly", "Annual"]), rng.choice([5, 20, 200])
        risk = 0.1 + 0.2 * (segment == "SMB") * (cycle == "Monthly") + 0.1 * (seats == 5)
        discounted = int(rng.random() < 2 * risk)
        rows.append((i, segment, None, "Web", rng.choice("ab"), "Growth", cycle, seats, f"2024-0{rng.randint(1, 9)}", discounted,
                     int(rng.random() < risk - 0.08 * discounted)))
    # Too few to say anything about.
    rows += [(20_000 + i, "Public", None, None, None, None, "Annual", None, "2024-01", i % 2, 0) for i in range(50)]
    result = {r["segment"]: r for r in discount_effect(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert result.keys() == {"SMB", "Enterprise", "Public", "All segments"}
    overall = result["All segments"]
    assert overall["discounted"] + overall["undiscounted"] == len(rows)
    assert abs(overall["raw_difference"] + 0.08) > 0.03
    for segment in ("SMB", "Enterprise", "All segments"):
        row = result[segment]
        assert row["effect"] == pytest.approx(-0.08, abs=0.03)
        assert row["effect_low"] < row["effect"] < row["effect_high"] and row["effect_low"] < -0.08 < row["effect_high"]
        assert row["effect"] == pytest.approx(row["churn_if_discounted"] - row["churn_if_undiscounted"])
    assert result["Public"]["raw_difference"] == 0 and result["Public"]["effect"] is None


def test_first_contracts_and_their_year(spark):
    start = dt.date(2024, 3, 31)
    contract = lambda i, customer, begin, discount: dict(
        subscription_id=i, customer_id=customer, plan_id=1, start_date=begin, status="Active", mrr=Decimal("1.00"),
        discount_pct=Decimal(discount), billing_cycle="Annual", seats_licensed=3)
    tables = {
        "plans": table(spark, "plans", [dict(plan_id=1, plan_name="G", tier="Growth", base_price_per_seat=Decimal("5.00"), features_available=2)]),
        "customers": table(spark, "customers", [dict(customer_id=i, company_name="A", signup_date=start, segment=" smb") for i in range(1, 6)]),
        "subscriptions": table(spark, "subscriptions", [
            contract(9, 1, start, "0.01"), contract(8, 1, start, "0.00"), contract(1, 1, dt.date(2024, 4, 1), "5.00"),
            contract(2, 2, start, "5.00"), contract(3, 3, start, "5.00"), contract(4, 4, start, "5.00"), contract(5, 5, dt.date(2025, 7, 1), "5.00")]),
        "churn_events": table(spark, "churn_events", [dict(customer_id=i, churn_date=start + dt.timedelta(days=days))
                                                      for i, days in ((2, 365), (3, 366), (4, 0))])}
    rows = first_contracts(tables, dt.date(2025, 6, 30)).orderBy("customer_id").collect()
    assert [(r["customer_id"], r["discounted"], r["churned"]) for r in rows] == [(1, 0, 0), (2, 1, 1), (3, 1, 0), (4, 1, 0)]
    assert {(r["segment"], r["tier"], r["start_month"]) for r in rows} == {(" smb", "Growth", "2024-03")}


def test_no_contracts_leave_only_the_total(spark):
    rows = discount_effect(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [("All segments", 0, 0, None, None, None, None, None, None)]
