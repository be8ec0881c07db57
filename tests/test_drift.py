"""Drift of features and scores on made-up rows that are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import log

import pytest

from retentia.operators.drift import band_transitions, feature_drift, matched_scores

BASE, NEXT, SAME, NONE = (dt.date(2025, month, 28) for month in (1, 2, 3, 4))
SCHEMA = "snapshot_date date, mrr double, seats_licensed int, segment string"


def index(*shares: tuple[float, float]) -> float:
    return sum((c - b) * log(c / b) for b, c in shares)


def test_stability_index_with_nulls_ties_and_empty_bins(spark):
    # Eight ones and a two: the cuts are 1 (eight times) and 1.2, its upper tenth.
    base = [(BASE, 1.0, 4, "a")] * 8 + [(BASE, 2.0, 4, "A"), (BASE, None, 4, None)]
    after = [(NEXT, 1.0, 4, "a"), (NEXT, 1.2, 4, "a"), (NEXT, 9.0, 5, "a "), (NEXT, 0.0, 3, None)]
    same = [(SAME, *row[1:]) for row in base * 3]
    snapshots = spark.createDataFrame(base + after + same, SCHEMA).repartition(4)
    rows = feature_drift(snapshots, BASE, [NEXT, SAME, NONE], ("mrr", "seats_licensed", "segment")).collect()
    got = {(r["snapshot_date"], r["feature"]): (r["psi"], r["drifted"]) for r in rows}
    assert len(rows) == len(got) == 9
    none = 0.0001
    # Up to 1, up to 1.2, above, null.
    assert got[NEXT, "mrr"] == (pytest.approx(index((0.8, 0.5), (none, 0.25), (0.1, 0.25), (0.1, none))), True)
    # Up to 4, above: the one cut is 4.
    assert got[NEXT, "seats_licensed"] == (pytest.approx(index((1, 0.75), (none, 0.25))), True)
    # a, A, null, "a ".
    assert got[NEXT, "segment"] == (pytest.approx(index((0.8, 0.5), (0.1, none), (0.1, 0.25), (none, 0.25))), True)
    assert all(got[SAME, feature] == (0.0, False) for feature in ("mrr", "seats_licensed", "segment"))
    assert all(got[NONE, feature] == (None, None) for feature in ("mrr", "seats_licensed", "segment"))


def test_every_month_and_feature_is_reported(spark, small):
    from retentia.plans.monitoring import feature_drift_job
    result = feature_drift_job(spark, small).toPandas()
    assert len(result) == 9 * 40 and result["psi"].min() >= 0
    money = result.pivot(index="snapshot_date", columns="feature", values="psi")
    assert (money["mrr"] == money["arr"]).all()


def scored(spark, rows):
    return spark.createDataFrame([(i, band, p and Decimal(p), money and Decimal(money)) for i, band, p, money in rows],
                                 "customer_id long, risk_band string, churn_probability_90d decimal(6,4), revenue_at_risk decimal(14,2)")


def test_transitions_hold_every_account_once(spark):
    before = scored(spark, [(1, "Low", "0.0100", "5"), (2, "High", "0.2000", "70"), (3, None, None, None), (4, "High", "0.3000", "1"),
                            (6, "Watch", "0.1500", "2")])
    after = scored(spark, [(1, "High", "0.2000", "50"), (2, "Low", "0.0200", "3"), (3, None, "0.9000", "4"), (5, "Critical", "0.8000", "9"),
                           (6, "Watch", "0.1499", "2")])
    rows = {(r[0], r[1]): tuple(r)[2:] for r in band_transitions(matched_scores(before, after)).collect()}
    money = lambda a, b: (Decimal(a), Decimal(b), Decimal(b) - Decimal(a))
    assert rows == {
        ("Low", "High"): (1, 1, 0, *money(5, 50)), ("High", "Low"): (1, 0, 1, *money(70, 3)), (None, None): (1, 1, 0, *money(0, 4)),
        ("High", "Absent"): (1, 0, 1, *money(1, 0)), ("Absent", "Critical"): (1, 1, 0, *money(0, 9)),
        ("Watch", "Watch"): (1, 0, 1, *money(2, 2))}
