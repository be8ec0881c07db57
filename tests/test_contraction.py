"""Seat contractions: made-up accounts with planted drops."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import table
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import contraction
from retentia.schemas import FEATURE_COLUMNS

SNAP = dt.date(2025, 9, 30)
OCT, NOV, DEC, JAN = dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1)


def accounts(spark, rows):
    """Feature rows that differ in seats used before and in their login trend only."""
    own = {"u3m_seats_active": F.col("before"), "login_trend_pct": F.col("trend")}
    text = config.CATEGORICAL_FEATURES
    return spark.createDataFrame(rows, "customer_id long, before double, trend double").select(
        "customer_id", F.lit(SNAP).alias("snapshot_date"),
        *[own.get(c, F.lit("x") if c in text else F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])


def test_outcomes_of_planted_drops(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    month = lambda customer, start, seats, at=early: dict(customer_id=customer, month_start=start, seats_active=seats, loaded_at=at, logins=1,
                                                          active_days=1, features_used=1, features_available=1, api_calls=1)
    used = {1: {OCT: 6, NOV: 5, DEC: 6}, 2: {OCT: 2, NOV: 9, DEC: 2}, 3: {OCT: 1}, 4: {OCT: 0, NOV: 0}, 5: {OCT: 1, NOV: 1},
            6: {OCT: 7, NOV: 6}, 7: {OCT: 1, NOV: 1, JAN: 10}, 8: {OCT: 1, NOV: 1}}
    rows = [month(customer, start, seats) for customer, months in used.items() for start, seats in months.items()]
    # Restated: November was no low month after all.
    usage = table(spark, "usage_monthly", rows + [month(8, NOV, 10, late)])
    churn = table(spark, "churn_events", [dict(customer_id=5, churn_date=SNAP + dt.timedelta(days=90)),
                                          dict(customer_id=1, churn_date=SNAP + dt.timedelta(days=91))])
    snapshot = accounts(spark, [(i, 0.0 if i == 4 else 10.0, 0.0) for i in range(1, 10)])
    rows = contraction.with_contraction(snapshot, usage, churn, SNAP).collect()
    assert {r["customer_id"]: r["contracted_90d"] for r in rows} == {
        1: 1, 2: 0, 3: None, 4: None, 5: None, 6: 0, 7: 1, 8: 0, 9: None}


def test_declining_accounts_get_the_higher_chance(spark, tmp_path):
    rows = accounts(spark, [(i, 10.0, -0.8 if i % 4 == 0 else 0.1) for i in range(800)])
    labelled = rows.withColumn("contracted_90d", F.when(F.col("customer_id") % 40 == 1, 1).when(F.col("customer_id") % 8 == 0, 1)
                               .when(F.col("customer_id") % 10 == 3, None).otherwise(0))
    model = contraction.fit_contraction(labelled)
    predicted = contraction.predict_contraction(model, labelled)
    by_trend = {r[0]: r[1] for r in predicted.groupBy("login_trend_pct").agg(F.avg("contraction_probability_90d")).collect()}
    assert by_trend[-0.8] == pytest.approx(0.5, abs=0.1) and by_trend[0.1] < 0.1
    figures = contraction.contraction_figures(predicted)
    assert figures["roc_auc"] > 0.8 and figures["mean_probability"] == pytest.approx(figures["contracted"] / figures["accounts"], abs=0.01)
    contraction.save_contraction(spark, model, figures, str(tmp_path / "model"))


def test_without_both_outcomes_nothing_is_predicted(spark):
    labelled = accounts(spark, [(1, 1.0, 0.0), (2, 1.0, 0.0)]).withColumn("contracted_90d", F.lit(0))
    model = contraction.fit_contraction(labelled)
    assert model is None and contraction.fit_contraction(labelled.limit(0)) is None
    predicted = contraction.predict_contraction(model, labelled)
    assert predicted.where("contraction_probability_90d is null").count() == 2
    assert contraction.contraction_figures(predicted)["accounts"] == 0
