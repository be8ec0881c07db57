"""The survival model on made-up accounts whose true chances to stay are known."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retentia import config
from retentia.operators import survival
from retentia.schemas import FEATURE_COLUMNS

SNAP = dt.date(2025, 1, 31)


def accounts(spark, rows):
    """Feature rows that differ in seat_utilisation only, with the days seen and whether the account left."""
    text = config.CATEGORICAL_FEATURES
    columns = [F.lit("x").alias(c) if c in text else F.col("use").alias(c) if c == "seat_utilisation" else F.lit(0.0).alias(c)
               for c in FEATURE_COLUMNS]
    return spark.createDataFrame(rows, "customer_id long, use double, days int, churned int").select(
        "customer_id", F.lit(SNAP).alias("snapshot_date"), *columns, "days", "churned")


@pytest.fixture(scope="module")
def model_and_base(spark):
    """Idle accounts leave at 12% a period, busy ones at 2%; half of all are only seen for 120 days."""
    rng, rows = random.Random(1), []
    for i in range(6000):
        use, until = float(i % 2), 120 if i % 4 < 2 else 365
        gone = next((rng.randint(begin + 1, end) for begin, end in zip((0, *survival.PERIOD_ENDS), survival.PERIOD_ENDS)
                     if rng.random() < (0.02 if use else 0.12)), 999)
        rows.append((i, use, min(gone, until), int(gone <= until)))
    base = accounts(spark, rows).cache()
    return survival.fit_survival(base), base


def test_censored_accounts_do_not_count_as_staying(model_and_base):
    model, base = model_and_base
    rows = survival.predict_survival(model, base.where("customer_id < 2")).orderBy("customer_id").collect()
    for row, risk in zip(rows, (0.12, 0.02)):
        assert row["survival_90d"] == pytest.approx((1 - risk) ** 3, abs=0.04)
        assert row["survival_180d"] == pytest.approx((1 - risk) ** 6, abs=0.05)
        assert row["survival_365d"] == pytest.approx((1 - risk) ** 12, abs=0.06)
    # 0.88^5.4 is one half, and period 5.4 ends after about 160 days.
    assert rows[0]["median_days_to_churn"] == pytest.approx(162, abs=20)
    assert rows[1]["median_days_to_churn"] is None


def test_nothing_to_learn_gives_no_predictions(spark):
    stayed = accounts(spark, [(1, 0.5, 365, 0), (2, 0.1, 365, 0)])
    assert survival.fit_survival(stayed) is None and survival.fit_survival(stayed.limit(0)) is None
    rows = survival.predict_survival(None, stayed).collect()
    assert len(rows) == 2 and all(r["survival_90d"] is None and r["median_days_to_churn"] is None for r in rows)


def test_churn_after_the_follow_up_is_not_looked_at(spark):
    snapshot = accounts(spark, [(i, 0.0, 0, 0) for i in (1, 2, 3)]).drop("days", "churned")
    events = spark.createDataFrame([(1, dt.date(2025, 2, 10)), (2, dt.date(2025, 3, 3))], "customer_id long, churn_date date")
    seen = survival.observed_days(snapshot, events, SNAP, dt.date(2025, 3, 2))
    assert [tuple(r) for r in seen.select("customer_id", "days", "churned").orderBy("customer_id").collect()] == [
        (1, 10, 1), (2, 30, 0), (3, 30, 0)]


def test_figures_equal_brute_force_and_come_back_from_disk(spark, model_and_base, tmp_path):
    rng = random.Random(2)
    rows = [(i, SNAP, rng.randint(0, 20) / 20) for i in range(80)]
    events = [(i, SNAP + dt.timedelta(days=rng.choice([5, 5, 60, 180, 181, 400]))) for i in range(0, 80, 2)]
    predicted = spark.createDataFrame(rows, "customer_id long, snapshot_date date, survival_180d double")
    churn = spark.createDataFrame(events, "customer_id long, churn_date date")
    days = {i: (date - SNAP).days for i, date in events if (date - SNAP).days <= 180}
    pairs = [(a, b) for a in days for b in range(80) if days.get(b, 999) > days[a]]
    ordered = sum((rows[a][2] < rows[b][2]) + (rows[a][2] == rows[b][2]) / 2 for a, b in pairs)
    figures = survival.validation_figures(predicted, churn, SNAP)
    assert figures == pytest.approx(dict(accounts=80, churned=len(days), mean_survival=sum(r[2] for r in rows) / 80,
                                         actual_survival=1 - len(days) / 80, ordered_pairs=ordered / len(pairs)))
    assert survival.validation_figures(predicted, churn.limit(0), SNAP)["ordered_pairs"] is None

    model, base = model_and_base
    survival.save_survival(spark, model, figures, str(tmp_path / "model"))
    loaded, saved = survival.load_survival(spark, str(tmp_path / "model"))
    assert saved == figures
    some = base.where("customer_id < 50")
    assert survival.predict_survival(loaded, some).exceptAll(survival.predict_survival(model, some)).count() == 0


def test_predictions_hold_out_of_time(spark, medium):
    from retentia.plans.timing import churn_timing_model_job
    from retentia.sources.sinks import complete_versions, output_table
    result = churn_timing_model_job(spark, medium).toPandas()
    assert not result.duplicated(["customer_id", "snapshot_date"]).any() and result["snapshot_date"].nunique() == 2
    assert (result["survival_90d"] >= result["survival_180d"]).all() and (result["survival_180d"] >= result["survival_365d"]).all()
    assert result["survival_90d"].max() <= 1 and result["survival_365d"].min() >= 0
    assert (result["survival_365d"] <= 0.5).equals(result["median_days_to_churn"].notna())
    path = complete_versions(spark, output_table(spark, "churn_timing_models", medium))["whole"]
    figures = survival.load_survival(spark, path)[1]
    assert figures["ordered_pairs"] >= 0.65
    assert abs(figures["mean_survival"] - figures["actual_survival"]) <= 0.05
