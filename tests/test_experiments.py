"""The outreach experiment: a fair, stable draw and the right outcomes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retentia.operators.experiments import arm_survival, draw_holdout, with_outcome

SNAP = dt.date(2025, 12, 31)


def scored(spark, n, first=0):
    """Made-up accounts; one in ten is not at risk, and risk rises with the id."""
    return spark.range(first, first + n).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") % 3 > 0, "High").alias("risk_band"),
        F.col("id").cast("decimal(14,2)").alias("revenue_at_risk"),
        F.when(F.col("id") % 10 == 0, Decimal("0.1499")).otherwise(F.lit(Decimal("0.1500"))).cast("decimal(6,4)").alias("churn_probability_90d"))


def arms(df):
    return {r["customer_id"]: r["arm"] for r in df.collect()}


def test_exactly_a_fifth_is_withheld_whatever_the_order(spark):
    for n in (0, 4, 6, 1000, 1003):
        drawn = arms(draw_holdout(scored(spark, n), 1))
        assert len(drawn) == n - len(range(0, n, 10))
        assert list(drawn.values()).count("withheld") == len(drawn) // 5
    base = scored(spark, 1000)
    changed = base.orderBy(F.desc("customer_id")).repartition(7).withColumn("revenue_at_risk", F.lit(1)).withColumn("risk_band", F.lit("x"))
    assert arms(draw_holdout(base, 1)) == arms(draw_holdout(changed, 1)) != arms(draw_holdout(base, 2))


def test_the_draw_does_not_follow_the_risk(spark):
    drawn = arms(draw_holdout(scored(spark, 5000), 3))
    withheld = [i for i, arm in drawn.items() if arm == "withheld"]
    assert abs(sum(withheld) / len(withheld) - 2500) < 150


def test_outcomes_at_the_edges_of_the_follow_up(spark):
    drawn = spark.createDataFrame([(i, arm) for i, arm in enumerate(["withheld", "withheld", "outreach", "outreach", "outreach", "outreach"])],
                                  "customer_id long, arm string")
    events = spark.createDataFrame([(i, SNAP + dt.timedelta(days=days)) for i, days in enumerate([1, 0, 90, 91])],
                                   "customer_id long, churn_date date")
    outcomes = with_outcome(drawn, events, SNAP)
    assert {r["customer_id"]: r["survived_90d"] for r in outcomes.collect()} == {0: 0, 1: 1, 2: 0, 3: 1, 4: 1, 5: 1}
    assert tuple(arm_survival(outcomes).first()) == (4, 2, 0.75, 0.5, 0.25)
    assert tuple(arm_survival(outcomes.where("arm = 'outreach'")).first()) == (4, 0, 0.75, None, None)


def test_a_rerun_keeps_the_arms(spark, small):
    from retentia.plans.experiments import holdout_experiment_job
    from retentia.sources.sinks import complete_versions, output_table
    first = holdout_experiment_job(spark, small)
    again = holdout_experiment_job(spark, small)
    assert first.count() > 0 and first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    path = complete_versions(spark, output_table(spark, "holdout_survival", small)).popitem()[1]
    row = spark.read.parquet(path).first()
    assert row["outreach_accounts"] + row["withheld_accounts"] == first.count()
