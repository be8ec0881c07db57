"""Scored table under the fixed scorer, and the reports made from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retentia.plans import reports, scoring
from retentia.operators import reports as report_ops


@pytest.fixture(scope="module")
def scored_small(spark, small):
    return scoring.scored_customers_fixed(spark, small).cache()


def test_scored_table_laws(scored_small):
    rows = scored_small.collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["churn_probability_12m"] >= r["churn_probability_90d"]
        assert r["revenue_at_risk"] <= r["arr"]
        assert len(r["reasons"]) <= 3
    contrib = scoring.counterfactual_contributions_job(scored_small.sparkSession, _dir(scored_small))
    assert contrib.where(F.col("contribution") < 0).count() == 0


def test_contributions_within_the_row_equal_rescored_rows(spark, odd):
    from retentia.operators import scoring as ops
    snapshot, healthy = scoring._fixed_inputs(spark, odd, scoring.config.SCORE_DATE)
    columns = ["customer_id", "p", "price_sensitivity", "reasons", "primary_reason"]
    row = ops.explain(ops.fixed_contributions(snapshot, healthy)).select(columns)
    rescored = ops.explain(ops.rescored_contributions(snapshot, healthy, ops.fixed_scorer)).select(columns)
    assert row.count() and sorted(map(str, row.collect())) == sorted(map(str, rescored.collect()))


def _dir(df):
    import os
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_band_totals_reconcile_with_kpis(spark, small, scored_small):
    kpi = reports.portfolio_kpis_report(spark, small, scored=scored_small).first()
    bands = reports.risk_band_summary_report(spark, small, scored=scored_small).collect()
    assert sum(b["accounts"] for b in bands) == kpi["active_customers"]
    dense = reports.risk_band_summary_dense_report(spark, small, scored=scored_small).collect()
    assert [b["risk_band"] for b in sorted(dense, key=lambda b: b["band_order"])] == ["Low", "Watch", "High", "Critical"]
    assert abs(sum(b["revenue_at_risk"] for b in dense) - float(kpi["revenue_at_risk"])) <= 1


def test_histogram_edges_and_labels(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(i, Decimal(p), Decimal("100.00")) for i, p in
                                enumerate(["0.0000", "0.0500", "0.1400", "0.1500", "0.3500", "0.5600", "1.0000"])],
                               "customer_id long, churn_probability_90d decimal(6,4), arr decimal(14,2)")
    h50 = {r["bin"]: r["bucket"] for r in report_ops.risk_histogram(df, 50).collect()}
    assert h50[7] == "12-14%" and h50[28] == "54-56%" and h50[1] == "0-2%" and h50[50] == "98-100%"
    h20 = {r["bin"]: (r["bucket"], r["accounts"]) for r in report_ops.risk_histogram(df, 20).collect()}
    assert h20[3] == ("10-15%", 2) and h20[1] == ("0-5%", 2) and h20[7] == ("30-35%", 1)
    assert sum(a for _, a in h20.values()) == 7


def test_action_page_filters_and_total(spark, small, scored_small):
    page = reports.action_page_report(spark, small, segment=None, search=None, sort="no_such_column",
                                      limit=5, scored=scored_small).collect()
    risky = scored_small.where(F.col("churn_probability_90d") >= 0.15).count()
    assert all(r["total"] == risky for r in page) and len(page) == min(5, risky)
    rar = [float(r["revenue_at_risk"]) for r in page]
    assert rar == sorted(rar, reverse=True)
    with pytest.raises(ValueError):
        reports.action_page_report(spark, small, limit=501, scored=scored_small)


def test_results_do_not_depend_on_partitioning(spark, small, scored_small):
    from retentia.plans import evaluation
    customers = spark.read.parquet(f"{small}/customers.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((sorted(map(tuple, report_ops.risk_pareto(scored_small, customers).collect())),
                            sorted(map(tuple, evaluation.lift_table_report(spark, small).collect())),
                            sorted(map(tuple, report_ops.action_list(scored_small, customers)
                                       .select("customer_id", "priority_rank").collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
