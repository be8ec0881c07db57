"""Physical plans: no Python in the hot path, filters reach the scans."""

from __future__ import annotations

import pytest

from retentia.plans import analysis, history, offers, reports, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    history.monthly_churn_report, scoring.feature_snapshot_job, analysis.support_load_vs_churn_report,
    offers.offer_curve_report, offers.breakeven_discount_report, reports.action_list_report,
])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_snapshot_filters_are_pushed_to_the_scans(spark, small):
    from retentia.operators import features
    from retentia.sources.tables import load_warehouse
    df = features.feature_snapshot(load_warehouse(spark, small), "2026-06-30", False)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at,2025-06-30)" in plan
    # Column pruning: the invoice scan reads only the five columns it uses.
    assert "ReadSchema: struct<invoice_id:bigint,customer_id:bigint,invoice_date:date,days_late:int,status:string>" in plan
