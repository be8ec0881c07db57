"""The reporting views, registered as temporary views for SQL users.

BI tools and analysts query these names with Spark SQL; each view is the
DataFrame of the matching report job, so SQL and DataFrame users see the
same numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retentia import config
from retentia.operators import churn_history, reports
from retentia.plans.scoring import scored_customers_fixed
from retentia.sources.tables import read_table

# The seven reporting view names.
VIEW_NAMES = ("v_portfolio_kpis", "v_risk_bands", "v_churn_reasons", "v_segment_risk", "v_monthly_churn",
              "v_cohort_retention", "v_action_list")


def register_views(spark: SparkSession, warehouse_dir: str, scored: DataFrame | None = None,
                   as_of: dt.date = config.AS_OF) -> list[str]:
    """Register the reporting views over ``scored`` (built with the fixed
    scorer when not given) and the subscription history."""
    s = scored if scored is not None else scored_customers_fixed(spark, warehouse_dir)
    subs = read_table(spark, warehouse_dir, "subscriptions")
    customers = read_table(spark, warehouse_dir, "customers")
    frames = {
        "v_portfolio_kpis": reports.portfolio_kpis(s),
        "v_risk_bands": reports.risk_bands(s),
        "v_churn_reasons": reports.churn_reasons(s),
        "v_segment_risk": reports.segment_risk(s),
        "v_monthly_churn": churn_history.monthly_churn(subs, as_of),
        "v_cohort_retention": churn_history.cohort_retention(subs, as_of, 23),
        "v_action_list": reports.action_list(s, customers),
    }
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(name)
    return list(VIEW_NAMES)
