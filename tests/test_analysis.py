"""Analyst queries and warehouse checks against SQL run in DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_frames_equal, duck

from retentia.plans import analysis, warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_queries_match_sql(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    con = duck(sf)
    cases = [
        (analysis.support_load_vs_churn_report, analysis.SUPPORT_LOAD_VS_CHURN_SQL, ["ticket_bucket"]),
        (analysis.net_revenue_retention_report, analysis.NET_REVENUE_RETENTION_SQL, ["cohort_month"]),
    ]
    for job, sql, key in cases:
        assert_frames_equal(job(spark, sf).toPandas(), con.execute(sql).df(), key)


def test_row_counts_and_constraints(spark, odd):
    counts = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_row_counts_report(spark, odd).collect()}
    con = duck(odd)
    for t, n in counts.items():
        assert n == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
    rules = {(r["table_name"], r["rule"]): r["violations"]
             for r in warehouse.warehouse_constraint_report(spark, odd).collect()}
    dup = con.execute("SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM support_tickets GROUP BY ticket_id "
                      "HAVING count(*) > 1)").fetchone()[0]
    assert rules.get(("support_tickets", "primary_key"), 0) == dup
    orphan = con.execute("SELECT count(*) FROM invoices WHERE customer_id NOT IN (SELECT customer_id FROM customers)"
                         ).fetchone()[0]
    assert rules.get(("invoices", "foreign_key:customer_id"), 0) == orphan
    assert all(v > 0 for v in rules.values())


def test_warehouse_load_accounts_for_every_row(spark, small, tmp_path):
    rows = warehouse.warehouse_load_job(spark, small, target=str(tmp_path / "wh")).collect()
    assert len(rows) == 7
    for r in rows:
        assert r["rows_read"] == r["repeats_dropped"] + r["rows_quarantined"] + r["rows_loaded"]
    again = warehouse.warehouse_load_job(spark, small, target=str(tmp_path / "wh")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
