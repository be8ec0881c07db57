"""Alerts for silent accounts, on made-up usage that is worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import table

from retentia.schemas import USAGE_MONTHLY
from retentia.streaming.alerts import quiet_account_stream, quiet_alerts, raised_alerts

TODAY = dt.date(2026, 7, 1)


def month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def usage(spark, rows):
    same = dict(active_days=1, seats_active=1, features_used=1, features_available=1, api_calls=1)
    return table(spark, "usage_monthly", [same | dict(customer_id=c, month_start=month(m), logins=n, loaded_at=dt.datetime(2026, 1, at))
                                          for c, m, n, at in rows])


def found(alerts):
    return {(r["customer_id"], str(r["last_active_month"])[:7]): (r["alert_date"], r["active_again_month"]) for r in alerts.collect()}


def test_silences_of_two_months_raise_one_alert_each(spark):
    rows = usage(spark, [(1, "2025-01", 5, 1), (1, "2025-02", 0, 1), (1, "2025-04", 5, 1), (1, "2025-06", 5, 1), (1, "2025-09", 1, 1),
                         (2, "2026-04", 5, 1), (3, "2026-05", 5, 1), (4, "2025-01", 5, 1), (5, "2025-01", 5, 1), (6, "2025-01", 0, 1)])
    churn = table(spark, "churn_events", [dict(customer_id=4, churn_date=dt.date(2025, 3, 31)), dict(customer_id=5, churn_date=month("2025-04"))])
    assert found(quiet_alerts(rows, churn, TODAY)) == {
        (1, "2025-01"): (month("2025-04"), month("2025-04")), (1, "2025-06"): (month("2025-09"), month("2025-09")),
        (1, "2025-09"): (month("2025-12"), None), (2, "2026-04"): (month("2026-07"), None), (5, "2025-01"): (month("2025-04"), None)}


def test_restarts_and_late_rows_correct_alerts_without_raising_them_twice(spark, tmp_path):
    landing, churn = str(tmp_path / "landing"), table(spark, "churn_events", [])

    def arrive(rows):
        usage(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(USAGE_MONTHLY).option("maxFilesPerTrigger", 1).parquet(landing)
        alerts = quiet_account_stream(spark, stream, churn, TODAY, *(str(tmp_path / name) for name in ("checkpoint", "store", "raised")))
        raised = raised_alerts(spark, str(tmp_path / "raised"), alerts).select("customer_id").collect()
        return {customer for customer, _ in found(alerts)}, sorted(r[0] for r in raised)

    assert arrive([(1, "2025-01", 5, 1), (2, "2025-01", 5, 1)]) == ({1, 2}, [1, 2])
    # Account 2 was active until a month ago after all; the same row of account 1 arrives again.
    late = [(2, f"2025-{m:02}", 5, 2) for m in range(2, 13)] + [(2, f"2026-{m:02}", 5, 2) for m in range(1, 7)]
    assert arrive([(1, "2025-01", 5, 1), (3, "2025-01", 5, 2), *late]) == ({1, 3}, [1, 2, 3])
    # An older row that arrives last changes nothing.
    assert arrive([(3, "2025-01", 0, 1)]) == ({1, 3}, [1, 2, 3])
