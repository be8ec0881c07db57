"""Declared schemas of the warehouse tables.

Tables are always read with these schemas, never inferred, so a file whose
columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLANS = T.StructType([
    T.StructField("plan_id", T.ShortType(), False),
    T.StructField("plan_name", T.StringType(), False),
    T.StructField("tier", T.StringType(), False),
    T.StructField("base_price_per_seat", T.DecimalType(10, 2), False),
    T.StructField("features_available", T.ShortType(), False),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("company_name", T.StringType(), False),
    T.StructField("signup_date", T.DateType(), False),
    T.StructField("segment", T.StringType(), False),
    T.StructField("industry", T.StringType(), True),
    T.StructField("acquisition_channel", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("plan_id", T.ShortType(), False),
    T.StructField("start_date", T.DateType(), False),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("mrr", T.DecimalType(12, 2), False),
    T.StructField("discount_pct", T.DecimalType(5, 2), False),
    T.StructField("billing_cycle", T.StringType(), False),
    T.StructField("seats_licensed", T.IntegerType(), False),
])

USAGE_MONTHLY = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("month_start", T.DateType(), False),
    T.StructField("logins", T.IntegerType(), False),
    T.StructField("active_days", T.ShortType(), False),
    T.StructField("seats_active", T.IntegerType(), False),
    T.StructField("features_used", T.ShortType(), False),
    T.StructField("features_available", T.ShortType(), False),
    T.StructField("api_calls", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("created_at", T.DateType(), False),
    T.StructField("category", T.StringType(), True),
    T.StructField("severity", T.StringType(), True),
    T.StructField("resolution_hours", T.DecimalType(8, 1), True),
    T.StructField("csat_score", T.ShortType(), True),
    T.StructField("is_escalated", T.ShortType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("invoice_date", T.DateType(), False),
    T.StructField("amount", T.DecimalType(12, 2), False),
    T.StructField("days_late", T.IntegerType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

CHURN_EVENTS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("churn_date", T.DateType(), False),
    T.StructField("churn_reason", T.StringType(), True),
])

SOURCE_SCHEMAS = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "usage_monthly": USAGE_MONTHLY,
    "support_tickets": SUPPORT_TICKETS,
    "invoices": INVOICES,
    "churn_events": CHURN_EVENTS,
}

REASON = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("impact_pp", T.DoubleType()),
])
REASONS = T.ArrayType(REASON)

# The published scored-account table, in column order.
SCORED_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("segment", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("mrr", T.DecimalType(12, 2)),
    T.StructField("arr", T.DecimalType(14, 2)),
    T.StructField("discount_pct", T.DecimalType(5, 2)),
    T.StructField("tenure_months", T.DecimalType(6, 1)),
    T.StructField("seats_licensed", T.IntegerType()),
    T.StructField("seat_utilisation", T.DecimalType(5, 4)),
    T.StructField("feature_adoption", T.DecimalType(5, 4)),
    T.StructField("login_trend_pct", T.DecimalType(6, 3)),
    T.StructField("t90_tickets", T.DecimalType(20, 1)),
    T.StructField("t90_avg_csat", T.DecimalType(4, 2)),
    T.StructField("late_payment_rate_180d", T.DecimalType(5, 4)),
    T.StructField("months_since_activity", T.DecimalType(6, 1)),
    T.StructField("churn_probability_90d", T.DecimalType(6, 4), False),
    T.StructField("churn_probability_12m", T.DecimalType(6, 4), False),
    T.StructField("risk_band", T.StringType()),
    T.StructField("gross_margin_arr", T.DecimalType(14, 2)),
    T.StructField("revenue_at_risk", T.DecimalType(14, 2)),
    T.StructField("price_sensitivity", T.DecimalType(5, 3)),
    T.StructField("reasons", REASONS),
    T.StructField("primary_reason", T.StringType()),
    T.StructField("scored_at", T.DateType(), False),
])

# Column order of a feature snapshot (after the key columns).
FEATURE_COLUMNS = (
    "segment", "industry", "acquisition_channel", "state", "billing_cycle", "tier",
    "mrr", "arr", "discount_pct", "seats_licensed", "features_available", "tenure_months",
    "u3m_logins", "u3m_active_days", "u3m_seats_active", "u3m_api_calls",
    "u1m_logins", "u1m_active_days", "u1m_seats_active",
    "seat_utilisation", "feature_adoption", "logins_per_seat_3m", "active_day_rate_3m",
    "login_trend_pct", "seat_trend_pct", "months_since_activity",
    "t90_tickets", "t90_high_sev", "t90_escalations", "t90_avg_csat",
    "t90_avg_resolution_h", "t365_tickets", "t365_avg_csat", "tickets_per_seat_90d",
    "p180_invoices", "p180_late", "p180_failed", "p180_avg_days_late",
    "p180_max_days_late", "late_payment_rate_180d",
)
