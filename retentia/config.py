"""Business parameters shared by the churn jobs.

Dates, thresholds, driver definitions and offer cost assumptions live here so
that every job reads the same values and a caller can override any of them.
"""

from __future__ import annotations

import datetime as dt

# Standard snapshot dates: the model trains on TRAIN_DATE, is validated out of
# time on VALID_DATE and scores the live base on SCORE_DATE.
TRAIN_DATE = dt.date(2025, 9, 30)
VALID_DATE = dt.date(2025, 12, 31)
SCORE_DATE = dt.date(2026, 6, 30)
AS_OF = SCORE_DATE
# Accounts that have raised no ticket since this date count as "quiet".
QUIET_SINCE = dt.date(2026, 3, 31)

HORIZON_DAYS = 90          # churn label horizon, in days (not months)
DAYS_PER_MONTH = 30.44     # month length used for tenure and recency
AT_RISK_THRESHOLD = 0.15   # display threshold on the stored 4-dp probability
GROSS_MARGIN = 0.78

# Risk bands on the unrounded 90-day probability, right-closed upper edges.
BAND_EDGES = (("Low", 0.05), ("Watch", 0.15), ("High", 0.35))
BAND_TOP = "Critical"
BANDS_LOW_TO_HIGH = ("Low", "Watch", "High", "Critical")

# The 13 reason drivers: (feature, healthy quantile, label, is a price driver).
# A quantile of .75 means "more is healthier" (the value is raised towards the
# healthy level); any other quantile means "less is healthier" (lowered).
DRIVERS = (
    ("seat_utilisation", 0.75, "Seats sitting unused", False),
    ("feature_adoption", 0.75, "Shallow product adoption", False),
    ("login_trend_pct", 0.75, "Usage trending down", False),
    ("months_since_activity", 0.10, "Gone quiet recently", False),
    ("active_day_rate_3m", 0.75, "Logs in rarely", False),
    ("t90_tickets", 0.25, "Heavy support load", False),
    ("t90_high_sev", 0.10, "Serious unresolved issues", False),
    ("t90_avg_csat", 0.75, "Unhappy with support", False),
    ("t90_avg_resolution_h", 0.25, "Slow ticket resolution", False),
    ("late_payment_rate_180d", 0.10, "Paying late", True),
    ("p180_failed", 0.10, "Failed payments", True),
    ("discount_pct", 0.25, "Price sensitive (deep discount)", True),
    ("tenure_months", 0.75, "Still early in lifecycle", False),
)
RAISED_QUANTILE = 0.75
REASON_FLOOR = 0.004       # contributions must be strictly above this
MAX_REASONS = 3
NO_REASON = "No clear signal"
DEFAULT_PRICE_SENSITIVITY = 0.2

# Coefficients of the fixed logistic scorer: z = intercept + sum(coef * x),
# with t90_avg_csat centred on 4 and discount_pct in percent.
FIXED_INTERCEPT = -2.2
FIXED_COEFFICIENTS = (
    ("seat_utilisation", -2.0),
    ("feature_adoption", -1.5),
    ("login_trend_pct", -1.0),
    ("months_since_activity", 0.12),
    ("active_day_rate_3m", -1.2),
    ("t90_tickets", 0.08),
    ("t90_high_sev", 0.35),
    ("t90_avg_csat", -0.45),
    ("t90_avg_resolution_h", 0.004),
    ("late_payment_rate_180d", 2.5),
    ("p180_failed", 0.6),
    ("discount_pct", 0.03),
    ("tenure_months", -0.02),
)
FIXED_CENTRES = {"t90_avg_csat": 4.0}

# Retention offer economics.
OUTREACH_COST = (("SMB", 800.0), ("Mid-Market", 2500.0), ("Enterprise", 8000.0))
OUTREACH_DEFAULT = 1500.0
# The BI what-if charges every segment other than SMB and Mid-Market 8000.
WHAT_IF_OUTREACH_DEFAULT = 8000.0
UPLIFT_BASE = 0.20
UPLIFT_SENSITIVITY = 0.55
UPLIFT_STEEPNESS = 8.0
MAX_DISCOUNT = 0.60
MAX_PROBABILITY = 0.999
OFFER_HORIZON_MONTHS = 12
MAX_HORIZON_MONTHS = 36
BREAKEVEN_LOW = 0.005
BREAKEVEN_STEPS = 30
CURVE_MAX_PERCENT = 40
COARSE_GRID_PERCENT = (0, 5, 10, 15, 20, 25, 30)

RECOMMEND_OFFER = "Offer the discount"
RECOMMEND_THIN = "Offer, but the margin is thin"
RECOMMEND_ROOT_CAUSE = "Do not discount - fix the root cause"
RECOMMEND_NOT_AT_LEVEL = "Do not discount at this level"
ROOT_CAUSE_SENSITIVITY = 0.35

# Categorical model inputs, in training order.
CATEGORICAL_FEATURES = (
    "segment", "industry", "acquisition_channel", "state", "billing_cycle", "tier",
)
