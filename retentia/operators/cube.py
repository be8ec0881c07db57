"""Active accounts and logins of every period and slice, from monthly summaries.

Accounts cannot be added up over months or slices, since one may be active in
several. So each month's summary keeps a sketch of its active accounts: sketches
merge, and a merged one counts every account once. Any longer period and any
coarser slice then follows from the summaries, without reading usage again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.sources.tables import latest_usage

SLICES = ("segment", "state", "tier")
PERIODS = ("month", "quarter", "year")
#: Logarithm of a sketch's size; its standard error is about 0.4%.
SKETCH_BITS = 16


def account_slices(tables: dict[str, DataFrame]) -> DataFrame:
    """customer_id with segment and state, and the tier of the subscription started last."""
    plan = tables["subscriptions"].groupBy("customer_id").agg(F.max_by("plan_id", F.struct("start_date", "subscription_id")).alias("plan_id"))
    tiers = plan.join(F.broadcast(tables["plans"].select("plan_id", "tier")), "plan_id", "left").select("customer_id", "tier")
    return tables["customers"].select("customer_id", "segment", "state").join(tiers, "customer_id", "full")


def monthly_summaries(usage: DataFrame, slices: DataFrame) -> DataFrame:
    """One row per month and combination of slices: logins, and a sketch of the accounts with any."""
    active = F.when(F.col("logins") > 0, F.col("customer_id"))
    return (latest_usage(usage.select("customer_id", "month_start", "logins", "loaded_at")).join(slices, "customer_id", "left")
            .groupBy("month_start", *SLICES).agg(F.sum("logins").cast("long").alias("logins"),
                                                 F.hll_sketch_agg(active, SKETCH_BITS).alias("accounts")))


def portfolio_cube(summaries: DataFrame) -> DataFrame:
    """Active accounts and logins for each period and each group of every subset of the slices.

    ``sliced_by`` names the subset. Columns outside it are null, and so is the
    group of accounts without a value; ``sliced_by`` tells the two apart.
    """
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("month_start", p).alias("period_start"))
                                  for p in PERIODS])).alias("period")
    rows = summaries.select(periods, *SLICES, "logins", "accounts").select("period.*", *SLICES, "logins", "accounts")
    subsets = [[c for k, c in enumerate(SLICES) if subset >> k & 1] for subset in range(1 << len(SLICES))]
    period = ["period_type", "period_start"]
    used = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICES])
    return (rows.groupingSets([[*period, *subset] for subset in subsets], *period, *SLICES)
            .agg(used.alias("used"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
                 F.sum("logins").alias("logins"))
            .select(*period, F.when(F.col("used") == "", "none").otherwise(F.col("used")).alias("sliced_by"), *SLICES,
                    "active_accounts", "logins"))
