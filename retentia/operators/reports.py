"""Portfolio risk reports over the scored account table.

All inputs are the 27-column scored table (one row per account). Grouped
reports aggregate to a handful of rows (bands, reasons, segments); global
totals are scalar subqueries, evaluated once and inlined; ranked lists use
the distributed ordering helpers instead of an unpartitioned window.

Report SQL conventions apply: money is summed exactly as decimals and rounded
half away from zero only at the end.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia import config
from retentia.functions.numeric import dec, pct_decimal, round_half_up
from retentia.functions.ordering import global_row_number, global_running_sum

P = "churn_probability_90d"


def at_risk(threshold: float = config.AT_RISK_THRESHOLD) -> F.Column:
    """At risk: the stored (4 dp) probability is at or above the threshold."""
    return F.col(P) >= F.lit(threshold).cast("decimal(6,4)")


def mean_dec(c: str | F.Column) -> F.Column:
    """Exact decimal mean (sum / count) with 16 fractional digits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(dec(F.sum(c), 24, 4), dec(F.count(c), 20, 0))


def portfolio_kpis(scored: DataFrame, threshold: float = config.AT_RISK_THRESHOLD) -> DataFrame:
    """One-row portfolio summary with report rounding."""
    risky = at_risk(threshold)
    return scored.agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(risky, F.lit(1))).alias("at_risk_customers"),
        pct_decimal(F.sum(P), F.count(P), 2).alias("predicted_churn_pct"),
        round_half_up(F.sum("arr"), 0).alias("active_arr"),
        round_half_up(F.sum("revenue_at_risk"), 0).alias("revenue_at_risk"),
        round_half_up(F.sum(F.when(risky, F.col("arr"))), 0).alias("arr_in_at_risk_accounts"),
        round_half_up(mean_dec("mrr"), 0).alias("avg_mrr"),
        F.max("scored_at").alias("scored_at"),
    )


def dashboard_totals(scored: DataFrame, threshold: float = config.AT_RISK_THRESHOLD) -> DataFrame:
    """Portfolio totals in unrounded money, as the dashboard shows them."""
    risky = at_risk(threshold)
    return scored.agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(risky, F.lit(1))).alias("at_risk_customers"),
        F.bround((mean_dec(P) * 100).cast("double"), 2).alias("predicted_churn_pct"),
        F.sum("arr").cast("double").alias("active_arr"),
        F.sum("revenue_at_risk").cast("double").alias("revenue_at_risk"),
        F.coalesce(F.sum(F.when(risky, F.col("arr"))), F.lit(0)).cast("double").alias("arr_in_at_risk_accounts"),
        mean_dec("mrr").cast("double").alias("avg_mrr"),
        F.max("scored_at").alias("scored_at"),
    )


def risk_bands(scored: DataFrame) -> DataFrame:
    """Accounts and money per band with shares of accounts and ARR."""
    total_accounts = scored.agg(F.count(F.lit(1))).scalar()
    total_arr = scored.agg(F.sum("arr")).scalar()
    g = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("arr").alias("_arr"),
        F.sum("revenue_at_risk").alias("_rar"), F.sum(P).alias("_p"))
    return g.select(
        "risk_band", "accounts",
        round_half_up("_arr", 0).alias("arr"),
        round_half_up("_rar", 0).alias("revenue_at_risk"),
        pct_decimal("_p", "accounts", 1).alias("avg_risk_pct"),
        pct_decimal("accounts", total_accounts, 1).alias("pct_of_accounts"),
        pct_decimal("_arr", total_arr, 1).alias("pct_of_arr"))


def risk_bands_dense(scored: DataFrame) -> DataFrame:
    """All four bands, Low to Critical, zero-filled, unrounded."""
    spark = scored.sparkSession
    bands = spark.createDataFrame([(i + 1, b) for i, b in enumerate(config.BANDS_LOW_TO_HIGH)],
                                  "band_order int, risk_band string")
    g = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("arr").cast("double").alias("arr"),
        F.sum("revenue_at_risk").cast("double").alias("revenue_at_risk"),
        mean_dec(P).cast("double").alias("avg_risk"))
    return (bands.join(g, "risk_band", "left")
            .select("band_order", "risk_band",
                    F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("arr", F.lit(0.0)).alias("arr"),
                    F.coalesce("revenue_at_risk", F.lit(0.0)).alias("revenue_at_risk"),
                    F.coalesce("avg_risk", F.lit(0.0)).alias("avg_risk")))


def churn_reasons(scored: DataFrame, threshold: float = config.AT_RISK_THRESHOLD) -> DataFrame:
    """At-risk accounts by primary reason, biggest revenue at risk first."""
    g = scored.where(at_risk(threshold)).groupBy("primary_reason").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("revenue_at_risk").alias("_rar"),
        F.sum(P).alias("_p"), mean_dec("mrr").alias("_mrr"))
    # One row per reason (at most 14): a global window over them is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("_rar").desc(), F.col("primary_reason").asc()))
    return g.select(
        "primary_reason", "accounts",
        round_half_up("_rar", 0).alias("revenue_at_risk"),
        pct_decimal("_p", "accounts", 1).alias("avg_risk_pct"),
        round_half_up("_mrr", 0).alias("avg_mrr"),
        rank.cast("int").alias("rank_by_risk"))


def segment_risk(scored: DataFrame) -> DataFrame:
    """Risk, revenue, seat use and ticket load per segment and tier."""
    g = scored.groupBy("segment", "tier").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(P).alias("_p"), F.sum("arr").alias("_arr"),
        F.sum("revenue_at_risk").alias("_rar"), F.sum("seat_utilisation").alias("_seat"),
        F.count("seat_utilisation").alias("_nseat"), mean_dec("t90_tickets").alias("_tickets"))
    return g.select(
        "segment", "tier", "accounts",
        pct_decimal("_p", "accounts", 1).alias("predicted_churn_pct"),
        round_half_up("_arr", 0).alias("arr"),
        round_half_up("_rar", 0).alias("revenue_at_risk"),
        pct_decimal("_seat", "_nseat", 1).alias("avg_seat_util_pct"),
        round_half_up("_tickets", 2, 10).alias("avg_tickets_90d"))


def action_list(scored: DataFrame, customers: DataFrame, threshold: float = config.AT_RISK_THRESHOLD) -> DataFrame:
    """At-risk accounts with name, reasons and seat use, ranked by revenue at
    risk (ties by customer id)."""
    risky = (scored.where(at_risk(threshold))
             .join(customers.select("customer_id", "company_name"), "customer_id"))
    ranked = global_row_number(risky, [F.col("revenue_at_risk").desc(), F.col("customer_id").asc()],
                               "priority_rank")
    return ranked.select(
        "customer_id", "company_name", "segment", "tier", "state", "mrr", "arr", P, "risk_band",
        "revenue_at_risk", "primary_reason", "reasons", "discount_pct",
        round_half_up(F.col("seat_utilisation") * 100, 1, 10).alias("seat_util_pct"),
        "t90_tickets", "tenure_months", "priority_rank")


def histogram_bin(p: F.Column, bins: int) -> F.Column:
    """Right-closed equal-width bin 1..bins of an exact decimal p; 0 is in bin 1."""
    return F.greatest(F.ceil(p * F.lit(bins)), F.lit(1)).cast("int")


def histogram_label(b: F.Column, bins: int) -> F.Column:
    """'lo-hi%' with integer percentages floor(100 (i-1) / bins) and floor(100 i / bins)."""
    lo = F.floor((b - 1) * F.lit(100) / F.lit(bins)).cast("int")
    hi = F.floor(b * F.lit(100) / F.lit(bins)).cast("int")
    return F.format_string("%d-%d%%", lo, hi)


def risk_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the stored probability: accounts and ARR."""
    if not 5 <= bins <= 50:
        raise ValueError("bins must be between 5 and 50")
    b = histogram_bin(F.col(P), bins)
    g = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("accounts"),
                                            F.sum("arr").cast("double").alias("arr"))
    return g.select("bin", histogram_label(F.col("bin"), bins).alias("bucket"), "accounts", "arr")


def display_name(customer_id: F.Column) -> F.Column:
    """'Account-' and the id zero-padded to six digits (longer ids in full)."""
    return F.format_string("Account-%06d", customer_id)


SORTABLE = ("customer_id", "mrr", "arr", "discount_pct", "tenure_months", "seats_licensed", "seat_utilisation",
            "feature_adoption", "login_trend_pct", "t90_tickets", "t90_avg_csat", "late_payment_rate_180d",
            "months_since_activity", P, "churn_probability_12m", "gross_margin_arr", "revenue_at_risk",
            "price_sensitivity", "segment", "industry", "state", "tier", "billing_cycle", "risk_band",
            "primary_reason", "company_name")


def action_page(scored: DataFrame, limit: int = 50, offset: int = 0, segment: str | None = None,
                band: str | None = None, reason: str | None = None, search: str | None = None,
                sort: str = "revenue_at_risk", threshold: float = config.AT_RISK_THRESHOLD) -> DataFrame:
    """Rows ``offset`` + 1 to ``offset`` + ``limit`` of the at-risk accounts that match.

    ``segment``, ``band`` and ``reason`` must be equal if given; ``search`` is a
    regular expression found anywhere in the display name, in any case. The
    order is descending by ``sort``, or by revenue at risk if that is no
    sortable column. ``total`` counts all matching accounts.
    """
    if limit not in range(1, 501) or offset < 0:
        raise ValueError("a page has 1 to 500 rows and starts at offset 0 or later")
    equal = {"segment": segment, "risk_band": band, "primary_reason": reason}
    matches = [F.col(column) == value for column, value in equal.items() if value]
    matches += [F.col("company_name").rlike(f"(?i){search}")] if search else []
    found = scored.where(at_risk(threshold)).withColumn("company_name", display_name(F.col("customer_id")))
    found = found.where(reduce(and_, matches, F.lit(True)))
    by = [F.desc(sort if sort in SORTABLE else "revenue_at_risk"), F.asc("customer_id")]
    rows = found.orderBy(*by).offset(offset).limit(limit)
    # At most 500 rows are left to number.
    return rows.select(F.row_number().over(Window.orderBy(*by)).alias("position"), "customer_id", "company_name",
                       "segment", "risk_band", "primary_reason", "mrr", P, "revenue_at_risk",
                       found.agg(F.count(F.lit(1))).scalar().alias("total"))


def customer_detail(scored: DataFrame, ids: DataFrame) -> DataFrame:
    """Scored rows of the requested ids (a one-column DataFrame); absent ids
    give nothing, repeated ids one row."""
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id"))
    return scored.join(wanted, "customer_id", "left_semi")


def filter_options(scored: DataFrame) -> DataFrame:
    """Distinct segments and primary reasons (code point order) and the bands."""
    spark = scored.sparkSession
    values = (scored.select(F.explode(F.array(
        F.struct(F.lit("segment").alias("kind"), F.col("segment").alias("value")),
        F.struct(F.lit("reason").alias("kind"), F.col("primary_reason").alias("value")))).alias("o"))
        .select("o.kind", "o.value").where(F.col("value").isNotNull()).distinct())
    # A few dozen distinct values per kind: the per-kind window is small.
    ranked = values.select("kind", "value", F.row_number().over(
        Window.partitionBy("kind").orderBy("value")).cast("int").alias("position"))
    bands = spark.createDataFrame([("band", b, i + 1) for i, b in enumerate(reversed(config.BANDS_LOW_TO_HIGH))],
                                  "kind string, value string, position int")
    return ranked.unionByName(bands)


def risk_pareto(scored: DataFrame, customers: DataFrame, share: float = 0.8) -> DataFrame:
    """Riskiest accounts carrying ``share`` of all revenue at risk; the row
    whose running total crosses the line is excluded."""
    joined = scored.join(customers.select("customer_id", "company_name"), "customer_id") \
        .select("customer_id", "company_name", "revenue_at_risk")
    total = joined.agg(F.sum("revenue_at_risk")).scalar()
    running = global_running_sum(joined, [F.col("revenue_at_risk").desc(), F.col("customer_id").asc()],
                                 "revenue_at_risk", "_cum", rank_name="rn")
    kept = running.where(F.col("_cum") <= total * F.lit(share).cast("decimal(3,2)"))
    return kept.select(
        F.col("rn").cast("int"), "customer_id", "company_name",
        round_half_up("revenue_at_risk", 0).alias("revenue_at_risk"),
        pct_decimal("_cum", total, 1).alias("cumulative_pct_of_risk"))


def risk_band_profile(scored: DataFrame) -> DataFrame:
    """Mean behaviour of each band, ordered by mean probability descending."""
    g = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("accounts"), mean_dec(P).alias("_p"),
        mean_dec("seat_utilisation").alias("_seat"), mean_dec("feature_adoption").alias("_adopt"),
        mean_dec("t90_tickets").alias("_tickets"), mean_dec("t90_avg_csat").alias("_csat"),
        mean_dec("late_payment_rate_180d").alias("_late"), mean_dec("discount_pct").alias("_disc"),
        mean_dec("tenure_months").alias("_tenure"))
    # One row per band (four): a global window over them is tiny.
    order = F.row_number().over(Window.orderBy(F.col("_p").desc(), F.col("risk_band").asc()))
    return g.select(
        "risk_band", order.cast("int").alias("band_order"), "accounts",
        round_half_up(F.col("_seat") * 100, 1, 10).alias("seat_util_pct"),
        round_half_up(F.col("_adopt") * 100, 1, 10).alias("feature_adoption_pct"),
        round_half_up("_tickets", 2, 10).alias("tickets_90d"),
        round_half_up("_csat", 2, 10).alias("csat"),
        round_half_up(F.col("_late") * 100, 1, 10).alias("late_payment_pct"),
        round_half_up("_disc", 1, 10).alias("discount_pct"),
        round_half_up("_tenure", 1, 10).alias("tenure_months"))
