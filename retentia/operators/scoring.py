"""Scoring and explaining churn risk.

A *scorer* is any function that takes a DataFrame of feature rows and returns
it with a ``p`` column (the 90-day churn probability), row by row: the fixed
logistic scorer below, or a trained model's ``transform``. Everything here is
written against that interface, so reasons, sensitivity and the scored table
come out the same way for either.

Explanations are counterfactual: each of the 13 drivers is moved to its
healthy value (a training quantile) and the account re-scored. The fixed
scorer is an expression, so all 13 probabilities are computed within the row.
A trained model scores rows: the 13 variants of a row are made with
``explode``, scored in one pass and folded back per account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia import config
from retentia.functions.numeric import clip
from retentia.functions.quantiles import exact_quantiles

Scorer = Callable[[DataFrame], DataFrame]

DRIVER_NAMES = tuple(d[0] for d in config.DRIVERS)
PRICE_DRIVERS = tuple(d[0] for d in config.DRIVERS if d[3])


def fixed_logit(values: Mapping[str, F.Column]) -> F.Column:
    """Linear predictor of the fixed scorer on unrounded features; ``values``
    take the place of the columns they name."""
    z = F.lit(config.FIXED_INTERCEPT)
    for name, coef in config.FIXED_COEFFICIENTS:
        x = values.get(name, F.col(name)).cast("double")
        if name in config.FIXED_CENTRES:
            x = x - F.lit(config.FIXED_CENTRES[name])
        z = z + F.lit(coef) * x
    return z


def fixed_probability(values: Mapping[str, F.Column] | None = None) -> F.Column:
    """p = 1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-fixed_logit(values or {})))


def fixed_scorer(df: DataFrame) -> DataFrame:
    """Fixed-coefficient logistic scorer."""
    return df.withColumn("p", fixed_probability())


def driver_table(spark) -> DataFrame:
    """The 13 drivers as a small table: order, quantile, label, price flag."""
    rows = [(i, name, float(q), label, bool(price)) for i, (name, q, label, price) in enumerate(config.DRIVERS)]
    return spark.createDataFrame(rows, "driver_idx int, driver string, quantile double, label string, "
                                       "is_price boolean")


def healthy_reference(train: DataFrame) -> DataFrame:
    """Healthy value of each driver: its interpolated quantile over the
    training rows, NULLs skipped. Returns (driver, quantile, healthy_value)."""
    spark = train.sparkSession
    drivers = driver_table(spark)
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("driver"), F.col(name).cast("double").alias("x"))
        for name in DRIVER_NAMES])).alias("_d")).select("_d.driver", "_d.x")
    q = exact_quantiles(long, "driver", "x", drivers.select("driver", F.col("quantile").alias("q")))
    return (drivers.join(q, "driver", "left")
            .select("driver", "quantile", F.col("quantile_value").alias("healthy_value"), "driver_idx")
            .orderBy("driver_idx").drop("driver_idx"))


def _moved(x: F.Column, healthy: F.Column, quantile: F.Column) -> F.Column:
    """``x`` moved to its healthy value: raised for drivers whose healthy
    quantile is .75, lowered otherwise, never moved away from health."""
    return F.when(x.isNull() | healthy.isNull(), x).otherwise(
        F.when(quantile == F.lit(config.RAISED_QUANTILE), F.greatest(x, healthy)).otherwise(F.least(x, healthy)))


def _contribution(idx: F.Column, driver: F.Column, value: F.Column) -> F.Column:
    return F.struct(idx.alias("driver_idx"), driver.alias("driver"), value.alias("contribution"))


def fixed_contributions(snapshot: DataFrame, healthy: DataFrame) -> DataFrame:
    """``snapshot`` with the fixed scorer's ``p`` and ``contributions``: for
    each driver, p minus p with that one driver moved to its healthy value."""
    # One row per driver.
    values = {r["driver"]: (F.lit(r["healthy_value"]).cast("double"), F.lit(r["quantile"])) for r in healthy.collect()}
    drops = [_contribution(F.lit(i), F.lit(name), F.col("p") - fixed_probability(
        {name: _moved(F.col(name).cast("double"), *values[name])})) for i, name in enumerate(DRIVER_NAMES)]
    return fixed_scorer(snapshot).withColumn("contributions", F.array(*drops))


def rescored_contributions(snapshot: DataFrame, healthy: DataFrame, scorer: Scorer) -> DataFrame:
    """(customer_id, p, contributions) for a scorer that takes whole rows.

    ``healthy`` has one row per driver (13 rows), so it is broadcast.
    """
    base = scorer(snapshot).withColumnRenamed("p", "_p_base")
    variants = base.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("driver_idx"), F.lit(name).alias("driver"), F.col(name).cast("double").alias("_x"))
        for i, name in enumerate(DRIVER_NAMES)])).alias("_v")).select("*", "_v.*").drop("_v")
    variants = variants.join(F.broadcast(healthy.select("driver", "quantile", "healthy_value")), "driver")
    moved = _moved(F.col("_x"), F.col("healthy_value"), F.col("quantile"))
    replaced = variants.select(*[
        (F.when(F.col("driver") == F.lit(c), moved).otherwise(F.col(c).cast("double")).alias(c)
         if c in DRIVER_NAMES else F.col(c))
        for c in variants.columns])
    drop = _contribution(F.col("driver_idx"), F.col("driver"), F.col("_p_base") - F.col("p"))
    return scorer(replaced).groupBy("customer_id").agg(F.max("_p_base").alias("p"),
                                                       F.sort_array(F.collect_list(drop)).alias("contributions"))


def explain(df: DataFrame, floor: float = config.REASON_FLOOR, k: int = config.MAX_REASONS) -> DataFrame:
    """Turn ``contributions`` into ``price_sensitivity``, up to ``k`` ``reasons`` and the ``primary_reason``.

    The sensitivity is the share of price drivers in all positive
    contributions. Contributions above ``floor`` are candidate reasons,
    largest first, with ties in driver order.
    """
    labels = F.create_map(*[x for name, _, label, _ in config.DRIVERS for x in (F.lit(name), F.lit(label))])
    total = lambda drivers: F.aggregate(drivers, F.lit(0.0), lambda n, d: n + F.when(
        d["contribution"] > 0, d["contribution"]).otherwise(F.lit(0.0)))
    candidates = F.sort_array(F.transform(
        F.filter("contributions", lambda d: d["contribution"] > F.lit(floor)),
        lambda d: F.struct((-d["contribution"]).alias("neg"), d["driver_idx"].alias("idx"), d["driver"].alias("feature"),
                           d["contribution"].alias("c"))))
    summed = df.select(
        "*", total(F.col("contributions")).alias("_pos"),
        total(F.filter("contributions", lambda d: d["driver"].isin(*PRICE_DRIVERS))).alias("_price"),
        F.slice(candidates, 1, k).alias("_cands"))
    reasons = F.transform("_cands", lambda r: F.struct(
        r["feature"].alias("feature"), F.element_at(labels, r["feature"]).alias("label"),
        F.bround(r["c"] * 100, 1).alias("impact_pp")))
    sensitivity = F.when(F.col("_pos") > 0, F.bround(clip(F.col("_price") / F.col("_pos"), 0.0, 1.0), 3)) \
        .otherwise(F.lit(config.DEFAULT_PRICE_SENSITIVITY))
    return (summed.withColumns({"price_sensitivity": sensitivity, "reasons": reasons})
            .withColumn("primary_reason", F.coalesce(F.get("reasons", F.lit(0))["label"], F.lit(config.NO_REASON)))
            .drop("contributions", "_pos", "_price", "_cands"))


def risk_band(p: F.Column) -> F.Column:
    """Low <= .05 < Watch <= .15 < High <= .35 < Critical, on unrounded p."""
    out = None
    for name, edge in config.BAND_EDGES:
        out = F.when(p <= F.lit(edge), F.lit(name)) if out is None else out.when(p <= F.lit(edge), F.lit(name))
    return out.when(p.isNotNull(), F.lit(config.BAND_TOP))


def assemble_scored(explained: DataFrame, snap: dt.date, margin: float = config.GROSS_MARGIN) -> DataFrame:
    """The 27-column scored account table.

    ``explained`` holds each account's features, the unrounded ``p``,
    ``price_sensitivity``, ``reasons`` and ``primary_reason``. Features are
    cast to their stored decimals (half away from zero); model outputs round
    half to even.
    """
    p = F.col("p")
    p12 = F.lit(1.0) - F.pow(F.lit(1.0) - p, 4)
    p12_stored = F.bround(p12, 4).cast("decimal(6,4)")
    return explained.select(
        "customer_id", "segment", "industry", "state", "tier", "billing_cycle",
        F.col("mrr").cast("decimal(12,2)").alias("mrr"),
        F.col("arr").cast("decimal(14,2)").alias("arr"),
        F.col("discount_pct").cast("decimal(5,2)").alias("discount_pct"),
        F.col("tenure_months").cast("decimal(6,1)").alias("tenure_months"),
        "seats_licensed",
        F.col("seat_utilisation").cast("decimal(5,4)").alias("seat_utilisation"),
        F.col("feature_adoption").cast("decimal(5,4)").alias("feature_adoption"),
        F.col("login_trend_pct").cast("decimal(6,3)").alias("login_trend_pct"),
        # The largest accounts raise hundreds of thousands of tickets.
        F.col("t90_tickets").cast("decimal(20,1)").alias("t90_tickets"),
        F.col("t90_avg_csat").cast("decimal(4,2)").alias("t90_avg_csat"),
        F.col("late_payment_rate_180d").cast("decimal(5,4)").alias("late_payment_rate_180d"),
        F.col("months_since_activity").cast("decimal(6,1)").alias("months_since_activity"),
        F.bround(p, 4).cast("decimal(6,4)").alias("churn_probability_90d"),
        p12_stored.alias("churn_probability_12m"),
        risk_band(p).alias("risk_band"),
        F.bround(F.col("arr").cast("decimal(14,2)") * F.lit(margin).cast("decimal(4,2)"), 2)
        .cast("decimal(14,2)").alias("gross_margin_arr"),
        F.bround(F.col("arr").cast("decimal(14,2)") * p12_stored, 0).cast("decimal(14,2)").alias("revenue_at_risk"),
        F.col("price_sensitivity").cast("decimal(5,3)").alias("price_sensitivity"),
        F.coalesce(F.col("reasons"), F.array().cast("array<struct<feature:string,label:string,impact_pp:double>>"))
        .alias("reasons"),
        F.coalesce(F.col("primary_reason"), F.lit(config.NO_REASON)).alias("primary_reason"),
        F.lit(snap).alias("scored_at"),
    )


def narrow_tickets(scored: DataFrame) -> DataFrame:
    """The scored table with ticket counts of at most five digits, as some readers
    declare them. Fails on an account with more tickets rather than change its count."""
    return scored.withColumn("t90_tickets", F.col("t90_tickets").cast("decimal(6,1)"))


def score_and_explain(snapshot: DataFrame, healthy: DataFrame, scorer: Scorer, snap: dt.date) -> DataFrame:
    """The scored table under a scorer that takes whole rows."""
    explained = explain(rescored_contributions(snapshot, healthy, scorer))
    return assemble_scored(snapshot.join(explained, "customer_id"), snap)


def score_and_explain_fixed(snapshot: DataFrame, healthy: DataFrame, snap: dt.date) -> DataFrame:
    """The scored table under the fixed scorer, without any shuffle."""
    return assemble_scored(explain(fixed_contributions(snapshot, healthy)), snap)
