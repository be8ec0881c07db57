"""How far the inputs and outputs of the churn model move between dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia import config
from retentia.functions.quantiles import exact_quantiles
from retentia.schemas import FEATURE_COLUMNS

#: A feature has drifted when its stability index is above this.
DRIFT_LIMIT = 0.2
#: Stands in for the share of a bin that one of the two dates does not fill.
EMPTY_SHARE = 0.0001
ABSENT = "Absent"


def decile_cuts(baseline: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """Distinct cuts of each numeric feature at its .1, .2, ..., .9 quantiles; nine numbers a feature at most."""
    values = baseline.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("v")).select("v.*")
    targets = baseline.sparkSession.createDataFrame([(f, k / 10) for f in features for k in range(1, 10)],
                                                    "feature string, q double")
    cuts: dict[str, set[float]] = {f: set() for f in features}
    for row in exact_quantiles(values, "feature", "value", targets).collect():
        cuts[row["feature"]].add(row["quantile_value"])
    return {f: sorted(found) for f, found in cuts.items()}


def feature_drift(snapshots: DataFrame, baseline_date: dt.date, dates: list[dt.date],
                  features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Population stability index of each feature at each date: snapshot_date, feature, psi, drifted.

    ``snapshots`` holds the feature rows of all dates. Numbers are binned by the
    deciles of the baseline, a bin holding its upper cut, and texts by value;
    nulls are a bin of their own. The index sums (c - b) ln(c / b) over the bins,
    b and c being their shares of the baseline's and the date's accounts. It is
    null at dates without accounts, and everywhere if the baseline has none.
    """
    numeric = [f for f in features if f not in config.CATEGORICAL_FEATURES]
    cuts = decile_cuts(snapshots.where(F.col("snapshot_date") == F.lit(baseline_date)), numeric)

    def bin_of(feature: str) -> Column:
        if feature not in cuts:
            return F.col(feature)
        value = F.col(feature).cast("double")
        return F.when(value.isNotNull(), sum((F.when(value > c, 1).otherwise(0) for c in cuts[feature]), F.lit(0)).cast("string"))

    counts = (snapshots.where(F.col("snapshot_date").isin(baseline_date, *dates))
              .select("snapshot_date", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin"))
                                                           for f in features])).alias("b"))
              .groupBy("snapshot_date", "b.feature", "b.bin").agg(F.count(F.lit(1)).alias("n")))
    # From here on there is one row for each bin, not for each account.
    every_date = F.explode(F.array(*map(F.lit, dates))).alias("snapshot_date")
    is_baseline = F.col("snapshot_date") == F.lit(baseline_date)
    before = counts.where(is_baseline).select(every_date, "feature", "bin", F.col("n").alias("b"), F.lit(0).alias("c"))
    after = counts.where(F.col("snapshot_date").isin(dates)).select("snapshot_date", "feature", "bin", F.lit(0).alias("b"), F.col("n").alias("c"))
    bins = before.unionAll(after).groupBy("snapshot_date", "feature", "bin").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    totals = bins.groupBy("snapshot_date", "feature").agg(F.sum("b").alias("all_b"), F.sum("c").alias("all_c"))
    share = lambda n, of: F.when(F.col(n) == 0, F.lit(EMPTY_SHARE)).otherwise(F.col(n) / F.col(of))
    b, c = share("b", "all_b"), share("c", "all_c")
    # Added in order of size, so that equal shares give equal sums.
    total = F.aggregate(F.array_sort(F.collect_list((c - b) * F.log(c / b))), F.lit(0.0), lambda n, x: n + x)
    psi = F.when((F.first("all_b") > 0) & (F.first("all_c") > 0), total)
    indexes = bins.join(totals, ["snapshot_date", "feature"]).groupBy("snapshot_date", "feature").agg(psi.alias("psi"))
    wanted = snapshots.sparkSession.createDataFrame([(d, f) for d in dates for f in features], "snapshot_date date, feature string")
    return (wanted.join(indexes, ["snapshot_date", "feature"], "left")
            .select("snapshot_date", "feature", "psi", (F.col("psi") > DRIFT_LIMIT).alias("drifted")))


def matched_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each account of either scored table, with its band, risk and revenue on both sides.

    An account missing from a side has the band 'Absent' there, is not at risk
    and has no revenue at risk. A null probability is not at risk.
    """
    def side(scored: DataFrame, name: str) -> DataFrame:
        at_risk = F.coalesce(F.col("churn_probability_90d") >= config.AT_RISK_THRESHOLD, F.lit(False))
        return scored.select("customer_id", F.struct(
            F.col("risk_band").alias("band"), at_risk.alias("at_risk"),
            F.coalesce("revenue_at_risk", F.lit(0)).alias("revenue")).alias(name))

    both = side(before, "before").join(side(after, "after"), "customer_id", "full")
    columns = []
    for name in ("before", "after"):
        there = F.col(name).isNotNull()
        columns += [F.when(there, F.col(f"{name}.band")).otherwise(F.lit(ABSENT)).alias(f"band_{name}"),
                    F.coalesce(F.col(f"{name}.at_risk"), F.lit(False)).alias(f"at_risk_{name}"),
                    F.coalesce(F.col(f"{name}.revenue"), F.lit(0)).alias(f"revenue_{name}")]
    return both.select("customer_id", *columns)


def band_transitions(matched: DataFrame) -> DataFrame:
    """Accounts and revenue at risk for each pair of bands that occurs, unchanged ones included."""
    money = lambda c: F.sum(c).cast("decimal(24,2)")
    entered = F.col("at_risk_after") & ~F.col("at_risk_before")
    left = F.col("at_risk_before") & ~F.col("at_risk_after")
    return (matched.groupBy("band_before", "band_after")
            .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(entered).alias("newly_at_risk"),
                 F.count_if(left).alias("no_longer_at_risk"), money("revenue_before").alias("revenue_at_risk_before"),
                 money("revenue_after").alias("revenue_at_risk_after"))
            .withColumn("revenue_at_risk_change", (F.col("revenue_at_risk_after") - F.col("revenue_at_risk_before")).cast("decimal(24,2)")))
