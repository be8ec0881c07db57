"""Exact, interpolated quantiles computed as a distributed job.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value of a
group in one task, which does not hold for a continuous feature over hundreds
of millions of accounts. Here equal values are counted first, the distinct ones
are ordered by range partitioning with a running count, and the few wanted
order statistics (two per requested quantile) are the values whose share of
the count covers the wanted position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions.ordering import global_running_sum


def exact_quantiles(values: DataFrame, group: str | None, value: str, targets: DataFrame) -> DataFrame:
    """Linear-interpolation quantiles (position q (n - 1)), per group if given.

    ``values`` holds the (group,) value columns; NULL values are skipped.
    ``targets`` holds (group,) q rows and is small (one row per requested
    quantile). Returns (group,) q, quantile_value.
    """
    key = (F.col(group) if group else F.lit("")).alias("_group")
    distinct = (values.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("double").alias("_v"))
                .agg(F.count(F.lit(1)).alias("_n")))
    counted = global_running_sum(distinct, [F.col("_group"), F.col("_v")], "_n", "_upto")
    first = F.col("_upto") - F.col("_n")
    groups = counted.groupBy("_group").agg(F.sum("_n").alias("_rows"), F.min(first).alias("_start"))

    pos = F.col("q") * (F.col("_rows") - 1)
    lo, hi = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
    wanted = (targets.select(key, "q").join(groups, "_group").groupBy("_group")
              .agg(F.collect_list(F.struct("q", (pos - lo).alias("frac"), (F.col("_start") + lo).alias("lo"),
                                           (F.col("_start") + hi).alias("hi"))).alias("_wanted")))
    covers = lambda place: (place >= first) & (place < F.col("_upto"))
    # ``wanted`` has one row per group of the requested quantiles, so broadcasting it is bounded.
    picked = counted.join(F.broadcast(wanted), "_group").select("_group", "_v", first.alias("_first"), "_upto", F.explode(
        F.filter("_wanted", lambda w: covers(w["lo"]) | covers(w["hi"]))).alias("_w"))
    at = lambda place: F.max(F.when((F.col(place) >= F.col("_first")) & (F.col(place) < F.col("_upto")), F.col("_v")))
    return (picked.groupBy("_group", F.col("_w.q").alias("q"), F.col("_w.frac").alias("_frac"))
            .agg(at("_w.lo").alias("_vlo"), at("_w.hi").alias("_vhi"))
            .select(*([F.col("_group").alias(group)] if group else []), "q",
                    _lerp(F.col("_vlo"), F.col("_vhi"), F.col("_frac")).alias("quantile_value")))


def _lerp(lo: F.Column, hi: F.Column, t: F.Column) -> F.Column:
    """Linear interpolation, evaluated from the nearer end for accuracy."""
    return F.when(t >= 0.5, hi - (hi - lo) * (F.lit(1.0) - t)).otherwise(lo + (hi - lo) * t)
