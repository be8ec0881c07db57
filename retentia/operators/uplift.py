"""What a discount does to churn, learned from past contracts.

Discounts are not given at random, so the churn rates of contracts with and
without one cannot simply be compared. Two things are learned instead: how likely
a contract of its kind was to get a discount, and how likely it was to churn with
and without one. The estimate combines them so that it is right if either is
(augmented inverse propensity weighting), and every contract is judged by models
that have not seen it, so that they cannot flatter themselves (cross-fitting).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.session import cut_lineage

ALL_SEGMENTS = "All segments"
FOLLOW_UP_DAYS = 365
#: Contracts of either kind without which nothing is estimated.
MIN_CONTRACTS = 100
FOLDS = 3
#: A contract's chance of a discount is taken to lie between this and its complement.
LEAST_CHANCE = 0.02
_TEXTS = ("industry", "acquisition_channel", "state", "start_month", "kind")


def first_contracts(tables: dict[str, DataFrame], last_start: dt.date) -> DataFrame:
    """Each account's first subscription started by ``last_start``, its attributes, ``discounted`` and ``churned``.

    ``churned`` is 1 if the account left within a year after the start. The price
    is left out, as it contains the discount.
    """
    columns = ["start_date", "subscription_id", "plan_id", "discount_pct", "billing_cycle", "seats_licensed"]
    first = (tables["subscriptions"].where(F.col("start_date") <= F.lit(last_start)).groupBy("customer_id")
             .agg(F.min_by(F.struct(*columns), F.struct("start_date", "subscription_id")).alias("s")).select("customer_id", "s.*"))
    left = F.col("churn_date").between(F.date_add("start_date", 1), F.date_add("start_date", FOLLOW_UP_DAYS))
    return (first.join(tables["customers"].select("customer_id", "segment", "industry", "acquisition_channel", "state"), "customer_id", "left")
            .join(F.broadcast(tables["plans"].select("plan_id", "tier")), "plan_id", "left")
            .join(tables["churn_events"].select("customer_id", "churn_date"), "customer_id", "left")
            .select("customer_id", "segment", "industry", "acquisition_channel", "state", "tier", "billing_cycle", "seats_licensed",
                    F.date_format("start_date", "yyyy-MM").alias("start_month"),
                    F.coalesce(F.col("discount_pct") > 0, F.lit(False)).cast("int").alias("discounted"),
                    F.when(left, 1).otherwise(0).alias("churned")))


def discount_effect(contracts: DataFrame) -> DataFrame:
    """One row per segment and one for all: the counts of both kinds, their raw difference, and the estimate.

    ``effect`` is the churned share if all of the row's contracts had a discount,
    less that if none had, everything else unchanged; ``effect_low`` and
    ``effect_high`` bound its 95% interval. With fewer than ``MIN_CONTRACTS`` of
    either kind there is no estimate.
    """
    contracts = cut_lineage(contracts, "first-contracts")
    kinds = contracts.agg(F.sum("discounted").alias("with"), F.sum(1 - F.col("discounted")).alias("without")).first()
    if min(kinds["with"] or 0, kinds["without"] or 0) >= MIN_CONTRACTS:
        judged = cut_lineage(_cross_fitted(contracts), "judged-contracts")
    else:
        unknown = F.lit(None).cast("double")
        judged = contracts.withColumns({"if_discounted": unknown, "if_undiscounted": unknown})
    return judged.groupBy("segment").agg(*_summary()).unionAll(judged.agg(F.lit(ALL_SEGMENTS).alias("segment"), *_summary()))


def _summary() -> list[Column]:
    discounted = F.coalesce(F.sum("discounted"), F.lit(0))
    undiscounted = F.count(F.lit(1)) - discounted
    share = lambda kind: F.avg(F.when(F.col("discounted") == kind, F.col("churned")))
    enough = F.least(discounted, undiscounted) >= MIN_CONTRACTS
    difference = F.col("if_discounted") - F.col("if_undiscounted")
    margin = 1.96 * F.stddev(difference) / F.sqrt(F.count(F.lit(1)))
    return [discounted.alias("discounted"), undiscounted.alias("undiscounted"), (share(1) - share(0)).alias("raw_difference"),
            F.when(enough, F.avg("if_discounted")).alias("churn_if_discounted"),
            F.when(enough, F.avg("if_undiscounted")).alias("churn_if_undiscounted"),
            F.when(enough, F.avg(difference)).alias("effect"), F.when(enough, F.avg(difference) - margin).alias("effect_low"),
            F.when(enough, F.avg(difference) + margin).alias("effect_high")]


def _cross_fitted(contracts: DataFrame) -> DataFrame:
    """Add each contract's contribution to the churned share with and without a discount."""
    # Segment, tier and billing cycle may act together, so each combination is a kind of its own.
    prepared = contracts.withColumns({
        "kind": F.concat_ws("|", *[F.coalesce(c, F.lit("?")) for c in ("segment", "tier", "billing_cycle")]),
        "seats": F.log1p(F.coalesce("seats_licensed", F.lit(0)).cast("double"))})
    prepared = prepared.withColumns({"seats_squared": F.col("seats") ** 2, "fold": F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)),
                                     **{f"_{c}": F.coalesce(c, F.lit("?")) for c in _TEXTS}})
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=[f"_{c}" for c in _TEXTS], outputCols=[f"_i_{c}" for c in _TEXTS], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"_i_{c}" for c in _TEXTS], outputCols=[f"_o_{c}" for c in _TEXTS]),
        VectorAssembler(inputCols=["seats", "seats_squared", *[f"_o_{c}" for c in _TEXTS]], outputCol="features")])
    rows = cut_lineage(encoder.fit(prepared).transform(prepared).select(*contracts.columns, "fold", "features"), "encoded-contracts")
    judged = None
    for fold in range(FOLDS):
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        own = _chance(others, "discounted", own, "chance")
        own = _chance(others.where("discounted = 1"), "churned", own, "with")
        own = _chance(others.where("discounted = 0"), "churned", own, "without")
        judged = own if judged is None else judged.unionAll(own)
    chance = F.greatest(F.least(F.col("chance"), F.lit(1 - LEAST_CHANCE)), F.lit(LEAST_CHANCE))
    given, churned = F.col("discounted"), F.col("churned")
    return judged.select(*contracts.columns,
                         (F.col("with") + given * (churned - F.col("with")) / chance).alias("if_discounted"),
                         (F.col("without") + (1 - given) * (churned - F.col("without")) / (1 - chance)).alias("if_undiscounted"))


def _chance(learn_from: DataFrame, label: str, rows: DataFrame, name: str) -> DataFrame:
    """Add the predicted chance that ``label`` is 1."""
    fitted = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.001, maxIter=50).fit(learn_from)
    fitted.setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_l")
    return fitted.transform(rows).select(*rows.columns, vector_to_array("_p")[1].alias(name))
