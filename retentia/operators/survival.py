"""When accounts leave: a discrete-time survival model with censored accounts.

Each account counts once for every period it was seen alive at the start of, with
the label whether it left in that period. An account that was still there when
the follow-up ended simply has no such label, so it is neither a loss nor left
out. A regularised logistic regression on these rows gives the risk of leaving
in each period, and the product of the chances to stay is the survival curve.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia import config
from retentia.operators.model import prepare_features
from retentia.schemas import FEATURE_COLUMNS

#: Last day of each period after the snapshot; the reported horizons are among them.
PERIOD_ENDS = (30, 60, 90, 120, 150, 180, 211, 242, 273, 304, 335, 365)
HORIZONS = (90, 180, 365)
REGULARISATION = 0.002
#: Survival is compared in this many steps when pairs are counted.
SCORE_STEPS = 1000


@dataclass
class SurvivalModel:
    """Encoding of an account's features, and the risk of leaving in each period."""
    encoding: PipelineModel
    hazard: LogisticRegressionModel


def observed_days(snapshot: DataFrame, churn_events: DataFrame, snap: dt.date, until: dt.date) -> DataFrame:
    """Add ``days``, seen from ``snap`` to churn or to ``until``, and ``churned``; later churn is not looked at."""
    known = churn_events.where(F.col("churn_date") <= F.lit(until)).select("customer_id", "churn_date")
    return (snapshot.join(known, "customer_id", "left")
            .withColumn("days", F.datediff(F.coalesce("churn_date", F.lit(until)), F.lit(snap)))
            .withColumn("churned", F.col("churn_date").isNotNull().cast("int")).drop("churn_date"))


def fit_survival(observed: DataFrame) -> SurvivalModel | None:
    """Fit on a snapshot with ``days`` and ``churned``; None if nobody churned, as there is nothing to learn from."""
    if not observed.where("churned = 1").limit(1).count():
        return None
    encoding = linear_encoding().fit(linear_inputs(observed))
    ends = F.array(*map(F.lit, PERIOD_ENDS))
    begins = F.array(*map(F.lit, (0, *PERIOD_ENDS)))
    # A censored account only counts in periods that it was seen through.
    periods = F.sequence(F.lit(0), F.lit(len(PERIOD_ENDS) - 1))
    seen = F.filter(periods, lambda k: (F.get(begins, k) < F.col("days"))
                    & ((F.col("churned") == 1) | (F.get(ends, k) <= F.col("days"))))
    rows = (encoding.transform(linear_inputs(observed)).select("account", "days", "churned", F.explode(seen).alias("period"))
            .withColumn("left", ((F.col("churned") == 1) & (F.col("days") <= F.get(ends, F.col("period")))).cast("double")))
    rows = _with_periods(rows, lambda k: (F.col("period") == k).cast("double"))
    hazard = LogisticRegression(featuresCol="features", labelCol="left", regParam=REGULARISATION, maxIter=100).fit(rows)
    return SurvivalModel(encoding, hazard)


def predict_survival(model: SurvivalModel | None, snapshot: DataFrame) -> DataFrame:
    """customer_id, snapshot_date, survival_90d, survival_180d, survival_365d and median_days_to_churn.

    The median is null if more than half are expected to stay through the last
    period. Without a model every prediction is null.
    """
    names = [f"survival_{days}d" for days in HORIZONS]
    if model is None:
        unknown = F.lit(None).cast("double")
        return snapshot.select("customer_id", "snapshot_date", *[unknown.alias(n) for n in (*names, "median_days_to_churn")])
    own = [float(c) for c in model.hazard.coefficients.toArray()[-len(PERIOD_ENDS):]]
    # With no period set, the log-odds are those that all periods share.
    rows = _with_periods(model.encoding.transform(linear_inputs(snapshot)), lambda k: F.lit(0.0))
    shared = vector_to_array(F.col("rawPrediction"))[1]
    scored = model.hazard.transform(rows).select("customer_id", "snapshot_date", shared.alias("shared"))
    curve: list[Column] = []
    for odds in own:
        stays = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("shared") + odds))
        curve.append(curve[-1] * stays if curve else stays)
    scored = scored.select("*", F.array(*curve).alias("curve"))
    at = {end: F.col("curve")[k] for k, end in enumerate(PERIOD_ENDS)}
    return scored.select("customer_id", "snapshot_date", *[at[days].alias(n) for days, n in zip(HORIZONS, names)],
                         _median_days().alias("median_days_to_churn"))


def validation_figures(predicted: DataFrame, churn_events: DataFrame, snap: dt.date, days: int = 180) -> dict[str, float | None]:
    """How well predictions made for ``snap`` came true within ``days``, one of the horizons.

    ``ordered_pairs`` is the share of pairs, one account having churned while the
    other stayed longer, in which the churned one had the lower predicted
    survival; ties count half. It is None without such pairs. Survival is rounded
    to 1/1000 for it, so that accounts can be counted by score and day.
    """
    known = observed_days(predicted, churn_events, snap, snap + dt.timedelta(days=days))
    score = F.col(f"survival_{days}d")
    totals = known.agg(F.count(F.lit(1)).alias("accounts"), F.sum("churned").alias("churned"),
                       F.avg(score).alias("mean_survival"), F.avg(1.0 - F.col("churned")).alias("actual_survival")).first()
    step = F.round(score * SCORE_STEPS).cast("int")
    # Those who stay have a day of their own after all others.
    day = F.when(F.col("churned") == 1, F.col("days")).otherwise(days + 1).cast("long")
    counts = known.where(score.isNotNull()).groupBy(day.alias("day"), step.alias("step")).agg(F.count(F.lit(1)).alias("n"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(SCORE_STEPS)))
    grid = (predicted.sparkSession.range(1, days + 2).select(F.col("id").alias("day"), steps.alias("step"))
            .join(counts, ["day", "step"], "left").fillna(0, ["n"]))
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    earlier_rows = (Window.unboundedPreceding, -1)
    grid = grid.withColumn("longer", total("n", Window.partitionBy("step").orderBy(F.desc("day")).rowsBetween(*earlier_rows)))
    grid = grid.withColumn("safer", total("longer", Window.partitionBy("day").orderBy(F.desc("step")).rowsBetween(*earlier_rows)))
    grid = grid.withColumn("others", total("longer", Window.partitionBy("day")))
    pairs = grid.where(F.col("day") <= days).agg(F.sum(F.col("n") * (F.col("safer") + F.col("longer") / 2)).alias("ordered"),
                                                 F.sum(F.col("n") * F.col("others")).alias("all")).first()
    return totals.asDict() | {"ordered_pairs": pairs["ordered"] / pairs["all"] if pairs["all"] else None}


def save_survival(spark: SparkSession, model: SurvivalModel | None, figures: dict[str, float | None], path: str) -> None:
    """Store the model, if there is one, with its validation figures."""
    if model is not None:
        model.encoding.write().save(f"{path}/encoding")
        model.hazard.write().save(f"{path}/hazard")
    spark.createDataFrame([(json.dumps(figures),)], "figures string").coalesce(1).write.text(f"{path}/figures")


def load_survival(spark: SparkSession, path: str) -> tuple[SurvivalModel, dict[str, float | None]]:
    """A stored model and its validation figures."""
    figures = json.loads(spark.read.text(f"{path}/figures").first()[0])
    return SurvivalModel(PipelineModel.load(f"{path}/encoding"), LogisticRegressionModel.load(f"{path}/hazard")), figures


def linear_inputs(snapshot: DataFrame) -> DataFrame:
    """Features by name, with numbers on a logarithmic scale, since some have a very long tail."""
    numbers = [f"_f_{c}" for c in FEATURE_COLUMNS if c not in config.CATEGORICAL_FEATURES]
    prepared = prepare_features(snapshot, list(FEATURE_COLUMNS), list(config.CATEGORICAL_FEATURES))
    return prepared.withColumns({c: F.signum(c) * F.log1p(F.abs(c)) for c in numbers})


def linear_encoding() -> Pipeline:
    texts = config.CATEGORICAL_FEATURES
    indexed, flags = [f"_i_{c}" for c in texts], [f"_o_{c}" for c in texts]
    numbers = [f"_f_{c}" for c in FEATURE_COLUMNS if c not in texts]
    return Pipeline(stages=[
        StringIndexer(inputCols=[f"_f_{c}" for c in texts], outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=flags),
        VectorAssembler(inputCols=[*numbers, *flags], outputCol="account")])


def _with_periods(rows: DataFrame, flag: Callable[[int], Column]) -> DataFrame:
    """Add ``features``: the account's own, then one flag for each period."""
    names = [f"_period_{k}" for k in range(len(PERIOD_ENDS))]
    flagged = rows.withColumns({name: flag(k) for k, name in enumerate(names)})
    return VectorAssembler(inputCols=["account", *names], outputCol="features").transform(flagged)


def _median_days() -> Column:
    """Day on which ``curve`` falls to one half, with an even risk within each period."""
    passed = F.size(F.filter("curve", lambda s: s > 0.5))
    begin = F.coalesce(F.get(F.array(*map(F.lit, PERIOD_ENDS)), passed - 1), F.lit(0))
    end = F.get(F.array(*map(F.lit, PERIOD_ENDS)), passed)
    before = F.coalesce(F.get("curve", passed - 1), F.lit(1.0))
    return begin + (end - begin) * F.log(before / 0.5) / F.log(before / F.get("curve", passed))
