"""Judging URLs by rules, and by a learned classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs. All steps are
DataFrame functions and Spark ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 15
#: Verdict and host/path of each rule. The longest fitting rule decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule fits its host and all subdomains if the path starts with its path.
    The rules become one expression, so they should number hundreds at most.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = rule.partition("/")
        here = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        fits = F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def url_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of three to five characters, host and path kept apart."""
    def grams(text: Column, mark: str) -> Column:
        gram = lambda chars, at, size: F.concat(F.lit(mark), *[
            F.coalesce(F.get(chars, at + k), F.lit("")) for k in range(size)])
        sizes = lambda chars: F.concat(*[
            F.transform(chars, lambda _, at: gram(chars, at, 3)),
            F.transform(chars, lambda _, at: gram(chars, at, 4)),
            F.transform(chars, lambda _, at: gram(chars, at, 5))])
        # Inside an array of one, the text is cut into characters only once.
        return F.flatten(F.transform(F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), "")), sizes))
    return F.concat(grams(host, "h:"), grams(path, "p:"))


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on (url, blocked) rows; both kinds weigh the same in all.

    Null labels are left out. The table is small: it is meant to be checked by hand.
    """
    rows = (labelled.where("blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
            .coalesce(1))
    blocked = rows.agg(F.avg("label")).first()[0]
    if blocked is None or blocked in (0.0, 1.0):
        raise ValueError("labelled URLs of both kinds are needed")
    weight = F.when(F.col("label") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked))
    stages = [HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
              LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50)]
    return Pipeline(stages=stages).fit(
        rows.select("label", weight.alias("weight"), url_ngrams(*host_and_path(F.col("url"))).alias("ngrams")))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, host, path, the ``rule`` that decided, or null, and the verdict.

    A null or malformed URL has an empty host and path; the classifier judges it like any other.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(ruled.withColumn("ngrams", url_ngrams(F.col("host"), F.col("path"))))
    learned = F.when(F.col("prediction") == 1, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(id_col, "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce(F.col("fit.verdict"), learned).alias("verdict"))
