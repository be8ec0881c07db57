"""Keyed "latest row wins" merges of monthly usage into a stored table.

Usage rows are restated: the same (customer_id, month_start) may arrive again
later with a later ``loaded_at`` and new values. The stored table keeps, per
key, the row with the latest ``loaded_at``. Because "latest wins" is
associative and idempotent, batches can be merged in any grouping and a batch
merged twice (a restart after a stop) changes nothing.

The store holds one folder per month. A merge writes new folders for the
months its batch touches and then lists them all at once, so the work per
batch follows the batch, and a stop at any point loses no row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.schemas import USAGE_MONTHLY
from retentia.sources.sinks import complete_versions, mark_complete, new_version
from retentia.sources.tables import latest_usage


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``current`` and ``updates`` reduced to the latest per key."""
    cols = USAGE_MONTHLY.fieldNames()
    return latest_usage(current.select(*cols).unionByName(updates.select(*cols)))


def merge_into_store(spark: SparkSession, updates: DataFrame, store_path: str) -> None:
    """Merge ``updates`` into the store at ``store_path``, month by month."""
    month = F.coalesce(F.col("month_start").cast("string"), F.lit("none"))
    # Calendar months are few, whatever the number of accounts.
    touched = [r[0] for r in updates.select(month).distinct().collect()]
    if not touched:
        return
    stored = complete_versions(spark, store_path)
    merged = merge_latest(_read_months(spark, [stored[m] for m in touched if m in stored]), updates)
    version = new_version(store_path)
    merged.withColumn("month", month).write.partitionBy("month").parquet(version)
    mark_complete(spark, version, {m: f"{version}/month={m}" for m in touched})


def read_store(spark: SparkSession, store_path: str, months: list[str] | None = None) -> DataFrame:
    """The stored usage table, or only the given months (ISO dates) of it."""
    stored = complete_versions(spark, store_path)
    return _read_months(spark, [path for m, path in stored.items() if months is None or m in months])


def _read_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], USAGE_MONTHLY)
    return spark.read.schema(USAGE_MONTHLY).parquet(*paths)


def merge_day_batches(spark: SparkSession, usage: DataFrame, store_path: str, ledger_path: str,
                      days_per_step: int = 64) -> DataFrame:
    """Merge ``usage`` split into batches by the calendar day of ``loaded_at``,
    in arrival order, recording each merged day in a ledger.

    A rerun starts at the newest recorded day, which may have been merged
    before all of its rows had arrived; merging rows again changes nothing.
    Consecutive days are merged together in steps of ``days_per_step``
    (equivalent, as the merge is associative). Rows without ``loaded_at``
    belong to no day, so every run merges them in a step of their own.
    """
    merge_into_store(spark, usage.where("loaded_at is null"), store_path)
    usage = usage.where("loaded_at is not null")
    day = F.to_date("loaded_at")
    # Batch ids (calendar days) are metadata: one value per arrival day.
    newest = _newest_day(spark, ledger_path)
    arrived = usage if newest is None else usage.where(F.col("loaded_at") >= F.lit(newest).cast("timestamp"))
    pending = [r[0] for r in arrived.select(day.alias("batch_day")).distinct().orderBy("batch_day").collect()]
    for i in range(0, len(pending), days_per_step):
        step = pending[i:i + days_per_step]
        # A range of the column itself reaches the scan as a filter.
        batch = arrived.where((F.col("loaded_at") >= F.lit(step[0]).cast("timestamp"))
                              & (F.col("loaded_at") < F.date_add(F.lit(step[-1]), 1).cast("timestamp")))
        merge_into_store(spark, batch, store_path)
        spark.createDataFrame([(d,) for d in step], "batch_day date").write.mode("append").parquet(ledger_path)
    return read_store(spark, store_path)


def _newest_day(spark: SparkSession, ledger_path: str):
    try:
        return spark.read.schema("batch_day date").parquet(ledger_path).agg(F.max("batch_day")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
