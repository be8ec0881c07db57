"""Incremental usage merge job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia.session import output_path, unique_run_id
from retentia.sources.tables import read_table
from retentia.streaming.merge import merge_day_batches


def usage_restatement_merge_job(spark: SparkSession, warehouse_dir: str, store: str | None = None) -> DataFrame:
    """Merge the usage table, batch by arrival day, into a keyed usage store
    (latest ``loaded_at`` wins) with a ledger of merged days; a rerun on the
    same store resumes after the last merged day."""
    root = store or output_path(spark, "usage_store", unique_run_id())
    usage = read_table(spark, warehouse_dir, "usage_monthly")
    return merge_day_batches(spark, usage, f"{root}/usage", f"{root}/_merged_days")
