"""Writing job outputs so that readers never see a part of one.

Every run writes to a new folder below the table's root and lists it there
once it is whole. Readers take the newest listed folder, so runs can overlap,
and one that stops leaves the last complete output in place. A table that
grows by slices, such as scoring dates, lists a folder for each slice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.session import output_path, unique_run_id

WHOLE = "whole"


def output_table(spark: SparkSession, name: str, warehouse_dir: str) -> str:
    """Root folder of the output ``name`` computed from the tables in ``warehouse_dir``."""
    return output_path(spark, name, hashlib.sha1(warehouse_dir.rstrip("/").encode()).hexdigest()[:12])


def new_version(root: str) -> str:
    """A folder that no other run writes to; names sort by the time of the call."""
    return f"{root}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{unique_run_id()}"


def mark_complete(spark: SparkSession, version: str, slices: dict[str, str] | None = None) -> None:
    """List ``version``, or the folders in it that hold each slice, for readers."""
    root, name = version.rsplit("/", 1)
    (spark.createDataFrame(list((slices or {WHOLE: version}).items()), "slice string, path string")
     .coalesce(1).write.parquet(f"{root}/complete/version={name}"))


def complete_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Newest complete folder of every slice; empty if nothing was completed yet."""
    try:
        listed = spark.read.schema("slice string, path string").parquet(f"{root}/complete")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["slice"]: r["path"] for r in listed.groupBy("slice").agg(F.max("path").alias("path")).collect()}


def write_version(df: DataFrame, root: str, slice_name: str = WHOLE) -> DataFrame:
    """Write ``df`` as the newest version of a slice and return the written rows."""
    path = new_version(root)
    df.write.parquet(path)
    mark_complete(df.sparkSession, path, {slice_name: path})
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_slices(df: DataFrame, root: str, column: str, slices: list[object]) -> DataFrame:
    """Write the newest version of many slices at once and return the written rows.

    A row belongs to the slice that ``column`` names; slices without rows are
    listed as empty.
    """
    spark, version = df.sparkSession, new_version(root)
    folders = {str(name): f"{version}/slice={name}" for name in slices}
    # Rebalancing gives each slice as many files as its size asks for.
    df.withColumn("slice", F.col(column).cast("string")).hint("rebalance", "slice").write.partitionBy("slice").parquet(version)
    written = spark.read.schema(df.schema).parquet(version).select(*df.columns)
    filled = {str(row[0]) for row in written.select(column).distinct().collect()}
    for name in folders.keys() - filled:
        df.limit(0).write.parquet(folders[name])
    mark_complete(spark, version, folders)
    return written


def write_csv_copy(df: DataFrame, path: str, json_cols: tuple[str, ...] = ()) -> None:
    """Headed, quoted CSV copy; nested columns are written as JSON text."""
    flat = df.select(*[F.to_json(F.col(c)).alias(c) if c in json_cols else F.col(c) for c in df.columns])
    flat.write.option("header", True).option("quoteAll", True).option("escape", '"').csv(path)
