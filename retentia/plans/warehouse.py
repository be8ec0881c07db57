"""Warehouse load and load-check jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import quality
from retentia.schemas import SOURCE_SCHEMAS
from retentia.session import cut_lineage
from retentia.sources.sinks import mark_complete, new_version, output_table
from retentia.sources.tables import SOURCE_TABLES, load_warehouse


def warehouse_row_counts_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows per loaded source table (plans excluded)."""
    return quality.table_row_counts(load_warehouse(spark, warehouse_dir))


def warehouse_constraint_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows breaking each declared rule, per table."""
    return quality.constraint_violations(load_warehouse(spark, warehouse_dir))


def warehouse_load_job(spark: SparkSession, warehouse_dir: str, fmt: str = "parquet",
                       target: str | None = None) -> DataFrame:
    """Load the raw tables into typed warehouse tables.

    Per table: read with the declared schema, drop exact repeats (and
    superseded usage restatements), normalise enumerated text, quarantine rows
    that break a declared rule, write the clean rows and the quarantine to a
    new folder, register the tables there and refresh their statistics. Returns rows read, dropped, quarantined and loaded per table.
    """
    raw = load_warehouse(spark, warehouse_dir, fmt)
    cleaned = {n: quality.normalise_enums(n, quality.deduplicate(n, raw[n])) for n in SOURCE_TABLES}
    root = new_version(target or output_table(spark, "warehouse", warehouse_dir))
    reports = []
    for name in SOURCE_TABLES:
        checked = cut_lineage(quality.broken_rules(name, cleaned[name], cleaned), f"checked-{name}")
        cleaned[name] = checked.drop("_broken")
        good_path, bad_path = f"{root}/{name}", f"{root}/_quarantine/{name}"
        checked.where(F.size("_broken") == 0).select(*SOURCE_SCHEMAS[name].fieldNames()).write.parquet(good_path)
        bad = checked.where(F.size("_broken") > 0)
        bad.select(F.lit(name).alias("table_name"), F.array_join("_broken", ",").alias("rule"),
                   F.to_json(F.struct(*SOURCE_SCHEMAS[name].fieldNames())).alias("row")).write.parquet(bad_path)
        spark.sql(f"DROP TABLE IF EXISTS {name}_loaded")
        spark.sql(f"CREATE TABLE {name}_loaded USING parquet LOCATION '{good_path}'")
        spark.sql(f"ANALYZE TABLE {name}_loaded COMPUTE STATISTICS")
        read = raw[name].agg(F.count(F.lit(1)).alias("n")).select("n")
        kept = cleaned[name].agg(F.count(F.lit(1)).alias("n")).select("n")
        loaded = spark.read.parquet(good_path).agg(F.count(F.lit(1))).scalar()
        quarantined = spark.read.parquet(bad_path).agg(F.count(F.lit(1))).scalar()
        reports.append(read.select(
            F.lit(name).alias("table_name"), F.col("n").alias("rows_read"),
            (F.col("n") - kept.scalar()).alias("repeats_dropped"),
            quarantined.alias("rows_quarantined"), loaded.alias("rows_loaded")))
    mark_complete(spark, root)
    return reduce(DataFrame.unionByName, reports)
