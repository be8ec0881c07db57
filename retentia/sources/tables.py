"""Reading the warehouse tables and cleaning repeated facts.

Every table is read with its declared schema. Fact tables arrive with repeats:
exact copies of tickets and invoices (same id) and restated usage months (same
account and month, later ``loaded_at``). The cleaning helpers keep one row per
business key so that downstream aggregates count each fact once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def read_table(spark: SparkSession, warehouse_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table from ``warehouse_dir`` with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    path = f"{warehouse_dir.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)


def load_warehouse(spark: SparkSession, warehouse_dir: str, fmt: str = "parquet",
                   names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Lazily read the source tables into a name -> DataFrame dict."""
    return {name: read_table(spark, warehouse_dir, name, fmt) for name in names}


def latest_usage(usage: DataFrame) -> DataFrame:
    """One usage row per (customer_id, month_start): the one loaded last.

    Rows sharing the key and ``loaded_at`` are copies, so the latest row is
    well defined. ``max_by`` keeps this a partial (map-side) aggregate. A row
    without ``loaded_at`` counts as older than any other.
    """
    # max_by skips rows whose order is null.
    loaded = F.coalesce("loaded_at", F.lit("0001-01-01").cast("timestamp"))
    value_cols = [c for c in usage.columns if c not in ("customer_id", "month_start")]
    # One max_by per (fixed-width) column keeps the aggregate hash-based.
    return (usage.groupBy("customer_id", "month_start")
            .agg(*[(F.max("loaded_at") if c == "loaded_at" else F.max_by(c, loaded)).alias(c)
                   for c in value_cols]))


def unique_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket_id. Repeated ids are exact copies, so a plain
    ``distinct`` (a hash aggregate on the row, balanced across tasks because
    ids are unique) gives the same rows as deduplicating on the id."""
    return tickets.distinct()


def unique_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id (repeated ids are exact copies)."""
    return invoices.distinct()
