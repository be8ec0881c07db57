"""Alerts for accounts that have fallen silent, kept right as usage arrives and is restated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.session import cut_lineage
from retentia.sources.sinks import complete_versions, mark_complete, new_version
from retentia.streaming.jobs import run_available
from retentia.streaming.merge import merge_into_store, read_store

#: Months without logins after which someone should call.
SILENT_MONTHS = 2
ALERT_KEY = ["customer_id", "last_active_month"]


def quiet_alerts(usage: DataFrame, churn_events: DataFrame, today: dt.date) -> DataFrame:
    """One row for each silence: customer_id, last_active_month, alert_date, active_again_month.

    ``usage`` has one row per account and month; a month without logins or
    without a row is silent. An alert is due on the first day after
    ``SILENT_MONTHS`` silent months, if that has come by ``today`` and the
    account had not churned before.
    """
    months = Window.partitionBy("customer_id").orderBy("month_start")
    silences = usage.where(F.col("logins") > 0).select(
        "customer_id", F.col("month_start").alias("last_active_month"),
        F.add_months("month_start", SILENT_MONTHS + 1).alias("alert_date"), F.lead("month_start").over(months).alias("active_again_month"))
    due = F.col("active_again_month").isNull() | (F.col("active_again_month") >= F.col("alert_date"))
    return (silences.where(due & (F.col("alert_date") <= F.lit(today)))
            .join(churn_events.select("customer_id", "churn_date"), "customer_id", "left")
            .where(F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("alert_date"))).drop("churn_date"))


def quiet_account_stream(spark: SparkSession, usage: DataFrame, churn_events: DataFrame, today: dt.date, checkpoint: str,
                         store_path: str, raised_path: str) -> DataFrame:
    """Take in the usage that has arrived and return the alerts that hold now.

    Batches are merged into the stored usage, the row loaded last winning, so
    neither their order nor a repeated one matters. Alerts not raised by an
    earlier run are added to the table of raised ones; a run that stops before it
    has listed them leaves them to the next.
    """
    run_available(usage.writeStream.foreachBatch(lambda batch, _: merge_into_store(batch.sparkSession, batch, store_path)), checkpoint)
    alerts = cut_lineage(quiet_alerts(read_store(spark, store_path), churn_events, today), "quiet-alerts")
    version = new_version(raised_path)
    alerts.join(raised_alerts(spark, raised_path, alerts), ALERT_KEY, "left_anti").write.parquet(version)
    mark_complete(spark, version, {version.rsplit("/", 1)[1]: version})
    return alerts


def raised_alerts(spark: SparkSession, raised_path: str, like: DataFrame) -> DataFrame:
    """All alerts raised so far, with the columns of ``like``."""
    runs = complete_versions(spark, raised_path).values()
    return spark.read.schema(like.schema).parquet(*runs) if runs else like.limit(0)
