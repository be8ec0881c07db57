"""Structured Streaming jobs over arriving facts.

Each job reads a streaming DataFrame of arriving rows (in any micro-batch
cut), keeps its state in the query's checkpoint folder, and adds the groups
that a micro-batch changed to a log of changes. Reading the result takes each
group's latest values, so the work of a batch follows its own size and a stop
loses nothing that an earlier batch wrote.
Repeated rows are removed with streaming ``dropDuplicates`` on the business
key; no watermark drops late rows, so the state of the dedupe is bounded by
the window a job keeps (the support features keep 365 days of tickets).
Runs use ``availableNow`` triggers: process everything that has arrived, in
bounded micro-batches, then stop; a restart resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.operators import features
from retentia.schemas import USAGE_MONTHLY
from retentia.streaming.merge import merge_into_store, read_store


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _change_log(path: str):
    """foreachBatch writer for ``update`` output: the new values of the groups
    a batch changed go to a folder of its own, which a repeated batch rewrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _current(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest values of every group in a change log; no rows if nothing has arrived."""
    try:
        log = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = F.struct(*[c for c in schema.fieldNames() if c not in keys])
    return log.groupBy(*keys).agg(F.max_by(values, "batch").alias("_latest")).select(*keys, "_latest.*")


def support_features_stream(spark: SparkSession, tickets: DataFrame, alive: DataFrame, snap: dt.date,
                            checkpoint: str, out_path: str) -> DataFrame:
    """Maintain the 90/365-day support features from a ticket stream.

    Tickets outside the 365-day window are ignored before the dedupe, so the
    state holds at most one year of ticket ids; per-account running sums and
    counts are kept by a streaming aggregation (partial aggregation first).
    The finished table equals the batch support features at ``snap``.
    """
    snap = features.as_snapshot_date(snap)
    lo365, lo90 = F.date_sub(F.lit(snap), 365), F.date_sub(F.lit(snap), 90)
    in_year = tickets.where((F.col("created_at") > lo365) & (F.col("created_at") <= F.lit(snap)))
    unique = in_year.dropDuplicates(["ticket_id"])
    t90 = F.col("created_at") > lo90
    high = F.upper(F.trim(F.col("severity"))).isin("HIGH", "CRITICAL")
    sums = unique.groupBy("customer_id").agg(
        F.count(F.when(t90, F.lit(1))).alias("t90_tickets"),
        F.count(F.when(t90 & high, F.lit(1))).alias("t90_high_sev"),
        F.sum(F.when(t90, F.col("is_escalated"))).alias("t90_escalations"),
        F.sum(F.when(t90, F.col("csat_score"))).alias("_csat90"),
        F.count(F.when(t90, F.col("csat_score"))).alias("_ncsat90"),
        F.sum(F.when(t90, F.col("resolution_hours"))).alias("_res90"),
        F.count(F.when(t90, F.col("resolution_hours"))).alias("_nres90"),
        F.count(F.lit(1)).alias("t365_tickets"),
        F.sum("csat_score").alias("_csat365"),
        F.count("csat_score").alias("_ncsat365"))
    run_available(sums.writeStream.outputMode("update")
         .foreachBatch(_change_log(out_path)), checkpoint)
    state = _current(spark, out_path, sums.schema, ["customer_id"]).select(
        "customer_id", "t90_tickets", "t90_high_sev", "t90_escalations",
        (F.col("_csat90").cast("double") / F.col("_ncsat90")).alias("t90_avg_csat"),
        (F.col("_res90").cast("double") / F.col("_nres90")).alias("t90_avg_resolution_h"),
        "t365_tickets", (F.col("_csat365").cast("double") / F.col("_ncsat365")).alias("t365_avg_csat"))
    joined = alive.select("customer_id", "seats_licensed").join(state, "customer_id", "left")
    return joined.select("customer_id", *features.support_feature_columns())


def severity_group(severity: F.Column) -> F.Column:
    """Trimmed severity with an upper-case first letter, else 'Unknown'."""
    t = F.trim(severity)
    norm = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))
    return F.when(norm.isin("Low", "Medium", "High", "Critical"), norm).otherwise(F.lit("Unknown"))


def ticket_volume_stream(spark: SparkSession, tickets: DataFrame, checkpoint: str, out_path: str) -> DataFrame:
    """Daily ticket volume by severity group from a ticket stream: repeated
    ticket ids count once and late tickets update their own day."""
    unique = tickets.dropDuplicates(["ticket_id"])
    daily = unique.groupBy("created_at", severity_group(F.col("severity")).alias("severity_group")).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("is_escalated").alias("escalations"),
        F.sum("csat_score").alias("_csat"), F.count("csat_score").alias("_ncsat"))
    run_available(daily.writeStream.outputMode("update")
         .foreachBatch(_change_log(out_path)), checkpoint)
    return _current(spark, out_path, daily.schema, ["created_at", "severity_group"]).select(
        "created_at", "severity_group", F.col("tickets").cast("bigint"), F.col("escalations").cast("bigint"),
        (F.col("_csat").cast("double") / F.col("_ncsat")).alias("avg_csat"))


def monthly_usage_totals(store: DataFrame) -> DataFrame:
    """Per month: reporting and active accounts and summed usage of a store
    that holds one row per account and month."""
    return store.groupBy("month_start").agg(
        F.count("customer_id").alias("reporting_accounts"),
        F.count(F.when(F.col("logins") > 0, F.col("customer_id"))).alias("active_accounts"),
        F.sum("logins").cast("bigint").alias("logins"),
        F.sum("seats_active").cast("bigint").alias("active_seats"),
        F.sum("api_calls").cast("bigint").alias("api_calls"))


def usage_month_stream(spark: SparkSession, usage: DataFrame, checkpoint: str, store_path: str,
                       totals_path: str) -> DataFrame:
    """Monthly usage totals maintained from a usage stream with restatements.

    Each micro-batch is merged into the keyed usage store (latest
    ``loaded_at`` wins) and the totals of the months it touched are computed
    again; re-running a batch after a restart is harmless.
    """
    write_totals = _change_log(totals_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The months a batch touches are a short list (calendar months).
        months = [str(r[0]) for r in batch.select("month_start").distinct().collect()]
        merge_into_store(session, batch, store_path)
        write_totals(monthly_usage_totals(read_store(session, store_path, months)), batch_id)

    run_available(usage.writeStream.foreachBatch(apply), checkpoint)
    totals = monthly_usage_totals(spark.createDataFrame([], USAGE_MONTHLY)).schema
    return _current(spark, totals_path, totals, ["month_start"])
