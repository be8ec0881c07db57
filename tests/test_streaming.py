"""Streaming and incremental jobs against their batch equivalents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retentia.schemas import SUPPORT_TICKETS
from retentia.sources.tables import latest_usage, read_table, unique_tickets
from retentia.streaming import jobs
from retentia.streaming.merge import merge_day_batches


def test_usage_merge_ignores_batch_boundaries_and_restarts(spark, odd, tmp_path):
    usage = read_table(spark, odd, "usage_monthly")
    want = latest_usage(usage)
    one = merge_day_batches(spark, usage, str(tmp_path / "a/usage"), str(tmp_path / "a/days"), days_per_step=10000)
    # A run stopped after the first batches, then restarted on the same store.
    early = usage.where(F.to_date("loaded_at") < F.lit(dt.date(2024, 1, 1)))
    merge_day_batches(spark, early, str(tmp_path / "b/usage"), str(tmp_path / "b/days"), days_per_step=200)
    two = merge_day_batches(spark, usage, str(tmp_path / "b/usage"), str(tmp_path / "b/days"), days_per_step=200)
    for got in (one, two):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_usage_without_arrival_time_is_merged_and_hides_no_day(spark, small, tmp_path):
    usage = read_table(spark, small, "usage_monthly")
    first = usage.agg(F.min("customer_id")).first()[0]
    # Made up for the test: one account's rows have lost their arrival time.
    usage = usage.withColumn("loaded_at", F.when(F.col("customer_id") != first, F.col("loaded_at")))
    want = latest_usage(usage)
    for _ in range(2):
        got = merge_day_batches(spark, usage, str(tmp_path / "usage"), str(tmp_path / "days"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where((F.col("customer_id") == first) & F.col("logins").isNotNull()).count() > 0


def test_ticket_volume_stream_equals_batch(spark, small, tmp_path):
    tickets = read_table(spark, small, "support_tickets")
    landing = str(tmp_path / "landing")
    # Arrival files: one per loaded month, written once as the stream's input.
    (tickets.withColumn("m", F.trunc(F.to_date("loaded_at"), "month")).repartition("m")
     .write.partitionBy("m").parquet(landing))
    stream = (spark.readStream.schema(SUPPORT_TICKETS).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 5).parquet(landing))
    got = jobs.ticket_volume_stream(spark, stream, str(tmp_path / "cp"), str(tmp_path / "out"))
    u = unique_tickets(tickets)
    want = u.groupBy("created_at", jobs.severity_group(F.col("severity")).alias("severity_group")).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("is_escalated").cast("bigint").alias("escalations"),
        F.avg(F.col("csat_score").cast("double")).alias("avg_csat"))
    assert got.count() == want.count()
    diff = got.join(want, ["created_at", "severity_group"]).where(
        (got["tickets"] != want["tickets"]) | (got["escalations"] != want["escalations"])
        | (F.abs(F.coalesce(got["avg_csat"], F.lit(-1.0)) - F.coalesce(want["avg_csat"], F.lit(-1.0))) > 1e-9))
    assert diff.count() == 0
    # A restart on the same checkpoint with no new files changes nothing.
    again = jobs.ticket_volume_stream(spark, stream, str(tmp_path / "cp"), str(tmp_path / "out"))
    assert again.count() == want.count()


def test_severity_groups(spark):
    df = spark.createDataFrame([(" high",), ("CRITICAL ",), ("low",), ("urgent",), (None,)], "severity string")
    got = [r[0] for r in df.select(jobs.severity_group(F.col("severity"))).collect()]
    assert got == ["High", "Critical", "Low", "Unknown", "Unknown"]
