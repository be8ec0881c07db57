"""Settings that jobs change while they run."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from retentia.session import SMALL_TASKS, run_together, small_tasks


def _largest_task(spark, rows):
    wide = spark.range(rows).select("id", *[F.xxhash64("id", F.lit(i)).alias(f"c{i}") for i in range(3)])
    grouped = wide.groupBy("c0").agg(F.max("c1").alias("c1"), F.max("c2").alias("c2"), F.max("id").alias("id"))
    # All columns are read, so all of them are shuffled.
    tasks = grouped.groupBy(F.spark_partition_id()).agg(F.count("id").alias("rows"), F.max("c1"), F.max("c2"), F.max("id"))
    return max(row["rows"] for row in tasks.collect())


def test_tasks_do_not_grow_with_the_table(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    with small_tasks(spark):
        largest = _largest_task(spark, 4_000_000)
    assert largest < 400_000 < _largest_task(spark, 4_000_000)
    assert before == {key: spark.conf.get(key, None) for key in SMALL_TASKS}


def test_steps_run_together_and_keep_their_order(spark):
    both = Barrier(2, timeout=60)

    def step(n):
        both.wait()
        return spark.range(n).count()

    assert run_together(spark, [lambda: step(3), lambda: step(2)], at_once=2) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: 1, lambda: 1 // 0], at_once=2)
