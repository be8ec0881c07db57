"""Spark session helpers and shared storage locations.

Jobs never pick machine-local scratch space: lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir`` and job outputs go under an output
root (``spark.retentia.outputDir``, else ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

OUTPUT_DIR_KEY = "spark.retentia.outputDir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


#: Splits of shuffled rows that keep a task small, up to 16 GB a shuffle; small ones are joined again.
SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
#: Rows sent to Python functions at a time. Spark and Python each hold several copies of a batch.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def build_session(app_name: str = "retentia", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/retentia"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set from the output root only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared checkpoint
    folder and return a DataFrame reading it back.

    Unlike ``checkpoint()`` on an unpersisted plan this evaluates the plan a
    single time; the written files survive executor loss and every later use
    reads the same rows. They are deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{unique_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, larger tables mean more tasks, not larger ones.

    Meant for jobs whose wide rows take many times their shuffled size when a
    task sorts and joins them. Only what runs within the block is affected.
    """
    return _settings(spark, SMALL_TASKS)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, Python functions over Arrow batches get a few megabytes at a time.

    Meant for rows with long texts. Only what runs within the block is affected.
    """
    return _settings(spark, SMALL_BATCHES)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_together(spark: SparkSession, steps: Sequence[Callable[[], Result]], at_once: int) -> list[Result]:
    """Results of independent ``steps`` in their order, up to ``at_once`` of them running at a time.

    Steps made of many short jobs leave executors idle when they run one by one.
    """
    in_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        return [running.result() for running in [pool.submit(in_session(step)) for step in steps]]


def unique_run_id() -> str:
    return uuid.uuid4().hex[:12]
