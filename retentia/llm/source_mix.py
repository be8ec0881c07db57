"""Mixing sources of documents to target shares, by weighted fair queueing.

The documents of a source queue in shuffled order. Each gets a virtual finish
time: the words its source has sent by then, divided by the source's target.
Half of a document's own words count, so that cutting the queue leaves out or
in whichever is nearer to the target. Served by finish time, all sources advance in step with their targets, and
cutting the queue at the total budget leaves every source near its own. A
source smaller than its target queues again, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.ordering import global_running_sum
from retentia.session import cut_lineage

MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in code point order, null last."""
    # One row per source.
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", (position % 3 + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target``, in words, to (source, source_size, weight) rows.

    All sizes together are shared out by weight. No target passes
    ``max_repeats`` times its source's size; what lies above goes to the other
    sources by weight. With sources in order of the level at which they fill
    up, the common level is the highest one that any of them sees when all
    before it are full.
    """
    everything = Window.partitionBy()
    room = max_repeats * F.col("source_size")
    earlier = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (sources.withColumn("level", left / weight_left)
            .withColumn("target", F.least(room.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("level"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=cycling_weights, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """One row per document: id, size, source_size, target, copies and taken words.

    ``weights`` adds a positive ``weight`` to (source, source_size) rows. A
    null source is a source of its own, a null text has size 0. Documents are
    taken whole, ``copies`` times each; those without words are never taken.
    The same input gives the same mix; rows that repeat an id queue next to
    each other.
    """
    sizes = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "source-sizes")
    sources = source_targets(weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), max_repeats)
    # Running totals over all sources, one after the other, so that a large
    # source spreads over many tasks; its start is taken off again.
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sources = cut_lineage(sources.withColumn("start", F.coalesce(F.sum("source_size").over(before), F.lit(0))),
                          "source-targets").withColumnRenamed("source", "of_source")
    shuffled = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    queued = (global_running_sum(sizes, shuffled, "size", "sent")
              .join(sources, F.col("source").eqNullSafe(F.col("of_source")))
              .withColumn("sent", F.col("sent") - F.col("start")))
    finish = lambda turn: (F.col("sent") - F.col("size") / 2 + turn * F.col("source_size")) / F.col("target")
    turns = F.array(*[F.lit(turn) for turn in range(max_repeats)])
    queue = (queued.where("size > 0 and target > 0")
             .select("doc_id", "size", F.explode(turns).alias("turn"), "sent", "source_size", "target")
             .select("doc_id", "size", "turn", finish(F.col("turn")).alias("finish")))
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    last = (global_running_sum(queue, [F.col("finish"), F.col("doc_id"), F.col("turn")], "size", "served")
            .where(F.col("served") <= budget).agg(F.max("finish")).first()[0])
    served = F.size(F.filter(turns, lambda turn: finish(turn) <= F.lit(last))) if last is not None else F.lit(0)
    copies = F.when((F.col("size") > 0) & (F.col("target") > 0), served).otherwise(0)
    return (queued.withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
