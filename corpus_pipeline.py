"""From raw documents to training shards, in five stages.

Every stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last one adds each row's shard.
The result of each stage is stored before the next begins, so a lost executor
never sets a run back by more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.decontamination import find_leaks
from retentia.llm.frames import broadcast_if_small, free_name, row_id
from retentia.llm.jobs import good_labels, read_corpus
from retentia.llm.ngram_join import near_duplicates
from retentia.llm.quality import resample
from retentia.llm.sharding import assign_shards
from retentia.llm.source_mix import mix_sources
from retentia.session import cut_lineage


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like those labelled good."""
    weighted = resample(docs, good_labels(read_corpus(spark, sf_dir, "labels")))
    return weighted.where(weighted.columns[-1]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, once if its row is repeated."""
    groups = cut_lineage(near_duplicates(docs), "near-copies")
    copies = groups.where("doc_id <> component_id").select("doc_id")
    firsts = docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
    repeated = cut_lineage(groups.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
                           .where("rows > 1").select("doc_id"), "repeated-ids")
    if not repeated.limit(1).count():
        return firsts
    repeated = broadcast_if_small(repeated)
    once = firsts.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return firsts.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, those without an id included."""
    key = free_name(docs, "_row_id")
    rows = docs.withColumn(key, row_id(docs, "text"))
    leaks = cut_lineage(find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), read_corpus(spark, sf_dir, "benchmark"))
                        .where(F.size("spans") > 0).select(F.col("doc_id").alias(key)).distinct(), "benchmark-leaks")
    return rows.join(broadcast_if_small(leaks), key, "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    key, copies, copy = (free_name(docs, name) for name in ("_row_id", "_copies", "_copy"))
    rows = docs.withColumn(key, row_id(docs, "source", "text"))
    taken = cut_lineage(mix_sources(rows, key).where("copies > 0").groupBy(F.col("doc_id").alias(key))
                        .agg(F.max("copies").alias(copies)), "mixed-documents")
    return (rows.join(broadcast_if_small(taken), key)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard of bounded size."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next begins."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
