"""The corpus operators as jobs over a folder of tables.

Each job reads whole tables and reports one row per document, page or
conversation; texts and spans are summed up in counts and SHA-256 digests, so
that two runs can be compared without storing the texts again.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.chat_format import format_conversations, learned_text, read_turns
from retentia.llm.decontamination import find_leaks, hit_words
from retentia.llm.exact_dedup import exact_duplicates
from retentia.llm.ngram_join import near_duplicates
from retentia.llm.quality import resample
from retentia.llm.repeated_passages import remove_repeats
from retentia.llm.sharding import assign_shards
from retentia.llm.simhash import simhash_groups
from retentia.llm.source_mix import mix_sources
from retentia.llm.token_counts import count_tokens
from retentia.llm.url_filter import judge_urls
from retentia.llm.whitening import whiten

#: Documents with more tokens do not fit into one training sequence.
SEQUENCE_TOKENS = 2048


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def good_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, good): good are documents of quality that are not toxic; null flags count as 0."""
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.select("doc_id", good.cast("int").alias("good"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeats(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def token_counts_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is too long for one training sequence."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_corpus(spark, folder, "documents").select("doc_id", n_bytes.alias("n_bytes"), "text")
    return count_tokens(docs, file).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def url_filter_job(spark: SparkSession, folder: str, model: PipelineModel) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_corpus(spark, folder, "pages"), model)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    found = find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(read_corpus(spark, folder, "documents"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether it was drawn."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return resample(docs, good_labels(read_corpus(spark, folder, "labels"))).drop("text")


def chat_format_job(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read back from every formatted conversation."""
    learned = learned_text(F.col("segments"))
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return (format_conversations(conversations)
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = read_corpus(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return assign_shards(docs).select("doc_id", size.alias("n_bytes"), "shard")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicates(read_corpus(spark, folder, "documents"))


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of close fingerprints it belongs to."""
    return simhash_groups(read_corpus(spark, folder, "documents"))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened coordinates of every embedding."""
    return whiten(read_corpus(spark, folder, "embeddings"))
