"""The stages from raw documents to shards, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


def write_corpus(spark, folder, docs, labels=(), benchmark=()):
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_leaks_without_an_id_are_dropped(spark, tmp_path):
    item = prose(1, 12)
    docs = [(1, prose(2, 20), "a"), (2, f"so {item} it", "a"), (None, f"and {item}", "a"), (None, prose(3, 20), "a"), (None, None, "b")]
    folder = write_corpus(spark, tmp_path / "c", docs, benchmark=[("i", item), (None, "zz")])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {tuple(r) for r in kept.collect()} == {docs[0], docs[3], docs[4]}


def test_columns_of_any_name_come_through(spark, tmp_path):
    folder = write_corpus(spark, tmp_path / "c", [(1, "x", "a")], benchmark=[("i", prose(1, 12))])
    docs = spark.createDataFrame([(i, prose(i, 20), "a", 1, 99, 7, "s") for i in range(10)],
                                 "doc_id long, text string, source string, _copies int, _copy int, _row_id int, spans string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.mix_to_targets):
        assert stage(spark, docs, folder).exceptAll(docs).count() == 0, stage
        assert stage(spark, docs, folder).columns == docs.columns


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(1, 12)
    good = [(i, prose(i, 60), f"s{i % 3}") for i in range(100, 260)]
    junk = [(1000 + i, " ".join(["buy", "now!!"] * 30) + f" {i}", "s1") for i in range(60)]
    copies = [(2000 + i, good[i][1] + " end", "s2") for i in range(20)]
    leaks = [(3000 + i, f"{prose(i + 5000, 30)} {item} {prose(i + 6000, 30)}", "s0") for i in range(10)]
    labels = [(doc[0], 1, 0) for doc in good[::2] + leaks] + [(doc[0], 0, 0) for doc in junk[::2]]
    folder = write_corpus(spark, tmp_path / "c", good + junk + copies + leaks, labels, [("i", item)])
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "source", "shard"]
    kept = {r["doc_id"] for r in result.collect()}
    assert not kept & {doc[0] for doc in junk + copies + leaks}
    assert len(kept) >= 0.8 * len(good)
    assert result.where(F.col("shard").isNull()).count() == 0


def test_an_empty_corpus_gives_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path / "c", [])).count() == 0
