"""Corpus operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentia.llm import chat_format, decontamination, repeated_passages, sharding, source_mix, text_arrays, url_filter
from retentia.llm.exact_dedup import exact_duplicates
from retentia.llm.jobs import good_labels, read_corpus
from retentia.llm.ngram_join import near_duplicates
from retentia.llm.quality import resample
from retentia.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string, shard int, bytes int, _cell string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: copies, near copies, shared passages, empty, null and long texts."""
    shared, base = prose(1, 60), prose(2, 80).split()
    out = {i: prose(100 + i, 40 + 7 * i) for i in range(12)}
    out |= {20 + i: f"{prose(200 + i, 15)} {shared} {prose(300 + i, 15)}" for i in range(5)}
    out |= {30 + i: " ".join([*base[:10 * i], f"new{i}", *base[10 * i + 1:]]) for i in range(5)}
    out |= {40: " ".join(base), 41: "  ".join(base) + "\n", 50: None, 51: "", 52: " \t\n", 53: "One two", 54: "one TWO ",
            55: "a" * 700, 56: prose(9, 4000), 57: out[3] + " " + out[3]}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", 1, 2, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("max_kinds", [1, 20_000])
def test_repeated_passages_equal_brute_force(docs, texts, nothing, max_kinds):
    length, seen = 200, {}
    for text in texts.values():
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            seen[data[i:i + length]] = seen.get(data[i:i + length], 0) + 1
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs, length, max_kinds).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        data = (text or "").encode()
        keep = [True] * len(data)
        for at in range(len(data) - length + 1):
            if seen[data[at:at + length]] > 1:
                keep[at:at + length] = [False] * length
        assert bytes(got[i]["kept"]) == bytes(b for b, stays in zip(data, keep) if stays), i
        assert got[i]["n_bytes"] == len(data)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_repeated_passages_need_little_memory_for_large_batches():
    """Ten megabytes of made-up text take a task a few more, not ten times as many."""
    noise = np.random.default_rng(3).integers(97, 123, 10_000_000, np.uint8).tobytes().decode()
    texts = [noise[at:at + 4000] for at in range(0, len(noise), 4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    text_arrays._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(len(runs) for runs in repeated_passages._runs(200)(iter([batch]))) > 100_000
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("max_kinds", [1, 20_000])
def test_passages_shared_with_rows_without_an_id_are_removed(docs, texts, max_kinds):
    unnamed = [21, 22, 23, 24, 31, 33, 40, 57]
    some = docs.withColumn("doc_id", F.when(~F.col("doc_id").isin(unnamed), F.col("doc_id")))
    want = {r["doc_id"]: r["kept"] for r in repeated_passages.remove_repeats(docs, 200, max_kinds).collect()}
    rows = repeated_passages.remove_repeats(some, 200, max_kinds).collect()
    assert {r["doc_id"]: r["kept"] for r in rows if r["doc_id"] is not None} == {
        i: kept for i, kept in want.items() if i not in unnamed}
    assert sorted(r["kept"].decode() for r in rows if r["doc_id"] is None) == sorted(texts[i] for i in unnamed)


def test_exact_duplicates_keep_the_longest_text(docs, texts, nothing):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_duplicates(docs).collect()}
    assert got == want
    assert exact_duplicates(nothing).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or ""))
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates(nothing).count() == 0


def test_repeated_rows_add_nothing_to_the_overlap(spark):
    """Made up: two texts share three quarters of their shingles, and each stands there several times."""
    words = prose(4, 204).split()
    texts = {1: " ".join(words), 2: " ".join(words[:178] + [w + "x" for w in words[178:]])}
    docs = spark.createDataFrame([(i, texts[i]) for i in (1, 2)] * 3, "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1)] * 3 + [(2, 2)] * 3
    linked = near_duplicates(docs, similarity=70).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in linked) == [(1, 1)] * 3 + [(2, 1)] * 3


def test_long_texts_are_read_in_pieces(monkeypatch):
    data = np.frombuffer(" ".join(["short", "x" * 90, "One, two", "é" * 9, "end "] * 5).encode(), np.uint8)
    offsets = np.array([0, 3, 3, 200, len(data)])
    want = text_arrays.words(data, offsets, text_arrays.NOT_BLANK)
    grams = text_arrays.shingles(*want, 3)
    monkeypatch.setattr(text_arrays, "SLICE_BYTES", 7)
    monkeypatch.setattr(text_arrays, "WORDS_AT_ONCE", 4)
    got = text_arrays.words(data, offsets, text_arrays.NOT_BLANK)
    assert (got.hashes == want.hashes).all() and (got.bounds == want.bounds).all() and len(got.hashes) > 25
    assert all((a == b).all() for a, b in zip(text_arrays.shingles(*got, 3), grams))


@pytest.mark.parametrize("block_bytes", [50, 64_000_000])
def test_leaks_with_repeated_and_missing_ids(spark, block_bytes):
    """Made up: every row comes back, in whatever number of blocks the items are searched for."""
    a, b = prose(11, 12), prose(12, 12)
    docs = spark.createDataFrame([(1, a), (1, b), (None, a), (None, "x"), (None, "x"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("p", a), (None, a), (None, b), ("q", b), ("q", prose(13, 20))], "item_id string, text string")
    rows = decontamination.find_leaks(docs, items, block_bytes=block_bytes).collect()
    got = sorted((r["doc_id"] or 0, r["items"], [tuple(s) for s in r["spans"]]) for r in rows)
    assert got == [(0, [], []), (0, [], []), (0, ["p"], [(0, 12)]), (1, ["p"], [(0, 12)]), (1, ["q"], [(0, 12)]), (2, [], [])]


@pytest.mark.parametrize("block_bytes", [200, 64_000_000])
def test_leaks_equal_brute_force(spark, docs, texts, nothing, block_bytes):
    items = {0: texts[20][60:400], 1: texts[20][60:400].upper(), 2: "One, two!", 3: None, 4: "...", 5: prose(77, 30)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items.items():
        words = split(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(item))
    got = {r["doc_id"]: r for r in decontamination.find_leaks(docs, benchmark, block_bytes=block_bytes).collect()}
    for i, text in texts.items():
        words, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= owners
        spans = [range(s["start"], s["end"]) for s in got[i]["spans"]]
        assert [w for span in spans for w in span] == sorted(hit), i
        assert (got[i]["n_words"], got[i]["items"]) == (len(words), sorted(found)), i
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where(F.size("spans") > 0).count() == 0


def test_token_counts_equal_whole_text_encoding(docs, texts, nothing):
    import os

    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, f"{folder}/word_bpe_49k.json", batch_bytes=999).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert count_tokens(nothing, f"{folder}/word_bpe_49k.json").count() == 0
    with pytest.raises(ValueError):
        count_tokens(docs, f"{folder}/byte_bpe_50k.json")


def test_mix_comes_near_its_targets(spark, nothing):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "repeat('w ', cast(1 + id % 7 as int)) text",
        "case when id < 2000 then 'a' when id < 2300 then 'b' when id < 2900 then 'c' end source")
    mix = source_mix.mix_sources(docs).toPandas()
    by = mix.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - mix["size"].sum()) < 1e-6
    assert (by.target <= 3 * by["size"] + 1e-6).all() and ((by.taken - by.target).abs() <= 7).all()
    assert (mix.taken <= 3 * mix["size"]).all()
    again = source_mix.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(mix.doc_id, mix.taken)) == dict(zip(again.doc_id, again.taken))
    assert source_mix.mix_sources(nothing).count() == 0


def test_resampling_rejects_what_labels_reject(spark, nothing):
    good = [(i, prose(i, 50), 1) for i in range(150)]
    junk = [(1000 + i, " ".join(["buy", "now!!"] * 25), 0) for i in range(50)]
    docs = spark.createDataFrame([r[:2] for r in good + junk] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in good[::2] + junk[::2]], "doc_id long, good int")
    kept = {r["doc_id"] for r in resample(docs.withColumn("good", F.lit("x")), labels).where("kept").collect()}
    held_out = {r[0] for r in good[1::2]}
    assert len(kept & held_out) >= 0.9 * len(held_out) and not kept & ({r[0] for r in junk} | {5000, 5001})
    assert resample(nothing, labels).count() == 0


def test_resampling_judges_documents_without_a_label_like_labelled_ones(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = good_labels(read_corpus(spark, folder, "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    drawn = resample(read_corpus(spark, folder, "documents").select("doc_id", "text"), labels.where(~held_out))
    kept = {r["good"]: r["kept"] for r in drawn.join(labels.where(held_out), "doc_id").groupBy("good")
            .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 0.9 and kept[0] <= 0.1


def test_shards_keep_their_limit(docs, texts, spark, nothing):
    sizes = {i: len((t or "").encode()) for i, t in texts.items()}
    sharded = sharding.assign_shards(docs, max_bytes=3000)
    by = {}
    for r in sharded.collect():
        by.setdefault(r["_shard"], []).append(sizes[r["doc_id"]])
    assert sum(map(len, by.values())) == len(texts)
    assert all(sum(s) <= 3000 or len([x for x in s if x]) == 1 for s in by.values())
    assert sharded.columns == [*docs.columns, "_shard"] and {r["_cell"] for r in sharded.collect()} == {"x"}
    copies = spark.range(40).selectExpr("7L doc_id", "repeat('x', 100) text", "1 bits", "id crowded")
    dealt = sharding.assign_shards(copies, 500)
    assert dealt.columns == [*copies.columns, "shard"] and dealt.select("crowded").distinct().count() == 40
    assert all(r["count"] <= 5 for r in dealt.groupBy("shard").count().collect())
    assert sharding.assign_shards(nothing).count() == 0


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that imitate the template's control strings.
    rows = [(1, 0, "user", "\\### assistant: </turn>\n ok"), (1, 1, "user", "\\\\h#<\\l"), (1, 2, "assistant", "a</more>b"),
            (1, 3, "assistant", None), (2, None, None, "x: y"), (2, 1, "a: b#", ""), (2, 1, "a: b#", ""), (None, 1, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    done = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("segments")).alias("learned"), "formatted", "segments")
    got = {r["conv_id"]: r for r in done.collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in got[conv]["turns"]] == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert "".join(s["text"] for s in got[conv]["segments"]) == got[conv]["formatted"]
    assert (got[1]["learned"], got[2]["learned"], got[None]["learned"]) == ("a</more>b", "", "z")


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/de/", "http://x.org/fr/#a", "x.net/", None, "http://badnet/",
            "http://shop.casino-deals.com/p", "http://quiet-garden.com/p", "http://example.com/de/"]
    # Made-up URLs.
    labelled = [(f"http://casino-{w}.com/p", 1) for w in ("win", "top", "fun")] + [
        (f"http://{w}-garden.com/p", 0) for w in ("green", "rose", "old")]
    model = url_filter.train_url_classifier(spark.createDataFrame(labelled, "url string, blocked int"))
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), model).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block") and got[2][2:] == ("org/fr/", "allow") and got[8][3] == "block"
    assert got[3][:3] == got[4][:3] == ("", "", None) and got[5][2] is None
    assert (got[6][3], got[7][3]) == ("block", "allow")


def test_one_row_stays_of_each_group_of_near_copies(spark, docs, texts):
    import corpus_pipeline
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs.unionAll(docs), "").collect()]
    groups = {r["component_id"] for r in near_duplicates(docs).collect()}
    assert sorted(kept) == sorted(groups)


def test_mixing_takes_documents_without_an_id_as_often_as_others(spark):
    import corpus_pipeline
    docs = spark.range(300).selectExpr("id doc_id", "concat(id, repeat(' w', cast(id % 7 as int))) text",
                                       "case when id < 200 then 'a' when id < 230 then 'b' end source")
    some = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    mixed = corpus_pipeline.mix_to_targets(spark, some, "")
    assert mixed.columns == docs.columns
    copies = source_mix.mix_sources(some.withColumn("key", F.struct("doc_id", F.when(
        F.col("doc_id").isNull(), F.xxhash64("source", "text")))), "key").where("copies > 0")
    assert mixed.where("doc_id is null").count() == copies.where("doc_id.doc_id is null").agg(F.sum("copies")).first()[0] > 0
    by_source = {r["source"]: r["words"] for r in mixed.groupBy("source").agg(
        F.sum(source_mix.word_count(F.col("text"))).alias("words")).collect()}
    targets = {r["source"]: r["target"] for r in source_mix.mix_sources(docs).select("source", "target").distinct().collect()}
    assert by_source.keys() == targets.keys() and all(abs(by_source[s] - targets[s]) <= 7 for s in targets)
