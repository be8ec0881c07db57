"""Choosing documents that read like a target corpus, by importance resampling.

Two generative models, of the wanted texts and of the whole corpus, give the
probability of each hashed word and word pair. Their ratio is a document's
importance weight, and a sample without replacement in proportion to the
weights is the top k of log weight plus Gumbel noise.

Both models count the very texts that are weighed. A text's own n-grams would
speak for it if it is labelled good and against it otherwise, so each text is
weighed by models of all others.

A weight is a mean over the whole text, in which a few abusive words vanish.
Words that occur in hardly any but bad documents therefore rule a text out by
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retentia.functions.ordering import global_row_number
from retentia.llm.frames import free_name
from retentia.llm.text_arrays import ALPHANUMERIC, NOT_BLANK, mix, text_slices, words
from retentia.session import cut_lineage

BUCKET_BITS = 16
#: Most labelled documents that the models and the cut-off are fitted to.
MAX_LABELLED = 20_000
#: Weights are those of a document of this many n-grams, so that length alone
#: neither saves nor sinks a text.
STANDARD_LENGTH = 2_000
#: Of the labelled documents with a ruled-out word, at least this share is bad.
BAD_SHARE = 0.95
#: Most likely that documents drawn at random would all be bad, for as many as have the word.
CHANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Counts of each n-gram bucket in the corpus and in its good documents, and what rejects a text.

    ``good_ids`` are the documents counted in ``target``; None means all.
    ``bad_words`` are sorted hashes of the words that rule a text out.
    """

    corpus: np.ndarray
    target: np.ndarray
    good_ids: pa.Array | None
    bad_words: np.ndarray
    cutoff: float = float("-inf")


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit both models and the log weight that best parts good from bad documents.

    ``labels`` holds doc_id and ``good`` (1 or 0); at most ``max_labelled`` of
    them are used, chosen by a hash of the id. The corpus model counts every
    document. Without labels of both kinds all documents with words pass.
    """
    sample = cut_lineage(labels.where("doc_id is not null and good is not null")
                         .groupBy("doc_id").agg(F.max("good").cast("int").alias("good"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "quality-labels")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left") \
        .select("text", F.coalesce("good", F.lit(0)).alias("good"))
    counts = (rows.mapInArrow(_count_ngrams, "bucket int, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = (np.zeros(1 << BUCKET_BITS, np.int64) for _ in range(2))
    corpus[counts["bucket"]] = counts["corpus"]
    target[counts["bucket"]] = counts["target"]
    if not target.any():
        return QualityModel(corpus, corpus, None, np.zeros(0, np.uint64))
    good_ids = sample.where("good = 1").select("doc_id").toArrow().column(0).combine_chunks()
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    model = QualityModel(corpus, target, good_ids, _bad_words(labelled.select("text", "good")))
    weights = (log_weights(labelled.select("good", "doc_id", "text"), model).where("not _ruled_out")
               .select("_log_weight", "good").toPandas())
    return replace(model, cutoff=_best_cutoff(weights["_log_weight"].to_numpy(), weights["good"].to_numpy()))


def log_weights(docs: DataFrame, model: QualityModel, name: str = "_log_weight",
                ruled_out: str = "_ruled_out") -> DataFrame:
    """``docs`` with each text's log importance weight, and whether a word rules it out.

    The weight is null for texts without words. ``docs`` are documents that the model has counted.
    """
    key, last = docs.columns.index("doc_id"), docs.columns.index("text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, row, weights = _are_good(batch.column(key), model), 0, []
            for document, bucket, n in _ngrams(batch.column(last)):
                weights.append(_weights_by_others(document, bucket, good[row:row + n], model))
                row += n
            if weights:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.concatenate(weights), from_pandas=True),
                     pa.array(_with_any(batch.column(last), model.bad_words))],
                    names=[*batch.schema.names, name, ruled_out])

    return docs.mapInArrow(weigh, StructType(list(docs.schema.fields)).add(name, "double").add(ruled_out, "boolean"))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 29, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``, true for those in the sample.

    As many documents are drawn as have a log weight above the cut-off, so the
    labels decide how much stays. Documents without words, null texts
    included, and those with a word that rules them out are never drawn. Rows
    that repeat an id share its noise. New columns whose names are taken get
    underscores in front.
    """
    model = fit_quality(docs, labels, max_labelled)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    gumbel = -F.log(-F.log(uniform))
    weight = free_name(docs, "log_weight")
    ruled_out = free_name(docs, "_ruled_out")
    weighted = log_weights(docs, model, weight, ruled_out)
    key = F.when(~F.col(ruled_out), F.col(weight) + gumbel)
    keys = cut_lineage(log_weights(docs.select("doc_id", "text"), model).where("not _ruled_out")
                       .select("doc_id", F.col("_log_weight").alias("weight"),
                               (F.col("_log_weight") + gumbel).alias("key"))
                       .where("key is not null"), "quality-keys")
    wanted = keys.where(F.col("weight") >= model.cutoff).count()
    least = (global_row_number(keys, [F.col("key").desc(), F.col("doc_id")], "place")
             .where(F.col("place") == wanted).agg(F.min("key")).first()[0])
    drawn = F.coalesce(key >= F.lit(least), F.lit(False)) if least is not None else F.lit(False)
    return weighted.withColumn(free_name(docs, "kept"), drawn).drop(ruled_out)


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(document, bucket) of each word and word pair, slice by slice, and the slice's documents."""
    for _, data, offsets in text_slices(texts):
        hashes, bounds = words(data, offsets, NOT_BLANK)
        n = len(offsets) - 1
        document = np.repeat(np.arange(n), np.diff(bounds))
        inside = document[1:] == document[:-1]
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[inside]
        buckets = np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)
        yield np.concatenate([document, document[1:][inside]]), buckets.astype(np.int64), n


def _are_good(ids: pa.Array, model: QualityModel) -> np.ndarray:
    """Whether each document is counted in the target model."""
    if model.good_ids is None:
        return np.ones(len(ids), bool)
    return pc.is_in(ids, value_set=model.good_ids.cast(ids.type)).to_numpy(zero_copy_only=False)


def _weights_by_others(document: np.ndarray, bucket: np.ndarray, good: np.ndarray, model: QualityModel) -> np.ndarray:
    """Log weight of each text under models from which its own n-grams are taken out."""
    n = len(good)
    pairs = np.sort((document << BUCKET_BITS) | bucket)
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    own = np.diff(np.append(first, len(pairs)))
    document, bucket = pairs[first] >> BUCKET_BITS, pairs[first] & ((1 << BUCKET_BITS) - 1)
    length = np.bincount(document, own, minlength=n)
    # One is added to every bucket, so that n-grams new to a model are only unlikely.
    ratio = np.log((model.target[bucket] - own * good[document] + 1) / (model.corpus[bucket] - own + 1))
    sizes = np.log((model.corpus.sum() - length + len(model.corpus)) / (model.target.sum() - length * good + len(model.target)))
    weights = STANDARD_LENGTH * (np.bincount(document, own * ratio, minlength=n) / length.clip(1) + sizes)
    # Rounded, so that a text weighs the same on every machine.
    return np.where(length > 0, weights.round(6), np.nan)


def _with_any(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """Whether each text has one of the words with the given sorted hashes."""
    found = np.zeros(len(texts), bool)
    if len(wanted):
        for row, data, offsets in text_slices(texts):
            hashes, bounds = words(data, offsets, ALPHANUMERIC)
            hits = np.flatnonzero(wanted[np.searchsorted(wanted, hashes).clip(max=len(wanted) - 1)] == hashes)
            found[row + np.searchsorted(bounds, hits, side="right") - 1] = True
    return found


def _bad_words(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of words that hardly any but bad documents have, by (text, good) rows."""
    n, good = labelled.agg(F.count(F.lit(1)), F.sum("good")).first()
    if not n or good == n:
        return np.zeros(0, np.uint64)
    share = 1 - good / n
    found = (labelled.mapInArrow(_distinct_words, "word long, good int").groupBy("word")
             .agg(F.count(F.lit(1)).alias("documents"), F.sum(1 - F.col("good")).alias("bad"))
             .where((F.col("bad") >= BAD_SHARE * F.col("documents")) & (F.pow(F.lit(share), F.col("bad")) <= CHANCE))
             .select("word").toPandas())
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a text once, with the text's label."""
    for batch in batches:
        good = batch.column(1)
        for row, data, offsets in text_slices(batch.column(0)):
            hashes, bounds = words(data, offsets, ALPHANUMERIC)
            for at, (start, end) in enumerate(zip(bounds[:-1], bounds[1:]), row):
                word = np.unique(hashes[start:end])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(np.full(len(word), good[at].as_py(), np.int32))],
                    names=["word", "good"])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a whole partition, one row for each bucket in use."""
    corpus, target = (np.zeros(1 << BUCKET_BITS, np.int64) for _ in range(2))
    for batch in batches:
        good, row = batch.column(1).to_numpy(zero_copy_only=False) == 1, 0
        for document, bucket, n in _ngrams(batch.column(0)):
            corpus += np.bincount(bucket, minlength=len(corpus))
            target += np.bincount(bucket[good[row:row + n][document]], minlength=len(target))
            row += n
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(corpus[used]), pa.array(target[used])],
                                     names=["bucket", "corpus", "target"])


def _best_cutoff(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that keeps most good and rejects most bad labelled documents."""
    known = ~np.isnan(weights)
    weights, good = weights[known], good[known].astype(bool)
    if not good.any() or good.all():
        return float("-inf")
    order = np.argsort(weights, kind="stable")
    lost, caught = np.cumsum(good[order]) / good.sum(), np.cumsum(~good[order]) / (~good).sum()
    best = int(np.argmax(caught - lost))
    if caught[best] <= lost[best]:
        return float("-inf")
    return float((weights[order][best] + weights[order][min(best + 1, len(order) - 1)]) / 2)
