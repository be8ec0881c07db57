"""Finding passages of benchmark texts inside training documents.

Every batch of documents is a shard with an FM-index of its words. All windows
of all benchmark items are searched in it at once, and the places found are
merged into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.fm_index import FMIndex
from retentia.llm.text_arrays import ALPHANUMERIC, Words, text_slices, words
from retentia.session import cut_lineage

WINDOW_WORDS = 10
#: Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 32_000_000
SHARD_BYTES = 4_000_000
#: Windows that are looked up at a time.
WINDOWS_AT_ONCE = 200_000
FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


@dataclass(frozen=True)
class Windows:
    """The words of a block of items, as numbers into ``vocabulary``, where each item's begin, and the items' ids.

    Windows are cut from these when they are looked up, so they take no memory of their own.
    """

    vocabulary: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    names: list[str | None]
    window_words: int

    @property
    def shortest(self) -> int:
        lengths = np.diff(self.bounds)
        return int(lengths[lengths > 0].min(initial=self.window_words))

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(windows of one length, item of each), some at a time."""
        lengths = np.diff(self.bounds)
        for size in np.unique(np.minimum(lengths[lengths > 0], self.window_words)).tolist():
            long_enough = lengths >= size if size == self.window_words else lengths == size
            count = np.where(long_enough, lengths - size + 1, 0)
            item = np.repeat(np.arange(len(lengths), dtype=np.int32), count)
            start = self.bounds[:-1][item] + np.arange(len(item)) - (np.cumsum(count) - count)[item]
            windows = np.lib.stride_tricks.sliding_window_view(self.numbers, size)
            for at in range(0, len(item), WINDOWS_AT_ONCE):
                yield windows[start[at:at + WINDOWS_AT_ONCE]], item[at:at + WINDOWS_AT_ONCE]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, ``spans`` and ``items``.

    ``spans`` are the merged runs of words, as [start, end) word numbers, that
    lie in an occurrence of any window; ``items`` the ids, as sorted strings,
    of the benchmark items with such a window. Words are runs of ASCII letters
    and digits and non-ASCII characters, A-Z lower-cased. A window is
    ``window_words`` words long, or a whole shorter item. Null or wordless
    texts and items have no windows and no spans. An item without an id counts
    for the spans, but cannot be named. The benchmark is searched for in blocks
    of about ``block_bytes``.
    """
    if not 0 < window_words <= FMIndex.MAX_PHRASE:
        raise ValueError(f"windows have 1 to {FMIndex.MAX_PHRASE} words")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}"
    if blocks > 1:
        # Numbered once and stored, so that every block finds the same rows.
        texts = cut_lineage(texts.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text"),
                            "numbered-documents")
        schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {FOUND}"
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found.append(texts.mapInArrow(_searcher(_windows(part, window_words)), schema))
    return found[0] if blocks == 1 else _merged(found).withColumn("doc_id", F.col("doc_id.doc_id"))


def hit_words(spans: Column) -> Column:
    """Number of words that merged spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def _merged(found: list[DataFrame]) -> DataFrame:
    """Results of several blocks as one row per document."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionAll(more)
    rows = rows.groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                      F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))

    def join_span(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return rows.withColumn("spans", F.aggregate("spans", nothing, join_span))


def _windows(items: pa.Table, window_words: int) -> Windows:
    found = [words(data, offsets, ALPHANUMERIC) for _, data, offsets in text_slices(items.column("text"))]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(part.hashes for part in found)])
    vocabulary = np.unique(hashes)
    lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(part.bounds) for part in found)])
    return Windows(vocabulary, (np.searchsorted(vocabulary, hashes) + 1).astype(np.int32), np.append(0, np.cumsum(lengths)),
                   items.column("item_id").to_pylist(), window_words)


def _searcher(windows: Windows):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SHARD_BYTES):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                yield _search_shard(ids, words(data, offsets, ALPHANUMERIC), windows)
    return search


def _search_shard(ids: pa.Array, found: Words, windows: Windows) -> pa.RecordBatch:
    """Index the words of a shard, look up all windows and merge what they cover."""
    n_docs, n_words = len(ids), len(found.hashes)
    document = np.repeat(np.arange(n_docs), np.diff(found.bounds))
    edges = np.zeros(n_words + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(n_docs)]
    tokens, places = _indexed_words(found, document, windows)
    if len(tokens):
        index = FMIndex(tokens)
        for phrases, item in windows.phrases():
            phrase, position = index.search(phrases)
            start = places[position]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + phrases.shape[1], -1)
            hits = np.unique(np.stack([document[start], item[phrase]]), axis=1)
            for doc, which in hits.T.tolist():
                if windows.names[which] is not None:
                    items[doc].add(windows.names[which])
    covered = np.cumsum(edges)[:-1] > 0
    # Word numbers count from the start of the document, and spans end with it.
    new_document = np.append(True, document[1:] != document[:-1])[:n_words]
    starts = np.flatnonzero(covered & (new_document | ~np.append(False, covered[:-1])[:n_words]))
    ends = np.flatnonzero(covered & (np.append(new_document[1:], True)[:n_words] | ~np.append(covered[1:], False)[:n_words])) + 1
    first = found.bounds[document[starts]]
    spans = pa.StructArray.from_arrays([pa.array((starts - first).astype(np.int32)),
                                        pa.array((ends - first).astype(np.int32))], names=["start", "end"])
    bounds = np.searchsorted(document[starts], np.arange(n_docs + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(found.bounds)), pa.ListArray.from_arrays(pa.array(bounds), spans),
         pa.array([sorted(names) for names in items], pa.list_(pa.string()))],
        names=["doc_id", "n_words", "spans", "items"])


def _indexed_words(found: Words, document: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and places of the words to index, with 0 behind each run.

    Words that no benchmark item has cannot be part of a match; runs of known
    words below the shortest window are left out as well.
    """
    if not len(windows.vocabulary) or not len(found.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    number = np.searchsorted(windows.vocabulary, found.hashes).clip(max=len(windows.vocabulary) - 1)
    known = windows.vocabulary[number] == found.hashes
    new_run = np.append(True, ~known[:-1] | (document[1:] != document[:-1]))
    run = np.cumsum(new_run)
    long_enough = known & (np.bincount(run, known)[run] >= windows.shortest)
    places = np.flatnonzero(long_enough)
    if not len(places):
        return np.zeros(0, np.int64), places
    last = np.flatnonzero(np.append(np.diff(run[places]) > 0, True)) + 1
    return np.insert(number[places] + 1, last, 0), np.insert(places, last, 0)
