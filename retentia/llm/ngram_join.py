"""Joining documents whose sets of word shingles overlap by Jaccard similarity.

The join is a sparse product of the document by shingle matrix with itself,
taken column by column. Shingles are ordered from rare to frequent, first by
rough counts and then with the most frequent of the leading ones counted, and only
the leading columns of a document take part: two similar documents must meet
in one of them. Where they meet, both sizes and places bound the overlap that
is still possible, and pairs below the needed overlap are discarded.

The product of the others is taken block by block of shingles, adding up the
overlap. One small block tells most unlike pairs: even if all their remaining
shingles were shared, they could not reach the overlap that their sizes demand.
Only the pairs left go through the other blocks.

To group documents, not all links are needed. Documents with equal sets count
as one. In each column the first document is compared to all others; after
that only documents of different groups are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.components import connected_components
from retentia.llm.frames import broadcast_if_small
from retentia.llm.text_arrays import NOT_BLANK, mix, shingles, text_slices, words
from retentia.session import cut_lineage

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 80
#: Most shingles that are told apart as frequent, beyond the rough counts.
MAX_FREQUENT = 1_000_000
_BUCKET_BITS = 18
_FREQUENT_FROM = 12
_LOW_BITS = np.uint64((1 << 56) - 1)
#: Blocks of shingles whose overlap is counted in turn.
_BLOCKS = 8


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text
    with fewer than ``size`` words, but some, has one shingle of them all. Two
    documents are linked if their sets' Jaccard similarity is at least
    ``similarity`` percent. ``component_id`` is the least id that links lead
    to, the document's own included. Null, empty and blank texts have no
    shingles and no links. Rows that repeat an id and text repeat in the
    result; a null id has a null component.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_a long, set_b long, lead array<long>, block binary"
    leads = lambda order, frequent: texts.mapInArrow(_leading_shingles(order, frequent, similarity, size), schema)
    order = _frequency_order(texts, size)
    sets = cut_lineage(leads(order, _frequent_shingles(leads(order, np.zeros(0, np.uint64)))), "shingle-sets")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                          .agg(F.min("doc_id").alias("first_id")), "shingle-classes")
    firsts = broadcast_if_small(classes.select(F.col("first_id").alias("doc_id")))
    columns = _shared_columns(sets.join(firsts, "doc_id", "left_semi"))

    links = _similar(texts, sets, _pairs_with_first(columns, similarity), similarity, size)
    groups = cut_lineage(connected_components(links), "shingle-groups")
    links = links.unionAll(_similar(texts, sets, _pairs_across(columns, groups, similarity), similarity, size))
    components = connected_components(links).withColumnRenamed("node", "first_id")
    members = classes.join(components, "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.drop("lead", "block").join(members, same_set, "left").select("doc_id", "n_shingles", own.alias("component_id"))


def _may_reach(a: str, b: str, similarity: int) -> Column:
    """Whether two documents that meet in a column can still overlap enough.

    If it is the first column they share, no more shingles can be common than
    either has from there on. The needed overlap follows from both sizes.
    """
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return left * (100 + similarity) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * similarity


def _shared_columns(sets: DataFrame) -> DataFrame:
    """(shingle, doc, n, place) for the leading shingles of at least two documents."""
    entries = sets.select(F.posexplode("lead").alias("place", "shingle"), F.col("doc_id").alias("doc"),
                          F.col("n_shingles").alias("n"))
    shared = cut_lineage(sets.select(F.explode("lead").alias("shingle")).groupBy("shingle")
                         .agg(F.count(F.lit(1)).alias("docs")).where("docs > 1").select("shingle"), "shared-shingles")
    return cut_lineage(entries.join(shared, "shingle", "left_semi"), "shingle-columns")


def _pairs_with_first(columns: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of each column's first document with the others."""
    first = columns.groupBy("shingle").agg(F.min(F.struct("doc", "n", "place")).alias("x"))
    return (columns.alias("y").join(first, "shingle")
            .where((F.col("x.doc") < F.col("y.doc")) & _may_reach("x", "y", similarity))
            .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())


def _pairs_across(columns: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) that meet in a column but stand in different groups."""
    grouped = columns.join(broadcast_if_small(groups.withColumnRenamed("node", "doc")), "doc", "left") \
        .withColumn("component", F.coalesce("component", "doc"))
    mixed = cut_lineage(grouped.groupBy("shingle")
                        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low < high").select("shingle"), "mixed-shingles")
    open_columns = cut_lineage(grouped.join(broadcast_if_small(mixed), "shingle", "left_semi"), "open-columns")
    return (open_columns.alias("x").join(open_columns.alias("y"), "shingle")
            .where((F.col("x.component") < F.col("y.component")) & _may_reach("x", "y", similarity))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())


def _similar(texts: DataFrame, sets: DataFrame, pairs: DataFrame, similarity: int, size: int) -> DataFrame:
    """The pairs whose sets are similar enough, with the overlap added up over all blocks of shingles."""
    def reaches(overlap: Column) -> Column:
        return overlap * (100 + similarity) >= (F.col("n_a") + F.col("n_b")) * similarity

    pairs = cut_lineage(pairs, "shingle-pairs")
    first_block = sets.select("doc_id", F.col("n_shingles").alias("n"), F.lit(0).alias("number"), "block")
    begun = _overlaps(pairs, first_block).select("*", *[
        (F.col(f"n_{x}") - F.col(f"in_block_{x}")).alias(f"left_{x}") for x in "ab"])
    open_pairs = cut_lineage(begun.where(reaches(F.col("common") + F.least("left_a", "left_b")))
                             .select("a", "b", "n_a", "n_b", F.col("common").alias("begun")).dropDuplicates(["a", "b"]),
                             "shingle-open-pairs")
    wanted = cut_lineage(open_pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "shingle-pair-ids")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n long, number int, block binary"
    blocks = cut_lineage(texts.join(broadcast_if_small(wanted), "doc_id", "left_semi")
                         .mapInArrow(_other_blocks(size), schema), "shingle-blocks")
    # Documents whose rows are repeated count once in each block.
    rest = (_overlaps(open_pairs.select("a", "b"), blocks).groupBy("a", "b", "number").agg(F.max("common").alias("common"))
            .groupBy("a", "b").agg(F.sum("common").alias("rest")))
    return cut_lineage(open_pairs.join(rest, ["a", "b"], "left")
                       .where(reaches(F.col("begun") + F.coalesce("rest", F.lit(0)))).select("a", "b"), "shingle-links")


def _overlaps(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """(a, b, number, n_a, n_b, in_block_a, in_block_b, common) for each pair and block that both have."""
    side = lambda x: blocks.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), "number", F.col("block").alias(f"block_{x}"))
    both = broadcast_if_small(pairs).join(side("a"), "a").join(side("b"), ["b", "number"])
    ids = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "number", "n_a", "n_b", "block_a", "block_b").mapInArrow(
        _count_common, f"a {ids}, b {ids}, number int, n_a long, n_b long, in_block_a long, in_block_b long, common long")


def _slice_shingles(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of a slice of texts, and where each text's begin and end."""
    for _, data, offsets in text_slices(texts):
        found = words(data, offsets, NOT_BLANK)
        grams, document = shingles(found.hashes, found.bounds, size)
        yield grams, np.searchsorted(document, np.arange(len(offsets)))


def _frequency_order(texts: DataFrame, size: int) -> np.ndarray:
    """A byte for each bucket of shingles that grows with their number in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for grams, _ in _slice_shingles(batch.column(0), size):
                total += np.bincount((grams >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    counts = (texts.select("text").mapInArrow(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    order = np.zeros(1 << _BUCKET_BITS, np.uint8)
    order[counts["bucket"]] = np.minimum(4 * np.log2(counts["n"].to_numpy(float)), 254)
    return order


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Sorted low bits of the shingles that lead in many documents, ``MAX_FREQUENT`` at most."""
    counts = cut_lineage(sets.select(F.explode("lead").alias("shingle")).groupBy("shingle")
                         .agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= _FREQUENT_FROM), "frequent-shingles")
    least = _FREQUENT_FROM
    while counts.where(F.col("docs") >= least).count() > MAX_FREQUENT:
        least *= 2
    found = counts.where(F.col("docs") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    return np.unique(found.view(np.uint64) & _LOW_BITS)


def _leading_shingles(order: np.ndarray, frequent: np.ndarray, similarity: int, size: int):
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_a, set_b, leads, blocks = [], [], [], [], []
            for grams, bounds in _slice_shingles(batch.column(1), size):
                # Rare to frequent, then by hash: the same order in every document.
                rank = order[(grams >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
                low = grams & _LOW_BITS
                if len(frequent):
                    rank[frequent[np.searchsorted(frequent, low).clip(max=len(frequent) - 1)] == low] = 255
                keys = (rank << np.uint64(56)) | low
                for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.unique(keys[start:end])
                    sizes.append(len(own))
                    set_a.append(mix(own).sum())
                    set_b.append(mix(own ^ np.uint64(0x5555555555555555)).sum())
                    needed = -(-similarity * len(own) // 100)
                    leads.append(own[:len(own) - needed + 1] if len(own) else own)
                    blocks.append(_block(own, 0))
            if sizes:
                bounds = np.append(0, np.cumsum([len(x) for x in leads])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.array(sizes, np.int64)), _longs(set_a), _longs(set_b),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(leads).view(np.int64))),
                     pa.array(blocks, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "lead", "block"])
    return lead


def _longs(values: list) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _block(grams: np.ndarray, number: int) -> bytes:
    """The low bits of those shingles that belong to a block, in order."""
    low = grams & _LOW_BITS
    return np.sort(low[low % np.uint64(_BLOCKS) == number]).tobytes()


def _other_blocks(size: int):
    """All blocks of each document but the first, which is stored with its leading shingles."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for grams, bounds in _slice_shingles(batch.column(1), size):
                own = [np.unique(grams[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
                ids = batch.column(0).slice(row, len(own))
                row += len(own)
                for number in range(1, _BLOCKS):
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([len(grams) for grams in own], pa.int64()), pa.array([number] * len(own), pa.int32()),
                         pa.array([_block(grams, number) for grams in own], pa.binary())], names=["doc_id", "n", "number", "block"])
    return blocks


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes_a, sizes_b, common = [], [], []
        for a, b in zip(batch.column(5), batch.column(6)):
            one, other = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            sizes_a.append(len(one))
            sizes_b.append(len(other))
            common.append(len(np.intersect1d(one, other, assume_unique=True)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], *(pa.array(column, pa.int64()) for column in (sizes_a, sizes_b, common))],
            names=["a", "b", "number", "n_a", "n_b", "in_block_a", "in_block_b", "common"])
