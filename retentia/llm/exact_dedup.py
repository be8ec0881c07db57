"""Exact duplicates of texts, white space aside.

Every partition builds a counting quotient filter of its texts' fingerprints:
the leading bits (quotient) name a slot, and the slot lists the sorted
remaining bits with their counts. Filters of different partitions merge
without loss by adding the counts of equal remainders. Only fingerprints seen
more than once are looked at again, where texts count as equal if the whole
SHA-256 digest of their bytes agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.frames import broadcast_if_small
from retentia.llm.text_arrays import NOT_BLANK, text_slices
from retentia.session import cut_lineage

QUOTIENT_BITS = 12
_REMAINDER_BITS = 64 - QUOTIENT_BITS


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when nothing but ASCII white space differs; a null text is
    empty, and all empty texts form one group. Of each group the row with the
    most characters stays, then the smallest id. A repeated row is a member of
    its group like any other; rows that share the kept id are all marked kept.
    """
    digests = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_digests, _id_type(docs, id_col) + ", n_chars long, sha binary, fingerprint long"), "text-digests")
    filters = digests.select("fingerprint").mapInArrow(
        _quotient_filter, "quotient int, remainders array<long>, counts array<long>")
    merged = (filters.select("quotient", F.explode(F.arrays_zip("remainders", "counts")).alias("slot"))
              .groupBy("quotient", F.col("slot.remainders").alias("remainder"))
              .agg(F.sum("slot.counts").alias("n")))
    repeated = cut_lineage(merged.where("n > 1").select(
        F.shiftleft(F.col("quotient").cast("long"), _REMAINDER_BITS).bitwiseOR(F.col("remainder")).alias("fingerprint")),
        "repeated-fingerprints")
    groups = (digests.join(broadcast_if_small(repeated), "fingerprint", "left_semi")
              .groupBy("sha")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias("best"))
              .select("sha", "group_size", F.col("best.doc_id").alias("keep_id")))
    groups = broadcast_if_small(cut_lineage(groups, "equal-texts"))
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return (digests.join(groups, "sha", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")))


def _id_type(docs: DataFrame, id_col: str) -> str:
    return f"doc_id {docs.schema[id_col].dataType.simpleString()}"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length in characters and digest of each text without its white space."""
    for batch in batches:
        chars, digests = [], []
        for _, data, offsets in text_slices(batch.column(1)):
            is_char = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            chars.append(np.diff(is_char[offsets]))
            keep = NOT_BLANK[data]
            kept, ends = data[keep].tobytes(), np.append(0, np.cumsum(keep))[offsets].tolist()
            digests += [hashlib.sha256(kept[a:b]).digest() for a, b in zip(ends, ends[1:])]
        if digests:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(chars)), pa.array(digests, pa.binary()),
                 pa.array(np.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], np.int64))],
                names=["doc_id", "n_chars", "sha", "fingerprint"])


def _quotient_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of each batch, a row for each slot in use."""
    for batch in batches:
        values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
        if not len(values):
            continue
        quotients = values >> _REMAINDER_BITS
        slots, starts = np.unique(quotients, return_index=True)
        bounds = pa.array(np.append(starts, len(values)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots.astype(np.int32)),
             pa.ListArray.from_arrays(bounds, pa.array(values & ((1 << _REMAINDER_BITS) - 1))),
             pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int64)))],
            names=["quotient", "remainders", "counts"])
