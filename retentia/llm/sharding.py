"""Cutting a corpus into shards under a byte limit, by extendible hashing.

A directory maps the leading bits of a document's hash to its shard. It starts
with as many bits as the corpus needs on average, and only a bucket above the
limit is split on one more bit, until every bucket fits.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.ordering import global_running_sum
from retentia.llm.frames import broadcast_if_small, free_name
from retentia.session import cut_lineage

MAX_SHARD_BYTES = 1 << 26
#: Bits that a bucket can be split on beyond the directory's first size.
SPLIT_BITS = 10


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, the name of each row's shard: its hash bits, then a page number.

    No shard holds more than ``max_bytes`` of UTF-8 text, but for a single
    text above the limit, which gets a shard of its own. Rows that hashing
    cannot part, such as many rows of one id, are dealt to numbered pages in
    order of id and size. Null and empty texts have no bytes and may join any
    shard. If ``docs`` has a column ``shard``, the new one gets underscores in
    front.
    """
    name = free_name(docs, "shard")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    sizes = cut_lineage(docs.select(F.xxhash64(id_col).alias("hash"), size.alias("bytes")), "document-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = max(0, int(log2(max(total / max_bytes, 1))))
    last = min(first + SPLIT_BITS, 62)

    # The directory's finest cells; the bytes of a bucket are those of its cells.
    cells = sizes.groupBy(_prefix("hash", last).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    bucket = lambda bits: F.shiftrightunsigned("cell", last - bits)
    for bits in range(first, last + 1):
        cells = cells.withColumn(f"fits_{bits}", F.sum("bytes").over(
            Window.partitionBy(bucket(first), bucket(bits))) <= max_bytes)
    depth = F.coalesce(*[F.when(F.col(f"fits_{bits}"), F.lit(bits)) for bits in range(first, last + 1)])
    directory = cut_lineage(cells.select("cell", depth.alias("depth")), "shard-directory")
    shard_bits = F.coalesce(*[F.when(F.col("depth") == bits, _bit_string(bucket(bits), bits))
                              for bits in range(first, last + 1)], _bit_string(F.col("cell"), last))
    directory = directory.select("cell", shard_bits.alias("bits"), F.col("depth").isNull().alias("crowded"))

    # Inside a struct, the columns of ``docs`` clash with no name used here.
    placed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), size.alias("bytes"),
                         _prefix(F.xxhash64(id_col), last).alias("cell")).join(broadcast_if_small(directory), "cell", "left")
    named = lambda rows, shard: rows.select("row.*", shard.alias(name))
    if not directory.where("crowded").limit(1).count():
        return named(placed, F.col("bits"))
    return named(placed.where("not crowded"), F.col("bits")).unionByName(
        named(*_dealt_pages(placed.where("crowded"), max_bytes)))


def write_shards(sharded: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write each shard to a folder of its own under the new folder ``path``."""
    sharded.repartition(shard_col).write.partitionBy(shard_col).parquet(path)


def _dealt_pages(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, Column]:
    """Rows of buckets that no further bit could split, and the name of each one's page.

    Texts of up to half the limit share pages that start at every half limit
    of the running total; a longer text has a page of its own.
    """
    half = max_bytes // 2
    dealt = global_running_sum(rows, [F.col("cell"), F.col("id"), F.col("bytes")], "bytes", "upto")
    page = F.when(F.col("bytes") > half, F.concat(F.lit("at"), F.col("upto"))).otherwise(
        F.floor((F.col("upto") - F.col("bytes")) / half).cast("string"))
    return dealt, F.concat_ws("-", "bits", page)


def _prefix(hash_value: Column | str, bits: int) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - bits)


def _bit_string(value: Column, bits: int) -> Column:
    return F.lpad(F.bin(value), bits, "0") if bits else F.lit("all")
