"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def row_id(docs: DataFrame, *told_by: str) -> Column:
    """An id of each row that is never null: ``doc_id``, if none is missing.

    Else it is a struct of ``doc_id`` and, for rows without one, a hash of the
    columns ``told_by``. Rows that are alike in these share an id.
    """
    if not docs.where("doc_id is null").limit(1).count():
        return F.col("doc_id")
    return F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64(*told_by)).alias("row_hash"))


def broadcast_if_small(df: DataFrame, entries: str | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting when its size allows it.

    The rows, or the elements of the array column ``entries``, are counted
    first; a larger table is returned as it is, for a shuffled join.
    """
    size = df.agg(F.sum(F.size(entries))).first()[0] or 0 if entries else df.count()
    return F.broadcast(df) if size <= limit else df
