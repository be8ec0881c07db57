"""Global ranks and running totals without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the rows
are range-partitioned on the (total) sort order, numbered inside each range
partition, and shifted by the sizes of the earlier partitions. The offsets
come from one small aggregate (one row per partition) that is broadcast back,
so the work stays spread over all tasks whatever the key distribution: ties on
the leading sort key are split by the unique tie-breaker the caller supplies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.session import cut_lineage

_PART = "_range_part"
_LOCAL = "_local_pos"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    positioned = (ranged
                  .withColumn(_PART, F.spark_partition_id())
                  # monotonically_increasing_id = (partition << 33) + position in partition
                  .withColumn(_LOCAL, F.monotonically_increasing_id()
                              - F.shiftleft(F.col(_PART).cast("long"), 33)))
    # Positions depend on the physical layout, so the partition sizes and the
    # rows must come from one materialisation: a reliable checkpoint in the
    # cluster's checkpoint folder, which also survives executor loss.
    return cut_lineage(positioned)


def _offsets(positioned: DataFrame, sums: dict[str, str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.sum(src).alias(f"_sum_{out}") for out, src in sums.items()]
    per_part = positioned.groupBy(_PART).agg(*aggs)
    # One row per range partition: a single-partition window here is tiny.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PART), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset")]
    for out in sums:
        cols.append(F.coalesce(F.sum(f"_sum_{out}").over(before), F.lit(0)).alias(f"_offset_{out}"))
    return F.broadcast(per_part.select(*cols))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint) = 1..n following ``order``, which must be a total order."""
    positioned = _ranged(df, order, partitions)
    offsets = _offsets(positioned, {})
    return (positioned.join(offsets, _PART)
            .withColumn(name, F.col("_row_offset") + F.col(_LOCAL) + 1)
            .drop(_PART, _LOCAL, "_row_offset"))


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str,
                       rank_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a running sum of ``value`` (rows up to and including this one).

    Also adds a global row number when ``rank_name`` is given.
    """
    positioned = _ranged(df, order, partitions)
    offsets = _offsets(positioned, {name: value})
    local = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    out = (positioned.join(offsets, _PART)
           .withColumn(name, F.col(f"_offset_{name}") + F.sum(value).over(local)))
    if rank_name:
        out = out.withColumn(rank_name, F.col("_row_offset") + F.col(_LOCAL) + 1)
    return out.drop(_PART, _LOCAL, "_row_offset", f"_offset_{name}")
