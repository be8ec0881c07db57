"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Both are an
    aggregate and a join, so a node with very many links is no single task's
    work, and the number of steps grows with the logarithm of the graph.
    """
    edges = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _stored(larger)
        smaller = _to_least(edges)
        edges = _stored(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .unionAll(smaller.select("a", F.col("least").alias("b"))))
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))


def _to_least(edges: DataFrame) -> DataFrame:
    """Add to each edge the least of its first node and that node's neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least.select("a", F.least("a", "least").alias("least")), "a")


def _stored(edges: DataFrame) -> DataFrame:
    return cut_lineage(edges.where("a <> b").distinct(), "component-edges")


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
