"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has the long columns ``a`` and ``b``. Every round points each
    node's neighbours to the smallest of them, first the larger ones, then the
    smaller ones, so chains shorten by powers and hubs need no all-pairs step.
    Roots themselves have no row; an empty input gives an empty result.
    """
    edges = cut_lineage(_ordered(edges))
    before = _digest(edges)
    while before[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = _digest(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``a`` to its smaller node ``b``."""
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _ordered(both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(smallest.select("a", F.col("m").alias("b"))))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
