"""Connected components of an undirected graph, by repeated joins on its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours, then its smaller ones and itself, to the smallest of them."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").select(F.explode(F.array(
        F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
    return small.select("e.*").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(a, b) links between numbers -> (node, component): each linked node but the smallest, and that smallest one.

    Every round cuts its lineage with a checkpoint and about halves the longest chain, so rounds grow with
    the logarithm of a component's diameter. Links of a node to itself count for nothing.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = _stars(edges).checkpoint()
