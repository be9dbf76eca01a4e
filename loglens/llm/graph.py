"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, then its smaller ones, to the least node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .filter("a <> b").distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.select("a", F.col("m").alias("b"))
            .union(small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); the component is its smallest node.

    Each pass replaces edges by stars around local minima, which keeps connectivity and
    ends after about the logarithm of the longest path. A node of any degree is handled
    by joins, never as one collected group. Self links and repeated links are allowed.
    """
    ends = F.least("a", "b"), F.greatest("a", "b")
    edges = materialize(edges.select(ends[1].alias("a"), ends[0].alias("b")).filter("a <> b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, edges = now, materialize(_stars(edges))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
