"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in links (two columns of node ids).

    Neighbours are tied to the smallest node around, first larger ones, then smaller ones,
    until every component is a star around its smallest node. Rounds grow with the
    logarithm of the graph; each is written before the next.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        edges = written(_tie_smaller(_tie_larger(edges)), "links")
    return edges.union(edges.select("component", "component").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum(F.col("component").cast("decimal(38,0)"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are tied to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("component", "node"))
    smallest = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("smallest"))
    return both.filter("component > node").join(smallest, "node").select(F.col("component").alias("node"), F.col("smallest").alias("component")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are tied to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    others = edges.join(smallest, "node").filter("component != smallest").select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    return smallest.select("node", F.col("smallest").alias("component")).union(others).distinct()
