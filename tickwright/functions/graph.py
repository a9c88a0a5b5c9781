"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Every vertex of the undirected links (a, b) with the smallest vertex it can reach: (vertex, component).

    Alternates two star steps until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest chain: first every
    larger neighbour of a vertex is linked to the smallest vertex near it, then
    every smaller one. Both steps are joins with a table of one row per vertex,
    so a vertex with very many links can be split between tasks. Each round is
    checkpointed. Self-links only name a vertex; links with a NULL end are left out.
    """
    ends = links.select("a", "b").where("a is not null and b is not null").checkpoint()
    alone = ends.where("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    edges = _oriented(ends.where("a != b")).checkpoint()
    before = _state(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("vertex").agg(F.min("component").alias("component"))


def _oriented(ends: DataFrame) -> DataFrame:
    return ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    larger = both.join(nearest, "a").where("b > a")
    return larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(nearest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(nearest.select("a", F.col("m").alias("b"))).distinct()
