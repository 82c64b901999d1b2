"""Connected components of a graph of document links, by alternating large-star and small-star.

Each step sends every edge towards the smallest neighbour it knows.  The minima
are reduced before the shuffle, and the joins are plain sort-merge joins over
two tables, which adaptive execution splits for a document with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return staged(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest-neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where("v > u").join(_smallest_neighbour(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = _smallest_neighbour(edges)
    return (edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.withColumnRenamed("m", "v")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(u, v)`` between integer ids: ``(u, component)``, the smallest id that ``u`` reaches.

    Nodes that are the smallest of their component, and nodes without links, have no row.
    """
    edges = staged(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("v", "component")
        before = state
        edges = staged(_small_star(staged(_large_star(edges), "large-star")), "small-star")
