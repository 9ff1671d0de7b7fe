"""Connected components of an undirected graph given as a table of edges.

Alternating large-star and small-star steps (Kiveris et al., SoCC 2014): each
step replaces edges by edges to the smallest neighbour, and the graph ends as
stars around the smallest node of each component.  No step holds the
neighbours of a node together, so a node may have any number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.llm.scratch import Scratch


def _towards_smallest(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``edges`` (u, v) joined with the smallest v of each u.

    The minima are written first.  Both sides of the join then come from
    their own shuffle, and Spark can split the rows of a node with many
    edges over several tasks.
    """
    smallest = scratch.write(edges.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    return edges.join(smallest, "u"), smallest


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long).

    The component is its smallest node.  Edges from a node to itself, repeated
    edges and edges with a null end change nothing; an empty table gives an
    empty one.
    """
    current = scratch.write(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    seen = None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = current.union(current.select("v", "u"))
        joined, small_a = _towards_smallest(both, scratch)
        large = scratch.write(
            joined.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct(), "large-star"
        )
        joined, small_b = _towards_smallest(large, scratch)
        stars = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = scratch.write(stars.union(small_b.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        for old in (current, small_a, large, small_b):
            scratch.drop(old)
        current = following
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.union(centres)
