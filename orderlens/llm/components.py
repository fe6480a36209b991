"""Connected components of a link table, computed by joins and aggregates.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") rewire every node towards the smallest
node it can see until each component is a star around its smallest member.
Minima are partial aggregates and the joins are on the node, so adaptive
execution can split a hub that holds a large share of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import free_unused


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has the long columns ``a`` and ``b``, in either order and
    possibly repeated; links of a node with itself and null ends are ignored.
    Returns ``node`` and ``component_id``; nodes without links do not appear.
    """
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    while not _is_star(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
        free_unused(edges.sparkSession)
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return members.union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _is_star(edges: DataFrame) -> bool:
    """True when every node hangs on one node that hangs on none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).union(edges.select("b", F.lit(0)))
    each = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
    return each.where("above > 1 or (above = 1 and least = 0)").isEmpty()
