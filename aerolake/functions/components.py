"""Connected components of a graph whose edges do not fit on one machine.

Alternates two steps until no edge changes. The large star hooks every larger neighbour of a node
to the smallest neighbour, the small star does so for the smaller ones. Both keep the graph
connected as it was, and the number of edges never grows by more than the number of nodes. A node's
smallest neighbour is an aggregate with partial sums, so a node with very many edges does no harm.
All joins are merge joins: a broadcast in every round would pile up edges in the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns ``a`` and ``b``) to its smallest reachable node.

    Returns ``node, root``. Edges may repeat, in either direction; nodes without an edge, and edges
    with a NULL end or from a node to itself, are left out.
    """
    stars = durable(_once(edges.where("a <> b")))
    seen = None
    while True:
        count = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(count) == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        seen = tuple(count)
        stars = durable(_small_star(_large_star(stars)))


def _once(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _once(both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hooked = edges.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _once(hooked.union(least))
