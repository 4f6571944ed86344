"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.workspace import broadcast_if_few, stored


def _neighbours(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """The smallest neighbour of each node ``a``, the number of nodes, and of those out of place.

    A node is in place if it has one smaller neighbour and no larger one, or only larger ones.
    """
    nodes = stored(edges.groupBy("a").agg(
        F.min("b").alias("least"), F.max(F.when(F.col("b") < F.col("a"), F.col("b"))).alias("below"),
        F.max(F.col("b") > F.col("a")).alias("above")), "neighbours")
    loose = F.col("below").isNotNull() & (F.col("above") | (F.col("below") != F.col("least")))
    return nodes, *nodes.agg(F.count("*"), F.count_if(loose)).first()


def _with_least(edges: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    return edges.join(broadcast_if_few(nodes.select("a", "least"), count), "a")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node each node reaches: (node, component) for all nodes of ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Alternating large-star and
    small-star steps turn every component into a star around its smallest node; the steps grow
    with the logarithm of the graph, and every step is a grouped minimum and a join. No step makes
    more edges than it gets.
    """
    edges = stored(edges.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
                   .distinct(), "edges")
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        nodes, count, loose = _neighbours(both)
        if not loose:
            return nodes.selectExpr("a AS node", "least(a, least) AS component")
        large = stored(_with_least(both, nodes, count).filter("b > a")
                       .selectExpr("b AS a", "least(a, least) AS b"), "large-star")
        nodes, count, _ = _neighbours(large)
        edges = stored(_with_least(large, nodes, count).filter("b <> least")
                       .selectExpr("b AS a", "least AS b")
                       .unionByName(nodes.selectExpr("a", "least AS b")), "small-star")
