"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs a logarithmic number of iterations even on long chains, and never builds adjacency lists.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cropclimate.sources.scratch import materialize


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour and whether the node is a star root or leaf."""
    return (
        edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
        .groupBy("node")
        .agg(
            F.min("lower").alias("least"),
            expr("count(lower) = 0 OR count(*) = 1 AS is_settled"),
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = nodes.withColumnRenamed("node", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def connected_components(
    links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Compute ``(node, component)`` from edges ``(a, b)``.

    A component's ID is its smallest node. That node and isolated nodes are omitted from the
    result. ``checkpoint`` truncates the lineage after each iteration.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = checkpoint(_small_star(edges))
        nodes = checkpoint(_summarize_nodes(edges))
        if nodes.filter("NOT is_settled").isEmpty():
            return edges.toDF("node", "component")
        edges = _large_star(edges, nodes)
