"""Connected components: groups of nodes connected by paths of any length.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than
with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import prevent_broadcast
from jobtide.operators.skew import with_group_totals
from jobtide.session import materialize


def build_group_edges(members: DataFrame, keys: list[str], node_col: str) -> DataFrame:
    """Connect all nodes that share the same keys, using one edge per member instead of per pair."""
    with_min_node = with_group_totals(members, keys, node_col, lowest=F.min(node_col))
    return with_min_node.select(node_col, "lowest")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum node in each node's component. ``edges`` has two columns."""
    roots = find_component_roots(edges).toDF(node_col, output_col)
    return nodes.join(prevent_broadcast(roots), node_col, "left").withColumn(
        output_col, F.ifnull(output_col, node_col)
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the minimum node in its component."""
    endpoints = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    neighbours = with_group_totals(
        adjacency, ["node"], "neighbour", lowest=F.min("neighbour")
    )
    larger = neighbours.filter("neighbour > node")
    return larger.selectExpr(
        "neighbour AS high", "least(node, lowest) AS low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_totals(edges, ["high"], "low", lowest=F.min("low"))
    return neighbours.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
