"""Connected components using alternating large-star and small-star steps, with built-in operations only.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the edge count, and a
chain converges to a star in a logarithmic number of steps. To handle high-degree nodes, the minimum neighbour is
partially aggregated on the map side and joined back with a skew join, so that Spark can split hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from cupel.llm.joins import skew_join_aggregate
from cupel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its minimum node. The minimum nodes themselves are omitted.

    `edges` must have two columns of the same orderable type. Edges are treated as undirected, and duplicates,
    self-loops and edges with a null endpoint are ignored.
    """
    src_col, dst_col = edges.columns
    graph = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("component"),
    )
    graph = materialize(graph.filter("node > component").distinct(), "edges")
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)), "edges")
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("component")).agg(
        F.min("component").alias("least")
    )
    joined = skew_join_aggregate(edges, min_neighbours, "component", "left")
    return joined.select(
        "node", coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("least"))
    src_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    joined = skew_join_aggregate(edges, min_neighbours, "node")
    return joined.select(
        src_node.alias("node"), col("least").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, component, false) AS (node, points)")
    return (
        nodes.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
