"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps preserve
connectivity and never increase the edge count, and long paths shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from tillstar.operators.joins import join_dimension, with_group_totals
from tillstar.workspace import materialize, drop_materialized


def build_shared_token_edges(node_tokens: DataFrame) -> DataFrame:
    """Link each ``node`` to the smallest node with the same ``token``, avoiding quadratic all-pairs edges."""
    return with_group_totals(node_tokens, "token", F.min("node").alias("other")).select(
        "node", "other"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected (``node``, ``other``) edges.

    The label is the component's smallest node. That node itself and nodes with only self-loops are omitted.
    """
    directed_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    edges = materialize(directed_edges.distinct())
    while True:
        nodes = materialize(_summarise_neighbourhoods(edges))
        # Converged to a forest of stars once every node with a smaller neighbour has degree 1.
        if nodes.filter(
            (col("smallest") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            drop_materialized(nodes)
            return edges.select("node", col("parent").alias("component"))
        large_star_edges = materialize(_large_star(edges, nodes))
        drop_materialized(edges, nodes)
        edges = materialize(_small_star(large_star_edges))
        drop_materialized(large_star_edges)


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and the ``smallest`` node among itself and its neighbours."""
    endpoints = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("smallest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    parents = nodes.select(col("node").alias("parent"), "smallest")
    edges_with_min = join_dimension(edges, parents, "parent", "inner")
    return edges_with_min.select("node", col("smallest").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    edges_with_min = with_group_totals(edges, "node", F.min("parent").alias("smallest"))
    return edges_with_min.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()
