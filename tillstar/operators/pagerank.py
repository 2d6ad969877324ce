"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
)

from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import HotKeys, join_dimension
from tillstar.workspace import materialize, drop_materialized

EDGES_PER_BLOCK = 2_000_000
LARGEST_IN_BLOCK = 1024
_ITERATIONS_PER_PLAN = 4


def co_occurrence_pagerank(
    baskets: Baskets, iterations: int, damping: float
) -> DataFrame:
    """Return each co-occurring ``item`` with its ``neighbours`` count and PageRank ``score``. Scores sum to 1.

    Item pairs are never generated. Scores propagate from items to baskets, and each item receives
    its baskets' totals minus its own contribution, so an iteration is linear in the number of order
    lines. Baskets are partitioned into blocks, and an item exchanges one value per block regardless
    of how many of its baskets are there. Very large baskets are aggregated separately across tasks.
    """
    connected_items = baskets.items.filter(col("partners") > 0)
    nodes = materialize(
        connected_items.select(
            "item", "partners", monotonically_increasing_id().alias("node")
        )
    )
    members = join_dimension(
        baskets.members.filter(col("size") > 1), nodes, "item", "inner"
    )
    edges = materialize(
        members.select(
            "basket", "node", (col("size") > LARGEST_IN_BLOCK).alias("large")
        )
    )
    num_blocks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_BLOCK + 1,
    )
    small_baskets = edges.filter(~col("large")).select(
        "basket", "node", pmod(F.hash("basket"), num_blocks).alias("block")
    )
    large_baskets = edges.filter("large").drop("large")
    has_large_baskets = not large_baskets.isEmpty()
    hot_keys = HotKeys(large_baskets, "basket", ["node"])
    node_blocks = small_baskets.groupBy("node").agg(
        collect_set("block").alias("blocks")
    )
    routing_table = materialize(nodes.drop("item").join(node_blocks, "node", "left"))
    uniform_score = 1 / max(nodes.count(), 1)

    scores = checkpoint = materialize(
        nodes.select("node", lit(uniform_score).alias("score"))
    )
    for iteration in range(1, iterations + 1):
        shares = routing_table.join(scores.hint("shuffle_hash"), "node")
        shares = shares.select(
            "node", "blocks", (col("score") / col("partners")).alias("share")
        )
        with_totals = _sum_shares_in_blocks(small_baskets, shares, num_blocks)
        if has_large_baskets:
            with_totals = with_totals.unionByName(
                _sum_shares_across_tasks(large_baskets, shares, hot_keys)
            )
        incoming = F.sum(col("total") - col("share"))
        scores = with_totals.groupBy("node").agg(
            ((1 - damping) * uniform_score + damping * incoming).alias("score")
        )
        # Large baskets reference the scores again, so the plan would grow exponentially unless materialized.
        if (
            has_large_baskets
            or iteration % _ITERATIONS_PER_PLAN == 0
            or iteration == iterations
        ):
            scores = materialize(scores)
            drop_materialized(checkpoint)
            checkpoint = scores
    drop_materialized(edges, routing_table)
    return baskets.neighbour_counts().join(
        nodes.join(scores, "node").select("item", "score"), "item"
    )


def _sum_shares_in_blocks(
    edges: DataFrame, shares: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each edge's ``node`` and ``share``, with the ``total`` of the shares in its basket."""
    replicated = shares.select(
        "node", "share", explode("blocks").alias("block")
    ).repartitionById(num_blocks, "block")
    joined = edges.repartitionById(num_blocks, "block").join(
        replicated.hint("shuffle_hash"), ["block", "node"]
    )
    return joined.select(
        "node",
        "share",
        F.sum("share").over(Window.partitionBy("basket", "block")).alias("total"),
    )


def _sum_shares_across_tasks(
    edges: DataFrame, shares: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute the same result as ``_sum_shares_in_blocks`` for baskets too large for a single task."""
    joined = edges.join(shares.select("node", "share"), "node")
    totals = joined.groupBy("basket").agg(F.sum("share").alias("total"))
    return join_dimension(joined, totals, "basket", "inner", hot_keys).select(
        "node", "share", "total"
    )
