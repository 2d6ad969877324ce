"""Recommend products based on each buyer's category preferences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tillstar.operators.joins import HotKeys, join_dimension, with_group_totals
from tillstar.operators.ordering import OrderedRows
from tillstar.operators.rows import explode_range
from tillstar.star import Star, StarSource
from tillstar.workspace import materialize

# Pseudo-count that smooths each buyer's category preferences towards the global distribution.
PRIOR_PURCHASES = 2


def recommend_products(
    spark: SparkSession, source: StarSource, year: int = 2024, k: int = 5
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each buyer with a purchase before ``year``.

    The ``score`` estimates the probability that the product is the buyer's next purchase: the buyer's
    category share, smoothed towards the global share, times the product's share of that category.

    Buyers are not scored against the whole catalogue. The ranking within a category is the same for
    all buyers, so candidates are the top products overall and in each category they bought from.
    Taking ``k`` plus the number of products already purchased from each ranking gives the exact result.
    """
    order_lines = Star.open(spark, source).order_lines(
        "user_uuid", "sale_time", "category"
    )
    history = order_lines.filter(
        (col("product_quantity") > 0) & (F.year("sale_time") < year)
    )
    purchases = materialize(
        history.select("user_uuid", "category", "product_code").distinct()
    )
    # Count each purchase in two ranking groups (``shelf``): its category and the whole catalogue (null category).
    ranking_groups = array(struct("category"), struct(lit(None).alias("category")))
    shelf_purchases = purchases.withColumn("shelf", explode(ranking_groups))

    preferences = materialize(
        shelf_purchases.groupBy("user_uuid", "shelf").agg(count("*").alias("owned"))
    )
    candidates = _select_top_candidates(
        preferences, _rank_products_by_shelf(shelf_purchases), k
    ).join(purchases, ["user_uuid", "product_code"], "anti")

    category_count = when(isnotnull("shelf.category"), col("owned")).otherwise(0)
    weight = category_count * col("shelf_share") + PRIOR_PURCHASES * col(
        "buyers"
    ) / max(purchases.count(), 1)
    weighted = candidates.groupBy("user_uuid", "product_code").agg(
        F.max(weight).alias("weight")
    )
    rank_window = Window.partitionBy("user_uuid").orderBy(
        desc("weight"), "product_code"
    )
    top_k = weighted.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= k
    )

    buyer_totals = preferences.filter(isnull("shelf.category"))
    score = col("weight") / (col("owned") + PRIOR_PURCHASES)
    return top_k.join(buyer_totals, "user_uuid").select(
        "user_uuid", "position", "product_code", score.alias("score")
    )


def _rank_products_by_shelf(shelf_purchases: DataFrame) -> DataFrame:
    """Rank each shelf's products by ``buyers``, adding ``shelf_share`` and a ``place`` key (shelf, zero-based rank)."""
    products = materialize(
        shelf_purchases.groupBy("shelf", "product_code").agg(count("*").alias("buyers"))
    )
    products = with_group_totals(
        products, "shelf", F.sum("buyers").alias("shelf_buyers")
    )
    ordered = OrderedRows.of(products, [desc("buyers"), "product_code"], ["shelf"])
    return ordered.with_running_totals({"number": lit(1)}).rows.select(
        struct("shelf", (col("number") - 1).alias("rank")).alias("place"),
        "product_code",
        "buyers",
        (col("buyers") / col("shelf_buyers")).alias("shelf_share"),
    )


def _select_top_candidates(
    preferences: DataFrame, ranked_products: DataFrame, k: int
) -> DataFrame:
    """Select the top ``owned + k`` products for each buyer and shelf."""
    buyer_ranks = explode_range(
        preferences.withColumn("depth", col("owned") + k), "depth", "rank"
    )
    buyer_ranks = buyer_ranks.withColumn("place", struct("shelf", "rank"))
    # The join key is skewed because every buyer looks up the top ranks.
    return join_dimension(
        buyer_ranks,
        ranked_products,
        "place",
        "inner",
        HotKeys(buyer_ranks, "place", ["user_uuid"]),
    )
