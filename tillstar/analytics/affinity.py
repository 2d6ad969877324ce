"""Market basket analysis.

A basket is the set of product codes purchased in one sale, excluding return lines. Baskets of all sizes are included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar.functions.numbers import safe_divide
from tillstar.operators.baskets import Baskets
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.pagerank import co_occurrence_pagerank
from tillstar.star import Star, StarSource


def _load_baskets(spark: SparkSession, source: StarSource) -> Baskets:
    purchases = (
        Star.open(spark, source)
        .order_lines("date_uuid", "product_code")
        .filter(col("product_quantity") > 0)
    )
    return Baskets(
        purchases.select(
            col("date_uuid").alias("basket"), col("product_code").alias("item")
        )
    )


def products_bought_together(
    spark: SparkSession, source: StarSource, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrence to that expected if the products were independent.
    """
    baskets = _load_baskets(spark, source)
    pairs = baskets.pairs(min_baskets).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
    lift = safe_divide(col("pair_baskets"), col("baskets_a")) * safe_divide(
        lit(baskets.count), col("baskets_b")
    )
    return pairs.withColumn("lift", lift)


def frequent_product_sets(
    spark: SparkSession,
    source: StarSource,
    min_baskets: int = 3,
    one_in: int = 10_000,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets as candidates for product bundles.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least ``1 / one_in``.
    """
    baskets = _load_baskets(spark, source)
    min_count = max(min_baskets, (baskets.count + one_in - 1) // one_in)
    itemsets = find_frequent_itemsets(baskets, min_count, max_size).withColumnRenamed(
        "items", "product_codes"
    )
    return itemsets.withColumn(
        "support", safe_divide(col("basket_count"), lit(baskets.count))
    )


def product_affinity_rank(
    spark: SparkSession, source: StarSource, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's PageRank and degree in the co-purchase graph."""
    ranks = co_occurrence_pagerank(_load_baskets(spark, source), iterations, damping)
    return ranks.withColumnRenamed("item", "product_code")
