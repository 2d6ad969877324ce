"""Frequent itemset mining with a maximum itemset size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    least,
    sort_array,
    when,
)

from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import HotKeys, join_dimension, tiled_join
from tillstar.operators.rows import union_by_name
from tillstar.workspace import materialize


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` sorted ``items`` whose ``basket_count`` is at least ``min_baskets``.

    Itemsets are extended one item at a time, as in Apriori, and baskets are only searched for candidates
    generated from two frequent itemsets. FP-growth is unsuitable: it has no size limit, so a few large
    overlapping baskets produce exponentially many itemsets. During extension, items are ordered by
    ascending support, so the search starts from the item in the fewest baskets.
    """
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    items = when(a_is_rarer, array("item_a", "item_b")).otherwise(
        array("item_b", "item_a")
    )
    pairs = baskets.pairs(min_baskets).select(
        items.alias("items"), col("pair_baskets").alias("basket_count")
    )
    levels = [materialize(pairs)]
    occurrences = baskets.members.select("basket", "size", array("item").alias("items"))

    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], pairs=levels[0]))
        if candidates.isEmpty():
            break
        if size == 3:
            # Pair counts do not track basket IDs, so find the baskets for pairs that can still be extended.
            prefixes = candidates.select(
                _without_last(col("items")).alias("items"),
                col("items")[1].alias("item"),
            )
            occurrences = _extend_itemsets(
                occurrences, prefixes.distinct(), baskets, size
            )
        occurrences = materialize(
            _extend_itemsets(occurrences, candidates, baskets, size)
        )
        support_counts = occurrences.groupBy("items").agg(
            count("*").alias("basket_count")
        )
        levels.append(
            materialize(support_counts.filter(col("basket_count") >= min_baskets))
        )

    return union_by_name(*levels).withColumn("items", sort_array("items"))


def _extend_itemsets(
    occurrences: DataFrame, candidates: DataFrame, baskets: Baskets, min_size: int
) -> DataFrame:
    """Extend itemsets with candidate items found in the same basket, for baskets of at least ``min_size``."""
    meets_min_size = col("size") >= min_size
    extensions = join_dimension(
        occurrences.filter(meets_min_size),
        candidates,
        "items",
        "inner",
        HotKeys(occurrences, "items"),
    )
    matches = extensions.join(
        baskets.members.filter(meets_min_size), ["basket", "item"], "semi"
    )
    return matches.select(
        "basket", "size", array_append("items", col("item")).alias("items")
    )


def _generate_candidates(frequent_itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair each frequent itemset (``items``) with every candidate ``item`` that could extend it.

    The candidate must form a frequent pair with the itemset's last item and follow it in ascending
    support order. Replacing that last item with the candidate must also give a frequent itemset.
    """
    extensions = pairs.select(
        col("items")[0].alias("last"), col("items")[1].alias("item")
    )
    prefixes = frequent_itemsets.select("items", element_at("items", -1).alias("last"))
    key_counts = union_by_name(prefixes, extensions).groupBy("last")
    key_counts = materialize(
        key_counts.agg(count("items").alias("stems"), count("item").alias("partners"))
    )
    matched_keys = key_counts.filter(least("stems", "partners") > 0)
    join_sides = [
        join_dimension(side, matched_keys, "last", "inner")
        for side in (prefixes, extensions)
    ]
    candidates = tiled_join(*join_sides, ["last"], "stems", "partners")
    subset = array_append(_without_last(col("items")), col("item"))
    frequent_subsets = frequent_itemsets.select(col("items").alias("sibling"))
    return (
        candidates.withColumn("sibling", subset)
        .join(frequent_subsets, "sibling", "semi")
        .select("items", "item")
    )


def _without_last(items: Column) -> Column:
    return F.slice(items, 1, F.size(items) - 1)
