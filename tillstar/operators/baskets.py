"""Exact item co-occurrence counts for baskets of any size.

Pair enumeration is quadratic in basket size, so each item's largest baskets can be skipped.
Their contribution is recovered with membership lookups for the other item in the pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillstar.operators.joins import (
    HotKeys,
    join_dimension,
    tiled_join,
    with_group_totals,
)
from tillstar.workspace import materialize, drop_materialized

UNLISTED_BASKETS = 2
SMALL_BASKET = 256


class Baskets:
    """Sets of items built from rows of ``basket`` and ``item``, ignoring duplicates.

    ``members`` has one row per ``basket`` (a numeric surrogate key) and ``item``, with the basket's
    ``size``. ``items`` has one row per ``item``, with its number of ``baskets``, their ``largest_size``
    and ``partners``, the number of other items in those baskets, counted once per basket.
    """

    def __init__(self, lines: DataFrame):
        self.count, self.members = _index_baskets(
            lines.select(col("basket").alias("name"), "item")
        )
        metrics = {
            "baskets": count("*"),
            "partners": F.sum(col("size") - 1),
            "largest_size": F.max("size"),
        }
        self.items = materialize(
            self.members.groupBy("item").agg(
                *[metrics[name].alias(name) for name in metrics]
            )
        )

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

        Each row has the support counts of the pair (``pair_baskets``) and its items (``baskets_a``,
        ``baskets_b``). All items rank baskets in the same size order, so skipping each item's two largest
        misses at most a pair's two largest shared baskets. Any pair sharing three is still enumerated.
        """
        num_skipped = min(max(min_baskets - 1, 0), UNLISTED_BASKETS)
        frequent_items = self._with_largest(
            self.items.filter(col("baskets") >= min_baskets), num_skipped
        )
        eligible_members = with_group_totals(
            self._outside_largest(frequent_items), "basket", count("*").alias("listed")
        )
        eligible_members = materialize(eligible_members.filter(col("listed") > 1))

        def build_join_side(alias: str) -> DataFrame:
            return eligible_members.select(
                "basket", "listed", struct("item", "baskets", "largest").alias(alias)
            )

        basket_pairs = tiled_join(
            build_join_side("a"), build_join_side("b"), ["basket"], "listed", "listed"
        ).filter("a.item < b.item")
        candidates = (
            basket_pairs.groupBy("a", "b")
            .count()
            .filter(col("count") + num_skipped >= min_baskets)
        )

        # Each candidate emits a null-key row for its partial count, plus a lookup of the other item per skipped basket.
        def build_lookup_keys(baskets: Column, item_col: str) -> Column:
            return transform(
                baskets,
                lambda basket: struct(
                    basket.alias("basket"), col(item_col).alias("item")
                ),
            )

        keys_b = build_lookup_keys(col("a.largest"), "b.item")
        keys_a = build_lookup_keys(array_except("b.largest", "a.largest"), "a.item")
        lookup_key = explode(concat(array(lit(None)), keys_b, keys_a)).alias("member")
        pair_cols = {
            f"{name}_{side}": col(f"{side}.{name}")
            for name in ("item", "baskets")
            for side in "ab"
        }
        lookups = materialize(
            candidates.withColumns(pair_cols).select(*pair_cols, "count", lookup_key)
        )
        matches = join_dimension(lookups, self._memberships(), "member", "semi")
        partial_counts = lookups.filter(isnull("member")).unionByName(
            matches.withColumn("count", lit(1))
        )
        pairs = partial_counts.groupBy(*pair_cols).agg(
            F.sum("count").alias("pair_baskets")
        )
        frequent_pairs = pairs.filter(col("pair_baskets") >= min_baskets)
        return frequent_pairs.select(
            "item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b"
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``neighbours``) of each item that shares a basket.

        Items that appear only in small baskets are counted directly from those baskets' distinct pairs.
        """
        small_basket_members = self.members.filter(col("size").between(2, SMALL_BASKET))
        small_baskets = small_basket_members.groupBy("basket").agg(
            collect_list("item").alias("items")
        )
        pairs = small_baskets.select("items", explode("items").alias("a")).select(
            "a", explode("items").alias("b")
        )
        endpoints = (
            pairs.filter("a < b")
            .distinct()
            .select(explode(array("a", "b")).alias("item"))
        )
        direct_counts = endpoints.groupBy("item").agg(count("*").alias("neighbours"))
        large_basket_items = self.items.filter(col("largest_size") > SMALL_BASKET)
        if large_basket_items.isEmpty():
            return direct_counts
        return direct_counts.join(large_basket_items, "item", "anti").unionByName(
            self._neighbours_by_largest(large_basket_items)
        )

    def _neighbours_by_largest(self, items: DataFrame) -> DataFrame:
        """Count ``neighbours`` for the given items without enumerating pairs in their two largest baskets.

        The count sums the other items in the largest basket, the additional items in the second largest,
        and the additional items in all remaining baskets. The second term is computed once for all items
        that have the same two largest baskets.
        """
        items = self._with_largest(items, UNLISTED_BASKETS)
        largest = get("largest", 0)
        second_largest = get("largest", 1)
        top_two_baskets = materialize(
            items.select("largest", second_largest.alias("basket")).dropna().distinct()
        )
        second_counts = self._newly_met(top_two_baskets, ["largest"], [largest])
        remaining_counts = self._newly_met(
            self._outside_largest(items), ["item", "largest"], [largest, second_largest]
        )
        counts = join_dimension(
            items, second_counts, "largest", "left"
        ).withColumnRenamed("count", "from_second")
        counts = counts.join(remaining_counts.drop("largest"), "item", "left")
        neighbours = (
            col("largest_size") - 1 + zeroifnull("from_second") + zeroifnull("count")
        )
        return counts.select("item", neighbours.alias("neighbours"))

    def _newly_met(
        self,
        group_baskets: DataFrame,
        group_cols: list[str],
        excluded_baskets: list[Column],
    ) -> DataFrame:
        """Count the distinct items across each group's baskets, ignoring items in any of ``excluded_baskets``."""
        groups_per_basket = group_baskets.groupBy("basket").agg(
            count("*").alias("visitors")
        )
        sizes = materialize(
            groups_per_basket.join(
                self.members.groupBy("basket").agg(F.max("size").alias("size")),
                "basket",
            )
        )
        join_sides = (
            group_baskets.select("basket", *group_cols),
            self.members.select("basket", col("item").alias("other")),
        )
        join_sides = [
            join_dimension(side, sizes, "basket", "inner") for side in join_sides
        ]
        candidates = materialize(
            tiled_join(*join_sides, ["basket"], "visitors", "size")
            .select(*group_cols, "other")
            .distinct()
        )
        remaining = candidates
        for basket in excluded_baskets:
            member_key = struct(basket.alias("basket"), col("other").alias("item"))
            hot_keys = HotKeys(
                candidates.withColumn("member", member_key), "member", group_cols
            )
            remaining = join_dimension(
                remaining.withColumn("member", member_key),
                self._memberships(),
                "member",
                "anti",
                hot_keys,
            )
        counts = materialize(remaining.groupBy(*group_cols).count())
        drop_materialized(sizes, candidates)
        return counts

    def _memberships(self) -> DataFrame:
        return self.members.select(struct("basket", "item").alias("member"))

    def _with_largest(self, items: DataFrame, k: int) -> DataFrame:
        """Add each item's top ``k`` baskets by size as ``largest``. Spark applies the limit per task before shuffling."""
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("size"), "basket")
        )
        top_baskets = (
            self.members.withColumn("rank", rank)
            .filter(col("rank") <= max(k, 1))
            .groupBy("item")
        )
        largest = F.slice(
            sort_array(collect_list(struct("rank", "basket")))["basket"], 1, k
        )
        return materialize(
            items.join(top_baskets.agg(largest.alias("largest")), "item")
        )

    def _outside_largest(self, items: DataFrame) -> DataFrame:
        """Return the member rows for ``items``, excluding single-item baskets and each item's ``largest``."""
        members = join_dimension(
            self.members.filter(col("size") > 1), items, "item", "inner"
        )
        return materialize(members.filter(~array_contains("largest", col("basket"))))


def _index_baskets(lines: DataFrame) -> tuple[int, DataFrame]:
    """Return the basket count and the materialized member rows, shuffling ``lines`` only once.

    Very large baskets are salted and aggregated in chunks. Only those keep their ``name``, to merge the chunks on.
    """
    num_salts = HotKeys(lines, "name").salts
    item_sets = lines.groupBy("name", pmod(F.hash("item"), num_salts)).agg(
        collect_set("item").alias("items")
    )
    merge_key = when(num_salts > 1, col("name")).alias("name")
    basket_id = monotonically_increasing_id().alias("basket")
    chunks = materialize(
        item_sets.select(
            merge_key, basket_id, "items", size("items").cast("bigint").alias("size")
        )
    )
    unsalted = chunks.filter(isnull("name"))
    salted = chunks.filter(isnotnull("name"))
    totals = materialize(
        salted.groupBy("name").agg(
            F.min("basket").alias("basket"), F.sum("size").alias("size")
        )
    )
    merged = salted.select("name", "items").join(totals, "name")
    members = materialize(
        unsalted.unionByName(merged).select(
            explode("items").alias("item"), "size", "basket"
        )
    )
    num_baskets = unsalted.select("basket").union(totals.select("basket")).count()
    drop_materialized(chunks, totals)
    return num_baskets, members
