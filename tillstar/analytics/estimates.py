"""Approximate aggregations using mergeable sketches, which shuffle fixed-size state instead of all distinct values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    month,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from tillstar.functions.numbers import sum_money
from tillstar.functions.retail import OFFLINE, WEB
from tillstar.star import Star, StarSource

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14

# Buyers are hashed into disjoint shards, so the estimates are additive. Sixteen sketches of 2**13
# entries give a standard error of 0.3% and spread each year's merge across sixteen tasks.
THETA_BITS = 13
THETA_SHARDS = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# At this sketch capacity, a value's count is overestimated by at most 0.03% of the total count.
TRACKED_VALUES = 10_000
MERGE_GROUPS = 64
HOT_KEY_COLUMNS = ["store_code", "product_code", "user_uuid", "card_number"]


def _buyer_key() -> Column:
    """Hash ``user_uuid`` to a numeric key, because sketches ignore empty strings."""
    return xxhash64("user_uuid")


def approx_customers_by_period(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return exact order counts and approximate distinct buyers per country by month, by year and overall.

    Only monthly sketches are built from the orders; they are unioned to roll up to longer periods.
    """
    lines = Star.open(spark, source).order_lines(
        "user_uuid", "sale_time", "store_country"
    )
    months = lines.groupBy(
        "store_country",
        year("sale_time").alias("year"),
        month("sale_time").alias("month"),
    ).agg(
        count("*").alias("order_rows"),
        hll_sketch_agg(_buyer_key(), HLL_BITS).alias("buyers"),
    )
    group_cols = ["store_country", "year", "month"]
    return months.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("order_rows").alias("order_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
    )


def approx_channel_overlap(spark: SparkSession, source: StarSource) -> DataFrame:
    """Estimate the number of distinct buyers per year who purchased on the web, in store and in both channels."""
    lines = Star.open(spark, source).order_lines("user_uuid", "sale_time", "location")
    web_sketch, offline_sketch = (
        theta_sketch_agg(when(col("location") == channel, _buyer_key()), THETA_BITS)
        for channel in (WEB, OFFLINE)
    )
    shard_estimates = lines.groupBy(
        year("sale_time").alias("year"), pmod(_buyer_key(), lit(THETA_SHARDS))
    ).agg(
        theta_sketch_estimate(web_sketch).alias("web"),
        theta_sketch_estimate(offline_sketch).alias("offline"),
        theta_sketch_estimate(theta_intersection(web_sketch, offline_sketch)).alias(
            "both"
        ),
    )
    return shard_estimates.groupBy("year").agg(
        F.sum("web").alias("web_customers"),
        F.sum("offline").alias("offline_customers"),
        least(F.sum("both"), F.sum("web"), F.sum("offline")).alias("both_customers"),
    )


def approx_sale_value_quantiles(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the exact sale count and approximate p50, p90 and p99 sale value for each store type."""
    lines = Star.open(spark, source).order_lines("date_uuid", "store_type", "revenue")
    sales = lines.groupBy("store_type", "date_uuid").agg(sum_money().alias("value"))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return sales.groupBy("store_type").agg(
        count("*").alias("sale_count"),
        *[
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def approx_hot_keys(
    spark: SparkSession, source: StarSource, one_in: int = 200
) -> DataFrame:
    """Find store, product, user and card keys with an estimated share of at least ``1 / one_in`` of non-null values.

    The sketch never undercounts a frequent value, so there are no false negatives. Per-task sketches
    are merged in two stages to avoid sending them all to a single task.
    """
    if one_in > TRACKED_VALUES // 10:
        raise ValueError(
            f"Keys rarer than one in {TRACKED_VALUES // 10} are lost in the sketch's error."
        )
    keys = (
        Star.open(spark, source)
        .orders.unpivot([], HOT_KEY_COLUMNS, "column_name", "key_value")
        .dropna()
    )
    capacity = lit(TRACKED_VALUES)
    sketch = call_function("approx_top_k_accumulate", "key_value", capacity)
    partial_sketches = (
        keys.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
    )
    top_keys = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in))
    estimates = merged.select(
        "column_name",
        inline(top_keys).alias("key_value", "estimated_rows"),
        "total_rows",
    )
    return estimates.filter(col("estimated_rows") * one_in >= col("total_rows"))
