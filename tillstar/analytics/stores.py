"""Store performance metrics and change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillstar.cleaning.rules import cleaner_for
from tillstar.functions.numbers import divide_money, money_or_zero
from tillstar.operators.gaps import compute_gap_statistics
from tillstar.operators.history import build_scd2_history
from tillstar.operators.ordering import with_rank
from tillstar.sources.locations import Location, read_input
from tillstar.sources.store_responses import get_fetched_stores
from tillstar.star import Star, StarSource


def store_productivity(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute each store's revenue per staff member and rank it within its country. Ties share a rank."""
    star = Star.open(spark, source)
    revenue_df = (
        star.order_lines("store_code", "revenue")
        .groupBy("store_code")
        .agg(F.sum("revenue").alias("revenue"))
    )
    stores_df = (
        star.current("dim_store_details", "country_code", "staff_numbers")
        .join(revenue_df, "store_code", "left")
        .withColumns(
            {
                "staff_numbers": col("staff_numbers").cast("int"),
                "revenue": money_or_zero("revenue"),
            }
        )
        .withColumn(
            "revenue_per_staff", divide_money(col("revenue"), col("staff_numbers"))
        )
    )
    return with_rank(stores_df, "revenue_per_staff", ["country_code"], "country_rank")


def sale_gap_by_store(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the sale count and the mean, median and maximum time between sales for each known store."""
    return compute_gap_statistics(
        Star.open(spark, source).sales_by("store_code", "location"), "store_code"
    )


def store_history(spark: SparkSession, source: Location) -> DataFrame:
    """Build an SCD Type 2 history of store type, staff count and locality from all recorded store API pulls.

    If a store is missing from a pull, its current version stays open.
    """
    fetched_df = get_fetched_stores(read_input(spark, source, "store_responses"))
    snapshots_df = cleaner_for("legacy_store_details").clean(
        fetched_df, keep=["received_at", "pull_id", "store_no"]
    )
    return build_scd2_history(
        snapshots_df.filter(isnotnull("store_code")),
        key="store_code",
        values=["store_type", "staff_numbers", "locality"],
        time="received_at",
        ties=["pull_id", "store_no"],
    )
