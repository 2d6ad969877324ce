"""Payment card usage and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, to_date, when

from tillstar.functions.numbers import sum_money
from tillstar.functions.retail import OFFLINE, great_circle_km, last_valid_day
from tillstar.functions.times import seconds_between
from tillstar.operators.joins import join_dimension
from tillstar.operators.ordering import OrderedRows
from tillstar.star import Star, StarSource


def card_usage_by_provider(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate card count, sale count and revenue by provider and card status (valid, expired or unknown)."""
    star = Star.open(spark, source)
    cards = star.current("dim_card_details", "card_provider", "expiry_date").filter(
        isnotnull("card_provider")
    )
    hot_keys = star.hot_keys("card_number", spread_by=["date_uuid"])
    payments = join_dimension(
        star.sales_by("card_number", revenue=True),
        cards,
        "card_number",
        "inner",
        hot_keys,
    )
    is_valid = to_date("sale_time") <= last_valid_day(col("expiry_date"))
    status = when(is_valid, "valid").when(~is_valid, "expired").otherwise("unknown")
    return payments.groupBy("card_provider", status.alias("card_status")).agg(
        count_distinct("card_number").alias("cards"),
        count_distinct("date_uuid").alias("sale_count"),
        sum_money().alias("revenue"),
    )


def card_travel_alerts(
    spark: SparkSession,
    source: StarSource,
    max_seconds: int = 3600,
    min_km: float = 200,
) -> DataFrame:
    """Detect impossible travel between consecutive in-store transactions on the same card.

    A transaction is flagged if it occurs at most ``max_seconds`` after the previous one and more than
    ``min_km`` away. Stores without valid coordinates are excluded.
    """
    store_cols = ["store_code", "latitude", "longitude"]
    transactions = (
        Star.open(spark, source)
        .sales_by("card_number", "location", *store_cols)
        .filter(
            (col("location") == OFFLINE)
            & (F.abs("latitude") <= 90)
            & (F.abs("longitude") <= 180)
        )
    )
    transaction_cols = ["sale_time", "date_uuid", *store_cols]
    ordered = OrderedRows.of(
        transactions.select("card_number", *transaction_cols),
        ["sale_time", "date_uuid", "store_code"],
        ["card_number"],
    )
    previous = col("previous")
    distance = great_circle_km(
        previous["latitude"], previous["longitude"], col("latitude"), col("longitude")
    )
    transaction_pairs = ordered.with_previous(transaction_cols).rows.select(
        "card_number",
        "date_uuid",
        "store_code",
        previous["date_uuid"].alias("previous_date_uuid"),
        previous["store_code"].alias("previous_store_code"),
        seconds_between(previous["sale_time"], col("sale_time")).alias("gap_seconds"),
        distance.alias("distance_km"),
    )
    return transaction_pairs.filter(
        (col("gap_seconds") <= max_seconds) & (col("distance_km") > min_km)
    )
