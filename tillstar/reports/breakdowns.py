"""Supplementary listings and breakdowns that support the business reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstar.functions.numbers import divide_money, safe_divide
from tillstar.functions.retail import WEB_STORE_TYPE
from tillstar.operators.ranking import sort_rows, top_k, with_share_of_total
from tillstar.schemas import DIMENSIONS
from tillstar.star import MATCH_FLAGS, Star, StarSource


def physical_stores_in_country(
    spark: SparkSession, source: StarSource, country_code: str = "DE"
) -> DataFrame:
    """Return the stores in a country, excluding the web store and stores with a null type."""
    stores = Star.open(spark, source).current(
        "dim_store_details", "locality", "store_type", "country_code"
    )
    return stores.filter(
        (col("country_code") == country_code) & (col("store_type") != WEB_STORE_TYPE)
    )


def store_channels(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each store's type and sales channel."""
    return Star.open(spark, source).current(
        "dim_store_details", "store_type", "location"
    )


def price_per_kilogram(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each product's unit price per kilogram and per 100 grams, as shown on shelf labels."""
    products = Star.open(spark, source).current(
        "dim_products", "product_price", "weight"
    )
    unit_prices = products.withColumn(
        "per_kg", safe_divide(col("product_price"), col("weight"))
    )
    return unit_prices.withColumn("per_100g", col("per_kg") / 10)


def products_by_price(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return products sorted by price descending, with null prices first."""
    products = Star.open(spark, source).current(
        "dim_products", "product_name", "product_price"
    )
    return sort_rows(products, "product_price", ["product_code"])


def _matched_orders(
    star: Star, dimensions: list[str], attributes: list[str]
) -> DataFrame:
    """Return orders that match all ``dimensions``, with their join keys and the requested ``attributes``."""
    lines = star.order_lines(
        *[MATCH_FLAGS[name] for name in dimensions], optional=attributes
    )
    return lines.select(
        "row_index",
        *[DIMENSIONS[name].key for name in dimensions],
        "product_quantity",
        *attributes
    )


def dated_orders(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return orders that match the time dimension, with the raw year, month and time period."""
    return _matched_orders(
        Star.open(spark, source),
        ["dim_date_times"],
        ["sale_year", "sale_month", "time_period"],
    )


def priced_orders(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return orders that match the product dimension, with the category and price."""
    return _matched_orders(
        Star.open(spark, source), ["dim_products"], ["category", "product_price"]
    )


def located_orders(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return orders that match the store dimension, with the store type and country."""
    return _matched_orders(
        Star.open(spark, source), ["dim_store_details"], ["store_type", "store_country"]
    )


def reportable_orders(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return orders that match both the store and product dimensions, as used by the store-type reports."""
    attributes = ["store_type", "store_country", "product_price"]
    return _matched_orders(
        Star.open(spark, source), ["dim_store_details", "dim_products"], attributes
    )


def order_counts_by_store(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count the non-null product, user and card keys per store code in the orders table."""
    orders = Star.open(spark, source).orders
    return orders.groupBy("store_code").agg(
        count("product_code").alias("with_product"),
        count("user_uuid").alias("with_user"),
        count("card_number").alias("with_card"),
    )


def units_by_product(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return units sold, net of returns, per product code in the orders table."""
    return (
        Star.open(spark, source)
        .orders.groupBy("product_code")
        .agg(F.sum("product_quantity").alias("units"))
    )


def best_selling_products(
    spark: SparkSession, source: StarSource, k: int = 10
) -> DataFrame:
    """Return the top ``k`` product codes by units sold."""
    return top_k(units_by_product(spark, source).dropna(), "units", ["product_code"], k)


def revenue_by_category(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return total revenue per product category."""
    product_sales = Star.open(spark, source).product_totals("category", by=["category"])
    return product_sales.groupBy("category").agg(F.sum("revenue").alias("total_sales"))


def category_revenue_shares(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each product category's revenue and its percentage of the total."""
    return with_share_of_total(
        revenue_by_category(spark, source), "total_sales", "percentage_total"
    )


def mean_line_value_by_store(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean revenue of priced order lines per store code in the orders table, rounded to the cent."""
    lines = Star.open(spark, source).order_lines("revenue")
    return lines.groupBy("store_code").agg(
        divide_money(F.sum("revenue"), count("*")).alias("mean_line_value")
    )


def category_extremes(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the maximum price, date added and EAN per product category."""
    products = Star.open(spark, source).current(
        "dim_products", "category", "product_price", "date_added", "ean"
    )
    return products.groupBy("category").agg(
        F.max("product_price").alias("highest_price"),
        F.max("date_added").alias("last_added"),
        F.max("ean").alias("highest_ean"),
    )


def sales_by_year_and_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count sales in the time dimension by raw year and month, exposing any formatting variants."""
    sales = Star.open(spark, source).current(
        "dim_date_times", "sale_year", "sale_month"
    )
    return sales.groupBy("sale_year", "sale_month").agg(count("*").alias("sale_count"))


def staff_by_channel(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the store count and staff headcount for the web and offline channels."""
    stores = Star.open(spark, source).current(
        "dim_store_details", "location", "staff_numbers"
    )
    return stores.groupBy("location").agg(
        count("*").alias("stores"), F.sum("staff_numbers").alias("staff")
    )


def regular_buyers(
    spark: SparkSession, source: StarSource, min_lines: int = 10
) -> DataFrame:
    """Return users with at least ``min_lines`` order lines."""
    buyers = (
        Star.open(spark, source)
        .orders.groupBy("user_uuid")
        .agg(count("user_uuid").alias("order_rows"))
    )
    return buyers.filter(col("order_rows") >= min_lines)
