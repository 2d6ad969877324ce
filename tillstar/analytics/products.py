"""Product analytics: sales performance, shipping weight, returns and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    row_number,
    when,
)

from tillstar.cleaning.rules import cleaner_for
from tillstar.functions.numbers import safe_divide, sum_money
from tillstar.functions.retail import weight_class
from tillstar.operators.history import build_scd2_history
from tillstar.operators.joins import as_of_join
from tillstar.operators.latest import get_latest_per_key
from tillstar.operators.ordering import OrderedRows
from tillstar.sources.locations import Location
from tillstar.sources.product_files import read_csv
from tillstar.star import Star, StarSource
from tillstar.workspace import materialize


def top_products_per_category(
    spark: SparkSession, source: StarSource, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue for each country and category."""
    totals = Star.open(spark, source).product_totals(
        "store_country", "revenue", by=["store_country", "category"]
    )
    products = totals.groupBy("store_country", "category", "product_code").agg(
        F.sum("product_quantity").alias("units"), sum_money().alias("revenue")
    )
    # Spark applies the window group limit per task first, so a large category is never shuffled in full.
    rank_window = Window.partitionBy("store_country", "category").orderBy(
        desc("revenue"), "product_code"
    )
    top_products = products.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= k)
    return top_products.select(
        "store_country", "category", "position", "product_code", "units", "revenue"
    )


def product_abc_classes(
    spark: SparkSession, source: StarSource, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue from highest to lowest and assign ABC classes.

    A product is class ``A`` if the cumulative revenue share of higher-ranked products is below
    ``a_percent``, ``B`` if it is below ``b_percent``, and ``C`` otherwise.
    """
    totals = Star.open(spark, source).product_totals("revenue")
    product_revenue = (
        totals.groupBy("product_code")
        .agg(sum_money().alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ordered = OrderedRows.of(product_revenue, [desc("revenue"), "product_code"])
    ranked = ordered.with_running_totals(
        {"position": lit(1), "running_revenue": col("revenue")}
    ).rows

    total = ordered.rows.agg(F.sum("revenue")).scalar()
    preceding = (col("running_revenue") - col("revenue")) * 100
    abc_class = (
        when(preceding < total * a_percent, "A")
        .when(preceding < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_code",
        "position",
        "revenue",
        "running_revenue",
        abc_class.alias("abc_class"),
    )


def shipping_weight_by_class(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate shipped order lines, units and kilograms by channel, year and weight class, excluding returns."""
    lines = (
        Star.open(spark, source)
        .order_lines("sale_time", "location", "weight")
        .filter(col("product_quantity") > 0)
    )
    group_cols = [
        "location",
        F.year("sale_time").alias("year"),
        weight_class(col("weight")).alias("weight_class"),
    ]
    return lines.groupBy(*group_cols).agg(
        count("*").alias("order_rows"),
        F.sum("product_quantity").alias("units"),
        F.sum(col("product_quantity") * col("weight")).alias("total_kg"),
    )


def return_rates(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute units sold, units returned, refund amount and return rate by category, channel and year."""
    lines = Star.open(spark, source).order_lines(
        "sale_time", "location", "category", optional=["revenue"]
    )
    quantity = col("product_quantity")
    units_sold = F.sum(greatest(quantity, lit(0)))
    units_returned = F.sum(greatest(-quantity, lit(0)))
    return lines.groupBy("category", "location", F.year("sale_time").alias("year")).agg(
        units_sold.alias("units_sold"),
        units_returned.alias("units_returned"),
        sum_money(when(quantity < 0, -col("revenue"))).alias("refunded"),
        safe_divide(units_returned, units_sold).alias("return_rate"),
    )


def unsold_products(
    spark: SparkSession, source: StarSource, year: int = 2024
) -> DataFrame:
    """Return available products with no purchases in ``year``, with their last sale time before that year."""
    star = Star.open(spark, source)
    available = star.labelled.current(
        "dim_products", "category", "still_available"
    ).filter("still_available")
    purchases = star.order_lines("sale_time").filter(
        (col("product_quantity") > 0) & (F.year("sale_time") <= year)
    )
    last_sales = purchases.groupBy("product_code").agg(
        F.max("sale_time").alias("last_sold")
    )
    unsold = available.join(last_sales, "product_code", "left").filter(
        ~F.year("last_sold").eqNullSafe(year)
    )
    return unsold.select("product_code", "category", "last_sold")


def product_price_history(spark: SparkSession, source: Location) -> DataFrame:
    """Build an SCD Type 2 price history from the product files. Each product's latest period is open-ended."""
    records = cleaner_for("legacy_products").clean(
        read_csv(spark, source), keep=["file_id", "delivered_at"]
    )
    priced = records.filter(isnotnull("product_price"))
    deduped = get_latest_per_key(
        priced,
        ["product_code", "delivered_at"],
        ["file_id", "row_index", "product_price"],
    )
    history = build_scd2_history(
        deduped, key="product_code", values=["product_price"], time="delivered_at"
    )
    return history.select("product_code", "valid_from", "valid_to", "product_price")


def revenue_at_historic_prices(
    spark: SparkSession, source: StarSource, deliveries: Location | None = None
) -> DataFrame:
    """Compute yearly revenue per category at catalogue prices and at the prices in effect at sale time.

    Sales that predate a product's price history fall back to the catalogue price. Product files
    are read from ``deliveries``, which defaults to ``source``.
    """
    history = product_price_history(spark, deliveries or source).withColumnRenamed(
        "product_price", "delivered_price"
    )
    star = Star.open(spark, source)
    lines = star.order_lines("sale_time", "revenue", optional=["category"])
    priced = as_of_join(
        lines,
        materialize(history),
        "product_code",
        "sale_time",
        star.hot_keys("product_code"),
    )
    historic_price = coalesce("delivered_price", "product_price")
    return priced.groupBy(F.year("sale_time").alias("year"), "category").agg(
        count("*").alias("order_rows"),
        count_if(historic_price != col("product_price")).alias("repriced_rows"),
        sum_money().alias("catalogue_revenue"),
        sum_money(col("product_quantity") * historic_price).alias("historic_revenue"),
    )
