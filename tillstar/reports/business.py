"""The nine business reports.

Each report accepts a built star schema, a published star schema or the landed tables. Dimensions are
deduplicated by key, keeping the highest ``row_index``. Orders with no match in a required dimension are excluded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, format_string, isnotnull, lit, year

from tillstar.functions.times import duration_text, mean_micros
from tillstar.operators.gaps import aggregate_sale_spans, with_gap_totals
from tillstar.operators.ranking import sort_rows, top_k, with_share_of_total
from tillstar.star import Star, StarSource


def stores_by_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count physical stores (non-null locality) per country, sorted by count descending."""
    stores_df = Star.open(spark, source).current(
        "dim_store_details", "country_code", "locality"
    )
    physical_stores_df = stores_df.filter(isnotnull("locality"))
    counts_df = physical_stores_df.groupBy("country_code").agg(
        count("country_code").alias("total_no_stores")
    )
    return sort_rows(counts_df, "total_no_stores", ["country_code"])


def top_localities(
    spark: SparkSession, source: StarSource, min_stores: int = 10
) -> DataFrame:
    """Return localities with at least ``min_stores`` stores, sorted by store count descending."""
    stores_df = Star.open(spark, source).current("dim_store_details", "locality")
    counts_df = stores_df.groupBy("locality").agg(
        count("locality").alias("total_no_stores")
    )
    return sort_rows(
        counts_df.filter(col("total_no_stores") >= min_stores),
        "total_no_stores",
        ["locality"],
    )


def top_months(spark: SparkSession, source: StarSource, k: int = 6) -> DataFrame:
    """Return the top ``k`` months by revenue across all years, grouped by raw month value."""
    totals_df = _sales_by_date_parts(Star.open(spark, source), month="sale_month")
    return top_k(totals_df, "total_sales", ["month"], k)


def sales_by_channel(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return order line counts and units sold for the web and offline channels, in that order."""
    return channel_totals(Star.open(spark, source)).orderBy(desc("location"))


def revenue_by_store_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue and percentage of total revenue per store type, sorted by revenue descending."""
    sales_df = Star.open(spark, source).product_totals(
        "has_store", "has_product", by=["store_type"]
    )
    totals_df = sales_df.groupBy("store_type").agg(_total_sales())
    return sort_rows(
        with_share_of_total(totals_df, "total_sales", "percentage_total"),
        "total_sales",
        ["store_type"],
    )


def top_year_months(spark: SparkSession, source: StarSource, k: int = 10) -> DataFrame:
    """Return the top ``k`` year-month pairs by revenue, grouped by raw year and month values."""
    totals_df = _sales_by_date_parts(
        Star.open(spark, source), year="sale_year", month="sale_month"
    )
    return top_k(totals_df, "total_sales", ["year", "month"], k)


def staff_by_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return staff headcount per country, including the web store, sorted by headcount descending."""
    stores_df = Star.open(spark, source).current(
        "dim_store_details", "country_code", "staff_numbers"
    )
    totals_df = stores_df.groupBy("country_code").agg(
        F.sum("staff_numbers").alias("total_staff_numbers")
    )
    return sort_rows(
        totals_df.select("total_staff_numbers", "country_code"),
        "total_staff_numbers",
        ["country_code"],
    )


def country_store_revenue(
    spark: SparkSession, source: StarSource, country_code: str = "DE"
) -> DataFrame:
    """Return revenue per store type in the given country, sorted by revenue ascending."""
    sales_df = Star.open(spark, source).product_totals(
        "store_country", "has_product", by=["store_country", "store_type"]
    )
    totals_df = (
        sales_df.filter(col("store_country") == country_code)
        .groupBy("store_type")
        .agg(_total_sales())
    )
    report_df = totals_df.select(
        "total_sales", "store_type", lit(country_code).alias("country_code")
    )
    return sort_rows(report_df, "total_sales", ["store_type"], descending=False)


def sale_gap_by_year(
    spark: SparkSession, source: StarSource, k: int = 5, raw_fraction: bool = False
) -> DataFrame:
    """Return the ``k`` years with the longest mean gap between consecutive sales, with the gap formatted as text."""
    return describe_gaps(slowest_years(spark, source, k), raw_fraction)


def slowest_years(spark: SparkSession, source: StarSource, k: int = 5) -> DataFrame:
    """Return the top ``k`` years by ``mean_gap_micros``. Gaps that cross a year boundary count toward the later year."""
    sales_df = Star.open(spark, source).sale_times()
    mean_gaps_df = with_gap_totals(
        aggregate_sale_spans(sales_df, year("sale_time").alias("year"))
    ).select(
        format_string("%04d", "year").alias("year"),
        mean_micros(col("gap_seconds"), col("gap_count")).alias("mean_gap_micros"),
    )
    return top_k(mean_gaps_df, "mean_gap_micros", ["year"], k)


def describe_gaps(years: DataFrame, raw_fraction: bool = False) -> DataFrame:
    return years.select(
        "year",
        duration_text(col("mean_gap_micros"), raw_fraction).alias("actual_time_taken"),
    )


def channel_totals(star: Star) -> DataFrame:
    """Return the unsorted rows of ``sales_by_channel``."""
    totals_df = (
        star.order_lines("location", optional=["product_lines"])
        .groupBy("location")
        .agg(
            F.sum("product_lines").alias("number_of_sales"),
            F.sum("product_quantity").alias("product_quantity_count"),
        )
    )
    return totals_df.select("number_of_sales", "product_quantity_count", "location")


def _total_sales() -> Column:
    """Sum revenue per group. The result is null, not zero, if all amounts in the group are null."""
    return F.sum("revenue").alias("total_sales")


def _sales_by_date_parts(star: Star, **parts: str) -> DataFrame:
    """Aggregate sales by time dimension columns. ``parts`` maps output names to source columns."""
    sales_df = star.product_totals("has_product", "has_date", by=list(parts.values()))
    group_cols = [col(column).alias(name) for name, column in parts.items()]
    return (
        sales_df.groupBy(*group_cols).agg(_total_sales()).select("total_sales", *parts)
    )
