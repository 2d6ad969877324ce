"""Revenue analytics by time period, geography and channel.

Orders are aggregated before window functions are applied, so each window partition has one row per
day or month regardless of a store's or country's order volume. Null revenue is treated as zero.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    hour,
    lead,
    lit,
    median,
    sequence,
    to_date,
    unix_date,
    weekday,
    when,
    year,
)

from tillstar.functions.numbers import safe_divide, sum_money
from tillstar.functions.retail import OFFLINE, WEB
from tillstar.functions.times import month_number, month_start
from tillstar.star import Star, StarSource


def revenue_rollup(spark: SparkSession, source: StarSource) -> DataFrame:
    """Roll up order count, revenue and exact distinct buyers by country, store type and year.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null country or store type.
    """
    rollup_cols = ["store_country", "store_type", "year"]
    lines = Star.open(spark, source).order_lines(
        "sale_time", "location", optional=["store_country", "store_type", "revenue"]
    )
    # Pre-aggregate by buyer, because a rollup duplicates its input for each grouping level.
    buyer_totals = (
        lines.withColumn("year", year("sale_time"))
        .groupBy(*rollup_cols, "user_uuid")
        .agg(count("*").alias("order_rows"), F.sum("revenue").alias("revenue"))
    )
    totals = buyer_totals.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("order_rows").alias("order_rows"),
        sum_money().alias("revenue"),
        count_distinct("user_uuid").alias("customers"),
    )
    return totals.select("depth", *rollup_cols, "order_rows", "revenue", "customers")


def monthly_revenue_growth(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute gap-filled monthly revenue, year-to-date revenue and year-over-year growth for each country."""
    lines = Star.open(spark, source).order_lines(
        "sale_time", "store_country", optional=["revenue"]
    )
    monthly = lines.groupBy(
        "store_country", month_start("sale_time").alias("traded")
    ).agg(sum_money().alias("taken"))

    # Fill gaps by generating zero-revenue rows between each month with orders and the next.
    next_active_month = lead("traded").over(
        Window.partitionBy("store_country").orderBy("traded")
    )
    gap_filled = (
        monthly.withColumn(
            "until", coalesce(add_months(next_active_month, -1), "traded")
        )
        .withColumn(
            "later",
            explode(sequence(lit(0), month_number("until") - month_number("traded"))),
        )
        .select(
            "store_country",
            add_months("traded", "later").alias("month_start"),
            when(col("later") == 0, col("taken")).otherwise(0).alias("revenue"),
        )
    )
    ytd_window = Window.partitionBy("store_country", year("month_start")).orderBy(
        "month_start"
    )
    yoy_window = (
        Window.partitionBy("store_country")
        .orderBy(month_number("month_start"))
        .rangeBetween(-12, -12)
    )
    metrics = gap_filled.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window),
            "previous_year_revenue": F.sum("revenue").over(yoy_window),
        }
    )
    previous = col("previous_year_revenue")
    return metrics.withColumn(
        "growth", when(previous > 0, safe_divide(col("revenue") - previous, previous))
    )


def _daily_revenue(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key, to_date("sale_time").alias("sale_date")).agg(
        sum_money().alias("revenue")
    )


def rolling_store_revenue(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute each store's revenue for days with orders, with trailing totals over 7 and 28 calendar days."""
    lines = Star.open(spark, source).order_lines(
        "sale_time", "location", optional=["revenue"]
    )
    window = Window.partitionBy("store_code").orderBy(unix_date("sale_date"))
    rolling_sums = {
        f"revenue_{days}_days": F.sum("revenue").over(window.rangeBetween(1 - days, 0))
        for days in (7, 28)
    }
    return _daily_revenue(lines, "store_code").withColumns(rolling_sums)


def detect_revenue_anomalies(
    spark: SparkSession, source: StarSource, deviations: float = 5
) -> DataFrame:
    """Detect daily revenue outliers using the median absolute deviation (MAD).

    A day is flagged if its revenue is more than ``deviations`` MADs from the median for its country
    and year. Medians are used because, unlike means, they are robust to the outliers being detected.
    """
    lines = Star.open(spark, source).order_lines(
        "sale_time", "store_country", optional=["revenue"]
    )
    country_year_window = Window.partitionBy("store_country", "year")
    # Doubles represent whole, half and quarter cents exactly, which avoids rounding errors at the threshold.
    daily_stats = (
        _daily_revenue(lines, "store_country")
        .withColumns(
            {"year": year("sale_date"), "cents": (col("revenue") * 100).cast("double")}
        )
        .withColumn("usual", median("cents").over(country_year_window))
        .withColumn("distance", F.abs(col("cents") - col("usual")))
        .withColumn("spread", median("distance").over(country_year_window))
    )
    return daily_stats.filter(
        (col("spread") > 0) & (col("distance") > deviations * col("spread"))
    ).select(
        "store_country",
        "sale_date",
        "revenue",
        (col("usual") / 100).alias("median_revenue"),
        (col("spread") / 100).alias("median_deviation"),
    )


def channel_mix_by_category(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute web revenue, offline revenue and web share by category and year."""
    lines = Star.open(spark, source).order_lines(
        "sale_time", "location", "revenue", optional=["category"]
    )
    web, offline = (
        sum_money(when(col("location") == channel, col("revenue")))
        for channel in (WEB, OFFLINE)
    )
    return lines.groupBy("category", year("sale_time").alias("year")).agg(
        web.alias("web_revenue"),
        offline.alias("offline_revenue"),
        safe_divide(web, web + offline).alias("web_share"),
    )


def peak_trading_hours(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate sale count and revenue by channel, weekday (Monday is 1) and hour."""
    sales = Star.open(spark, source).sales_by("location", revenue=True)
    time_cols = [
        (weekday("sale_time") + 1).alias("weekday"),
        hour("sale_time").alias("hour"),
    ]
    return sales.groupBy("location", *time_cols).agg(
        count("*").alias("sale_count"), sum_money().alias("revenue")
    )
