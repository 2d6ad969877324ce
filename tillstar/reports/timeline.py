"""Time series reports over all sales in global chronological order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tillstar.functions.numbers import safe_divide
from tillstar.functions.times import (
    duration_text,
    mean_micros,
    month_start,
    seconds_between,
)
from tillstar.operators.gaps import aggregate_sale_spans, with_gap_totals
from tillstar.operators.ordering import OrderedRows
from tillstar.star import Star, StarSource


def assemble_timestamp(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return ``sale_time`` from each sale's latest record, or null if its date and time parts are invalid."""
    return Star.open(spark, source).current("dim_date_times", "sale_time")


def previous_event(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each timestamped sale with the previous sale and the gap in seconds. ``date_uuid`` breaks ties."""
    ordered_sales = OrderedRows.of(
        Star.open(spark, source).sale_times(), ["sale_time", "date_uuid"]
    )
    return ordered_sales.with_previous(["date_uuid", "sale_time"]).rows.select(
        "date_uuid",
        "sale_time",
        col("previous.date_uuid").alias("previous_date_uuid"),
        col("previous.sale_time").alias("previous_time"),
        seconds_between(col("previous.sale_time"), col("sale_time")).alias(
            "gap_seconds"
        ),
    )


def _monthly_gaps(star: Star) -> DataFrame:
    return with_gap_totals(
        aggregate_sale_spans(
            star.sale_times(), month_start("sale_time").alias("month_start")
        )
    )


def mean_gap_by_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each month's sale count and mean seconds between sales, including the gap from the previous month."""
    monthly_gaps = _monthly_gaps(Star.open(spark, source))
    mean_gap = safe_divide(col("gap_seconds"), col("gap_count"))
    return monthly_gaps.select(
        "month_start", "sale_count", mean_gap.alias("mean_gap_seconds")
    )


def mean_gap_text_by_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each month's mean time between sales, formatted as in the yearly report."""
    monthly_gaps = _monthly_gaps(Star.open(spark, source))
    mean_gap = mean_micros(col("gap_seconds"), col("gap_count"))
    return monthly_gaps.select(
        "month_start", duration_text(mean_gap).alias("actual_time_taken")
    )


def trading_day_lengths(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each day's sale count, first and last sale timestamps, and the seconds between them."""
    spans = aggregate_sale_spans(
        Star.open(spark, source).sale_times(), to_date("sale_time").alias("sale_date")
    )
    return spans.withColumn(
        "trading_seconds", seconds_between(col("first_sale"), col("last_sale"))
    )
