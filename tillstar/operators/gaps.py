"""Compute time gaps between consecutive sales without sorting individual sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tillstar.functions.numbers import safe_divide
from tillstar.functions.times import month_start, seconds_between


def aggregate_sale_spans(sales: DataFrame, period: Column) -> DataFrame:
    """Return the ``sale_count`` and the ``first_sale`` and ``last_sale`` timestamps per calendar period."""
    return sales.groupBy(period).agg(
        count("*").alias("sale_count"),
        F.min("sale_time").alias("first_sale"),
        F.max("sale_time").alias("last_sale"),
    )


def with_gap_totals(spans: DataFrame) -> DataFrame:
    """Add each period's ``gap_count`` and total ``gap_seconds`` to the output of ``aggregate_sale_spans``.

    A gap is attributed to the period of the sale that ends it. Consecutive gaps sum to the time from
    the previous period's last sale to this period's, so the window needs only one row per period.
    """
    previous_sale = lag("last_sale").over(Window.orderBy("last_sale"))
    return spans.withColumns(
        {
            "gap_count": col("sale_count") - previous_sale.isNull().cast("int"),
            "gap_seconds": seconds_between(
                coalesce(previous_sale, "first_sale"), col("last_sale")
            ),
        }
    )


def compute_gap_statistics(sales: DataFrame, key: str) -> DataFrame:
    """Return the ``sale_count`` and the exact mean, median and maximum gap in seconds for each key."""
    histogram = _gap_histogram(sales, key).withColumn(
        "gaps", when(isnotnull("gap"), col("sales"))
    )
    cumulative_window = (
        Window.partitionBy(key).orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("gaps").over(cumulative_window),
            "total": F.sum("gaps").over(Window.partitionBy(key)),
        }
    )
    lower_median = F.min(when(col("reached") * 2 >= col("total"), col("gap")))
    upper_median = F.min(when(col("reached") * 2 > col("total"), col("gap")))
    return cumulative_counts.groupBy(key).agg(
        F.sum("sales").alias("sale_count"),
        safe_divide(F.sum(col("gap") * col("gaps")), F.sum("gaps")).alias(
            "mean_gap_seconds"
        ),
        ((lower_median + upper_median) / 2).alias("median_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
    )


def _gap_histogram(sales: DataFrame, key: str) -> DataFrame:
    """Count each key's ``sales`` by the ``gap`` since the previous sale, which is null for the first sale.

    Window partitions are bounded regardless of key skew. The first window has at most one row per second
    of a month. The second has one row per month plus one per distinct gap (at most 25,200 in ten years).
    """
    sales_per_second = (
        sales.groupBy(key, "sale_time")
        .count()
        .withColumn("month", month_start("sale_time"))
    )
    month_window = Window.partitionBy(key, "month")
    gap_in_month = seconds_between(
        lag("sale_time").over(month_window.orderBy("sale_time")), col("sale_time")
    )
    # Keep each month's first timestamp in its own group until its gap can be computed from the previous month.
    month_bounds = when(isnull("gap"), struct("sale_time", "month_end")).alias(
        "opening"
    )
    gap_counts = (
        sales_per_second.withColumns(
            {"gap": gap_in_month, "month_end": F.max("sale_time").over(month_window)}
        )
        .groupBy(key, "gap", month_bounds)
        .agg(count("*").alias("seconds"), F.sum("count").alias("sales"))
    )
    previous_month_end = lag("opening.month_end").over(
        Window.partitionBy(key).orderBy("opening")
    )
    all_gaps = gap_counts.withColumn(
        "gap",
        coalesce("gap", seconds_between(previous_month_end, col("opening.sale_time"))),
    )
    gap_bin = struct("gap", col("seconds").alias("sales"))
    zero_gap_bin = struct(
        lit(0).alias("gap"), (col("sales") - col("seconds")).alias("sales")
    )
    return all_gaps.select(key, inline(array(gap_bin, zero_gap_bin))).filter(
        col("sales") > 0
    )
