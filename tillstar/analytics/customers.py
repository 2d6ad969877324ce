"""Customer analytics: RFM scoring, cohort retention, sessionization and cross-border sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    lit,
    to_date,
    trunc,
    when,
)

from tillstar.functions.numbers import safe_divide, sum_money
from tillstar.functions.retail import OFFLINE
from tillstar.functions.times import quarter_number
from tillstar.operators.ordering import count_preceding_rows
from tillstar.operators.sessions import merge_into_sessions
from tillstar.schemas import MONEY_TYPE
from tillstar.star import Star, StarSource
from tillstar.workspace import materialize

AS_OF = date(2025, 1, 1)
VISIT_GAP_SECONDS = 1800
SCORE_LEVELS = 5


def compute_rfm_metrics(star: Star, as_of: date = AS_OF) -> DataFrame:
    """Compute recency (``days_since``), ``sale_count`` and ``revenue`` per known user from sales before ``as_of``."""
    sales = star.sales_by("user_uuid", revenue=True).filter(
        to_date("sale_time") < lit(as_of)
    )
    user_metrics = sales.groupBy("user_uuid").agg(
        datediff(lit(as_of), to_date(F.max("sale_time"))).alias("days_since"),
        count("*").alias("sale_count"),
        sum_money().alias("revenue"),
    )
    return user_metrics.join(star.current("dim_users"), "user_uuid")


def customer_value(
    spark: SparkSession, source: StarSource, as_of: date = AS_OF
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5.

    A score increases by one for each 20% of customers with a strictly worse value, so ties get the
    same score. Exact quintile thresholds are computed first and then applied to each row.
    """
    customers = materialize(compute_rfm_metrics(Star.open(spark, source), as_of))
    metrics = {
        "recency_score": -col("days_since"),
        "frequency_score": col("sale_count"),
        "spend_score": col("revenue"),
    }
    metric_values = customers.select(
        [metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items()]
    )
    ranked = count_preceding_rows(
        metric_values.unpivot([], list(metrics), "score", "merit"), "merit", ["score"]
    )
    customer_count = customers.count()
    threshold_exprs = [
        F.min(when(col("ahead") * SCORE_LEVELS >= level * customer_count, col("merit")))
        for level in range(1, SCORE_LEVELS)
    ]
    thresholds = dict(
        ranked.groupBy("score").agg(array_compact(array(*threshold_exprs))).collect()
    )
    return customers.withColumns(
        {
            name: sum(
                [
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ],
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute purchase retention for each quarterly signup cohort, from the signup quarter onwards."""
    star = Star.open(spark, source)
    users = star.current("dim_users", "join_date").filter(isnotnull("join_date"))
    # Each user's collect_set is bounded by the number of calendar quarters, regardless of order volume.
    activity = (
        star.order_lines("user_uuid", "sale_time")
        .groupBy("user_uuid")
        .agg(collect_set(quarter_number("sale_time")).alias("quarters"))
    )
    # Append a null sentinel quarter for every user, so the null group's count is the cohort size.
    quarters = array_append(coalesce("quarters", array()), None)
    counts = (
        users.join(activity, "user_uuid", "left")
        .withColumn("quarter", explode(quarters))
        .groupBy(
            trunc("join_date", "quarter").alias("cohort_start"),
            (col("quarter") - quarter_number("join_date")).alias("quarters_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohorts = counts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_start"))
    )
    retention = safe_divide(col("active_users"), col("cohort_users"))
    return cohorts.filter(col("quarters_since") >= 0).withColumn("retention", retention)


def customer_visits(
    spark: SparkSession, source: StarSource, max_pause_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each customer's sales across stores. A gap over ``max_pause_seconds`` starts a new visit."""
    sales = (
        Star.open(spark, source)
        .sales_by("user_uuid", revenue=True)
        .withColumn("sale_count", lit(1))
    )
    return sessionize_visits(
        to_visit_spans(sales), ["sale_count", "revenue"], max_pause_seconds
    )


def to_visit_spans(sales: DataFrame) -> DataFrame:
    """Convert each sale to a zero-length visit that starts and ends at ``sale_time``."""
    return sales.withColumns(
        {"visit_start": col("sale_time"), "visit_end": col("sale_time")}
    )


def sessionize_visits(
    spans: DataFrame, sum_cols: list[str], max_pause_seconds: int
) -> DataFrame:
    return merge_into_sessions(
        spans, "user_uuid", "visit_start", "visit_end", sum_cols, max_pause_seconds
    )


def cross_border_sales(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate in-store customer count and revenue by customer country and store country."""
    lines = Star.open(spark, source).order_lines(
        "location", "user_country", "store_country", optional=["revenue"]
    )
    country_pair_totals = (
        lines.filter(col("location") == OFFLINE)
        .groupBy("user_country", "store_country")
        .agg(
            count_distinct("user_uuid").alias("customers"), sum_money().alias("revenue")
        )
    )
    user_country_revenue = F.sum("revenue").over(Window.partitionBy("user_country"))
    return country_pair_totals.withColumn(
        "revenue_share", safe_divide(col("revenue"), user_country_revenue)
    )
