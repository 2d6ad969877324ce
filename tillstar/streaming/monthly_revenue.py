"""Compute monthly revenue from order and sale-time streams, whose events may arrive arbitrarily far apart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, zeroifnull

from tillstar.functions.numbers import sum_money
from tillstar.functions.times import month_start
from tillstar.operators.rows import union_by_name
from tillstar.sinks.batched import RunningSummary
from tillstar.sources.locations import FolderPath, open_folder
from tillstar.streaming.arrivals import (
    DEFAULT_BATCH_CONFIG,
    MicroBatchConfig,
    running,
    await_any_termination,
)
from tillstar.streaming.orders import read_orders_stream, make_batch_star_builder
from tillstar.streaming.revisions import RetractableAggregate
from tillstar.streaming.sale_times import read_sale_times_stream

_SALES_SCHEMA = "date_uuid string, order_rows bigint, revenue decimal(38,2)"
_MONTHLY_REVENUE_SCHEMA = "month_start date, order_rows bigint, revenue decimal(38,2)"


def stream_monthly_revenue(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Maintain each month's order count and revenue in ``monthly_revenue``, and return that table.

    A stream-stream join cannot retract a match when a sale time is corrected. Instead both streams feed
    one aggregate per sale, which holds order totals until the sale time arrives. For each sale that a
    batch updates, the old values are retracted from the monthly totals and the new values are added.

    Orders are priced in a separate upstream query, because only a batch join can adapt to
    each batch's product skew. The products are read once per call.
    """
    landed = open_folder(spark, landed)
    target = open_folder(spark, target, "revenue")
    build_star = make_batch_star_builder(landed, {"dim_products": ["product_price"]})
    priced_folder = open_folder(spark, f"{target.path}/priced_sales")

    def price_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each table is written atomically and never rewritten, so the downstream query sees each batch exactly once.
        if not priced_folder.has(f"batch-{batch_id}"):
            lines_by_sale = (
                build_star(batch_df)
                .order_lines("date_uuid", optional=["revenue"])
                .groupBy("date_uuid")
            )
            totals = lines_by_sale.agg(
                count("*").alias("order_rows"), sum_money().alias("revenue")
            )
            priced_folder.replace(totals, f"batch-{batch_id}")

    sales_reader = spark.readStream.schema(_SALES_SCHEMA).option(
        "maxBytesPerTrigger", pace.max_bytes
    )
    events = union_by_name(
        sales_reader.parquet(priced_folder.table_path("batch-*")),
        read_sale_times_stream(landed, pace),
    )
    sale_aggs = [
        zeroifnull(F.sum("order_rows")).alias("order_rows"),
        sum_money().alias("revenue"),
        max_by("sale_time", "row_index").alias("sale_time"),
    ]
    summary = RunningSummary(
        target,
        "monthly_revenue",
        _MONTHLY_REVENUE_SCHEMA,
        lambda df: df.filter(col("order_rows") > 0),
    )

    def update_summary(old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        combined_df = union_by_name(
            summary.before(batch_id),
            _compute_revenue_deltas(old_df, -1),
            _compute_revenue_deltas(new_df, 1),
        )
        monthly_aggs = [
            F.sum("order_rows").alias("order_rows"),
            sum_money().alias("revenue"),
        ]
        summary.write(combined_df.groupBy("month_start").agg(*monthly_aggs), batch_id)

    with (
        running(
            read_orders_stream(landed, pace), price_batch, target, "priced_sales", pace
        ) as pricing_query,
        RetractableAggregate(
            events, "date_uuid", sale_aggs, target, "sale_totals"
        ).running(update_summary, pace) as totals_query,
    ):
        await_any_termination(pricing_query, totals_query)
    return summary.read()


def _compute_revenue_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.filter(isnotnull("sale_time")).select(
        month_start("sale_time").alias("month_start"),
        (col("order_rows") * sign).alias("order_rows"),
        (col("revenue") * sign).alias("revenue"),
    )
