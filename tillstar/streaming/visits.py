"""Incremental sessionization of customer visits, with support for out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
    zeroifnull,
)

from tillstar.analytics.customers import (
    VISIT_GAP_SECONDS,
    to_visit_spans,
    sessionize_visits,
)
from tillstar.functions.times import month_number
from tillstar.operators.joins import HotKeys, join_dimension
from tillstar.operators.rows import create_empty_df
from tillstar.sinks.partitioned import PartitionedTable
from tillstar.sources.locations import FolderPath, open_folder
from tillstar.streaming.arrivals import (
    DEFAULT_BATCH_CONFIG,
    MicroBatchConfig,
    run_batches,
)
from tillstar.streaming.orders import read_orders_stream, make_batch_star_builder
from tillstar.workspace import materialize, drop_materialized

_SUM_COLUMNS = ["order_rows", "revenue"]
_MULTI_MONTH_PARTITION = -1


def stream_customer_visits(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
    max_pause_seconds: int = VISIT_GAP_SECONDS,
) -> DataFrame:
    """Sessionize orders into the ``visits`` table and return it. Late orders can extend or merge visits.

    Spark's session windows require a watermark, which would drop late orders. Instead, the table is
    partitioned by month, with an extra partition for the few visits that cross a month boundary.
    Each micro-batch reads and rewrites only that partition and the months within ``max_pause_seconds``
    of its orders. Sale times and products are read once per call.
    """
    landed = open_folder(spark, landed)
    target = open_folder(spark, target, "visits")
    build_star = make_batch_star_builder(
        landed, {"dim_products": ["product_price"], "dim_date_times": ["sale_time"]}
    )
    orders_df = read_orders_stream(landed, pace)

    def sessionize_batch(batch_df: DataFrame) -> DataFrame:
        order_lines_df = build_star(batch_df).order_lines(
            "user_uuid", "sale_time", optional=["revenue"]
        )
        spans_df = to_visit_spans(order_lines_df).withColumns(
            {"order_rows": lit(1), "revenue": zeroifnull("revenue")}
        )
        return _with_month(sessionize_visits(spans_df, _SUM_COLUMNS, max_pause_seconds))

    table = PartitionedTable(target, "visits")
    if not table.exists():
        table.create(sessionize_batch(create_empty_df(spark, orders_df.schema)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        step_id = f"batch-{batch_id}"
        if not table.has_applied(step_id):
            new_visits_df = materialize(sessionize_batch(batch_df))
            _merge_new_visits(table, new_visits_df, step_id, max_pause_seconds)
            drop_materialized(new_visits_df)

    run_batches(orders_df, upsert_batch, target, "visits", pace)
    return table.read().drop("month")


def _with_month(visits_df: DataFrame) -> DataFrame:
    start_month = month_number("visit_start")
    end_month = month_number("visit_end")
    return visits_df.withColumn(
        "month",
        when(start_month == end_month, start_month).otherwise(_MULTI_MONTH_PARTITION),
    )


def _merge_new_visits(
    table: PartitionedTable,
    new_visits_df: DataFrame,
    step_id: str,
    max_pause_seconds: int,
) -> None:
    """Rewrite every partition in which ``new_visits_df`` can add, extend or merge visits."""
    session_gap = make_dt_interval(secs=lit(max_pause_seconds))
    month_range = sequence(
        month_number(col("visit_start") - session_gap),
        month_number(col("visit_end") + session_gap),
    )
    months = [
        _MULTI_MONTH_PARTITION,
        *[
            month
            for (month,) in new_visits_df.select(explode(month_range))
            .distinct()
            .collect()
        ],
    ]
    existing_df = table.read().filter(col("month").isin(months))
    customers_df = new_visits_df.select("user_uuid").distinct()
    hot_keys = HotKeys(existing_df, "user_uuid", ["visit_start"])

    spans_df = join_dimension(
        existing_df, customers_df, "user_uuid", "semi", hot_keys
    ).unionByName(new_visits_df)
    merged_df = _with_month(
        sessionize_visits(spans_df, _SUM_COLUMNS, max_pause_seconds)
    )
    non_empty_months = [month for month in months if table.partition_bytes(month)]
    table.replace_partitions(
        join_dimension(
            existing_df, customers_df, "user_uuid", "anti", hot_keys
        ).unionByName(merged_df),
        step_id,
        non_empty_months,
    )
