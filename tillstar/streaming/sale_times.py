"""Streaming jobs for sale times that handle late-arriving data and repeated corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, max_by, year
from pyspark.sql.types import StructType

from tillstar.cleaning.rules import cleaner_for
from tillstar.functions.numbers import safe_divide
from tillstar.functions.times import hour_start, timestamp_from_parts
from tillstar.operators.gaps import aggregate_sale_spans, with_gap_totals
from tillstar.operators.rows import create_empty_df, union_by_name
from tillstar.plans.merging import parse_delivered_sale_times, open_sale_times_table
from tillstar.sinks.batched import RunningSummary
from tillstar.sinks.partitioned import PartitionedTable
from tillstar.sources.folder import Folder
from tillstar.sources.locations import FolderPath, open_folder
from tillstar.star import Star
from tillstar.streaming.arrivals import (
    DEFAULT_BATCH_CONFIG,
    MicroBatchConfig,
    read_table_stream,
    first_batch_id,
    run_batches,
    await_any_termination,
)
from tillstar.streaming.revisions import RetractableAggregate
from tillstar.workspace import materialize, drop_materialized

_HOURLY_SALES_SCHEMA = "hour_start timestamp_ntz, sale_count bigint, first_sale timestamp_ntz, last_sale timestamp_ntz, year int"
_YEARLY_SALES_SCHEMA = (
    "year int, sale_count bigint, first_sale timestamp_ntz, last_sale timestamp_ntz"
)


def read_sale_times_stream(landed: Folder, pace: MicroBatchConfig) -> DataFrame:
    """Stream the ``date_uuid``, ``row_index`` and ``sale_time`` (null if invalid) of each cleaned row."""
    cleaned_df = cleaner_for("legacy_dates").clean(
        read_table_stream(landed, "legacy_dates", pace)
    )
    return cleaned_df.select(
        "date_uuid", "row_index", timestamp_from_parts().alias("sale_time")
    )


def stream_merge_sale_times(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Upsert the files arriving in ``date_files`` into ``merged_sale_times`` and return that table.

    The latest delivery takes precedence, so a late-arriving older file never overwrites newer data.
    Each micro-batch only appends its changes, which are merged on read and compacted as they accumulate.
    """
    landed = open_folder(spark, landed)
    target = open_folder(spark, target, "sale-times")
    table = open_sale_times_table(Star.open(spark, landed), target)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(parse_delivered_sale_times(batch_df))

    run_batches(
        read_table_stream(landed, "date_files", pace),
        upsert_batch,
        target,
        "merged_sale_times",
        pace,
    )
    return table.read().select("date_uuid", "sale_time", "file_id")


def stream_hourly_sales(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Update and return ``hourly_sales``: the distinct sale count and first and last sale time per hour.

    No watermark is set, because late rows must not be dropped. State is an aggregate per hour and
    sale, so partial aggregation collapses duplicates before they reach the state store. Only the
    year partitions affected by a micro-batch are rewritten.
    """
    target = open_folder(spark, target, "hours")
    sale_times_df = read_sale_times_stream(open_folder(spark, landed), pace).filter(
        isnotnull("sale_time")
    )
    sales_df = sale_times_df.groupBy(
        hour_start("sale_time").alias("hour_start"), "date_uuid"
    ).agg(
        first_batch_id().alias("first_batch"),
        F.min("sale_time").alias("first_sale"),
        F.max("sale_time").alias("last_sale"),
    )
    table = PartitionedTable(target, "hourly_sales")
    if not table.exists():
        table.create(create_empty_df(spark, StructType.fromDDL(_HOURLY_SALES_SCHEMA)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Count each sale only once per hour; any of its rows can still update the first or last sale time.
        counts_df = batch_df.withColumn(
            "sale_count", (col("first_batch") == batch_id).cast("bigint")
        )
        updates_df = materialize(
            _merge_spans(counts_df, "hour_start").withColumn("year", year("hour_start"))
        )
        if not table.has_applied(step_id := f"batch-{batch_id}"):
            combined_df = table.read_partitions_of(updates_df).unionByName(updates_df)
            table.replace_partitions(
                _merge_spans(combined_df, "hour_start", "year"), step_id
            )
        drop_materialized(updates_df)

    run_batches(sales_df, upsert_batch, target, "hourly_sales", pace, "update")
    return table.read().drop("year")


def stream_sale_gap_by_year(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Update and return ``sale_gaps``: the sale count and mean seconds between sales per year.

    The mean depends only on each year's count and its first and last sale time. Micro-batches update
    these three values incrementally. All years are recomputed only when a batch retracts a year's
    first or last sale.
    """
    target = open_folder(spark, target, "gaps")
    sale_times_df = read_sale_times_stream(open_folder(spark, landed), pace)
    latest_time = max_by("sale_time", "row_index").alias("sale_time")
    current_sales = RetractableAggregate(
        sale_times_df, "date_uuid", [latest_time], target, "current_sale_times"
    )
    yearly_summary = RunningSummary(
        target, "sale_gaps", _YEARLY_SALES_SCHEMA, _compute_mean_gaps
    )

    def update_summary(old: DataFrame, new: DataFrame, batch_id: int) -> None:
        previous_summary_df = yearly_summary.before(batch_id)
        retracted_df = old.join(new, ["date_uuid", "sale_time"], "anti")
        boundary_times_df = previous_summary_df.select(
            explode(array("first_sale", "last_sale")).alias("sale_time")
        )
        if retracted_df.join(boundary_times_df, "sale_time", "semi").isEmpty():
            yearly_summary.write(
                _update_yearly_spans(previous_summary_df, old, new), batch_id
            )
        else:
            yearly_summary.write(
                _compute_yearly_spans(current_sales.all_values()), batch_id
            )

    with current_sales.running(update_summary, pace) as query:
        await_any_termination(query)
    return yearly_summary.read()


def _compute_yearly_spans(sales_df: DataFrame) -> DataFrame:
    return aggregate_sale_spans(
        sales_df.filter(isnotnull("sale_time")), year("sale_time").alias("year")
    )


def _update_yearly_spans(years: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    retractions_df = _compute_yearly_spans(old).select(
        "year", (-col("sale_count")).alias("sale_count")
    )
    return _merge_spans(
        union_by_name(years, retractions_df, _compute_yearly_spans(new)), "year"
    )


def _merge_spans(spans_df: DataFrame, *group_cols: str) -> DataFrame:
    return spans_df.groupBy(*group_cols).agg(
        F.sum("sale_count").alias("sale_count"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


def _compute_mean_gaps(years: DataFrame) -> DataFrame:
    gaps_df = with_gap_totals(years)
    return gaps_df.select(
        "year",
        "sale_count",
        safe_divide(col("gap_seconds"), col("gap_count")).alias("mean_gap_seconds"),
    )
