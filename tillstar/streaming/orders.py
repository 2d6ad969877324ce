"""Streaming jobs that load, validate and aggregate orders as they arrive in ``legacy_orders``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, pmod

from tillstar.cleaning.rules import cleaner_for
from tillstar.functions.numbers import integer_divide
from tillstar.operators.rows import union_by_name
from tillstar.reports.business import channel_totals
from tillstar.schemas import DIMENSIONS, FACT_TABLE
from tillstar.sinks.batched import (
    BatchPartitionedTable,
    BlockPartitionedTable,
    RunningSummary,
)
from tillstar.sinks.bucketed import BucketedSnapshot
from tillstar.sources.folder import Folder
from tillstar.sources.locations import FolderPath, open_folder
from tillstar.star import PRIMARY_KEY, Star
from tillstar.streaming.arrivals import (
    DEFAULT_BATCH_CONFIG,
    MicroBatchConfig,
    read_table_stream,
    run_batches,
)
from tillstar.workspace import (
    run_in_parallel,
    materialize_with_cleanup,
    drop_materialized,
)

# Block numbers wrap around to cap the number of partition directories when row_index values are sparse.
LABELS_PER_BLOCK = 1 << 22
BLOCKS = 1 << 12

_CHANNEL_TOTALS_SCHEMA = (
    "number_of_sales bigint, product_quantity_count bigint, location string"
)


def read_orders_stream(landed: Folder, pace: MicroBatchConfig) -> DataFrame:
    return cleaner_for("legacy_orders").clean(
        read_table_stream(landed, "legacy_orders", pace)
    )


def make_batch_star_builder(
    landed: Folder, dimension_columns: Mapping[str, Sequence[str]]
) -> Callable[[DataFrame], Star]:
    """Snapshot the given dimension columns and return a function that builds a star from a batch of orders.

    That star has only the dimension rows that the batch references, and detects hot keys within the batch.
    """
    base_star = Star.open(landed.spark, landed)

    def snapshot_dimension(name: str) -> BucketedSnapshot:
        key = DIMENSIONS[name].key
        return BucketedSnapshot(
            base_star.current(name, *dimension_columns[name]).withMetadata(
                key, PRIMARY_KEY
            ),
            key,
        )

    snapshots = run_in_parallel(landed.spark, snapshot_dimension, dimension_columns)
    return lambda batch_df: Star(
        lambda name: (
            batch_df if name == FACT_TABLE else snapshots[name].rows_for(batch_df)
        )
    )


def stream_load_orders(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Append cleaned orders to ``loaded_orders``, deduplicated by ``row_index``, and return that table.

    Duplicates can arrive arbitrarily late, so no watermark can bound them. Instead of keeping every key
    in streaming state, each batch is anti-joined against the table itself. The table is partitioned into
    blocks of ``row_index`` values, and a batch reads only the blocks that its keys fall in.
    """
    target = open_folder(spark, target, "orders")
    block = pmod(integer_divide(col("row_index"), LABELS_PER_BLOCK), lit(BLOCKS))
    orders = read_orders_stream(open_folder(spark, landed), pace).withColumn(
        "block", block
    )
    table = BlockPartitionedTable(target, "loaded_orders", orders.schema)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.earlier_in_blocks_of(batch_df, batch_id)
        table.write(
            batch_df.dropDuplicates(["row_index"]).join(
                existing_df, "row_index", "anti"
            ),
            batch_id,
        )

    run_batches(orders, load_batch, target, table.name, pace)
    return table.read().drop("block", "batch_id")


def stream_orphan_orders(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Append each order to ``accepted_orders`` or, if it has an unmatched foreign key, ``orphan_orders``.

    The dimensions are read once per call. Returns each orphan's ``row_index`` and ``failed_links``.
    """
    landed = open_folder(spark, landed)
    target = open_folder(spark, target, "orphans")
    build_star = make_batch_star_builder(landed, {name: [] for name in DIMENSIONS})
    orders = read_orders_stream(landed, pace)
    accepted_table = BatchPartitionedTable(target, "accepted_orders", orders.schema)
    orphan_table = BatchPartitionedTable(
        target, "orphan_orders", orders.withColumn("failed_links", lit("")).schema
    )

    def check_foreign_keys(batch_df: DataFrame) -> DataFrame:
        valid_df, candidate_star = build_star(batch_df).screened()
        return union_by_name(valid_df, candidate_star.orders_with_failed_links())

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize_with_cleanup(lambda: check_foreign_keys(batch_df))
        accepted_table.write(checked_df.filter(isnull("failed_links")), batch_id)
        orphan_table.write(checked_df.filter(isnotnull("failed_links")), batch_id)
        drop_materialized(checked_df)

    run_batches(orders, route_batch, target, orphan_table.name, pace)
    return orphan_table.read().select("row_index", "failed_links")


def stream_sales_by_channel(
    spark: SparkSession,
    landed: FolderPath,
    target: FolderPath | None = None,
    pace: MicroBatchConfig = DEFAULT_BATCH_CONFIG,
) -> DataFrame:
    """Incrementally maintain the ``sales_by_channel`` report in ``live_sales_by_channel``, and return it.

    Each batch's totals are added to the running totals. The stores are read once per call.
    """
    landed = open_folder(spark, landed)
    target = open_folder(spark, target, "channels")
    build_star = make_batch_star_builder(landed, {"dim_store_details": ["location"]})
    summary = RunningSummary(
        target, "live_sales_by_channel", _CHANNEL_TOTALS_SCHEMA, lambda df: df
    )

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = summary.before(batch_id).unionByName(
            channel_totals(build_star(batch_df))
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("number_of_sales", "product_quantity_count")
        ]
        summary.write(combined_df.groupBy("location").agg(*sums), batch_id)

    run_batches(
        read_orders_stream(landed, pace), update_summary, target, summary.name, pace
    )
    return summary.read().orderBy(desc("location"))
