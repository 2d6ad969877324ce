"""Jobs that upsert incremental deliveries into stored tables.

Every stored row carries its lineage, and a deterministic ordering selects the latest row per key.
Merges are therefore idempotent, and deliveries can be applied in any order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tillstar.cleaning.rules import cleaner_for
from tillstar.cleaning.tables import clean_cards, clean_products
from tillstar.functions.times import timestamp_from_parts
from tillstar.operators.latest import get_latest_per_key
from tillstar.operators.rows import union_by_name
from tillstar.sinks.partitioned import KeyedTable
from tillstar.sources.card_pages import LINE_ORDER_COLUMNS, parse_card_page_lines
from tillstar.sources.folder import Folder
from tillstar.sources.locations import FolderPath, Location, open_folder, read_input
from tillstar.sources.product_files import read_csv
from tillstar.sources.sale_time_files import parse_sale_time_files
from tillstar.star import Star

# Landed rows have no delivery time, so any delivered row takes precedence.
DELIVERY_ORDER = ("delivered_at", "file_id", "row_index")


def upsert_products(
    spark: SparkSession, source: Location, target: FolderPath | None = None
) -> DataFrame:
    """Upsert the delivered product files into ``merged_products``, keeping the latest delivery per product.

    The table is initialised from the cleaned landed products. Returns it with each row's source ``file_id``
    and whether the product was ``inserted``, ``replaced`` or ``kept`` relative to the initial load.
    """
    deduplicate = partial(_deduplicate_by_key, key="product_code", order=DELIVERY_ORDER)
    table = KeyedTable(
        open_folder(spark, target, "products"), "merged_products", deduplicate
    )
    if not table.exists():
        initial_df = get_latest_per_key(clean_products(spark, source), ["product_code"])
        table.create(
            initial_df.withColumns(_null_delivery_columns() | {"landed": lit(True)})
        )

    updates_df = cleaner_for("legacy_products").clean(
        read_csv(spark, source), keep=["file_id", "delivered_at"]
    )
    table.merge(updates_df.withColumn("landed", lit(False)), compact=True)
    value_cols = [
        "product_name",
        "product_price",
        "weight",
        "category",
        "ean",
        "date_added",
        "uuid",
        "availability",
    ]
    return table.read().select(
        "product_code", *value_cols, "file_id", _merge_outcome(isnotnull("file_id"))
    )


def upsert_cards(
    spark: SparkSession, source: Location, target: FolderPath | None = None
) -> DataFrame:
    """Upsert cards from delivered pages into ``merged_cards``, keeping the latest confirmation per card.

    The table is initialised from the cleaned landed cards. Date ties are broken in favour of delivered
    rows, then by the latest document, page and line across all runs. Returns the table with whether
    each card was ``inserted``, ``replaced`` or ``kept`` relative to the initial load.
    """
    deduplicate = partial(
        _deduplicate_by_key,
        key="card_number",
        order=["date_payment_confirmed", "printed_at"],
    )
    table = KeyedTable(open_folder(spark, target, "cards"), "merged_cards", deduplicate)
    lines_df = parse_card_page_lines(
        read_input(spark, source, "card_pages")
    ).withColumn("row_index", struct(*LINE_ORDER_COLUMNS))
    updates_df = (
        cleaner_for("legacy_card_details")
        .clean(lines_df)
        .withColumnRenamed("row_index", "printed_at")
    )
    if not table.exists():
        initial_df = get_latest_per_key(
            clean_cards(spark, source), ["card_number"]
        ).drop("row_index")
        table.create(
            union_by_name(initial_df, updates_df.limit(0)).withColumn(
                "landed", lit(True)
            )
        )

    table.merge(updates_df.withColumn("landed", lit(False)), compact=True)
    value_cols = ["expiry_date", "card_provider", "date_payment_confirmed"]
    return table.read().select(
        "card_number", *value_cols, _merge_outcome(isnotnull("printed_at"))
    )


def open_sale_times_table(star: Star, target: Folder) -> KeyedTable:
    """Open ``merged_sale_times``, creating it from the star schema's current sale times if it is missing."""
    table = KeyedTable(target, "merged_sale_times", newest_sale_times)
    if not table.exists():
        initial_df = star.current("dim_date_times", "sale_time")
        table.create(
            initial_df.withColumns(
                _null_delivery_columns() | {"row_index": lit(None).cast("bigint")}
            )
        )
    return table


def parse_delivered_sale_times(files_df: DataFrame) -> DataFrame:
    """Parse sale times from delivered JSON files. An invalid time becomes null but still counts as a correction."""
    cleaned_df = cleaner_for("legacy_dates").clean(
        parse_sale_time_files(files_df), keep=["file_id", "delivered_at"]
    )
    return cleaned_df.select(
        "date_uuid", timestamp_from_parts().alias("sale_time"), *DELIVERY_ORDER
    )


def newest_sale_times(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, ["date_uuid"], [*DELIVERY_ORDER, "sale_time"])


def _null_delivery_columns() -> dict[str, Column]:
    return {
        "file_id": lit(None).cast("bigint"),
        "delivered_at": lit(None).cast("timestamp_ntz"),
    }


def _deduplicate_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the latest row per key by ``order``, breaking ties on the value columns.

    The ``landed`` flag is true if it was set on any row for the key.
    """
    value_cols = [name for name in rows.columns if name not in (key, "landed", *order)]
    latest_df = rows.groupBy(key).agg(
        F.max(struct(*order, *value_cols)).alias("row"), F.max("landed").alias("landed")
    )
    return latest_df.select(key, "row.*", "landed")


def _merge_outcome(is_delivered: Column) -> Column:
    return (
        when(~col("landed"), "inserted")
        .when(is_delivered, "replaced")
        .otherwise("kept")
        .alias("outcome")
    )
