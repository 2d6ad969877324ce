"""Previews that show the effect of a single cleaning step on a landed table."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.rules import (
    COUNTRY_CODE_FIXES,
    EXPIRY_LENGTH,
    SENTINELS,
    ORDER_COLUMNS_TO_DROP,
    UUID_LENGTH,
)
from tillstar.operators import rows
from tillstar.operators.ordering import with_row_index
from tillstar.sources.locations import Location, read_input
from tillstar.sources.product_files import parse_product_files, read_csv


def _read_with_sentinels_nullified(
    spark: SparkSession, landed: Location, table: str
) -> DataFrame:
    return rows.nullify_sentinels(read_input(spark, landed, table), SENTINELS[table])


def cards_without_placeholders(spark: SparkSession, landed: Location) -> DataFrame:
    """Return cards with the ``NULL`` and ``NULL NULL`` sentinels replaced by null."""
    return _read_with_sentinels_nullified(spark, landed, "legacy_card_details")


def non_empty_cards(spark: SparkSession, landed: Location) -> DataFrame:
    """Return cards with at least one value that is neither null nor a sentinel."""
    return rows.drop_empty_rows(cards_without_placeholders(spark, landed))


def unfused_cards(spark: SparkSession, landed: Location) -> DataFrame:
    """Return cards with the merged field split into card number and expiry date."""
    cards_df = cards_without_placeholders(spark, landed)
    return rows.split_fused_column(
        cards_df, "card_number_expiry_date", "card_number", "expiry_date", EXPIRY_LENGTH
    )


def complete_users(spark: SparkSession, landed: Location) -> DataFrame:
    """Return users with no missing values."""
    return rows.drop_incomplete_rows(
        _read_with_sentinels_nullified(spark, landed, "legacy_users")
    )


def users_with_fixed_countries(spark: SparkSession, landed: Location) -> DataFrame:
    """Return users with misspelt country codes corrected."""
    return rows.recode_values(
        read_input(spark, landed, "legacy_users"), "country_code", COUNTRY_CODE_FIXES
    )


def stores_without_junk(spark: SparkSession, landed: Location) -> DataFrame:
    """Drop corrupt store records, identified by a value in the spurious ``lat`` column."""
    return rows.filter_null_marker(
        _read_with_sentinels_nullified(spark, landed, "legacy_store_details"), "lat"
    )


def stores_with_paired_coordinates(spark: SparkSession, landed: Location) -> DataFrame:
    """Return stores with the ``latitude`` column moved before ``longitude``."""
    stores_df = read_input(spark, landed, "legacy_store_details")
    return rows.move_column(stores_df, "latitude", stores_df.columns.index("longitude"))


def orders_with_full_sale_ids(spark: SparkSession, landed: Location) -> DataFrame:
    """Return orders whose ``date_uuid`` has the length required by the time dimension."""
    return rows.filter_by_length(
        read_input(spark, landed, "legacy_orders"), "date_uuid", UUID_LENGTH
    )


def anonymous_orders(spark: SparkSession, landed: Location) -> DataFrame:
    """Return orders with customer names and spurious columns dropped."""
    return rows.drop_columns(
        read_input(spark, landed, "legacy_orders"),
        ORDER_COLUMNS_TO_DROP,
        must_exist=True,
    )


def all_product_records(spark: SparkSession, landed: Location) -> DataFrame:
    """Union the landed products with the product file records. Landed rows have null file metadata."""
    return rows.union_by_name(
        read_input(spark, landed, "legacy_products"), read_csv(spark, landed)
    )


def renumbered_product_records(spark: SparkSession, landed: Location) -> DataFrame:
    """Reindex the product file records in delivery order, since each file's index restarts at 0."""
    records_df = parse_product_files(read_input(spark, landed, "product_files"))
    renamed_df = records_df.withColumnRenamed("row_index", "label_in_file")
    return with_row_index(renamed_df, ["delivered_at", "file_id", "position"]).drop(
        "position"
    )
