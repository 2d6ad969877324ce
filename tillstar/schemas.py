"""Declared schemas of the deliveries and landed tables, and the layout of the star."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(12, 2)
MONEY_TYPE = DecimalType(38, 2)


def _build_schema(columns: str, **type_overrides: DataType) -> StructType:
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in columns.split()
        ]
    )


# Raw tables before cleaning, one per source. ``row_index`` is the row's index label in its source.
LANDED_SCHEMAS = {
    "legacy_users": _build_schema(
        "row_index first_name last_name date_of_birth company email_address address country country_code "
        "phone_number join_date user_uuid",
        row_index=LongType(),
    ),
    "legacy_card_details": _build_schema(
        "row_index card_number expiry_date card_provider date_payment_confirmed card_number_expiry_date "
        "unnamed_0",
        row_index=LongType(),
    ),
    "legacy_store_details": _build_schema(
        "row_index address longitude lat locality store_code staff_numbers opening_date store_type latitude "
        "country_code continent",
        row_index=LongType(),
    ),
    "legacy_products": _build_schema(
        "row_index product_name product_price weight category ean date_added uuid availability product_code",
        row_index=LongType(),
    ),
    "legacy_dates": _build_schema(
        "row_index time_of_day sale_month sale_year sale_day time_period date_uuid",
        row_index=LongType(),
    ),
    "legacy_orders": _build_schema(
        "row_index level_0 date_uuid first_name last_name user_uuid card_number store_code product_code "
        "column_1 product_quantity",
        row_index=LongType(),
        level_0=LongType(),
        card_number=LongType(),
        product_quantity=LongType(),
    ),
}

_DELIVERED_FILE_SCHEMA = _build_schema(
    "file_id delivered_at object_key file_text",
    file_id=LongType(),
    delivered_at=TimestampNTZType(),
)

# Unparsed source payloads: one row per page, API call or file.
DELIVERED_SCHEMAS = {
    "card_pages": _build_schema(
        "page_id document_id page_no page_text",
        page_id=LongType(),
        document_id=LongType(),
        page_no=IntegerType(),
    ),
    "store_responses": _build_schema(
        "response_id pull_id received_at endpoint store_no http_status body_text",
        response_id=LongType(),
        pull_id=LongType(),
        received_at=TimestampNTZType(),
        store_no=IntegerType(),
        http_status=IntegerType(),
    ),
    "product_files": _DELIVERED_FILE_SCHEMA,
    "date_files": _DELIVERED_FILE_SCHEMA,
}

INPUT_SCHEMAS = LANDED_SCHEMAS | DELIVERED_SCHEMAS

# Maps source column names to the normalized names used from landing onwards.
NORMALIZED_COLUMN_NAMES = {
    "index": "row_index",
    "1": "column_1",
    "Unnamed: 0": "unnamed_0",
    "card_number expiry_date": "card_number_expiry_date",
    "EAN": "ean",
    "timestamp": "time_of_day",
    "month": "sale_month",
    "year": "sale_year",
    "day": "sale_day",
}
SOURCE_COLUMN_NAMES = {
    normalized: source for source, normalized in NORMALIZED_COLUMN_NAMES.items()
}


class StarTable(NamedTuple):
    """The landed source table and key column of a star schema table."""

    landed: str
    key: str


FACT_TABLE = "orders_table"
DIMENSIONS = {
    "dim_users": StarTable("legacy_users", "user_uuid"),
    "dim_card_details": StarTable("legacy_card_details", "card_number"),
    "dim_store_details": StarTable("legacy_store_details", "store_code"),
    "dim_products": StarTable("legacy_products", "product_code"),
    "dim_date_times": StarTable("legacy_dates", "date_uuid"),
}
STAR_TABLES = DIMENSIONS | {FACT_TABLE: StarTable("legacy_orders", "row_index")}


def data_columns(landed_table: str) -> list[str]:
    """Return a landed table's column names, excluding ``row_index``."""
    return [name for name in LANDED_SCHEMAS[landed_table].names if name != "row_index"]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` naming the table and all missing columns if ``df`` lacks any of ``columns``."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


# Columns present in only some deliveries. They are filled with null when the source omits them.
_OPTIONAL_COLUMNS = {
    "legacy_card_details": ("card_number_expiry_date", "unnamed_0"),
    "legacy_store_details": ("lat",),
    "legacy_orders": ("level_0", "first_name", "last_name", "column_1"),
}


def require_input_columns(df: DataFrame, table_name: str) -> None:
    optional = _OPTIONAL_COLUMNS.get(table_name, ())
    require_columns(
        df,
        [name for name in INPUT_SCHEMAS[table_name].names if name not in optional],
        table_name,
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename, reorder and cast columns to match the input table's schema, failing if ``df`` is incompatible."""
    schema = INPUT_SCHEMAS[table_name]
    if df.schema == schema:
        return df
    df = df.withColumnsRenamed(NORMALIZED_COLUMN_NAMES)
    require_input_columns(df, table_name)
    null_columns = {name: lit(None) for name in schema.names if name not in df.columns}
    return df.withColumns(null_columns).select(
        [col(field.name).cast(field.dataType) for field in schema]
    )
