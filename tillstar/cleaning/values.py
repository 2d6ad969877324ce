"""Raw values alongside their cleaned values, for checking a single rule across a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions import retail
from tillstar.functions.cells import first_matching_label, remove_letters
from tillstar.functions.dates import parse_date
from tillstar.functions.free_form_dates import parse_free_form_date
from tillstar.functions.numbers import (
    parse_card_number,
    parse_number,
    parse_price,
    parse_staff_count,
    parse_weight,
)
from tillstar.operators.rows import union_by_name
from tillstar.sources.locations import Location, read_input

DATE_COLUMNS = {
    "legacy_users": ["date_of_birth", "join_date"],
    "legacy_card_details": ["date_payment_confirmed"],
    "legacy_store_details": ["opening_date"],
    "legacy_products": ["date_added"],
}


def _read_raw_dates(spark: SparkSession, landed: Location) -> DataFrame:
    unpivoted_dfs = [
        read_input(spark, landed, table).unpivot(
            "row_index", columns, "column_name", "raw_text"
        )
        for table, columns in DATE_COLUMNS.items()
    ]
    return union_by_name(*unpivoted_dfs).select("column_name", "row_index", "raw_text")


def normalize_dates(spark: SparkSession, landed: Location) -> DataFrame:
    """Parse every value in the five date columns using the fixed formats."""
    return _read_raw_dates(spark, landed).withColumn(
        "parsed_date", parse_date(col("raw_text"))
    )


def parse_free_form_dates(spark: SparkSession, landed: Location) -> DataFrame:
    """Parse every value in the five date columns using the lenient parser.

    ``read_as`` is ``fixed_format`` if a fixed format matches, ``free_form`` if only lenient parsing
    succeeds, ``month_only`` if the value has no day component, or null if no date can be parsed.
    """
    raw_text = col("raw_text")
    parse_attempts = {
        "fixed_format": parse_date(raw_text),
        "free_form": parse_free_form_date(raw_text, require_day=True),
        "month_only": col("parsed_date"),
    }
    parsed_df = _read_raw_dates(spark, landed).withColumn(
        "parsed_date", parse_free_form_date(raw_text)
    )
    return parsed_df.withColumn(
        "read_as",
        first_matching_label(
            {name: date.isNotNull() for name, date in parse_attempts.items()}
        ),
    )


def _read_raw_column(
    spark: SparkSession, landed: Location, table: str, column: str
) -> tuple[DataFrame, Column]:
    raw_df = read_input(spark, landed, table).select(
        "row_index", col(column).alias("raw_text")
    )
    return raw_df, col("raw_text")


def normalize_weights(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each product's raw weight and its parsed value in kilograms."""
    raw_df, raw_text = _read_raw_column(spark, landed, "legacy_products", "weight")
    return raw_df.withColumn("weight_kg", parse_weight(raw_text))


def classify_weights(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each product's raw weight, weight in kilograms and shipping weight class."""
    return normalize_weights(spark, landed).withColumn(
        "weight_class", retail.weight_class(col("weight_kg"))
    )


def normalize_prices(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each product's raw price and parsed amount."""
    raw_df, raw_text = _read_raw_column(
        spark, landed, "legacy_products", "product_price"
    )
    return raw_df.withColumn("product_price", parse_price(raw_text))


def flag_availability(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each product's raw availability status and ``still_available`` flag."""
    raw_df, raw_text = _read_raw_column(
        spark, landed, "legacy_products", "availability"
    )
    return raw_df.withColumn("still_available", retail.availability_flag(raw_text))


def normalize_card_numbers(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each raw card number and its normalized digits, ignoring the merged number and expiry field."""
    raw_df, raw_text = _read_raw_column(
        spark, landed, "legacy_card_details", "card_number"
    )
    return raw_df.withColumn("card_number", parse_card_number(raw_text))


def normalize_staff_counts(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each store's raw staff count, the value with letters removed, and the parsed count."""
    raw_df, raw_text = _read_raw_column(
        spark, landed, "legacy_store_details", "staff_numbers"
    )
    return raw_df.withColumns(
        {
            "without_letters": remove_letters(raw_text),
            "staff_numbers": parse_staff_count(raw_text),
        }
    )


def normalize_coordinates(spark: SparkSession, landed: Location) -> DataFrame:
    """Return each store's raw latitude and longitude and their parsed values in degrees."""
    stores_df = read_input(spark, landed, "legacy_store_details")
    unpivoted_df = stores_df.unpivot(
        "row_index", ["latitude", "longitude"], "column_name", "raw_text"
    )
    return unpivoted_df.withColumn("degrees", parse_number(col("raw_text"), "double"))
