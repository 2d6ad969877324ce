"""Validation rules and column transformations for each landed table.

A cleaner is one filter and one projection, so it needs no shuffle and also supports streaming.
Cleaning and quarantining use the same conditions, so every row is either accepted or rejected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit

from tillstar.functions.cells import (
    all_of,
    any_null,
    any_of,
    first_matching_label,
    null_if_in,
    recode,
    split_merged_field,
)
from tillstar.functions.dates import parse_date
from tillstar.functions.free_form_dates import parse_free_form_date
from tillstar.functions.numbers import (
    is_valid_weight,
    parse_card_number,
    parse_number,
    parse_price,
    parse_staff_count,
    parse_weight,
)
from tillstar.functions.phones import valid_phone
from tillstar.schemas import data_columns

# Sentinel strings that each source uses for missing values.
SENTINELS = {
    "legacy_users": ("NULL",),
    "legacy_card_details": ("NULL", "NULL NULL"),
    "legacy_store_details": ("NULL", "N/A"),
    "legacy_products": ("", "NULL", "null", "N/A", "NA", "NaN"),
    "legacy_dates": ("NULL",),
    "legacy_orders": (),
}

# Known misspellings and their corrections.
COUNTRY_CODE_FIXES = {"GGB": "GB"}
CONTINENT_FIXES = {"eeAmerica": "America", "eeEurope": "Europe"}

# Spurious and PII columns that must be excluded from the fact table.
ORDER_COLUMNS_TO_DROP = ("level_0", "first_name", "last_name", "column_1")

EXPIRY_LENGTH = len("MM/YY")
UUID_LENGTH = 36


@dataclass(frozen=True)
class CleaningOptions:
    """Optional overrides for the default cleaning rules.

    ``validate_phones`` nullifies numbers that do not match their country's pattern. ``free_form_dates``
    also parses dates outside the fixed formats, so fewer users are rejected. ``strict_numbers`` fails
    the job on an unparseable price, staff count or coordinate instead of storing null.
    """

    validate_phones: bool = False
    free_form_dates: bool = False
    strict_numbers: bool = False

    def read_date(self, text: Column) -> Column:
        return parse_free_form_date(text) if self.free_form_dates else parse_date(text)


DEFAULT_OPTIONS = CleaningOptions()


class Cleaner:
    """Validates raw rows and projects the valid ones to cleaned columns.

    Validation rules are keyed by rejection reason and listed in priority order, most informative first.
    """

    def __init__(
        self,
        landed_table: str,
        rules: Mapping[str, Column],
        columns: Mapping[str, Column],
    ):
        self._landed_table = landed_table
        self._requirements = rules
        self._accepted = all_of([lit(True), *rules.values()])
        self._columns = [column.alias(name) for name, column in columns.items()]

    def clean(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Filter to valid rows and clean them. Columns in ``keep`` are passed through as the leading columns."""
        return raw_df.filter(self._accepted).select(*keep, "row_index", *self._columns)

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return invalid rows unmodified, with a ``reason`` column naming the first failed rule."""
        rules = {
            "empty_row": any_of(_not_missing_conditions(self._landed_table).values()),
            **self._requirements,
        }
        reason = first_matching_label(
            {name: ~condition.eqNullSafe(True) for name, condition in rules.items()}
        )
        return raw_df.filter(~self._accepted.eqNullSafe(True)).withColumn(
            "reason", reason
        )


def _not_missing_conditions(landed_table: str) -> dict[str, Column]:
    """Map each data column to a condition that is true when its value is neither null nor a sentinel."""
    return {
        name: ~col(name).isin(*SENTINELS[landed_table])
        for name in data_columns(landed_table)
    }


def nullified_columns(landed_table: str) -> dict[str, Column]:
    """Return a landed table's data columns with sentinels replaced by null."""
    return {
        name: null_if_in(col(name), SENTINELS[landed_table])
        for name in data_columns(landed_table)
    }


def _passthrough_columns(landed_table: str) -> dict[str, Column]:
    return {name: col(name) for name in data_columns(landed_table)}


def _build_user_cleaner(options: CleaningOptions) -> Cleaner:
    """Require all user fields and a parseable birth date. An unparseable join date becomes null."""
    columns = _passthrough_columns("legacy_users") | {
        "date_of_birth": options.read_date(col("date_of_birth")),
        "join_date": options.read_date(col("join_date")),
        "country_code": recode(col("country_code"), COUNTRY_CODE_FIXES),
    }
    if options.validate_phones:
        columns["phone_number"] = valid_phone(
            col("phone_number"), columns["country_code"]
        )
    rules = {
        "bad_birth_date": columns["date_of_birth"].isNotNull(),
        "missing_value": all_of(_not_missing_conditions("legacy_users").values()),
    }
    return Cleaner("legacy_users", rules, columns)


def _build_card_cleaner(options: CleaningOptions) -> Cleaner:
    """Split the merged field, then require a card number, expiry date, provider and confirmation date."""
    source_columns = nullified_columns("legacy_card_details")
    number, expiry = split_merged_field(
        source_columns["card_number_expiry_date"],
        source_columns["card_number"],
        source_columns["expiry_date"],
        EXPIRY_LENGTH,
    )
    columns = {
        "card_number": parse_card_number(number),
        "expiry_date": expiry,
        "card_provider": col("card_provider"),
        "date_payment_confirmed": options.read_date(col("date_payment_confirmed")),
    }
    rules = {
        "bad_card_number": columns["card_number"].isNotNull(),
        "missing_value": ~any_null(
            [
                expiry,
                source_columns["card_provider"],
                source_columns["date_payment_confirmed"],
            ]
        ),
    }
    return Cleaner("legacy_card_details", rules, columns)


def _build_store_cleaner(options: CleaningOptions) -> Cleaner:
    """Reject empty and corrupt store rows. Only corrupt rows populate the spurious ``lat`` column.

    Missing values are allowed because valid records, such as the web store, can have them.
    """
    source_columns = nullified_columns("legacy_store_details")
    strict = options.strict_numbers
    columns = {
        "address": source_columns["address"],
        "latitude": parse_number(source_columns["latitude"], "double", strict=strict),
        "longitude": parse_number(source_columns["longitude"], "double", strict=strict),
        "locality": source_columns["locality"],
        "store_code": source_columns["store_code"],
        "staff_numbers": parse_staff_count(source_columns["staff_numbers"], strict),
        "opening_date": options.read_date(col("opening_date")),
        "store_type": source_columns["store_type"],
        "country_code": source_columns["country_code"],
        "continent": recode(source_columns["continent"], CONTINENT_FIXES),
    }
    rules = {
        "empty_row": any_of(_not_missing_conditions("legacy_store_details").values()),
        "junk_marker": source_columns["lat"].isNull(),
    }
    return Cleaner("legacy_store_details", rules, columns)


def _build_product_cleaner(options: CleaningOptions) -> Cleaner:
    """Require all product fields and a parseable weight. An unparseable price or date becomes null."""
    columns = _passthrough_columns("legacy_products") | {
        "product_price": parse_price(
            col("product_price"), strict=options.strict_numbers
        ),
        "weight": parse_weight(col("weight")),
        "date_added": options.read_date(col("date_added")),
    }
    rules = {
        "bad_weight": is_valid_weight(col("weight")),
        "missing_value": all_of(_not_missing_conditions("legacy_products").values()),
    }
    return Cleaner("legacy_products", rules, columns)


def _build_sale_time_cleaner(_: CleaningOptions) -> Cleaner:
    """Reject sentinel and corrupt rows based on ``date_uuid`` length. Values are left unchanged."""
    return Cleaner(
        "legacy_dates",
        {"bad_id": length("date_uuid") == UUID_LENGTH},
        _passthrough_columns("legacy_dates"),
    )


def _build_order_cleaner(_: CleaningOptions) -> Cleaner:
    """Keep all orders and cast the card number to string to match the card dimension's join key."""
    retained_names = [
        name
        for name in data_columns("legacy_orders")
        if name not in ORDER_COLUMNS_TO_DROP
    ]
    columns = {name: col(name) for name in retained_names} | {
        "card_number": col("card_number").cast("string")
    }
    return Cleaner("legacy_orders", {}, columns)


_CLEANER_BUILDERS: dict[str, Callable[[CleaningOptions], Cleaner]] = {
    "legacy_users": _build_user_cleaner,
    "legacy_card_details": _build_card_cleaner,
    "legacy_store_details": _build_store_cleaner,
    "legacy_products": _build_product_cleaner,
    "legacy_dates": _build_sale_time_cleaner,
    "legacy_orders": _build_order_cleaner,
}


@cache
def cleaner_for(
    landed_table: str, options: CleaningOptions = DEFAULT_OPTIONS
) -> Cleaner:
    """Return the cleaner for DataFrames with the schema of ``landed_table``."""
    return _CLEANER_BUILDERS[landed_table](options)
