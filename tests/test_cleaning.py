"""Tests for which data quality issues reject a whole row and which affect only one value."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_rows
from tests.made_up import (
    make_card,
    make_product,
    make_sale,
    make_store,
    make_user,
    write_tables,
)
from tillstar.cleaning import tables
from tillstar.cleaning.rules import CleaningOptions, cleaner_for
from tillstar.schemas import DIMENSIONS, data_columns
from tillstar.sources.locations import read_input


def make_placeholder_row(table: str, placeholder: str) -> dict:
    return dict.fromkeys(data_columns(table), placeholder)


REJECTION_CASES = {
    "legacy_users": [
        (make_user(), None),
        (make_user(last_name="Null", company="", join_date="soon"), None),
        (make_placeholder_row("legacy_users", "NULL"), "empty_row"),
        (make_user(date_of_birth="2001-02-30", company="NULL"), "bad_birth_date"),
        (make_user(join_date=None), "missing_value"),
    ],
    "legacy_card_details": [
        (
            make_card(
                date_payment_confirmed="soon", expiry_date="never", unnamed_0="*"
            ),
            None,
        ),
        (
            make_card(
                card_number="junk",
                expiry_date=None,
                card_number_expiry_date="8001 09/27",
            ),
            None,
        ),
        ({"card_number_expiry_date": "NULL NULL"}, "empty_row"),
        (make_card(card_number_expiry_date="09/27"), "bad_card_number"),
        (make_card(card_provider="NULL"), "missing_value"),
    ],
    "legacy_store_details": [
        (make_store("WEB", locality="N/A", lat="N/A", latitude="N/A"), None),
        (make_placeholder_row("legacy_store_details", "N/A"), "empty_row"),
        (make_store("S", lat=""), "junk_marker"),
    ],
    "legacy_products": [
        (make_product("P", product_price="£1,149.00", date_added="soon"), None),
        (make_placeholder_row("legacy_products", ""), "empty_row"),
        (make_product("P", weight="2lb", ean="NA"), "bad_weight"),
        (make_product("P", category="NaN"), "missing_value"),
    ],
    "legacy_dates": [
        (make_sale(1, "NULL-13-40 99:99:99", date_uuid="𝔘" * 36), None),
        (make_placeholder_row("legacy_dates", "NULL"), "empty_row"),
        (make_sale(1, "2021-1-1 12:00:00", date_uuid="a" * 37), "bad_id"),
        (make_sale(1, "2021-1-1 12:00:00", date_uuid=None), "bad_id"),
    ],
}


@pytest.mark.parametrize("table", REJECTION_CASES)
def test_rejects_rows_with_first_matching_reason(spark, tmp_path, table):
    rows, reasons = zip(*REJECTION_CASES[table], strict=True)
    raw_df = read_input(spark, write_tables(tmp_path, **{table: rows}), table)
    actual = collect_rows(
        cleaner_for(table).rejected(raw_df).select("row_index", "reason")
    )
    actual += [
        (row_index, None)
        for (row_index,) in collect_rows(
            cleaner_for(table).clean(raw_df).select("row_index")
        )
    ]
    assert sorted(actual) == list(enumerate(reasons))


@pytest.mark.parametrize(
    "table", [dimension.landed for dimension in DIMENSIONS.values()]
)
def test_every_row_is_either_cleaned_or_rejected(spark, awkward, table):
    raw_df = read_input(spark, awkward, table)
    cleaner = cleaner_for(table)
    combined_df = (
        cleaner.clean(raw_df)
        .select("row_index")
        .union(cleaner.rejected(raw_df).select("row_index"))
    )
    assert sorted(collect_rows(combined_df)) == sorted(
        collect_rows(raw_df.select("row_index"))
    )


def test_combined_column_overrides_card_number_and_expiry(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path,
        legacy_card_details=[make_card(card_number_expiry_date="??0042 01/30")],
    )
    assert collect_rows(tables.clean_cards(spark, landing_dir)) == [
        (0, "0042", "01/30", "Sample Pay", date(2020, 1, 1))
    ]


def test_country_code_is_corrected_before_phone_validation(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path,
        legacy_users=[
            make_user(country_code="GGB", phone_number="12345", user_uuid="u")
        ],
    )
    assert collect_rows(tables.validate_phones(spark, landing_dir)) == [
        (0, "u", "GB", None)
    ]
    assert collect_rows(
        tables.clean_users(spark, landing_dir).select("phone_number")
    ) == [("12345",)]


def test_only_known_continent_typos_are_corrected(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path,
        legacy_store_details=[
            make_store("S", continent=typo) for typo in ("eeEurope", "eeAsia")
        ],
    )
    assert collect_rows(
        tables.clean_stores(spark, landing_dir).select("continent")
    ) == [("Europe",), ("eeAsia",)]


def test_free_form_dates_option_accepts_nonstandard_birth_dates(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path, legacy_users=[make_user(date_of_birth="Sunday 3rd Feb. 1980")]
    )
    assert tables.clean_users(spark, landing_dir).count() == 0
    users_df = tables.clean_users(
        spark, landing_dir, CleaningOptions(free_form_dates=True)
    )
    assert collect_rows(users_df.select("date_of_birth")) == [(date(1980, 2, 3),)]


def test_strict_numbers_raises_only_for_non_rejected_rows(spark, tmp_path):
    strict_options = CleaningOptions(strict_numbers=True)
    rejected_dir = write_tables(
        tmp_path / "junk",
        legacy_store_details=[make_store("S", lat="XQ", staff_numbers="XQ")],
    )
    assert tables.clean_stores(spark, rejected_dir, strict_options).collect() == []
    invalid_number_dir = write_tables(
        tmp_path / "faulty", legacy_store_details=[make_store("S", staff_numbers="7-8")]
    )
    with pytest.raises(PySparkException, match="Not a number: 7-8"):
        tables.clean_stores(spark, invalid_number_dir, strict_options).collect()


def test_product_labels_are_configurable(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path, legacy_products=[make_product("P", availability="in stock")]
    )
    products_df = tables.conform_products(
        spark,
        landing_dir,
        available="in stock",
        weight_bounds=[2],
        weight_labels=["light", "heavy"],
    )
    assert collect_rows(products_df.select("still_available", "weight_class")) == [
        (True, "light")
    ]
