"""The cleaning rules stated a second time, in plain DuckDB SQL, for the tests to compare with."""

from tillstar.schemas import data_columns
from tillstar.sources.sql import POSITIONED_PRODUCT_RECORDS, PRODUCT_FILE_RECORDS

_DATE_FORMATS = [
    (r"\d{4}-\d\d?-\d\d?", ["%Y-%m-%d"]),
    (r"\d{4}/\d\d?/\d\d?", ["%Y/%m/%d"]),
    (r"\d{4} [A-Za-z]+ \d\d?", ["%Y %B %d", "%Y %b %d"]),
    (r"[A-Za-z]+ \d{4} \d\d?", ["%B %Y %d", "%b %Y %d"]),
    (r"\d\d? [A-Za-z]+ \d{4}", ["%d %B %Y", "%d %b %Y"]),
    (r"[A-Za-z]+ \d\d?, \d{4}", ["%B %d, %Y", "%b %d, %Y"]),
    (r"\d\d?/\d\d?/\d{4}", ["%m/%d/%Y", "%d/%m/%Y"]),
    (r"\d{8}", ["%Y%m%d"]),
    (r"\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d", ["%Y-%m-%d %H:%M:%S"]),
]


def _parse_date(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    readings = ", ".join(
        f"if(regexp_full_match({text}, '{shape}'), try_strptime({text}, '{layout}'), NULL)"
        for shape, layouts in _DATE_FORMATS
        for layout in layouts
    )
    return (
        rf"if(regexp_matches({text}, '(^|\D)0000'), NULL, coalesce({readings}))::DATE"
    )


def _extract_decimal(cell: str) -> str:
    return rf"nullif(regexp_extract({cell}, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '')"


def _parse_price(cell: str) -> str:
    amount = _extract_decimal(f"replace({cell}, '£', '')")
    return f"try_cast({amount} AS DECIMAL(12, 2))"


def _parse_weight_kg(cell: str) -> str:
    parts = rf"{cell}, '(?s)^(.*?)(kg|oz|ml|g)( \.)?$'"
    factors = f"list_transform(string_split(regexp_extract({parts}, 1), ' x '), lambda f: {_extract_decimal('f')}::DOUBLE)"
    grams = f"CASE regexp_extract({parts}, 2) WHEN 'kg' THEN 1000 WHEN 'oz' THEN 28.35 ELSE 1 END"
    return f"list_reduce({factors}, lambda a, b: a * b) * ({grams})::DOUBLE / 1000"


def _parse_card_number(cell: str) -> str:
    return rf"nullif(regexp_extract(replace({cell}, '?', ''), '^ *(\d{{1,19}}) *$', 1), '')"


def _parse_staff_count(cell: str) -> str:
    return rf"nullif(regexp_extract(regexp_replace({cell}, '[A-Za-z]', '', 'g'), '^ *(\d{{1,9}}) *$', 1), '')::INT"


def weight_class_sql(kilograms: str) -> str:
    weight = f"round({kilograms}, 9)"
    return f"""CASE WHEN {weight} < 1 THEN 'small' WHEN {weight} < 10 THEN 'medium'
                    WHEN {weight} < 25 THEN 'large' WHEN {weight} >= 25 THEN 'freight' END"""


_STILL_AVAILABLE = (
    "CASE availability WHEN 'available' THEN true WHEN 'withdrawn' THEN false END"
)

_SENTINELS = {
    "legacy_users": "'NULL'",
    "legacy_card_details": "'NULL', 'NULL NULL'",
    "legacy_store_details": "'NULL', 'N/A'",
    "legacy_products": "'', 'NULL', 'null', 'N/A', 'NA', 'NaN'",
    "legacy_dates": "'NULL'",
}


def nullify_sentinels_sql(landed_table: str, rows: str | None = None) -> str:
    """A landed table, or other ``rows`` with its columns, with null in place of its placeholders."""
    cells = [
        f"if({name} IN ({_SENTINELS[landed_table]}), NULL, {name}) AS {name}"
        for name in data_columns(landed_table)
    ]
    return f"SELECT * REPLACE ({', '.join(cells)}) FROM {rows or landed_table}"


def non_null_count_sql(landed_table: str) -> str:
    """The number of a row's data cells that are not null."""
    return f"list_count([{', '.join(data_columns(landed_table))}])"


CARDS_WITHOUT_PLACEHOLDERS = nullify_sentinels_sql("legacy_card_details")
NON_EMPTY_CARDS = f"SELECT * FROM ({CARDS_WITHOUT_PLACEHOLDERS}) WHERE {non_null_count_sql('legacy_card_details')} > 0"
COMPLETE_USERS = f"SELECT * FROM ({nullify_sentinels_sql('legacy_users')}) WHERE COLUMNS(*) IS NOT NULL"
STORES_WITHOUT_JUNK = (
    f"SELECT * FROM ({nullify_sentinels_sql('legacy_store_details')}) WHERE lat IS NULL"
)
ORDERS_WITH_FULL_SALE_IDS = "SELECT * FROM legacy_orders WHERE length(date_uuid) = 36"
ANONYMOUS_ORDERS = (
    "SELECT * EXCLUDE (level_0, first_name, last_name, column_1) FROM legacy_orders"
)

USERS_WITH_FIXED_COUNTRIES = """
SELECT * REPLACE (if(country_code = 'GGB', 'GB', country_code) AS country_code) FROM legacy_users
"""

STORES_WITH_PAIRED_COORDINATES = """
SELECT row_index, address, latitude, * EXCLUDE (row_index, address, latitude) FROM legacy_store_details
"""


def _split_merged_card_fields(rows: str) -> str:
    return f"""
    SELECT * EXCLUDE (card_number_expiry_date) REPLACE (
        coalesce(left(card_number_expiry_date, -5), card_number) AS card_number,
        coalesce(right(card_number_expiry_date, 5), expiry_date) AS expiry_date)
    FROM ({nullify_sentinels_sql("legacy_card_details", rows)})
    """


def clean_cards_sql(rows: str) -> str:
    return f"""
    SELECT row_index, {_parse_card_number("card_number")} AS card_number, expiry_date, card_provider,
           {_parse_date("date_payment_confirmed")} AS date_payment_confirmed
    FROM ({_split_merged_card_fields(rows)})
    WHERE {_parse_card_number("card_number")} IS NOT NULL AND expiry_date IS NOT NULL
      AND card_provider IS NOT NULL AND date_payment_confirmed IS NOT NULL
    """


def clean_stores_sql(rows: str, keep: str = "") -> str:
    return f"""
    SELECT row_index, address, {_extract_decimal("latitude")}::DOUBLE AS latitude,
           {_extract_decimal("longitude")}::DOUBLE AS longitude, locality, store_code,
           {_parse_staff_count("staff_numbers")} AS staff_numbers, {_parse_date("opening_date")} AS opening_date,
           store_type, country_code,
           if(continent IN ('eeAmerica', 'eeEurope'), continent[3:], continent) AS continent, {keep}
    FROM ({nullify_sentinels_sql("legacy_store_details", rows)})
    WHERE lat IS NULL AND {non_null_count_sql("legacy_store_details")} > 0
    """


def clean_products_sql(rows: str) -> str:
    return f"""
    SELECT * REPLACE ({_parse_price("product_price")} AS product_price, {_parse_date("date_added")} AS date_added)
    FROM (SELECT * REPLACE ({_parse_weight_kg("weight")} AS weight) FROM ({nullify_sentinels_sql("legacy_products", rows)}))
    WHERE COLUMNS(*) IS NOT NULL
    """


def clean_sale_times_sql(rows: str) -> str:
    return f"SELECT * FROM {rows} WHERE length(date_uuid) = 36"


UNFUSED_CARDS = _split_merged_card_fields("legacy_card_details")
CLEAN_CARDS = clean_cards_sql("legacy_card_details")
CLEAN_STORES = clean_stores_sql("legacy_store_details")
CLEAN_PRODUCTS = clean_products_sql("legacy_products")
CLEAN_SALE_TIMES = clean_sale_times_sql("legacy_dates")
CLEAN_ORDERS = (
    f"SELECT * REPLACE (card_number::VARCHAR AS card_number) FROM ({ANONYMOUS_ORDERS})"
)

CLEAN_USERS = f"""
SELECT * FROM (
    SELECT * REPLACE ({_parse_date("date_of_birth")} AS date_of_birth, {_parse_date("join_date")} AS join_date,
                      if(country_code = 'GGB', 'GB', country_code) AS country_code)
    FROM ({COMPLETE_USERS}))
WHERE date_of_birth IS NOT NULL
"""

CLEANED_STAR = {
    "dim_users": CLEAN_USERS,
    "dim_card_details": CLEAN_CARDS,
    "dim_store_details": CLEAN_STORES,
    "dim_products": CLEAN_PRODUCTS,
    "dim_date_times": CLEAN_SALE_TIMES,
    "orders_table": CLEAN_ORDERS,
}

# A British number: its national or international prefix, its digit groups and any extension.
_SEPARATOR = "[-[:space:]]?"
_DIGIT_GROUPS = "|".join(
    rf"\d{{{first}}}\)?" + "".join(rf"{_SEPARATOR}\d{{{digits}}}" for digits in others)
    for first, *others in [
        (5, 4),
        (5, 5),
        (4, 5),
        (4, 3, 3),
        (3, 3, 3),
        (3, 3, 4),
        (2, 4, 4),
    ]
)
_UK_PHONE = rf"\(?(0|(\+|(00|011)\)?{_SEPARATOR}\(?)44\)?{_SEPARATOR}(\(?0\)?{_SEPARATOR})?)({_DIGIT_GROUPS})({_SEPARATOR}(x|ext\.?|#)\d{{3,4}})?"

VALIDATED_PHONES = f"""
SELECT row_index, user_uuid, country_code,
       if(country_code <> 'GB' OR regexp_full_match(phone_number, '{_UK_PHONE}'), phone_number, NULL)
           AS phone_number
FROM ({CLEAN_USERS})
"""

CONFORMED_PRODUCTS = f"""
SELECT row_index, product_name, product_price, weight, category, ean, date_added, uuid,
       {_STILL_AVAILABLE} AS still_available, product_code, {weight_class_sql("weight")} AS weight_class
FROM ({CLEAN_PRODUCTS})
"""

NORMALIZED_DATES = f"""
SELECT *, {_parse_date("raw_text")} AS parsed_date FROM (
    SELECT 'date_of_birth' AS column_name, row_index, date_of_birth AS raw_text FROM legacy_users
    UNION ALL SELECT 'join_date', row_index, join_date FROM legacy_users
    UNION ALL SELECT 'date_payment_confirmed', row_index, date_payment_confirmed FROM legacy_card_details
    UNION ALL SELECT 'opening_date', row_index, opening_date FROM legacy_store_details
    UNION ALL SELECT 'date_added', row_index, date_added FROM legacy_products)
"""

NORMALIZED_WEIGHTS = f"""
SELECT row_index, weight AS raw_text, {_parse_weight_kg("weight")} AS weight_kg FROM legacy_products
"""

CLASSIFIED_WEIGHTS = f"SELECT *, {weight_class_sql('weight_kg')} AS weight_class FROM ({NORMALIZED_WEIGHTS})"

NORMALIZED_PRICES = f"""
SELECT row_index, product_price AS raw_text, {_parse_price("product_price")} AS product_price FROM legacy_products
"""

AVAILABILITY_FLAGS = f"""
SELECT row_index, availability AS raw_text, {_STILL_AVAILABLE} AS still_available FROM legacy_products
"""

NORMALIZED_CARD_NUMBERS = f"""
SELECT row_index, card_number AS raw_text, {_parse_card_number("card_number")} AS card_number
FROM legacy_card_details
"""

NORMALIZED_STAFF_COUNTS = f"""
SELECT row_index, staff_numbers AS raw_text,
       regexp_replace(staff_numbers, '[A-Za-z]', '', 'g') AS without_letters,
       {_parse_staff_count("staff_numbers")} AS staff_numbers
FROM legacy_store_details
"""

NORMALIZED_COORDINATES = f"""
SELECT *, {_extract_decimal("raw_text")}::DOUBLE AS degrees FROM (
    SELECT row_index, 'latitude' AS column_name, latitude AS raw_text FROM legacy_store_details
    UNION ALL SELECT row_index, 'longitude', longitude FROM legacy_store_details)
"""

ALL_PRODUCT_RECORDS = f"SELECT * FROM legacy_products UNION ALL BY NAME SELECT * FROM ({PRODUCT_FILE_RECORDS})"

RENUMBERED_PRODUCT_RECORDS = f"""
SELECT row_number() OVER (ORDER BY delivered_at, file_id, place) - 1 AS row_index, * EXCLUDE place
FROM (SELECT * RENAME (row_index AS label_in_file) FROM ({POSITIONED_PRODUCT_RECORDS}))
"""
