"""Builders for test input tables. All names, numbers and corrupted values are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import INPUT_SCHEMAS


def make_sale_id(sale_number: int) -> str:
    return f"{sale_number:08x}-0000-4000-8000-000000000000"


def make_user(**overrides) -> dict:
    return {
        "first_name": "Ada",
        "last_name": "Quill",
        "date_of_birth": "1980-02-03",
        "company": "Quill Works",
        "email_address": "ada@quill.example",
        "address": "1 Row\nLeeds",
        "country": "United Kingdom",
        "country_code": "GB",
        "phone_number": "020 7946 0123",
        "join_date": "2015-01-01",
        "user_uuid": make_sale_id(1),
    } | overrides


def make_card(**overrides) -> dict:
    return {
        "card_number": "8000000000000001",
        "expiry_date": "09/27",
        "card_provider": "Sample Pay",
        "date_payment_confirmed": "2020-01-01",
    } | overrides


def make_store(store_code: str, **overrides) -> dict:
    return {
        "store_code": store_code,
        "locality": "Leeds",
        "store_type": "Local",
        "country_code": "GB",
    } | overrides


def make_product(product_code: str, **overrides) -> dict:
    return {
        "product_name": "Plain teapot",
        "product_price": "£10.00",
        "weight": "1kg",
        "category": "kitchen",
        "ean": "2000000000001",
        "date_added": "2010-01-01",
        "uuid": make_sale_id(2),
        "availability": "available",
        "product_code": product_code,
    } | overrides


def make_sale(sale_number: int, timestamp_str: str, **overrides) -> dict:
    """A sale-time row from text like ``2021-12-31 20:00:00``."""
    date_str, time_of_day = timestamp_str.split(" ")
    date_parts = dict(
        zip(("sale_year", "sale_month", "sale_day"), date_str.split("-"), strict=True)
    )
    return (
        date_parts
        | {
            "time_of_day": time_of_day,
            "time_period": "evening",
            "date_uuid": make_sale_id(sale_number),
        }
        | overrides
    )


def make_order(
    sale_number: int,
    store_code: str,
    product_code: str,
    quantity: int | None,
    **overrides,
) -> dict:
    order_line = {
        "store_code": store_code,
        "product_code": product_code,
        "product_quantity": quantity,
    }
    return order_line | {"date_uuid": make_sale_id(sale_number)} | overrides


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the input table's schema.

    The first column defaults to the row index; other missing columns are null.
    """
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    indexed_rows = [{schema.names[0]: index} | row for index, row in enumerate(rows)]
    pq.write_table(pa.Table.from_pylist(indexed_rows, schema), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> Path:
    """Write all input tables, leaving any unspecified table empty."""
    for table_name in INPUT_SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return output_dir


def read_rows(input_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(input_dir / f"{table_name}.parquet").to_pylist()


_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "null",
    "N/A",
    "NULL NULL",
    "NaN",
    "x\n",
    "𝔘nicode ",
    "￮",
]
_EDGE_CASE_DATES = [
    *(
        "0001-1-1",
        "9999/12/31",
        "0000-01-01",
        "1582-10-10",
        "2000 feb 29",
        "1900 Feb 29",
        "Sept 2001 4",
    ),
    *(
        "13/12/2001",
        "12/13/2001",
        "13/13/2001",
        "2001-3-4 24:0:0",
        "2001-3-4 9:5:7",
        "2001-03-04\n",
    ),
    *(
        "\t2001-03-04",
        "4  May 2001",
        "MAY 4, 2001",
        "20011304",
        "٢٠٠١-03-04",
        "+2001-03-04",
        "2001",
    ),
]
_EDGE_CASE_NUMBERS = [
    "+5",
    "-0.5",
    ".5",
    "5.",
    ".",
    "1e3",
    "1d",
    " 7 ",
    "7\n",
    "1,5",
    "٣",
    "007",
    "Infinity",
    "95",
    "-180",
]
_EDGE_CASES_BY_COLUMN = {
    "date_of_birth": _EDGE_CASE_DATES,
    "join_date": _EDGE_CASE_DATES,
    "date_payment_confirmed": _EDGE_CASE_DATES,
    "opening_date": _EDGE_CASE_DATES,
    "date_added": _EDGE_CASE_DATES,
    "latitude": _EDGE_CASE_NUMBERS,
    "longitude": _EDGE_CASE_NUMBERS,
    "staff_numbers": [
        *_EDGE_CASE_NUMBERS,
        "0",
        "a 7 b",
        "7 8",
        "999999999",
        "1000000000",
        "32768",
    ],
    "product_price": [
        *_EDGE_CASE_NUMBERS,
        "£0",
        "££1.005",
        "-£1.005",
        "£9999999999.994",
        "£9999999999.995",
    ],
    "weight": [
        *(f"{number}kg" for number in _EDGE_CASE_NUMBERS),
        *(
            "g",
            "kg .",
            "1g . .",
            "2  x  3 oz",
            "2 x x 3g",
            "10 x 0.1kg",
            "25kg",
            "0g",
            "1kg ",
            " 1ml",
            "5mg",
        ),
    ],
    "card_number_expiry_date": [
        "9/27",
        "09/27",
        "?1 09/27",
        " 0012 09/27",
        "12345678901234567890 09/27",
    ],
    "expiry_date": ["00/20", "13/20", "1/20", "12/99", "01/00", "01/20\n"],
    "phone_number": [
        "(011) (44) (0)20 7946 0123",
        "0044-1632-960123#1234",
        "020 7946 0123\n",
        "02079460123ext.12",
    ],
    "email_address": [
        "Shared@Quill.example",
        " shared@quill.EXAMPLE ",
        "É@quill.example",
        "é@quill.example",
    ],
    "country_code": ["GGB", "DE", "de"],
    "store_type": ["Web Portal", "web portal"],
    "sale_year": ["0000", "0999", "1582", "2025", "2031", "21", "2021 "],
    "sale_month": ["0", "02", "13", "003"],
    "sale_day": ["0", "31", "09"],
    "time_of_day": [
        "2:30:0",
        "24:00:00",
        "23:59:60",
        "0:0:0",
        "12:00",
        "12:00:00.5",
        "12:00:00\n",
        "12:00:00Z",
    ],
    "date_uuid": ["𝔘" * 36, "￮" * 36, "A" * 36],
    "product_quantity": [0, -32768, -32769, 32768, 10**12],
}
_SKEWED_COLUMNS = {
    "legacy_orders": ["store_code", "product_code", "user_uuid"],
    "legacy_users": ["date_of_birth"],
}
_NON_NULL_COLUMNS = {"row_index", "level_0"}


def write_dirty_tables(input_dir: Path, output_dir: Path, seed: int = 7) -> Path:
    """Copy the tables, injecting dirty values and skew into the legacy ones.

    About 2% of cells get a null or edge-case value, and each skewed column gets a hot key in a third of its rows.
    """
    rng = random.Random(seed)
    tables = {
        table_name: read_rows(input_dir, table_name) for table_name in INPUT_SCHEMAS
    }
    # Orders sharing a row_index must stay identical, so deduplicate now and add duplicates after corrupting values.
    tables["legacy_orders"] = list(
        {row["row_index"]: row for row in tables["legacy_orders"]}.values()
    )
    for table_name, rows in tables.items():
        if not table_name.startswith("legacy_"):
            continue
        for column in _SKEWED_COLUMNS.get(table_name, []):
            hot_key = rows[2][column]
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_key
        for field in INPUT_SCHEMAS[table_name]:
            generic_edge_cases = [
                None,
                *(_EDGE_CASE_STRINGS if field.dataType.typeName() == "string" else []),
            ]
            if field.name not in _NON_NULL_COLUMNS:
                for row in rng.sample(rows, len(rows) // 50):
                    row[field.name] = rng.choice(
                        generic_edge_cases + _EDGE_CASES_BY_COLUMN.get(field.name, [])
                    )
    tables["legacy_orders"] += rng.choices(tables["legacy_orders"][:20], k=200)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)
