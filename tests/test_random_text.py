"""Fuzz the parsers with thousands of synthetic, deliberately corrupted values."""

import random
from datetime import datetime, timedelta

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.made_up import (
    make_card,
    make_product,
    make_sale,
    make_store,
    make_user,
    write_tables,
)
from tillstar.cleaning import sql, tables, values
from tillstar.reports.sql import SALE_TIMESTAMPS
from tillstar.reports.timeline import assemble_timestamp

ROWS = 5000

FIXED_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y %B %d",
    "%b %Y %d",
    "%d %B %Y",
    "%b %d, %Y",
    "%m/%d/%Y",
    "%Y%m%d",
]
FREE_FORM_FORMATS = [
    *(
        "%A, %B %d, %Y",
        "%a %d %b %Y",
        "%d-%b-%Y",
        "%d%b%y",
        "%d.%m.%Y",
        "%d. %m. %Y %H:%M",
        "%m-%d-%y",
        "%Y.%m.%d",
    ),
    *(
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d %H:%M:%S.%f+02:00",
        "%B %d %Y %I:%M %p",
        "%H:%M on %d %B, %Y",
        "%c",
        "%Y_%b_%d",
    ),
]


def random_time(rng: random.Random) -> datetime:
    return datetime(1940, 1, 1) + timedelta(seconds=rng.randrange(90 * 365 * 86_400))


@pytest.fixture(scope="module")
def corrupted(tmp_path_factory):
    rng = random.Random(5)

    def add_typos(*candidates: str) -> str:
        text = rng.choice(candidates)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"0129 -+.,/:()xge?\t\n"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    def make_noisy_date() -> str:
        return add_typos(
            random_time(rng).strftime(
                rng.choice([*FIXED_FORMATS, "%d/%m/%Y", "%Y-%m-%d %X"])
            )
        )

    phones = [
        "020 7946 0123",
        "+44(0)1632 960123",
        "(00) 44 161-496-0123 ext.123",
        "011 4416977 2345#1234",
    ]
    return write_tables(
        tmp_path_factory.mktemp("corrupted"),
        legacy_users=[
            make_user(join_date=make_noisy_date(), phone_number=add_typos(*phones))
            for _ in range(ROWS)
        ],
        legacy_card_details=[
            make_card(card_number_expiry_date=add_typos("?1 09/27", "8" * 19 + "09/27"))
            for _ in range(ROWS)
        ],
        legacy_store_details=[
            make_store("S", latitude=add_typos("-1.5"), staff_numbers=add_typos("J7"))
            for _ in range(ROWS)
        ],
        legacy_products=[
            make_product(
                "P",
                weight=add_typos("1.6kg", "2 x 3 x 5ml", "8oz ."),
                product_price=add_typos("£9.995"),
                date_added=make_noisy_date(),
            )
            for _ in range(ROWS)
        ],
        legacy_dates=[
            make_sale(
                sale_id,
                "2020-2-2 0",
                sale_year=add_typos("2020"),
                sale_day=add_typos("29"),
                time_of_day=add_typos("23:5:59"),
            )
            for sale_id in range(ROWS)
        ],
    )


REFERENCE_QUERIES = {
    values.normalize_dates: sql.NORMALIZED_DATES,
    tables.validate_phones: sql.VALIDATED_PHONES,
    tables.clean_cards: sql.CLEAN_CARDS,
    tables.clean_stores: sql.CLEAN_STORES,
    tables.conform_products: sql.CONFORMED_PRODUCTS,
    assemble_timestamp: SALE_TIMESTAMPS,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_parsers_match_reference_sql_on_corrupted_input(spark, corrupted, query):
    assert_matches_sql(query(spark, corrupted), REFERENCE_QUERIES[query], corrupted)


def test_dates_round_trip_through_common_formats(spark, tmp_path):
    rng = random.Random(6)
    samples = [
        (random_time(rng), rng.choice(FIXED_FORMATS + FREE_FORM_FORMATS))
        for _ in range(ROWS)
    ]
    products = [
        make_product("P", date_added=time.strftime(fmt)) for time, fmt in samples
    ]
    parsed_df = values.parse_free_form_dates(
        spark, write_tables(tmp_path, legacy_products=products)
    )
    assert collect_rows(
        parsed_df.orderBy("row_index").select("raw_text", "parsed_date", "read_as")
    ) == [
        (
            time.strftime(fmt),
            time.date(),
            "fixed_format" if fmt in FIXED_FORMATS else "free_form",
        )
        for time, fmt in samples
    ]


def test_free_form_parsing_is_strict_superset_of_fixed_formats(spark, awkward):
    fixed_format_rows = collect_rows(values.normalize_dates(spark, awkward).dropna())
    free_form_rows = collect_rows(
        values.parse_free_form_dates(spark, awkward).dropna().drop("read_as")
    )
    assert set(fixed_format_rows) < set(free_form_rows)
