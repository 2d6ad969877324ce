"""Boundary tests for breakdowns and analytics, using small synthetic inputs and hand-computed results and types."""

import json
import math
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    make_card,
    make_order,
    make_product,
    make_sale,
    make_sale_id,
    make_store,
    make_user,
    write_tables,
)
from tillstar.analytics import affinity, cards, customers, products, revenue, stores
from tillstar.reports import breakdowns, timeline

NOON = "2021-3-1 12:00:00"
STORES = [
    make_store("GB"),
    make_store("DE", country_code="DE"),
    make_store("WEB", store_type="Web Portal"),
]


def line(
    time: str | None,
    quantity: int | None = 1,
    store_code: str = "GB",
    code: str = "P",
    **changes,
) -> tuple:
    return time, (store_code, code, quantity), changes


@pytest.fixture
def shop(tmp_path) -> Callable[..., Path]:
    """Return a factory that writes raw input tables for the given order lines.

    Lines with the same timestamp string belong to one sale. By default, product ``P`` costs one pound.
    """

    def write_inputs(*lines: tuple, **tables: list[dict]) -> Path:
        times = list(dict.fromkeys(time for time, _, _ in lines))
        default_tables = {
            "legacy_orders": [
                make_order(times.index(time), *order_args, **changes)
                for time, order_args, changes in lines
            ],
            "legacy_dates": [
                make_sale(sale_number, time)
                for sale_number, time in enumerate(times)
                if time
            ],
            "legacy_products": [make_product("P", product_price="£1")],
            "legacy_store_details": STORES,
        }
        return write_tables(tmp_path, **default_tables | tables)

    return write_inputs


def assert_result(
    result_df: DataFrame, expected_types: str, *expected_rows: tuple
) -> None:
    type_aliases = {
        "money": "decimal(38,2)",
        "price": "decimal(12,2)",
        "time": "timestamp_ntz",
    }
    assert [dtype for _, dtype in result_df.dtypes] == [
        type_aliases.get(dtype, dtype) for dtype in expected_types.split()
    ]
    assert_same_rows(collect_rows(result_df), list(expected_rows))


def make_price_file(day: int, *prices: str) -> dict:
    records = [
        ",".join([str(n), *make_product("P", product_price=price).values()])
        for n, price in enumerate(prices)
    ]
    return {
        "delivered_at": datetime(2021, 3, day),
        "object_key": "sample",
        "file_text": "\n".join(["names", *records]),
    }


def test_joins_use_latest_row_with_exact_key_match(spark, shop):
    input_dir = shop(
        *[
            line(NOON, 2),
            line(None, 3, code="p"),
            line(NOON, None, "GB ", "free"),
            line(None, 4, None, None),
        ],
        legacy_products=[
            make_product("P"),
            make_product("P", product_price="£2"),
            make_product("free", product_price="ask"),
        ],
        legacy_dates=[make_sale(0, NOON), make_sale(0, "2022-02-30 12:00:00")],
    )
    assert_result(
        breakdowns.dated_orders(spark, input_dir),
        "bigint string bigint string string string",
        (0, make_sale_id(0), 2, "2022", "02", "evening"),
        (2, make_sale_id(0), None, "2022", "02", "evening"),
    )
    expected_priced = [(0, "P", 2, "kitchen", 2), (2, "free", None, "kitchen", None)]
    assert_result(
        breakdowns.priced_orders(spark, input_dir),
        "bigint string bigint string price",
        *expected_priced,
    )
    expected_located = [(0, "GB", 2, "Local", "GB"), (1, "GB", 3, "Local", "GB")]
    assert_result(
        breakdowns.located_orders(spark, input_dir),
        "bigint string bigint string string",
        *expected_located,
    )
    reportable_df = breakdowns.reportable_orders(spark, input_dir)
    assert_result(
        reportable_df,
        "bigint string string bigint string string price",
        (0, "GB", "P", 2, "Local", "GB", 2),
    )


def test_counts_and_sums_skip_nulls_but_keep_null_groups(spark, shop):
    input_dir = shop(
        *[
            line(NOON, 5, user_uuid="a", card_number=8),
            line(NOON, -2, user_uuid="a"),
            line(NOON, None, code="T"),
        ],
        *[line(NOON, 7, None, None, user_uuid="b"), line(NOON, 1, None, None)],
        legacy_products=[
            make_product("P", product_price="£0.10"),
            make_product("T", category="toys"),
        ],
    )
    counts_df = breakdowns.order_counts_by_store(spark, input_dir)
    assert_result(
        counts_df, "string bigint bigint bigint", ("GB", 3, 2, 1), (None, 0, 1, 0)
    )
    assert_result(
        breakdowns.units_by_product(spark, input_dir),
        "string bigint",
        ("P", 3),
        ("T", None),
        (None, 8),
    )
    revenue_df = breakdowns.revenue_by_category(spark, input_dir)
    assert_result(
        revenue_df, "string money", ("kitchen", Decimal("0.30")), ("toys", None)
    )
    assert_result(
        breakdowns.regular_buyers(spark, input_dir, min_lines=2),
        "string bigint",
        ("a", 2),
    )


def test_dimension_table_aggregations(spark, shop):
    times = [
        "2021-1-31 23:59:50",
        "2021-01-31 23:59:50",
        "2021-3-1 00:00:00",
        "2021-3-1 00:00:20",
    ]
    input_dir = shop(
        legacy_products=[
            make_product("A", ean="9"),
            make_product("B", ean="10", product_price="£9", date_added="soon"),
        ],
        legacy_dates=[
            make_sale(sale_number, time) for sale_number, time in enumerate(times)
        ],
        legacy_store_details=[
            *STORES,
            make_store("X", store_type=None, staff_numbers="J7"),
        ],
    )
    extremes_df = breakdowns.category_extremes(spark, input_dir)
    assert_result(
        extremes_df, "string price date string", ("kitchen", 10, date(2010, 1, 1), "9")
    )
    expected_counts = [("2021", "1", 1), ("2021", "01", 1), ("2021", "3", 2)]
    assert_result(
        breakdowns.sales_by_year_and_month(spark, input_dir),
        "string string bigint",
        *expected_counts,
    )
    staff_df = breakdowns.staff_by_channel(spark, input_dir)
    assert_result(staff_df, "string bigint bigint", ("Offline", 3, 7), ("Web", 1, None))
    expected_gaps = [
        (date(2021, 1, 1), 2, 0.0),
        (date(2021, 3, 1), 2, (28 * 86_400 + 30) / 2),
    ]
    assert_result(
        timeline.mean_gap_by_month(spark, input_dir),
        "date bigint double",
        *expected_gaps,
    )


def test_rollup_distinguishes_subtotals_from_null_country_and_counts_distinct_buyers(
    spark, shop
):
    lines = [
        line(NOON, 1, user_uuid="a"),
        line(NOON, 2, "X", user_uuid="a"),
        line(NOON, None, "X"),
        line(None),
    ]
    assert_result(
        revenue.revenue_rollup(
            spark,
            shop(
                *lines,
                legacy_store_details=[*STORES, make_store("X", country_code=None)],
            ),
        ),
        "int string string int bigint money bigint",
        (0, None, None, None, 3, 3, 1),
        *[
            (1, "GB", None, None, 1, 1, 1),
            (2, "GB", "Local", None, 1, 1, 1),
            (3, "GB", "Local", 2021, 1, 1, 1),
        ],
        *[
            (1, None, None, None, 2, 2, 1),
            (2, None, "Local", None, 2, 2, 1),
            (3, None, "Local", 2021, 2, 2, 1),
        ],
    )


def test_growth_fills_missing_months_and_requires_positive_prior_year_revenue(
    spark, shop
):
    quantity_by_month = {
        "2020-11": 4,
        "2021-1": -2,
        "2021-11": 5,
        "2021-12": 1,
        "2022-1": 3,
    }
    input_dir = shop(
        *[
            line(f"{month}-1 00:00:00", quantity)
            for month, quantity in quantity_by_month.items()
        ]
    )
    assert_result(
        revenue.monthly_revenue_growth(spark, input_dir),
        "string date money money money double",
        ("GB", date(2020, 11, 1), 4, 4, None, None),
        ("GB", date(2020, 12, 1), 0, 4, None, None),
        ("GB", date(2021, 1, 1), -2, -2, None, None),
        *[("GB", date(2021, month, 1), 0, -2, None, None) for month in range(2, 11)],
        ("GB", date(2021, 11, 1), 5, 3, 4, 0.25),
        ("GB", date(2021, 12, 1), 1, 4, 0, None),
        ("GB", date(2022, 1, 1), 3, 3, -2, None),
    )


def test_rolling_windows_span_calendar_days(spark, shop):
    input_dir = shop(
        *[
            line(f"2021-3-{day} 12:00:00", 10**power)
            for power, day in enumerate([1, 7, 8, 28, 29])
        ]
    )
    totals_by_day = {
        1: (1, 1, 1),
        7: (10, 11, 11),
        8: (100, 110, 111),
        28: (1000, 1000, 1111),
        29: (10_000, 11_000, 11_110),
    }
    expected = [
        ("GB", date(2021, 3, day), *totals) for day, totals in totals_by_day.items()
    ]
    assert_result(
        revenue.rolling_store_revenue(spark, input_dir),
        "string date money money money",
        *expected,
    )


def test_anomaly_threshold_of_five_deviations_is_exclusive(spark, shop):
    daily_quantities = {"GB": [5, 9, 10, 10, 11, 11, 16], "DE": [3, 3, 3, 900]}
    lines = [
        line(f"2021-3-{day} 12:00:00", quantity, code)
        for code, quantities in daily_quantities.items()
        for day, quantity in enumerate(quantities, 1)
    ]
    anomalies_df = revenue.detect_revenue_anomalies(spark, shop(*lines))
    assert_result(
        anomalies_df,
        "string date money double double",
        ("GB", date(2021, 3, 7), 16, 10.0, 1.0),
    )


def test_channel_mix_peak_hours_and_return_rates(spark, shop):
    sunday = "2021-3-7 23:59:59"
    monday = "2022-3-7 00:00:00"
    input_dir = shop(
        line(sunday, 1),
        line(sunday, 2),
        line(sunday, 1, "WEB"),
        line(monday, 2),
        line(monday, -2, "WEB"),
    )
    expected_mix = [("kitchen", 2021, 1, 3, 0.25), ("kitchen", 2022, -2, 2, None)]
    assert_result(
        revenue.channel_mix_by_category(spark, input_dir),
        "string int money money double",
        *expected_mix,
    )
    expected_hours = [
        ("Offline", 7, 23, 1, 3),
        ("Web", 7, 23, 1, 1),
        ("Offline", 1, 0, 1, 2),
        ("Web", 1, 0, 1, -2),
    ]
    assert_result(
        revenue.peak_trading_hours(spark, input_dir),
        "string int int bigint money",
        *expected_hours,
    )
    assert_result(
        products.return_rates(spark, input_dir).filter("location = 'Web'"),
        "string string int bigint bigint money double",
        ("kitchen", "Web", 2021, 1, 0, 0, 0.0),
        ("kitchen", "Web", 2022, 0, 2, 2, None),
    )


def test_stores_that_tie_after_rounding_share_a_rank(spark, shop):
    staff_by_store = {"A": "8", "B": "100", "C": "1", "D": "0"}
    store_rows = [
        make_store(code, staff_numbers=count) for code, count in staff_by_store.items()
    ]
    input_dir = shop(
        line(NOON, 1, "A"),
        line(NOON, 13, "B"),
        line(NOON, 5, "D"),
        legacy_store_details=store_rows,
    )
    assert_result(
        stores.store_productivity(spark, input_dir),
        "string string int money money int",
        *[
            ("A", "GB", 8, 1, Decimal("0.13"), 1),
            ("B", "GB", 100, 13, Decimal("0.13"), 1),
        ],
        *[("C", "GB", 1, 0, 0, 3), ("D", "GB", 0, 5, None, None)],
    )


def test_sale_gaps_count_multi_line_sale_once(spark, shop):
    times = [
        NOON,
        NOON,
        "2021-03-01 12:00:00",
        "2021-3-1 12:00:10",
        "2021-3-1 12:00:25",
        "2021-3-1 12:02:00",
    ]
    gaps_df = stores.sale_gap_by_store(
        spark, shop(*map(line, times), line(NOON, 1, "DE"))
    )
    assert_result(
        gaps_df,
        "string bigint double double bigint",
        ("GB", 5, 30.0, 12.5, 95),
        ("DE", 1, None, None, None),
    )


def test_store_history_adds_version_when_staff_count_reverts(spark, shop):
    days = [datetime(2021, 3, day) for day in range(1, 6)]
    responses = []
    for pull_id, staff_count in enumerate(["5", None, "5", "6", "5"]):
        base_response = {
            "pull_id": pull_id,
            "received_at": days[pull_id],
            "http_status": 200,
        }
        responses.append(
            base_response
            | {"endpoint": "number_stores", "body_text": '{"number_stores": 1}'}
        )
        body = staff_count and json.dumps(make_store("S", staff_numbers=staff_count))
        responses.append(
            base_response
            | {"endpoint": "store_details", "store_no": 0, "body_text": body}
        )
    assert_result(
        stores.store_history(spark, shop(store_responses=responses)),
        "string int string int string time time bigint",
        ("S", 1, "Local", 5, "Leeds", days[0], days[3], 2),
        ("S", 2, "Local", 6, "Leeds", days[3], days[4], 1),
        ("S", 3, "Local", 5, "Leeds", days[4], None, 1),
    )


def test_product_ties_break_by_code_and_abc_thresholds_are_inclusive(spark, shop):
    units_sold = {"top": 80, "a": 5, "Z": 5, "mid": 10, "returned": -1}
    product_rows = [make_product(code, product_price="£1") for code in units_sold]
    input_dir = shop(
        *[line(NOON, units, code=code) for code, units in units_sold.items()],
        legacy_products=product_rows,
    )
    expected_top = [
        ("GB", "kitchen", rank, code, units_sold[code], units_sold[code])
        for rank, code in enumerate(["top", "mid", "Z"], 1)
    ]
    assert_result(
        products.top_products_per_category(spark, input_dir, 3),
        "string string int string bigint money",
        *expected_top,
    )
    expected_classes = [
        ("top", 1, 80, 80, "A"),
        ("mid", 2, 10, 90, "B"),
        ("Z", 3, 5, 95, "B"),
        ("a", 4, 5, 100, "C"),
    ]
    assert_result(
        products.product_abc_classes(spark, input_dir),
        "string bigint money money string",
        *expected_classes,
    )


def test_boundary_weight_is_assigned_to_heavier_class(spark, shop):
    product_rows = [
        make_product("P", weight="10 x 100g"),
        make_product("light", weight="999g"),
    ]
    input_dir = shop(
        line(NOON, 3),
        line(NOON, -1),
        line(NOON, 2, code="light"),
        legacy_products=product_rows,
    )
    expected = [
        ("Offline", 2021, "medium", 1, 3, 3.0),
        ("Offline", 2021, "small", 1, 2, 1.998),
    ]
    assert_result(
        products.shipping_weight_by_class(spark, input_dir),
        "string int string bigint bigint double",
        *expected,
    )


def test_returns_and_other_years_do_not_count_as_sold(spark, shop):
    input_dir = shop(
        *[
            line("2023-12-31 23:59:59"),
            line("2024-6-1 12:00:00", -1),
            line("2025-1-1 00:00:00"),
        ],
        line("2024-1-1 00:00:00", code="sold"),
        legacy_products=[
            make_product("P"),
            make_product("sold"),
            make_product("never"),
            make_product("gone", availability="withdrawn"),
        ],
    )
    expected = [
        ("P", "kitchen", datetime(2023, 12, 31, 23, 59, 59)),
        ("never", "kitchen", None),
    ]
    assert_result(
        products.unsold_products(spark, input_dir), "string string time", *expected
    )


def test_price_is_effective_from_delivery_timestamp(spark, shop):
    files = [
        make_price_file(2, "£9", "£2"),
        make_price_file(3, "£2"),
        make_price_file(4, "£7"),
        make_price_file(4, "£1"),
    ]
    times = [
        "2021-3-1 23:59:59",
        "2021-3-2 00:00:00",
        "2021-3-3 23:59:59",
        "2021-3-4 00:00:00",
    ]
    input_dir = shop(*map(line, times), product_files=files)
    expected_periods = [
        ("P", datetime(2021, 3, 2), datetime(2021, 3, 4), 2),
        ("P", datetime(2021, 3, 4), None, 1),
    ]
    assert_result(
        products.product_price_history(spark, input_dir),
        "string time time price",
        *expected_periods,
    )
    repriced_df = products.revenue_at_historic_prices(spark, input_dir)
    assert_result(
        repriced_df,
        "int string bigint bigint money money",
        (2021, "kitchen", 4, 2, 4, 6),
    )


def test_tied_customers_get_equal_rfm_scores(spark, shop):
    just_before_cutoff = "2024-12-31 23:59:59"
    earlier = "2024-12-22 00:00:00"
    at_cutoff = "2025-1-1 00:00:00"
    purchases = [
        ("a", just_before_cutoff, 5),
        ("a", earlier, None),
        ("b", just_before_cutoff, 5),
        ("c", earlier, 1),
        ("c", at_cutoff, 99),
    ]
    lines = [
        line(time, quantity, user_uuid=user_id)
        for user_id, time, quantity in [*purchases, ("unknown", just_before_cutoff, 1)]
    ]
    input_dir = shop(
        *lines, legacy_users=[make_user(user_uuid=user_id) for user_id in "abcd"]
    )
    expected = [
        ("a", 1, 2, 5, 2, 4, 2),
        ("b", 1, 1, 5, 2, 1, 2),
        ("c", 10, 1, 1, 1, 1, 1),
    ]
    assert_result(
        customers.customer_value(spark, input_dir),
        "string int bigint money int int int",
        *expected,
    )


def test_cohort_retention_counts_non_buyers_and_excludes_quarters_before_signup(
    spark, shop
):
    join_dates = {
        "a": "2021-01-01",
        "b": "2021-03-31",
        "c": "2021-02-02",
        "d": "2021-02-03",
        "e": "never",
    }
    purchases = [
        ("a", "2020-12-31"),
        ("a", "2021-1-1"),
        ("a", "2021-3-31"),
        ("b", "2021-1-1"),
        ("b", "2022-1-1"),
    ]
    input_dir = shop(
        *[
            line(f"{day} 12:00:00", user_uuid=user_id)
            for user_id, day in [*purchases, ("e", "2021-1-1")]
        ],
        legacy_users=[
            make_user(user_uuid=user_id, join_date=day)
            for user_id, day in join_dates.items()
        ],
    )
    expected = [(date(2021, 1, 1), 0, 2, 4, 0.5), (date(2021, 1, 1), 4, 1, 4, 0.25)]
    assert_result(
        customers.cohort_retention(spark, input_dir),
        "date int bigint bigint double",
        *expected,
    )


def test_gap_of_exactly_1800_seconds_does_not_end_session(spark, shop):
    times = [NOON, NOON, "2021-3-1 12:30:00", "2021-3-1 13:00:01"]
    session_start = datetime(2021, 3, 1, 12)
    at_timeout = datetime(2021, 3, 1, 12, 30)
    after_timeout = datetime(2021, 3, 1, 13, 0, 1)
    visits_df = customers.customer_visits(
        spark, shop(*[line(time, user_uuid="a") for time in times], line(NOON))
    )
    assert_result(
        visits_df,
        "string time time bigint money",
        ("a", session_start, at_timeout, 2, 3),
        ("a", after_timeout, after_timeout, 1, 1),
    )


def test_cross_border_sales_excludes_web_store(spark, shop):
    lines = [
        line(NOON, units, code, user_uuid="a")
        for code, units in [("GB", 1), ("GB", 2), ("DE", 1), ("WEB", 9)]
    ]
    sales_df = customers.cross_border_sales(
        spark, shop(*lines, legacy_users=[make_user(user_uuid="a")])
    )
    assert_result(
        sales_df,
        "string string bigint money double",
        ("GB", "GB", 1, 3, 0.75),
        ("GB", "DE", 1, 1, 0.25),
    )


def test_card_is_valid_through_end_of_expiry_month(spark, shop):
    march_end = "2021-3-31 23:59:59"
    april_start = "2021-4-1 00:00:00"
    transactions = [
        (march_end, 1),
        (march_end, 1),
        (march_end, 2),
        (april_start, 1),
        (april_start, 3),
        (april_start, 4),
    ]
    expiry_by_card = {"1": "03/21", "2": "12/99", "3": "13/21"}
    card_rows = [
        make_card(card_number=number, expiry_date=expiry)
        for number, expiry in expiry_by_card.items()
    ]
    input_dir = shop(
        *[line(time, card_number=number) for time, number in transactions],
        legacy_card_details=card_rows,
    )
    expected = [
        ("Sample Pay", *row)
        for row in [("valid", 2, 1, 3), ("expired", 1, 1, 1), ("unknown", 1, 1, 1)]
    ]
    assert_result(
        cards.card_usage_by_provider(spark, input_dir),
        "string string bigint bigint money",
        *expected,
    )


def test_travel_alert_window_is_one_hour_inclusive(spark, shop):
    store_rows = [
        make_store("GB", latitude="0", longitude="0"),
        make_store("DE", latitude="2", longitude="0"),
    ]
    transactions = [
        (NOON, "GB"),
        ("2021-3-1 13:00:00", "DE"),
        ("2021-3-1 14:00:01", "GB"),
    ]
    input_dir = shop(
        *[line(time, 1, code, card_number=8) for time, code in transactions],
        legacy_store_details=store_rows,
    )
    expected_alert = (
        "8",
        make_sale_id(1),
        "DE",
        make_sale_id(0),
        "GB",
        3600,
        6371 * math.radians(2),
    )
    assert_result(
        cards.card_travel_alerts(spark, input_dir),
        "string string string string string bigint double",
        expected_alert,
    )


def test_baskets_exclude_duplicate_and_returned_lines(spark, shop):
    baskets = enumerate(["AAB", "AB", "ABC", "D"], 1)
    lines = [
        line(f"2021-3-{day} 12:00:00", code=code)
        for day, codes in baskets
        for code in codes
    ]
    input_dir = shop(
        *lines, line(NOON, -1, code="C"), line("2021-3-2 12:00:00", 0, code="C")
    )
    pairs_df = affinity.products_bought_together(spark, input_dir)
    assert_result(
        pairs_df,
        "string string bigint bigint bigint double",
        ("A", "B", 3, 3, 3, 4 / 3),
    )
    assert_result(
        affinity.frequent_product_sets(spark, input_dir),
        "array<string> bigint double",
        (["A", "B"], 3, 0.75),
    )
    high_pagerank = 0.05 + 0.85 * (3 / 4 + 1 / 2) / 3
    low_pagerank = 0.05 + 0.85 * (1 / 4 + 1 / 4) / 3
    ranks_df = affinity.product_affinity_rank(spark, input_dir, iterations=1)
    assert_result(
        ranks_df,
        "string bigint double",
        ("A", 2, high_pagerank),
        ("B", 2, high_pagerank),
        ("C", 2, low_pagerank),
    )
