"""Test the business reports on datasets small enough to verify by hand."""

from decimal import Decimal

import pytest

from tests.comparing import collect_rows
from tests.made_up import make_order, make_product, make_sale, make_store, write_tables
from tillstar.plans.building import build_star
from tillstar.reports import business
from tillstar.reports.ad_hoc import query_star

EXPECTED_RESULTS = {
    business.stores_by_country: [("GB", 3), ("DE", 2)],
    business.top_localities: [],
    business.top_months: [(35, "1"), (30, "12")],
    business.sales_by_channel: [(1, 2, "Web"), (3, 9, "Offline")],
    business.revenue_by_store_type: [
        ("Local", 40, Decimal("61.54")),
        ("Web Portal", 20, Decimal("30.77")),
        ("Outlet", 5, Decimal("7.69")),
    ],
    business.top_year_months: [(35, "2022", "1"), (30, "2021", "12")],
    business.staff_by_country: [(335, "GB"), (15, "DE")],
    business.country_store_revenue: [(5, "Outlet", "DE"), (30, "Local", "DE")],
    business.sale_gap_by_year: [
        ("2022", '"hours": 2, "minutes": 0 , "seconds": 0 , "milliseconds": 500'),
        ("2021", '"hours": 2, "minutes": 0 , "seconds": 0 , "milliseconds": 0'),
    ],
}


def run_all_reports(spark, source) -> dict:
    return {report: collect_rows(report(spark, source)) for report in EXPECTED_RESULTS}


def test_reports_on_landed_tables(spark, tiny_shop):
    assert run_all_reports(spark, tiny_shop) == EXPECTED_RESULTS


@pytest.mark.parametrize("job", [build_star])
def test_reports_on_star_schema_in_files(spark, tiny_shop, tmp_path, job):
    job(spark, tiny_shop, tmp_path / "star")
    assert run_all_reports(spark, tmp_path / "star") == EXPECTED_RESULTS


def test_reports_on_star_schema_in_database(spark, tiny_shop, database):
    build_star(spark, tiny_shop, database)
    assert run_all_reports(spark, database) == EXPECTED_RESULTS


def test_ad_hoc_sql_matches_top_months_report(spark, tiny_shop):
    sql = """SELECT sum(product_quantity * product_price), month
             FROM orders_table JOIN dim_products USING (product_code) JOIN dim_date_times USING (date_uuid)
             GROUP BY month ORDER BY 1 DESC"""
    assert (
        collect_rows(query_star(spark, tiny_shop, sql, source_names=True))
        == EXPECTED_RESULTS[business.top_months]
    )


def test_report_parameters(spark, tiny_shop):
    assert collect_rows(business.top_localities(spark, tiny_shop, min_stores=2)) == [
        ("Bonn", 2),
        ("Leeds", 2),
    ]
    assert collect_rows(business.top_months(spark, tiny_shop, k=1)) == [(35, "1")]
    expected_gb = [(10, "Local", "GB"), (20, "Web Portal", "GB")]
    assert (
        collect_rows(business.country_store_revenue(spark, tiny_shop, "GB"))
        == expected_gb
    )


def test_null_revenue_sorts_first_and_zero_total_gives_null_percentages(
    spark, tmp_path
):
    landing_dir = write_tables(
        tmp_path,
        legacy_store_details=[make_store(code, store_type=code) for code in "ABC"],
        legacy_products=[
            make_product("priced"),
            make_product("unpriced", product_price="ask"),
        ],
        legacy_orders=[
            make_order(1, "A", "priced", 1),
            make_order(1, "B", "priced", -1),
            make_order(1, "C", "unpriced", 1),
        ],
    )
    assert collect_rows(business.revenue_by_store_type(spark, landing_dir)) == [
        ("C", None, None),
        ("A", 10, None),
        ("B", -10, None),
    ]


def test_sale_gap_spans_year_without_sales(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path,
        legacy_dates=[
            make_sale(1, "2020-12-31 23:00:00"),
            make_sale(2, "2022-1-1 01:00:00"),
        ],
    )
    expected_gap = (
        f'"hours": {365 * 24 + 2}, "minutes": 0 , "seconds": 0 , "milliseconds": 0'
    )
    assert collect_rows(business.sale_gap_by_year(spark, landing_dir)) == [
        ("2020", None),
        ("2022", expected_gap),
    ]
