"""Check that queries expressible in SQL return the same rows as their reference SQL."""

import pytest

from tests.comparing import assert_matches_sql
from tillstar.cleaning import tables, values
from tillstar.reports import breakdowns, business
from tillstar.reports import sql as reports_sql

ORDERED_QUERIES = {
    business.stores_by_country: reports_sql.STORES_BY_COUNTRY,
    business.top_localities: reports_sql.TOP_LOCALITIES,
    business.top_months: reports_sql.TOP_MONTHS,
    business.sales_by_channel: reports_sql.SALES_BY_CHANNEL,
    business.revenue_by_store_type: reports_sql.REVENUE_BY_STORE_TYPE,
    business.top_year_months: reports_sql.TOP_YEAR_MONTHS,
    business.staff_by_country: reports_sql.STAFF_BY_COUNTRY,
    business.country_store_revenue: reports_sql.COUNTRY_STORE_REVENUE,
    business.sale_gap_by_year: reports_sql.SALE_GAP_BY_YEAR,
    breakdowns.products_by_price: reports_sql.PRODUCTS_BY_PRICE,
    breakdowns.best_selling_products: reports_sql.BEST_SELLING_PRODUCTS,
}


@pytest.mark.parametrize("query", ORDERED_QUERIES)
@pytest.mark.parametrize("tables_name", ["medium", "odd", "awkward", "empty"])
def test_ordered_reports_match_sql(spark, request, tables_name, query):
    input_dir = request.getfixturevalue(tables_name)
    assert_matches_sql(
        query(spark, input_dir), ORDERED_QUERIES[query], input_dir, ordered=True
    )
