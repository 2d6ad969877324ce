"""DuckDB reference queries used in tests: the expected output of each stream after all input is processed."""

from tillstar.analytics.sql import REVENUE, VISITS, orders_with_non_null
from tillstar.cleaning.sql import CLEAN_SALE_TIMES
from tillstar.quality.sql import FOREIGN_KEY_VIOLATIONS
from tillstar.reports.sql import ORDERS, PREVIOUS_SALES, SALE_TIME

LOADED_ORDERS = f"SELECT DISTINCT * FROM {ORDERS}"

_FOREIGN_KEY_VIOLATION_EXPRS = ", ".join(
    f"if({key} IN (SELECT key_value FROM broken WHERE column_name = '{key}'), '{key}', NULL)"
    for key in ("card_number", "date_uuid", "product_code", "store_code", "user_uuid")
)

ORPHAN_ORDERS = f"""
WITH broken AS ({FOREIGN_KEY_VIOLATIONS})
SELECT * FROM (SELECT row_index, concat_ws(',', {_FOREIGN_KEY_VIOLATION_EXPRS}) AS failed_links FROM {ORDERS})
WHERE failed_links <> ''
"""

HOURLY_SALES = f"""
SELECT date_trunc('hour', sale_time) AS hour_start, count(DISTINCT date_uuid) AS sale_count,
       min(sale_time) AS first_sale, max(sale_time) AS last_sale
FROM (SELECT date_uuid, {SALE_TIME} AS sale_time FROM ({CLEAN_SALE_TIMES}))
WHERE sale_time IS NOT NULL GROUP BY ALL
"""

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', sale_time)::DATE AS month_start, count(*) AS order_rows, {REVENUE} AS revenue
FROM {orders_with_non_null("sale_time")} GROUP BY ALL
"""

YEARLY_SALE_GAPS = f"""
SELECT year(sale_time)::INT AS year, count(*) AS sale_count, avg(gap_seconds) AS mean_gap_seconds
FROM ({PREVIOUS_SALES}) GROUP BY ALL
"""

VISITS_WITH_ORDER_ROWS = f"SELECT * EXCLUDE sale_count FROM ({VISITS})"
