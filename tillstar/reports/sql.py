"""The reports stated a second time, in plain DuckDB SQL, for the tests to compare with."""

from tillstar.cleaning.sql import (
    CLEAN_CARDS,
    CLEAN_ORDERS,
    CLEAN_SALE_TIMES,
    CLEAN_STORES,
    CLEAN_USERS,
    CONFORMED_PRODUCTS,
)


def current(rows: str, key: str, order: str = "row_index DESC") -> str:
    """A subquery with the first of ``rows`` in ``order`` for each non-null key."""
    return f"""(SELECT * FROM ({rows}) WHERE {key} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


def rounded_quotient(amount: str, divisor: str) -> str:
    """An exact quotient to two places, halves away from zero."""
    cents = f"(({amount}) * 100)::HUGEINT"
    by = f"nullif(({divisor}) * 100, 0)::HUGEINT"
    return f"(sign({cents}) * sign({by}) * ((abs({cents}) * 200 + abs({by})) // (2 * abs({by}))))::DECIMAL(36) * 0.01"


SALE_TIME = r"""if(
    regexp_full_match(sale_year, '\d{4}') AND sale_year <> '0000' AND regexp_full_match(sale_month, '\d\d?')
        AND regexp_full_match(sale_day, '\d\d?')
        AND regexp_full_match(time_of_day, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d'),
    try_strptime(concat_ws(' ', sale_year, sale_month, sale_day, time_of_day), '%Y %m %d %H:%M:%S'), NULL)"""

ORDERS = f"({CLEAN_ORDERS})"
USERS = current(CLEAN_USERS, "user_uuid")
CARDS = current(CLEAN_CARDS, "card_number")
PRODUCTS = current(CONFORMED_PRODUCTS, "product_code")
DATES = current(
    f"SELECT *, {SALE_TIME} AS sale_time FROM ({CLEAN_SALE_TIMES})", "date_uuid"
)
STORES = current(
    f"SELECT *, if(store_type = 'Web Portal', 'Web', 'Offline') AS location FROM ({CLEAN_STORES})",
    "store_code",
)

_TOTAL_SALES = "sum(product_quantity * product_price) AS total_sales"

STORES_BY_COUNTRY = f"""
SELECT country_code, count(country_code) AS total_no_stores FROM {STORES} WHERE locality IS NOT NULL
GROUP BY ALL ORDER BY total_no_stores DESC, country_code
"""

TOP_LOCALITIES = f"""
SELECT locality, count(*) AS total_no_stores FROM {STORES} WHERE locality IS NOT NULL
GROUP BY ALL HAVING total_no_stores >= 10 ORDER BY total_no_stores DESC, locality
"""

TOP_MONTHS = f"""
SELECT {_TOTAL_SALES}, sale_month AS month
FROM {ORDERS} JOIN {PRODUCTS} USING (product_code) JOIN {DATES} USING (date_uuid)
GROUP BY ALL ORDER BY total_sales DESC NULLS FIRST, month LIMIT 6
"""

SALES_BY_CHANNEL = f"""
SELECT count(product_code) AS number_of_sales, sum(product_quantity)::BIGINT AS product_quantity_count, location
FROM {ORDERS} JOIN {STORES} USING (store_code) GROUP BY ALL ORDER BY location DESC
"""

REVENUE_BY_STORE_TYPE = f"""
SELECT *, {rounded_quotient("total_sales * 100", "sum(total_sales) OVER ()")} AS percentage_total
FROM (SELECT store_type, {_TOTAL_SALES}
      FROM {ORDERS} JOIN {PRODUCTS} USING (product_code) JOIN {STORES} USING (store_code) GROUP BY ALL)
ORDER BY total_sales DESC NULLS FIRST, store_type
"""

TOP_YEAR_MONTHS = f"""
SELECT {_TOTAL_SALES}, sale_year AS year, sale_month AS month
FROM {ORDERS} JOIN {PRODUCTS} USING (product_code) JOIN {DATES} USING (date_uuid)
GROUP BY ALL ORDER BY total_sales DESC NULLS FIRST, year, month LIMIT 10
"""

STAFF_BY_COUNTRY = f"""
SELECT sum(staff_numbers)::BIGINT AS total_staff_numbers, country_code FROM {STORES}
GROUP BY ALL ORDER BY total_staff_numbers DESC NULLS FIRST, country_code
"""

COUNTRY_STORE_REVENUE = f"""
SELECT {_TOTAL_SALES}, store_type, country_code
FROM {ORDERS} JOIN {PRODUCTS} USING (product_code) JOIN {STORES} USING (store_code)
WHERE country_code = 'DE' GROUP BY ALL ORDER BY total_sales, store_type
"""

SALE_TIMESTAMPS = f"SELECT date_uuid, sale_time FROM {DATES}"

PREVIOUS_SALES = f"""
SELECT date_uuid, sale_time, lag(date_uuid) OVER in_time AS previous_date_uuid,
       lag(sale_time) OVER in_time AS previous_time,
       date_diff('second', lag(sale_time) OVER in_time, sale_time) AS gap_seconds
FROM {DATES} WHERE sale_time IS NOT NULL WINDOW in_time AS (ORDER BY sale_time, date_uuid)
"""

_MEAN_MICROS = "(sum(gap_seconds) * 2000000 + count(gap_seconds)) // (2 * nullif(count(gap_seconds), 0)) AS micros"
_DURATION = """'"hours": ' || micros // 3600000000 || ', "minutes": ' || micros // 60000000 % 60
    || ' , "seconds": ' || micros // 1000000 % 60 || ' , "milliseconds": ' || micros // 1000 % 1000"""

SLOWEST_YEARS = f"""
SELECT printf('%04d', year(sale_time)) AS year, {_MEAN_MICROS} FROM ({PREVIOUS_SALES})
GROUP BY ALL ORDER BY micros DESC NULLS FIRST, year LIMIT 5
"""

SALE_GAP_BY_YEAR = f"""
SELECT year, {_DURATION} AS actual_time_taken FROM ({SLOWEST_YEARS}) ORDER BY micros DESC NULLS FIRST, year
"""

MEAN_GAP_BY_MONTH = f"""
SELECT date_trunc('month', sale_time)::DATE AS month_start, count(*) AS sale_count,
       avg(gap_seconds) AS mean_gap_seconds
FROM ({PREVIOUS_SALES}) GROUP BY ALL
"""

MEAN_GAP_TEXT_BY_MONTH = f"""
SELECT month_start, {_DURATION} AS actual_time_taken FROM (
    SELECT date_trunc('month', sale_time)::DATE AS month_start, {_MEAN_MICROS}
    FROM ({PREVIOUS_SALES}) GROUP BY ALL)
"""

TRADING_DAY_LENGTHS = f"""
SELECT sale_time::DATE AS sale_date, count(*) AS sale_count, min(sale_time) AS first_sale,
       max(sale_time) AS last_sale, date_diff('second', min(sale_time), max(sale_time)) AS trading_seconds
FROM {DATES} WHERE sale_time IS NOT NULL GROUP BY ALL
"""

PHYSICAL_STORES_IN_COUNTRY = f"""
SELECT store_code, locality, store_type, country_code FROM {STORES}
WHERE country_code = 'DE' AND store_type <> 'Web Portal'
"""

STORE_CHANNELS = f"SELECT store_code, store_type, location FROM {STORES}"

PRICE_PER_KILOGRAM = f"""
SELECT product_code, product_price, weight, product_price / nullif(weight, 0) AS per_kg, per_kg / 10 AS per_100g
FROM {PRODUCTS}
"""

PRODUCTS_BY_PRICE = f"""
SELECT product_code, product_name, product_price FROM {PRODUCTS}
ORDER BY product_price DESC NULLS FIRST, product_code
"""

DATED_ORDERS = f"""
SELECT o.row_index, date_uuid, product_quantity, sale_year, sale_month, time_period
FROM {ORDERS} o JOIN {DATES} USING (date_uuid)
"""

PRICED_ORDERS = f"""
SELECT o.row_index, product_code, product_quantity, category, product_price
FROM {ORDERS} o JOIN {PRODUCTS} USING (product_code)
"""

LOCATED_ORDERS = f"""
SELECT o.row_index, store_code, product_quantity, store_type, country_code AS store_country
FROM {ORDERS} o JOIN {STORES} USING (store_code)
"""

REPORTABLE_ORDERS = f"""
SELECT o.row_index, store_code, product_code, product_quantity, store_type, country_code AS store_country,
       product_price
FROM {ORDERS} o JOIN {STORES} USING (store_code) JOIN {PRODUCTS} USING (product_code)
"""

ORDER_COUNTS_BY_STORE = f"""
SELECT store_code, count(product_code) AS with_product, count(user_uuid) AS with_user,
       count(card_number) AS with_card
FROM {ORDERS} GROUP BY ALL
"""

UNITS_BY_PRODUCT = f"SELECT product_code, sum(product_quantity)::BIGINT AS units FROM {ORDERS} GROUP BY ALL"

BEST_SELLING_PRODUCTS = f"""
SELECT * FROM ({UNITS_BY_PRODUCT}) WHERE COLUMNS(*) IS NOT NULL ORDER BY units DESC, product_code LIMIT 10
"""

REVENUE_BY_CATEGORY = (
    f"SELECT category, {_TOTAL_SALES} FROM ({PRICED_ORDERS}) GROUP BY ALL"
)

CATEGORY_REVENUE_SHARES = f"""
SELECT *, {rounded_quotient("total_sales * 100", "sum(total_sales) OVER ()")} AS percentage_total
FROM ({REVENUE_BY_CATEGORY})
"""

MEAN_LINE_VALUE_BY_STORE = f"""
SELECT store_code, {rounded_quotient("sum(product_quantity * product_price)", "count(*)")} AS mean_line_value
FROM {ORDERS} JOIN {PRODUCTS} USING (product_code)
WHERE product_quantity * product_price IS NOT NULL GROUP BY ALL
"""

CATEGORY_EXTREMES = f"""
SELECT category, max(product_price) AS highest_price, max(date_added) AS last_added, max(ean) AS highest_ean
FROM {PRODUCTS} GROUP BY ALL
"""

SALES_BY_YEAR_AND_MONTH = (
    f"SELECT sale_year, sale_month, count(*) AS sale_count FROM {DATES} GROUP BY ALL"
)

STAFF_BY_CHANNEL = f"""
SELECT location, count(*) AS stores, sum(staff_numbers)::BIGINT AS staff FROM {STORES} GROUP BY ALL
"""

REGULAR_BUYERS = f"""
SELECT user_uuid, count(*) AS order_rows FROM {ORDERS} WHERE user_uuid IS NOT NULL
GROUP BY ALL HAVING order_rows >= 10
"""

WIDE_ORDERS = f"""
SELECT o.*, sale_time, store_type, s.country_code AS store_country, location, category, product_price, weight,
       u.country_code AS user_country, card_provider, expiry_date,
       (product_quantity * product_price)::DECIMAL(38, 2) AS revenue
FROM {ORDERS} o
LEFT JOIN {DATES} USING (date_uuid) LEFT JOIN {STORES} s USING (store_code)
LEFT JOIN {PRODUCTS} USING (product_code) LEFT JOIN {USERS} u USING (user_uuid)
LEFT JOIN {CARDS} USING (card_number)
"""
