"""DuckDB SQL reference implementations of the analytics queries, used to verify Spark results in tests.

The queries favour simplicity over performance. They use unpartitioned windows and enumerate all
pairs, both of which the Spark code avoids.
"""

from tillstar.cleaning.sql import clean_products_sql, clean_stores_sql, weight_class_sql
from tillstar.reports.sql import PRODUCTS, STORES, USERS, WIDE_ORDERS, rounded_quotient
from tillstar.sources.sql import PRODUCT_FILE_RECORDS, STORE_PULLS

REVENUE = "coalesce(sum(revenue), 0)"


def orders_with_non_null(*columns: str) -> str:
    """Return a subquery that selects the wide orders where none of ``columns`` is null."""
    return f"(SELECT * FROM ({WIDE_ORDERS}) WHERE COLUMNS({list(columns)}) IS NOT NULL)"


REVENUE_ROLLUP = f"""
SELECT (3 - grouping(store_country) - grouping(store_type) - grouping(year))::INT AS depth,
       store_country, store_type, year, count(*) AS order_rows, {REVENUE} AS revenue,
       count(DISTINCT user_uuid) AS customers
FROM (SELECT *, year(sale_time)::INT AS year FROM {orders_with_non_null("sale_time", "location")})
GROUP BY ROLLUP (store_country, store_type, year) HAVING order_rows > 0
"""

MONTHLY_REVENUE_GROWTH = f"""
WITH trading AS (
    SELECT store_country, date_trunc('month', sale_time)::DATE AS month_start, {REVENUE} AS taken
    FROM {orders_with_non_null("sale_time", "store_country")} GROUP BY ALL),
calendar AS (
    SELECT store_country,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM trading GROUP BY store_country),
months AS (
    SELECT store_country, month_start, coalesce(taken, 0) AS revenue
    FROM calendar LEFT JOIN trading USING (store_country, month_start))
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.store_country, year(m.month_start) ORDER BY m.month_start)
           AS year_to_date,
       p.revenue AS previous_year_revenue, if(p.revenue > 0, (m.revenue - p.revenue) / p.revenue, NULL) AS growth
FROM months m
LEFT JOIN months p ON p.store_country = m.store_country AND p.month_start + INTERVAL 1 YEAR = m.month_start
"""

ROLLING_STORE_REVENUE = f"""
WITH days AS (
    SELECT store_code, sale_time::DATE AS sale_date, {REVENUE} AS revenue
    FROM {orders_with_non_null("sale_time", "location")} GROUP BY ALL)
SELECT d.*, sum(e.revenue) FILTER (d.sale_date - e.sale_date < 7) AS revenue_7_days,
       sum(e.revenue) AS revenue_28_days
FROM days d JOIN days e ON e.store_code = d.store_code AND d.sale_date - e.sale_date BETWEEN 0 AND 27
GROUP BY ALL
"""

REVENUE_ANOMALIES = f"""
WITH days AS (
    SELECT store_country, sale_time::DATE AS sale_date, {REVENUE} AS revenue
    FROM {orders_with_non_null("sale_time", "store_country")} GROUP BY ALL),
centred AS (
    SELECT *, median(revenue::DECIMAL(38, 4)) OVER (PARTITION BY store_country, year(sale_date)) AS usual
    FROM days),
spread AS (
    SELECT *, median(abs(revenue - usual)) OVER (PARTITION BY store_country, year(sale_date)) AS deviation
    FROM centred)
SELECT store_country, sale_date, revenue, usual::DOUBLE AS median_revenue, deviation::DOUBLE AS median_deviation
FROM spread WHERE deviation > 0 AND abs(revenue - usual) > 5 * deviation
"""

CHANNEL_MIX_BY_CATEGORY = f"""
SELECT *, web_revenue / nullif(web_revenue + offline_revenue, 0) AS web_share FROM (
    SELECT category, year(sale_time)::INT AS year, sum(if(location = 'Web', revenue, 0)) AS web_revenue,
           sum(if(location = 'Offline', revenue, 0)) AS offline_revenue
    FROM {orders_with_non_null("sale_time", "location", "revenue")} GROUP BY ALL)
"""

PEAK_TRADING_HOURS = f"""
SELECT location, isodow(sale_time)::INT AS weekday, hour(sale_time)::INT AS hour,
       count(DISTINCT date_uuid) AS sale_count, {REVENUE} AS revenue
FROM {orders_with_non_null("sale_time", "location")} GROUP BY ALL
"""

STORE_PRODUCTIVITY = f"""
WITH takings AS (
    SELECT store_code, country_code, staff_numbers, {REVENUE} AS revenue
    FROM {STORES} LEFT JOIN ({WIDE_ORDERS}) USING (store_code) GROUP BY ALL)
SELECT *, if(revenue_per_staff IS NULL, NULL,
             rank() OVER (PARTITION BY country_code ORDER BY revenue_per_staff DESC))::INT AS country_rank
FROM (SELECT *, {rounded_quotient("revenue", "staff_numbers::BIGINT")} AS revenue_per_staff FROM takings)
"""

SALE_GAP_BY_STORE = f"""
SELECT store_code, count(*) AS sale_count, avg(gap) AS mean_gap_seconds, median(gap) AS median_gap_seconds,
       max(gap) AS max_gap_seconds
FROM (SELECT *, date_diff('second', lag(sale_time) OVER in_store, sale_time) AS gap
      FROM (SELECT DISTINCT store_code, date_uuid, sale_time FROM {orders_with_non_null("sale_time", "location")})
      WINDOW in_store AS (PARTITION BY store_code ORDER BY sale_time))
GROUP BY ALL
"""

STORE_HISTORY = f"""
WITH observed AS (
    SELECT *, row(store_type, staff_numbers, locality) AS state,
           row_number() OVER (ORDER BY received_at, pull_id, store_no) AS turn
    FROM ({clean_stores_sql(f"({STORE_PULLS})", keep="received_at, pull_id, store_no")})
    WHERE store_code IS NOT NULL),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY store_code ORDER BY turn) AS changed
    FROM observed),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY store_code ORDER BY turn))::INT AS version_no FROM marked)
SELECT store_code, version_no, store_type, staff_numbers, locality, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY store_code ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered GROUP BY store_code, version_no, store_type, staff_numbers, locality
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT store_country, category, (row_number() OVER best_first)::INT AS position, product_code, units, revenue
FROM (SELECT store_country, category, product_code, sum(product_quantity)::BIGINT AS units,
             sum(revenue) AS revenue
      FROM {orders_with_non_null("store_country", "revenue")} GROUP BY ALL)
WINDOW best_first AS (PARTITION BY store_country, category ORDER BY revenue DESC, product_code)
QUALIFY position <= 5
"""

PRODUCT_ABC_CLASSES = f"""
SELECT *, CASE WHEN (running_revenue - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
               WHEN (running_revenue - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
               ELSE 'C' END AS abc_class
FROM (SELECT product_code, row_number() OVER best_first AS position, revenue,
             sum(revenue) OVER best_first AS running_revenue
      FROM (SELECT product_code, sum(revenue) AS revenue FROM ({WIDE_ORDERS}) GROUP BY ALL) WHERE revenue > 0
      WINDOW best_first AS (ORDER BY revenue DESC, product_code))
"""

SHIPPING_WEIGHT_BY_CLASS = f"""
SELECT location, year(sale_time)::INT AS year, {weight_class_sql("weight")} AS weight_class,
       count(*) AS order_rows, sum(product_quantity)::BIGINT AS units, sum(product_quantity * weight) AS total_kg
FROM {orders_with_non_null("sale_time", "location", "weight")} WHERE product_quantity > 0 GROUP BY ALL
"""

RETURN_RATES = f"""
SELECT *, units_returned / nullif(units_sold, 0) AS return_rate FROM (
    SELECT category, location, year(sale_time)::INT AS year,
           sum(if(product_quantity > 0, product_quantity, 0))::BIGINT AS units_sold,
           sum(if(product_quantity < 0, -product_quantity, 0))::BIGINT AS units_returned,
           coalesce(-sum(revenue) FILTER (product_quantity < 0), 0) AS refunded
    FROM {orders_with_non_null("sale_time", "location", "category")} GROUP BY ALL)
"""

UNSOLD_PRODUCTS = f"""
WITH purchases AS (SELECT product_code, sale_time FROM {orders_with_non_null("sale_time")} WHERE product_quantity > 0)
SELECT product_code, category, max(sale_time) FILTER (year(sale_time) < 2024) AS last_sold
FROM {PRODUCTS} LEFT JOIN purchases USING (product_code) WHERE still_available
GROUP BY ALL HAVING count(*) FILTER (year(sale_time) = 2024) = 0
"""

PRODUCT_PRICE_HISTORY = f"""
WITH quotes AS (
    SELECT * FROM ({clean_products_sql(f"({PRODUCT_FILE_RECORDS})")}) WHERE product_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_code, delivered_at ORDER BY file_id DESC, row_index DESC) = 1),
changes AS (
    SELECT * FROM quotes
    QUALIFY product_price IS DISTINCT FROM lag(product_price) OVER (
        PARTITION BY product_code ORDER BY delivered_at))
SELECT product_code, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY product_code ORDER BY delivered_at) AS valid_to, product_price
FROM changes
"""

REVENUE_AT_HISTORIC_PRICES = f"""
SELECT year(sale_time)::INT AS year, category, count(*) AS order_rows,
       count(*) FILTER (h.product_price <> o.product_price) AS repriced_rows, sum(revenue) AS catalogue_revenue,
       sum(product_quantity * coalesce(h.product_price, o.product_price)) AS historic_revenue
FROM {orders_with_non_null("sale_time", "revenue")} o
ASOF LEFT JOIN ({PRODUCT_PRICE_HISTORY}) h ON h.product_code = o.product_code AND sale_time >= valid_from
GROUP BY ALL
"""

CUSTOMER_VALUE = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM (SELECT user_uuid, (DATE '2025-01-01' - max(sale_time)::DATE)::INT AS days_since,
             count(DISTINCT date_uuid) AS sale_count, {REVENUE} AS revenue
      FROM ({WIDE_ORDERS}) SEMI JOIN {USERS} USING (user_uuid)
      WHERE sale_time < '2025-01-01' GROUP BY user_uuid)
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT user_uuid, date_trunc('quarter', join_date)::DATE AS cohort_start,
           count(*) OVER (PARTITION BY date_trunc('quarter', join_date)) AS cohort_users
    FROM {USERS} WHERE join_date IS NOT NULL)
SELECT cohort_start,
       (date_diff('month', cohort_start, date_trunc('quarter', sale_time)) // 3)::INT AS quarters_since,
       count(DISTINCT user_uuid) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM members JOIN ({WIDE_ORDERS}) USING (user_uuid) WHERE sale_time >= cohort_start
GROUP BY cohort_start, quarters_since, cohort_users
"""

VISITS = f"""
WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY user_uuid ORDER BY sale_time
        RANGE BETWEEN INTERVAL 1800 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING) = 0 AS after_pause
    FROM {orders_with_non_null("user_uuid", "sale_time")})
SELECT user_uuid, visit_start, max(sale_time) AS visit_end, count(DISTINCT date_uuid) AS sale_count,
       count(*) AS order_rows, {REVENUE} AS revenue
FROM (SELECT *, max(sale_time) FILTER (after_pause) OVER so_far AS visit_start
      FROM marked WINDOW so_far AS (PARTITION BY user_uuid ORDER BY sale_time))
GROUP BY ALL
"""

CUSTOMER_VISITS = f"SELECT * EXCLUDE order_rows FROM ({VISITS})"

CROSS_BORDER_SALES = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY user_country), 0) AS revenue_share FROM (
    SELECT user_country, store_country, count(DISTINCT user_uuid) AS customers, {REVENUE} AS revenue
    FROM {orders_with_non_null("user_country", "store_country")} WHERE location = 'Offline' GROUP BY ALL)
"""

CARD_USAGE_BY_PROVIDER = f"""
SELECT card_provider, CASE
           WHEN NOT regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/[0-9][0-9]') THEN 'unknown'
           WHEN strftime(sale_time, '%Y%m') <= '20' || expiry_date[4:5] || expiry_date[1:2] THEN 'valid'
           ELSE 'expired' END AS card_status,
       count(DISTINCT card_number) AS cards, count(DISTINCT date_uuid) AS sale_count, {REVENUE} AS revenue
FROM {orders_with_non_null("card_provider", "sale_time")} GROUP BY ALL
"""

# The great-circle distance is derived from the chord between the two points on the unit sphere.
CARD_TRAVEL_ALERTS = f"""
WITH uses AS (
    SELECT DISTINCT card_number, date_uuid, store_code, sale_time,
           [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS point
    FROM {orders_with_non_null("card_number", "sale_time")} o JOIN {STORES} USING (store_code)
    WHERE o.location = 'Offline' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT card_number, date_uuid, store_code, lag(date_uuid) OVER turns AS previous_date_uuid,
       lag(store_code) OVER turns AS previous_store_code,
       date_diff('second', lag(sale_time) OVER turns, sale_time) AS gap_seconds,
       2 * 6371 * asin(least(1, list_distance(point, lag(point) OVER turns) / 2)) AS distance_km
FROM uses WINDOW turns AS (PARTITION BY card_number ORDER BY sale_time, date_uuid, store_code)
QUALIFY gap_seconds <= 3600 AND distance_km > 200
"""

_BASKETS_CTE = """items AS (
    SELECT DISTINCT date_uuid AS basket, product_code AS item FROM legacy_orders
    WHERE date_uuid IS NOT NULL AND product_code IS NOT NULL AND product_quantity > 0)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets HAVING pair_baskets >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS_CTE}, total AS (SELECT count(DISTINCT basket) AS baskets FROM items),
found AS (
    SELECT basket, [item] AS product_codes FROM items
    UNION ALL
    SELECT basket, list_append(product_codes, item) FROM found JOIN items USING (basket)
    WHERE len(product_codes) < 4 AND item > product_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY product_codes, item) >= (SELECT greatest(3, baskets / 10000) FROM total))
SELECT product_codes, count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
FROM found WHERE len(product_codes) > 1 GROUP BY product_codes
"""

PRODUCT_AFFINITY_RANK = f"""
WITH RECURSIVE {_BASKETS_CTE},
links AS (
    SELECT a.item AS sender, b.item AS receiver, count(*) / sum(count(*)) OVER (PARTITION BY a.item) AS share
    FROM items a JOIN items b ON a.basket = b.basket AND a.item <> b.item GROUP BY a.item, b.item),
even AS (SELECT 1 / count(DISTINCT sender) AS share FROM links),
scores AS (
    SELECT 0 AS iteration, sender AS product_code, count(*) AS neighbours, (SELECT share FROM even) AS score
    FROM links GROUP BY sender
    UNION ALL
    SELECT iteration + 1, receiver, count(*), 0.15 * (SELECT share FROM even) + 0.85 * sum(score * share)
    FROM scores JOIN links ON sender = product_code WHERE iteration < 20 GROUP BY iteration, receiver)
SELECT product_code, neighbours, score FROM scores WHERE iteration = 20
"""
