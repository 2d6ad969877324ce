"""DuckDB reference queries that the tests use to verify the data quality checks."""

from tillstar.cleaning.sql import CLEANED_STAR
from tillstar.quality.audits import PARSED_COLUMNS
from tillstar.reports.sql import DATES, ORDERS, PRODUCTS, STORES, USERS, WIDE_ORDERS
from tillstar.schemas import DIMENSIONS, LANDED_SCHEMAS
from tillstar.sources.sql import (
    PRODUCT_FILE_RECORDS,
    SALE_TIME_FILE_RECORDS,
    STORE_PULLS,
)

_CLEANED_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (
        UNPIVOT (SELECT row_index, COLUMNS(* EXCLUDE row_index)::VARCHAR FROM ({query}))
        ON * EXCLUDE row_index INTO NAME column_name VALUE cell_text)"""
    for table, query in CLEANED_STAR.items()
)

INVALID_CELLS = f"""
SELECT DISTINCT table_name, row_index, column_name, CASE
    WHEN length(cell_text) > CASE
        WHEN column_name = 'card_number' THEN 19 WHEN column_name = 'ean' THEN 17
        WHEN column_name = 'store_code' THEN 12 WHEN column_name = 'product_code' THEN 11
        WHEN column_name = 'time_period' THEN 10 WHEN column_name = 'expiry_date' THEN 5
        WHEN column_name = 'sale_year' THEN 4
        WHEN column_name IN ('country_code', 'sale_month', 'sale_day') THEN 2
        WHEN column_name IN ('first_name', 'last_name', 'locality', 'store_type', 'continent') THEN 255
        END THEN 'too_long'
    WHEN column_name LIKE '%uuid'
        AND regexp_replace(cell_text, '[0-9a-f]', '0', 'g') <> '00000000-0000-0000-0000-000000000000'
        THEN 'bad_uuid'
    WHEN column_name IN ('staff_numbers', 'product_quantity') AND try_cast(cell_text AS SMALLINT) IS NULL
        THEN 'out_of_range'
    END AS violation, cell_text
FROM ({_CLEANED_CELLS}) WHERE violation IS NOT NULL
"""

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
               min(row_index) AS first_row_index, max(row_index) AS last_row_index
        FROM ({CLEANED_STAR[table]}) GROUP BY {key} HAVING row_count > 1 OR {key} IS NULL"""
    for table, (_, key) in DIMENSIONS.items()
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{key}' AS column_name, {key} AS key_value, count(*) AS order_rows,
               min(row_index) AS first_row_index
        FROM {ORDERS} ANTI JOIN ({CLEANED_STAR[table]}) USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, (_, key) in DIMENSIONS.items()
)

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(cell) AS null_count,
               count(*) FILTER (cell IN ('NULL', 'NULL NULL', 'N/A')) AS placeholder_count,
               count(DISTINCT cell) AS distinct_count,
               min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length
        FROM (SELECT {field.name} AS cell FROM {table})"""
    for table, schema in LANDED_SCHEMAS.items()
    for field in schema
    if field.dataType.typeName() == "string"
)

REVENUE_BY_MATCHED_DIMENSIONS = f"""
SELECT d.row_index IS NOT NULL AS has_date, s.row_index IS NOT NULL AS has_store,
       p.row_index IS NOT NULL AS has_product, count(*) AS order_rows,
       coalesce(sum(product_quantity), 0)::BIGINT AS units,
       coalesce(sum(product_quantity * product_price), 0) AS revenue
FROM {ORDERS} LEFT JOIN {DATES} d USING (date_uuid) LEFT JOIN {STORES} s USING (store_code)
LEFT JOIN {PRODUCTS} p USING (product_code) GROUP BY ALL
"""

PREMATURE_SALES = " UNION ".join(
    f"""SELECT o.row_index, '{rule}' AS rule_name, sale_time::DATE AS sale_date, {date_col} AS earliest_date,
               ({date_col} - sale_date)::INT AS days_early
        FROM ({WIDE_ORDERS}) o JOIN {dimension} USING ({key}) WHERE sale_date < {date_col}"""
    for rule, dimension, key, date_col in [
        ("before_opening", STORES, "store_code", "opening_date"),
        ("before_added", PRODUCTS, "product_code", "date_added"),
        ("before_joining", USERS, "user_uuid", "join_date"),
    ]
)

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
DUPLICATE_USERS = f"""
WITH named AS (
    SELECT user_uuid, date_of_birth,
           string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS name
    FROM {USERS}),
pairs AS (
    SELECT a.user_uuid AS user_a, b.user_uuid AS user_b, date_of_birth, a.name AS name_a, b.name AS name_b,
           list_distinct(a.name || b.name) AS alphabet
    FROM named a JOIN named b USING (date_of_birth) WHERE a.user_uuid < b.user_uuid)
SELECT * FROM (
    SELECT user_a, user_b, date_of_birth, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN name_a], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN name_b], ''))::INT AS edits
    FROM pairs)
WHERE edits <= 2
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE users AS {USERS},
holdings AS (
    SELECT user_uuid,
           translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM users WHERE contains(email_address, '@')
    UNION SELECT user_uuid, card_number FROM {ORDERS} SEMI JOIN users USING (user_uuid)),
links AS (SELECT a.user_uuid AS reached, b.user_uuid AS further FROM holdings a JOIN holdings b USING (token)),
reach AS (
    SELECT user_uuid, user_uuid AS reached FROM users
    UNION SELECT user_uuid, further FROM reach JOIN links USING (reached))
SELECT user_uuid, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

KEY_REPAIRS = f"WITH broken AS ({FOREIGN_KEY_VIOLATIONS}) " + " UNION ALL ".join(
    f"""SELECT column_name, key_value, any_value({key}) AS repaired_key, order_rows
        FROM broken JOIN ({CLEANED_STAR[table]})
          ON ltrim(lower(trim({key}, ' ')), '0') = ltrim(lower(trim(key_value, ' ')), '0')
        WHERE column_name = '{key}' GROUP BY ALL HAVING count(DISTINCT {key}) = 1"""
    for table, (_, key) in DIMENSIONS.items()
)

VALUE_SHAPES = " UNION ALL ".join(
    rf"""SELECT '{name}' AS column_name,
                regexp_replace(regexp_replace({name}, '[0-9]+', '9', 'g'), '\pL+', 'a', 'g') AS shape,
                count(*) AS cells, min({name}) AS example
         FROM {table} WHERE {name} IS NOT NULL GROUP BY shape"""
    for table, columns in PARSED_COLUMNS.items()
    for name in columns
)

DELIVERED_FILE_AUDIT = rf"""
WITH files AS (
    SELECT 'product_files' AS table_name, *,
           len(regexp_extract_all(regexp_replace(file_text, '"[^"]*"', 'x', 'g'), '[^\r\n]+')) - 1 AS sent
    FROM product_files UNION ALL SELECT 'date_files', *, 0 FROM date_files),
records AS (
    SELECT 'product_files' AS table_name, file_id, count(*) AS found FROM ({PRODUCT_FILE_RECORDS}) GROUP BY ALL
    UNION ALL SELECT 'date_files', file_id, count(*) FROM ({SALE_TIME_FILE_RECORDS}) GROUP BY ALL)
SELECT table_name, file_id, object_key, coalesce(found, 0) AS records_read,
       greatest(sent - records_read, 0) AS records_skipped, CASE
           WHEN coalesce(file_text, '') = '' THEN 'empty'
           WHEN row_number() OVER (PARTITION BY table_name, file_text ORDER BY delivered_at, file_id) > 1
               THEN 'resent'
           WHEN records_read = 0 THEN 'no_records'
           WHEN records_skipped > 0 THEN 'incomplete' ELSE 'ok' END AS status
FROM files LEFT JOIN records USING (table_name, file_id)
"""

STORE_SERVICE_HEALTH = f"""
SELECT * FROM (
    SELECT pull_id, min(received_at) AS started_at, count(*) AS calls,
           count(*) - count(http_status) AS timeouts, count(*) FILTER (http_status <> 200) AS refusals
    FROM store_responses GROUP BY ALL)
LEFT JOIN (SELECT pull_id, count(*) AS store_count, count(*) FILTER (NOT fetched) AS stores_missing
           FROM ({STORE_PULLS}) GROUP BY ALL) USING (pull_id)
"""
