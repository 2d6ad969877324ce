"""DuckDB reference queries that the tests use to verify job results."""

from collections.abc import Mapping

from tillstar.cleaning import sql as cleaning
from tillstar.quality.sql import INVALID_CELLS
from tillstar.reports import sql as reports
from tillstar.reports.sql import current
from tillstar.schemas import DIMENSIONS, LANDED_SCHEMAS, STAR_TABLES
from tillstar.sources.sql import (
    CARD_PAGE_ROWS,
    PRODUCT_FILE_RECORDS,
    SALE_TIME_FILE_RECORDS,
    STORE_PULLS,
)

_NULL_CELL_COUNT = "coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells"


def raw_table_sizes(tables: Mapping[str, str], extra_metrics: str = "") -> str:
    """The rows, null cells and characters of text in relations with the landed tables' columns."""
    selects = []
    for table, relation in tables.items():
        string_cols = ", ".join(
            field.name
            for field in LANDED_SCHEMAS[table]
            if field.dataType.typeName() == "string"
        )
        selects.append(
            f"""SELECT '{table}' AS table_name, count(*) AS row_count, {_NULL_CELL_COUNT},
                       coalesce(sum(length(concat({string_cols}))), 0)::BIGINT AS text_characters, {extra_metrics}
                FROM (SELECT COLUMNS(*)::VARCHAR FROM {relation})"""
        )
    return " UNION ALL ".join(selects)


def _star_sizes(raw: Mapping[str, str], cleaned: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {raw[landed]}) AS rows_in,
                   count(*) AS rows_out, count(DISTINCT {key}) AS distinct_keys, {_NULL_CELL_COUNT}
            FROM (SELECT COLUMNS(*)::VARCHAR FROM ({cleaned[table]}))"""
        for table, (landed, key) in STAR_TABLES.items()
    )


_LATEST_PULL = (
    f"SELECT * FROM ({STORE_PULLS}) QUALIFY fetched AND pull_id = max(pull_id) OVER ()"
)
_RENUMBERED = "* REPLACE (row_number() OVER (ORDER BY delivered_at, file_id, row_index NULLS FIRST) - 1 AS row_index)"
_EXTRACTED = {
    table: f"(SELECT {', '.join(LANDED_SCHEMAS[table].names)} FROM ({query}))"
    for table, query in {
        "legacy_users": "FROM legacy_users",
        "legacy_orders": "FROM legacy_orders",
        "legacy_card_details": CARD_PAGE_ROWS,
        "legacy_store_details": _LATEST_PULL,
        "legacy_products": f"SELECT {_RENUMBERED} FROM ({PRODUCT_FILE_RECORDS})",
        "legacy_dates": f"SELECT {_RENUMBERED} FROM ({SALE_TIME_FILE_RECORDS})",
    }.items()
}

LANDED_TABLE_SIZES = raw_table_sizes(
    _EXTRACTED, "count(DISTINCT row_index) AS distinct_row_indexes"
)

BUILT_STAR_SIZES = _star_sizes(
    {table: table for table in LANDED_SCHEMAS}, cleaning.CLEANED_STAR
)

_REFRESHED_STAR = {
    **cleaning.CLEANED_STAR,
    "dim_card_details": cleaning.clean_cards_sql(_EXTRACTED["legacy_card_details"]),
    "dim_store_details": cleaning.clean_stores_sql(_EXTRACTED["legacy_store_details"]),
    "dim_products": cleaning.clean_products_sql(_EXTRACTED["legacy_products"]),
    "dim_date_times": cleaning.clean_sale_times_sql(_EXTRACTED["legacy_dates"]),
}

REFRESHED_STAR_SIZES = _star_sizes(_EXTRACTED, _REFRESHED_STAR)


def _current_cells(query: str, key: str) -> str:
    return f"""(SELECT {key} AS key_value, name, cell
        FROM (SELECT COLUMNS(* EXCLUDE row_index)::VARCHAR FROM {current(query, key, "row_index DESC NULLS LAST")})
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE {key}))))"""


REFRESH_CHANGES = " UNION ALL ".join(
    f"""(WITH a AS MATERIALIZED {_current_cells(cleaning.CLEANED_STAR[table], key)},
        b AS MATERIALIZED {_current_cells(_REFRESHED_STAR[table], key)},
        differences AS (
            SELECT key_value, name, a.name AS old_name, b.name AS new_name FROM a FULL JOIN b USING (key_value, name)
            WHERE a.name IS NULL OR b.name IS NULL OR (a.cell IS DISTINCT FROM b.cell) AND NOT coalesce(
                name IN ('weight', 'latitude', 'longitude')
                AND abs(try_cast(a.cell AS DOUBLE) - try_cast(b.cell AS DOUBLE)) <= 1e-9, false))
        SELECT '{table}' AS table_name, key_value,
            CASE 0 WHEN count(old_name) THEN 'added' WHEN count(new_name) THEN 'removed' ELSE 'changed' END AS change,
            if(change = 'changed', string_agg(name, ',' ORDER BY name), NULL) AS changed_columns,
            (SELECT count(*) FROM {reports.ORDERS} WHERE {key} = differences.key_value) AS order_rows
        FROM differences GROUP BY key_value)"""
    for table, (_, key) in DIMENSIONS.items()
)

_VALIDATED_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, CASE
            WHEN bad THEN 'bad_value'
            WHEN row_index < max(row_index) OVER (PARTITION BY {key}, bad) THEN 'superseded' END AS rule
        FROM (SELECT *, {key} IS NULL
                        OR row_index IN (SELECT row_index FROM misfits WHERE table_name = '{table}') AS bad
              FROM ({cleaning.CLEANED_STAR[table]}))"""
    for table, (_, key) in DIMENSIONS.items()
)
_IS_ORPHAN = " OR ".join(
    f"""{key} IS NOT NULL
        AND {key} NOT IN (SELECT key_value FROM dimensions WHERE table_name = '{table}' AND rule IS NULL)"""
    for table, (_, key) in DIMENSIONS.items()
)

PUBLISHED_STAR_SIZES = f"""
WITH misfits AS ({INVALID_CELLS}),
dimensions AS ({_VALIDATED_DIMENSIONS}),
judged AS (
    SELECT table_name, coalesce(rule, 'published') AS rule FROM dimensions
    UNION ALL
    SELECT 'orders_table', CASE
        WHEN row_index IN (SELECT row_index FROM misfits WHERE table_name = 'orders_table') THEN 'bad_value'
        WHEN {_IS_ORPHAN} THEN 'orphan' ELSE 'published' END
    FROM {reports.ORDERS})
SELECT table_name, count(*) FILTER (rule = 'bad_value') AS bad_value_rows,
       count(*) FILTER (rule = 'superseded') AS superseded_rows,
       count(*) FILTER (rule = 'orphan') AS orphan_rows, count(*) FILTER (rule = 'published') AS published_rows
FROM unnest({list(STAR_TABLES)}) AS tables(table_name) LEFT JOIN judged USING (table_name) GROUP BY ALL
"""

REPORT_DIGEST = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, (row_number() OVER ())::INT AS position, {label} AS label,
               ({amount})::DECIMAL(38, 2) AS amount
        FROM ({query})"""
    for report, query, label, amount in [
        (
            "stores_by_country",
            reports.STORES_BY_COUNTRY,
            "country_code",
            "total_no_stores",
        ),
        ("top_localities", reports.TOP_LOCALITIES, "locality", "total_no_stores"),
        ("top_months", reports.TOP_MONTHS, "month", "total_sales"),
        ("sales_by_channel", reports.SALES_BY_CHANNEL, "location", "number_of_sales"),
        (
            "revenue_by_store_type",
            reports.REVENUE_BY_STORE_TYPE,
            "store_type",
            "total_sales",
        ),
        (
            "top_year_months",
            reports.TOP_YEAR_MONTHS,
            "year || '-' || month",
            "total_sales",
        ),
        (
            "staff_by_country",
            reports.STAFF_BY_COUNTRY,
            "country_code",
            "total_staff_numbers",
        ),
        (
            "country_store_revenue",
            reports.COUNTRY_STORE_REVENUE,
            "store_type",
            "total_sales",
        ),
        ("sale_gap_by_year", reports.SLOWEST_YEARS, "year", "micros // 1000000"),
    ]
)

_TABLE_REJECTION_REASONS = {
    "dim_users": f"""WHEN row_index IN (SELECT row_index FROM ({cleaning.NORMALIZED_DATES})
        WHERE column_name = 'date_of_birth' AND parsed_date IS NULL) THEN 'bad_birth_date'""",
    "dim_card_details": r"""WHEN NOT regexp_full_match(
        replace(coalesce(left(card_number_expiry_date, -5), card_number, ''), '?', ''), ' *\d{1,19} *')
        THEN 'bad_card_number'""",
    "dim_store_details": "WHEN lat IS NOT NULL THEN 'junk_marker'",
    "dim_products": f"""WHEN row_index IN (SELECT row_index FROM ({cleaning.NORMALIZED_WEIGHTS})
        WHERE weight_kg IS NULL) THEN 'bad_weight'""",
    "dim_date_times": "WHEN true THEN 'bad_id'",
}

REJECTED_ROWS = " UNION ALL ".join(
    f"""SELECT '{landed}' AS table_name, row_index,
               CASE WHEN {cleaning.non_null_count_sql(landed)} = 0 THEN 'empty_row' {_TABLE_REJECTION_REASONS[table]}
                    ELSE 'missing_value' END AS reason
        FROM ({cleaning.nullify_sentinels_sql(landed)}) ANTI JOIN ({cleaning.CLEANED_STAR[table]}) USING (row_index)"""
    for table, (landed, _) in DIMENSIONS.items()
)

_LATEST_DELIVERY_ORDER = "delivered_at DESC, file_id DESC, row_index DESC NULLS LAST"

MERGED_PRODUCTS = f"""
WITH stored AS {current(cleaning.CLEAN_PRODUCTS, "product_code")},
changes AS {current(cleaning.clean_products_sql(f"({PRODUCT_FILE_RECORDS})"), "product_code", _LATEST_DELIVERY_ORDER)}
SELECT product_code, * EXCLUDE (product_code, row_index, delivered_at, outcome), outcome FROM (
    SELECT *, 'kept' AS outcome FROM stored ANTI JOIN changes USING (product_code)
    UNION ALL BY NAME SELECT *, 'replaced' AS outcome FROM changes SEMI JOIN stored USING (product_code)
    UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM changes ANTI JOIN stored USING (product_code))
"""

MERGED_CARDS = f"""
SELECT card_number, expiry_date, card_provider, date_payment_confirmed, CASE
    WHEN NOT is_change THEN 'kept'
    WHEN bool_and(is_change) OVER (PARTITION BY card_number) THEN 'inserted' ELSE 'replaced' END AS outcome
FROM (SELECT *, false AS is_change FROM {reports.CARDS}
      UNION ALL SELECT *, true FROM ({cleaning.clean_cards_sql(f"({CARD_PAGE_ROWS})")}))
QUALIFY row_number() OVER (
    PARTITION BY card_number ORDER BY date_payment_confirmed DESC NULLS LAST, is_change DESC, row_index DESC) = 1
"""

MERGED_SALE_TIMES = f"""
WITH changes AS {current(cleaning.clean_sale_times_sql(f"({SALE_TIME_FILE_RECORDS})"), "date_uuid", _LATEST_DELIVERY_ORDER)}
SELECT date_uuid, {reports.SALE_TIME} AS sale_time, file_id FROM changes
UNION ALL SELECT date_uuid, sale_time, NULL FROM {reports.DATES} ANTI JOIN changes USING (date_uuid)
"""

RESTATED_MONTHLY_REVENUE = f"""
WITH orders AS ({reports.WIDE_ORDERS})
SELECT date_trunc('month', sale_time)::DATE AS month_start,
       count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after,
       coalesce(sum(revenue) FILTER (is_before), 0) AS revenue_before,
       coalesce(sum(revenue) FILTER (NOT is_before), 0) AS revenue_after
FROM (SELECT true AS is_before, sale_time, revenue FROM orders
      UNION ALL SELECT false, t.sale_time, revenue FROM orders JOIN ({MERGED_SALE_TIMES}) t USING (date_uuid))
WHERE sale_time IS NOT NULL GROUP BY ALL
"""
