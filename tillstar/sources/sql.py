"""The readers stated a second time, in plain DuckDB SQL, for the tests to compare with."""

from tillstar.schemas import data_columns

CARD_PAGE_ROWS = """
WITH pages AS (
    SELECT *, list_filter(string_split(page_text, chr(10)), lambda line: trim(line, ' ') <> '') AS lines
    FROM card_pages),
starts AS (
    SELECT page_id, start, regexp_extract(lines[1][start:], '^[^ ]+( [^ ]+)*') AS heading,
           lead(start, 1, 1000000) OVER (PARTITION BY page_id ORDER BY start) AS stop
    FROM pages, range(1, length(lines[1]) + 1) AS positions(start)
    WHERE lines[1][start] <> ' ' AND ('  ' || lines[1])[start:start + 1] = '  '),
spans AS (
    SELECT *, CASE heading WHEN 'card_number expiry_date' THEN 'card_number_expiry_date'
                           WHEN 'Unnamed: 0' THEN 'unnamed_0' ELSE heading END AS name
    FROM starts QUALIFY row_number() OVER (PARTITION BY page_id, name ORDER BY start) = 1),
table_lines AS (
    SELECT row_number() OVER (ORDER BY document_id, page_no, page_id, line_no) - 1 AS row_index,
           page_id, document_id, page_no, lines[line_no] AS line
    FROM pages, range(2, len(lines) + 1) AS numbers(line_no)),
cells AS (
    SELECT *, nullif(trim(line[start:stop - 1], ' '), '') AS cell
    FROM table_lines LEFT JOIN spans USING (page_id))
SELECT row_index, document_id, page_no, {cells} FROM cells GROUP BY ALL
""".format(
    cells=", ".join(
        f"max(cell) FILTER (name = '{name}') AS {name}"
        for name in data_columns("legacy_card_details")
    )
)

STORE_PULLS = r"""
WITH answers AS (
    SELECT *, if(json_valid(body_text), body_text, NULL) AS body FROM store_responses WHERE http_status = 200),
good AS (SELECT * FROM answers WHERE json_type(body) = 'OBJECT'),
counts AS (
    SELECT pull_id, (arg_max(body, response_id) -> 'number_stores')::VARCHAR AS stores
    FROM good WHERE endpoint = 'number_stores' GROUP BY pull_id),
expected AS (
    SELECT pull_id, unnest(range(try_cast(stores AS BIGINT)))::INT AS store_no
    FROM counts WHERE regexp_full_match(stores, '\d+')),
records AS (
    SELECT * FROM good WHERE endpoint = 'store_details'
    QUALIFY row_number() OVER (PARTITION BY pull_id, store_no ORDER BY response_id DESC) = 1)
SELECT pull_id, store_no, response_id IS NOT NULL AS fetched, received_at,
       try_cast(regexp_extract((body -> 'index')::VARCHAR, '^-?\d+$') AS BIGINT) AS row_index, {fields}
FROM expected LEFT JOIN records USING (pull_id, store_no)
""".format(
    fields=", ".join(
        f"body ->> '{name}' AS {name}" for name in data_columns("legacy_store_details")
    )
)

POSITIONED_PRODUCT_RECORDS = r"""
WITH files AS (
    SELECT file_id, delivered_at, list_filter(
        regexp_extract_all(file_text, '("[^"]*"|[^"\n])+\n?'), lambda record: record <> chr(13) || chr(10)
    )[2:] AS records
    FROM product_files),
records AS (
    SELECT file_id, delivered_at, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM files),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || regexp_replace(record, '\r?\n$', ''), ',(("[^"]*")+|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM records)
SELECT file_id, delivered_at, place, try_cast(regexp_extract(fields[1], '^-?\d+$') AS BIGINT) AS row_index, {fields}
FROM split WHERE len(fields) = 10 AND row_index IS NOT NULL
""".format(
    fields=", ".join(
        f"if(fields[{place}] IN ('', 'NULL', 'null', 'N/A', 'NA', 'NaN'), NULL, fields[{place}]) AS {name}"
        for place, name in enumerate(data_columns("legacy_products"), 2)
    )
)

PRODUCT_FILE_RECORDS = f"SELECT * EXCLUDE place FROM ({POSITIONED_PRODUCT_RECORDS})"

SALE_TIME_FILE_RECORDS = r"""
WITH documents AS (SELECT *, if(json_valid(file_text), file_text, 'null')::JSON AS document FROM date_files),
objects AS (
    SELECT file_id, delivered_at, json_type(document) = 'ARRAY' AS is_list, part.key AS name, part.value AS object
    FROM documents, json_each(document) AS part WHERE json_type(document) IN ('ARRAY', 'OBJECT')
    QUALIFY bool_and(part.type = 'OBJECT') OVER (PARTITION BY file_id)),
records AS (
    SELECT file_id, delivered_at, name AS label, object AS record FROM objects WHERE is_list
    UNION ALL
    SELECT file_id, delivered_at, cell.key, json_group_object(name, cell.value)
    FROM objects, json_each(object) AS cell WHERE NOT is_list GROUP BY file_id, delivered_at, cell.key)
SELECT file_id, delivered_at, try_cast(regexp_extract(label, '^-?\d+$') AS BIGINT) AS row_index,
       record ->> 'timestamp' AS time_of_day, record ->> 'month' AS sale_month, record ->> 'year' AS sale_year,
       record ->> 'day' AS sale_day, record ->> 'time_period' AS time_period, record ->> 'date_uuid' AS date_uuid
FROM records
"""
