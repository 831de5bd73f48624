"""DuckDB SQL equivalents of the file exchange jobs, run against the tables in a data folder."""

from starmart.functions.equivalent_sql import null_if_missing

DECLARED_COLUMNS = "['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country']"

# A record ends at the first line break preceded by an even number of quotes.
WITH_CSV_RECORDS = rf"""
    WITH file_lines AS (
        SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT file_name, string_split(ltrim(content, chr(65279)), chr(10)) AS parts FROM csv_exports)
    ),
    line_ends AS (
        SELECT *, sum(length(line) - length(replace(line, '"', ''))) OVER so_far % 2 = 0 AS closes
        FROM file_lines WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
    ),
    record_texts AS (
        SELECT file_name, position, regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
        FROM (
            SELECT *, count(*) FILTER (closes) OVER (PARTITION BY file_name ORDER BY line_no) - closes::INT AS position
            FROM line_ends
        )
        GROUP BY ALL HAVING record != ''
    ),
    records AS (
        SELECT file_name, row_number() OVER in_file - 1 AS position, row_cells, first(row_cells) OVER in_file AS names
        FROM (
            SELECT *, [
                if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
            ] AS row_cells
            FROM record_texts
        ) texts
        WINDOW in_file AS (PARTITION BY file_name ORDER BY texts.position)
    ),
    export AS (
        SELECT row_number() OVER (ORDER BY file_name, position) - 1 AS row_idx, file_name, picked[1] AS invoice_no,
               picked[2] AS stock_code, picked[3] AS description, picked[4] AS quantity, picked[5] AS invoice_date,
               picked[6] AS unit_price, picked[7] AS customer_id, picked[8] AS country, malformed
        FROM (
            SELECT *, len(row_cells) > len(names) AS malformed,
                   [{null_if_missing("row_cells[list_position(names, name)]")}
                    FOR name IN {DECLARED_COLUMNS} IF NOT malformed] AS picked
            FROM records WHERE position > 0
        )
    )"""

SCAN_CSV_EXPORTS = f"{WITH_CSV_RECORDS} SELECT * FROM export"

CHECK_EXPORT_HEADERS = f"""{WITH_CSV_RECORDS},
    headers AS (
        SELECT file_name, coalesce(names, []) AS found, [name FOR name IN {DECLARED_COLUMNS} IF name NOT IN found] AS absent
        FROM csv_exports LEFT JOIN (FROM records WHERE position = 0) USING (file_name)
    )
    SELECT file_name, coalesce(array_to_string(absent, ','), '') AS absent_columns,
           coalesce(array_to_string([name FOR name IN found IF name NOT IN {DECLARED_COLUMNS}], ','), '') AS unknown_columns,
           list_has_all(['Description', 'CustomerID'], absent) AS loadable
    FROM headers
"""

EXPORT_JSON_RECORDS = r"""
    SELECT * REPLACE (
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
        CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount,
        regexp_replace(strftime(transaction_date, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', '') AS transaction_date
    ) FROM staged_transactions
"""
