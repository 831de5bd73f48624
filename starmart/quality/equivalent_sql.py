"""DuckDB SQL equivalents of the data quality jobs, run against the tables in a data directory."""

from starmart.functions.equivalent_sql import (
    to_amount,
    parse_iso_timestamp,
    to_revenue,
    parse_month_first_timestamp,
    parse_number,
    null_if_missing,
    trim,
    upper,
)

LINE_COLUMN_LIST = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
LINE_COLUMN_SELECTOR = "COLUMNS('^(invoice_no|stock_code|description|quantity|invoice_date|unit_price|customer_id|country)$')"

# Validates `typed`, producing `judged` (all lines with a validity flag) and `accepted` (valid lines only).
VALIDATION_CTES = f"""
    keyed AS (
        SELECT * REPLACE (
            {upper("stock_code")} AS stock_code,
            coalesce(nullif(nullif({upper("customer_id")}, ''), 'NAN'), 'GUEST_USER') AS customer_id
        ), {to_amount("unit_price")} AS stored_price, {to_amount("quantity * unit_price")} AS total_amount
        FROM typed
    ),
    judged AS (
        SELECT *, coalesce(
            length(invoice_no) <= 20 AND length(stock_code) <= 20 AND length(customer_id) <= 20
            AND length(country) <= 100 AND invoice_date IS NOT NULL
            AND quantity = floor(quantity) AND quantity BETWEEN 1 AND 2147483647
            AND unit_price > 0 AND stored_price IS NOT NULL AND total_amount IS NOT NULL, false) AS ok
        FROM keyed
    ),
    accepted AS (
        SELECT * REPLACE (CAST(quantity AS INTEGER) AS quantity, stored_price AS unit_price),
               invoice_date AS transaction_date, row_number() OVER (ORDER BY row_idx) - 1 AS line_number
        FROM judged WHERE ok
    )"""

# Parses the string columns of `export` into `typed`, then applies the validation CTEs.
TEXT_VALIDATION_CTES = f"""
    cells AS (SELECT row_idx, {trim(null_if_missing(LINE_COLUMN_SELECTOR))} AS '\\1' FROM export),
    typed AS (
        SELECT * REPLACE (
            {parse_number("quantity")} AS quantity,
            coalesce({parse_iso_timestamp("invoice_date")}, {parse_month_first_timestamp("invoice_date")}) AS invoice_date,
            {parse_number("unit_price")} AS unit_price
        ) FROM cells
    ),{VALIDATION_CTES}"""

WITH_VALIDATED_TEXT = f"WITH export AS (FROM raw_lines), {TEXT_VALIDATION_CTES}"

WITH_VALIDATED_WORKBOOK = f"""
    WITH typed AS (
        SELECT row_idx, {trim("COLUMNS('^(invoice_no|stock_code|description|customer_id|country)$')")} AS '\\1',
               invoice_date, nullif(quantity, 'NaN'::DOUBLE) AS quantity,
               nullif(unit_price, 'NaN'::DOUBLE) AS unit_price
        FROM sheet_lines
    ),{VALIDATION_CTES}"""

WITH_UNPACKED_REJECTS = f"""
    WITH objects AS (
        SELECT row_idx,
               CASE WHEN json_valid(row_data) AND regexp_matches(row_data, '^\\s*[{{]') THEN row_data END AS line
        FROM bad_records
    ),
    unpacked AS (
        SELECT row_idx, line IS NOT NULL AS readable, line ->> 'InvoiceNo' AS invoice_no,
               line ->> 'StockCode' AS stock_code, line ->> 'Description' AS description,
               TRY_CAST(line ->> 'Quantity' AS DOUBLE) AS quantity,
               {parse_iso_timestamp("(line ->> 'InvoiceDate')")} AS invoice_date,
               TRY_CAST(line ->> 'UnitPrice' AS DOUBLE) AS unit_price,
               line ->> 'CustomerID' AS customer_id, line ->> 'Country' AS country
        FROM objects
    )"""

NORMALIZE_LINES = f"""{WITH_VALIDATED_TEXT}
    SELECT row_idx, invoice_no, stock_code, description, customer_id, country FROM judged
"""

COERCE_LINE_TYPES = f"""{WITH_VALIDATED_TEXT}
    SELECT row_idx, CASE WHEN quantity = floor(quantity) THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
           CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price, invoice_date
    FROM judged
"""

GATE_LINE_FAULTS = f"""{WITH_VALIDATED_TEXT},
    content_faults AS (
        UNPIVOT (
            SELECT row_idx,
                   CASE WHEN j.invoice_no IS NULL THEN 'string_type' END AS invoice_no,
                   CASE WHEN j.stock_code IS NULL THEN 'string_type' END AS stock_code,
                   CASE WHEN j.country IS NULL THEN 'string_type' END AS country,
                   CASE WHEN c.invoice_date IS NULL THEN 'datetime_type'
                        WHEN j.invoice_date IS NULL THEN 'datetime_parsing' END AS invoice_date,
                   CASE WHEN c.quantity IS NULL THEN 'int_type' WHEN j.quantity IS NULL THEN 'int_parsing'
                        WHEN j.quantity != floor(j.quantity) THEN 'int_from_float'
                        WHEN j.quantity <= 0 THEN 'greater_than' END AS quantity,
                   CASE WHEN c.unit_price IS NULL THEN 'float_type' WHEN j.unit_price IS NULL THEN 'float_parsing'
                        WHEN j.unit_price <= 0 THEN 'greater_than' END AS unit_price
            FROM judged j JOIN cells c USING (row_idx)
        ) ON COLUMNS(* EXCLUDE (row_idx)) INTO NAME field VALUE code
    ),
    overflows AS (
        UNPIVOT (
            SELECT row_idx, length(invoice_no) > 20 AS invoice_no, length(stock_code) > 20 AS stock_code,
                   length(customer_id) > 20 AS customer_id, length(country) > 100 AS country,
                   quantity > 2147483647 AS quantity, stored_price IS NULL AS unit_price,
                   total_amount IS NULL AS total_amount
            FROM judged ANTI JOIN content_faults USING (row_idx)
        ) ON COLUMNS(* EXCLUDE (row_idx)) INTO NAME field VALUE too_large
    ),
    faults AS (FROM content_faults UNION ALL SELECT row_idx, field, 'capacity' FROM overflows WHERE too_large)
    SELECT row_idx, field, code, value
    FROM faults LEFT JOIN (UNPIVOT export ON {LINE_COLUMN_LIST} INTO NAME field VALUE value) USING (row_idx, field)
"""

GATE_ACCEPTED_LINES = f"""{WITH_VALIDATED_TEXT}
    SELECT row_idx, invoice_no, customer_id, stock_code, quantity, unit_price, total_amount, transaction_date,
           country, description
    FROM accepted
"""

GATE_TOTALS = f"""{WITH_VALIDATED_TEXT}
    SELECT count(*) AS lines, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected FROM judged
"""

WORKBOOK_FAULT_COUNTS = f"""{WITH_VALIDATED_WORKBOOK},
    faults AS (
        UNPIVOT (
            SELECT row_idx,
                   CASE WHEN invoice_no IS NULL THEN 'string_type' END AS invoice_no,
                   CASE WHEN stock_code IS NULL THEN 'string_type' END AS stock_code,
                   CASE WHEN country IS NULL THEN 'string_type' END AS country,
                   CASE WHEN invoice_date IS NULL THEN 'datetime_type' END AS invoice_date,
                   CASE WHEN quantity IS NULL THEN 'int_type' WHEN isinf(quantity) THEN 'finite_number'
                        WHEN quantity != floor(quantity) THEN 'int_from_float'
                        WHEN quantity <= 0 THEN 'greater_than' END AS quantity,
                   CASE WHEN unit_price IS NULL THEN 'float_type'
                        WHEN unit_price <= 0 THEN 'greater_than' END AS unit_price
            FROM typed
        ) ON COLUMNS(* EXCLUDE (row_idx)) INTO NAME field VALUE code
    )
    SELECT field, code, count(*) AS faults, min(row_idx) AS first_row_idx FROM faults GROUP BY ALL
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(value) AS missing,
           count(*) FILTER (value = '') AS blank, count(*) FILTER (value != {name}) AS padded,
           count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
    FROM (SELECT {name}, {trim(null_if_missing(name))} AS value FROM raw_lines)
    """ for name in LINE_COLUMN_LIST.split(", "))

MONTHLY_GATE_QUALITY = f"""{WITH_VALIDATED_TEXT}
    SELECT strftime(invoice_date, '%Y-%m') AS month, country, count(*) AS lines, count(*) FILTER (NOT ok) AS rejected,
           100 * count(*) FILTER (ok) / count(*) AS quality_pct
    FROM judged GROUP BY ALL
"""

REPEATED_LINES = f"""
    SELECT row_idx, min(row_idx) OVER copies AS first_row_idx, row_number() OVER copies AS copy_no
    FROM raw_lines WINDOW copies AS (PARTITION BY {LINE_COLUMN_LIST} ORDER BY row_idx) QUALIFY copy_no > 1
"""

LATE_LINE_PROFILE = f"""{WITH_VALIDATED_WORKBOOK}
    SELECT days_late, count(*) AS lines, {to_revenue("sum(total_amount)")} AS revenue,
           100 * sum(lines) OVER (ORDER BY days_late) / sum(lines) OVER () AS settled_pct
    FROM (
        SELECT *, greatest(clock - invoice_date::DATE, 0)::INT AS days_late
        FROM accepted LEFT JOIN (
            SELECT line_number // 100 + 1 AS block, quantile_disc(invoice_date::DATE, 0.5) AS clock
            FROM accepted GROUP BY block
        ) ON block = line_number // 100
    )
    GROUP BY days_late
"""

DIMENSION_CONFLICTS = f"""{WITH_VALIDATED_WORKBOOK},
    entries AS (
        SELECT 'dim_customers' AS table_name, customer_id AS key_value, country AS value, row_idx FROM accepted
        UNION ALL SELECT 'dim_products', stock_code, description, row_idx FROM accepted
    )
    SELECT table_name, key_value, kept_value, count(DISTINCT [value]) AS variants,
           count(*) FILTER (value IS DISTINCT FROM kept_value) AS differing_lines
    FROM (SELECT *, first(value) OVER (PARTITION BY table_name, key_value ORDER BY row_idx) AS kept_value FROM entries)
    GROUP BY ALL HAVING variants > 1
"""

CHECK_UNIQUE_KEYS = """
    SELECT table_name, key_value, count(*) AS copies, min(staged_row) AS first_row, max(staged_row) AS last_row
    FROM (
        SELECT 'staged_customers' AS table_name, customer_id AS key_value, staged_row FROM staged_customers
        UNION ALL SELECT 'staged_products', stock_code, staged_row FROM staged_products
        UNION ALL SELECT 'staged_transactions', transaction_id, staged_row FROM staged_transactions
    )
    WHERE key_value IS NOT NULL GROUP BY ALL HAVING copies > 1
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count({value}) AS null_rows,
           count(*) AS total_rows, null_rows = 0 AS passed
    FROM {table}
    """
    for table, name, value in [
        ("staged_customers", "customer_id", "customer_id"),
        ("staged_customers", "country", "country"),
        ("staged_products", "stock_code", "stock_code"),
        ("staged_transactions", "transaction_id", "transaction_id"),
        ("staged_transactions", "invoice_no", "invoice_no"),
        ("staged_transactions", "quantity", "quantity"),
        ("staged_transactions", "unit_price", "nullif(unit_price, 'NaN'::DOUBLE)"),
        ("staged_transactions", "total_amount", "nullif(total_amount, 'NaN'::DOUBLE)"),
        ("staged_transactions", "transaction_date", "transaction_date"),
    ]
)

CHECK_CAPACITY = f"""
    WITH verdicts AS (
        SELECT 'staged_customers' AS table_name, staged_row, length(customer_id) > 20 AS customer_id,
               length(country) > 100 AS country
        FROM staged_customers
        UNION ALL BY NAME
        SELECT 'staged_products' AS table_name, staged_row, length(stock_code) > 20 AS stock_code FROM staged_products
        UNION ALL BY NAME
        SELECT 'staged_transactions' AS table_name, staged_row, length(transaction_id) > 50 AS transaction_id,
               length(invoice_no) > 20 AS invoice_no, length(customer_id) > 20 AS customer_id,
               length(stock_code) > 20 AS stock_code, quantity NOT BETWEEN -2147483648 AND 2147483647 AS quantity,
               NOT isnan(unit_price) AND {to_amount("unit_price")} IS NULL AS unit_price,
               NOT isnan(total_amount) AND {to_amount("total_amount")} IS NULL AS total_amount
        FROM staged_transactions
    )
    SELECT table_name, staged_row, column_name,
           if(column_name IN ('quantity', 'unit_price', 'total_amount'), 'out_of_range', 'too_long') AS reason
    FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (table_name, staged_row)) INTO NAME column_name VALUE too_large)
    WHERE too_large
"""

CHECK_ORPHANS = """
    SELECT t.staged_row, 'customer_id' AS column_name, customer_id AS key_value
    FROM staged_transactions t
    ANTI JOIN dim_customers USING (customer_id) ANTI JOIN staged_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT t.staged_row, 'stock_code', stock_code
    FROM staged_transactions t
    ANTI JOIN dim_products USING (stock_code) ANTI JOIN staged_products USING (stock_code)
    WHERE stock_code IS NOT NULL
"""

CHECK_WAREHOUSE_INTEGRITY = """
    WITH counts AS (
        SELECT count(customer_id) - count(DISTINCT customer_id) AS "dim_customers unique customer_id",
               count(*) - count(COLUMNS('(customer_id|country)')) AS 'dim_customers not_null \\1'
        FROM dim_customers
        UNION ALL BY NAME
        SELECT count(stock_code) - count(DISTINCT stock_code) AS "dim_products unique stock_code",
               count(*) - count(stock_code) AS "dim_products not_null stock_code"
        FROM dim_products
        UNION ALL BY NAME
        SELECT count(transaction_id) - count(DISTINCT transaction_id) AS "fact_transactions unique transaction_id",
               count(*) - count(COLUMNS('(transaction_.*|invoice_no|quantity|unit_price|total_amount)'))
                   AS 'fact_transactions not_null \\1',
               count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customers))
                   AS "fact_transactions foreign_key customer_id",
               count(stock_code) FILTER (stock_code NOT IN (SELECT stock_code FROM dim_products))
                   AS "fact_transactions foreign_key stock_code"
        FROM fact_transactions
    )
    SELECT split_part(label, ' ', 1) AS table_name, split_part(label, ' ', 2) AS rule,
           split_part(label, ' ', 3) AS column_name, violations
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME label VALUE violations)
"""

DOUBLE_BOOKED_REVENUE = f"""
    WITH marked AS (
        SELECT *, row_number() OVER (
            PARTITION BY invoice_no, customer_id, stock_code, quantity, unit_price, total_amount, transaction_date
        ) > 1 AS is_repeat
        FROM fact_transactions
    )
    SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS lines, {to_revenue("sum(total_amount)")} AS revenue,
           count(*) FILTER (is_repeat) AS repeated_lines,
           {to_revenue("sum(total_amount) FILTER (is_repeat)")} AS repeated_revenue,
           100 * repeated_revenue::DOUBLE / nullif(revenue, 0) AS repeated_pct
    FROM marked GROUP BY 1
"""

INVOICE_NUMBER_GAPS = """
    WITH numbers AS (
        SELECT DISTINCT rtrim(invoice_no, '0123456789') AS series, invoice_no[length(series) + 1:]::BIGINT AS number
        FROM fact_transactions WHERE regexp_full_match(invoice_no, '[^0-9]*[0-9]{1,18}')
    )
    SELECT series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
           number - 1 AS last_missing, number - first_missing AS missing
    FROM numbers QUALIFY missing > 0
"""

DATA_QUALITY_REPORT = """
    SELECT error_text AS error, count(*) AS count, (SELECT count(*) FROM bad_records) AS total_bad_records
    FROM bad_records WHERE error_text IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

REJECT_FAULTS_BY_FIELD = r"""
    WITH lines AS (
        SELECT row_idx, unnest(parts) AS line, unnest(parts[2:]) AS next_line
        FROM (SELECT row_idx, string_split(error_text, chr(10)) AS parts FROM bad_records)
    ),
    found AS (
        SELECT row_idx, line AS field, regexp_extract(next_line, '\[type=([^,]*),', 1) AS code FROM lines
        WHERE regexp_full_match(line, '[A-Za-z]+') AND next_line LIKE '  %[type=%,%'
    )
    SELECT coalesce(field, 'unknown') AS field, coalesce(code, 'unknown') AS code, count(*) AS faults,
           100 * count(*) / (SELECT count(*) FROM bad_records) AS share_pct
    FROM bad_records LEFT JOIN found USING (row_idx) GROUP BY 1, 2
"""

UNPACK_REJECT_RECORDS = f"{WITH_UNPACKED_REJECTS} SELECT * FROM unpacked"
