"""DuckDB SQL queries that reproduce the load jobs' results from the tables in a data folder."""

from starmart.functions.equivalent_sql import to_amount, to_revenue, trim
from starmart.quality.equivalent_sql import (
    TEXT_VALIDATION_CTES,
    WITH_VALIDATED_TEXT,
    WITH_VALIDATED_WORKBOOK,
    WITH_UNPACKED_REJECTS,
)
from starmart.reports.equivalent_sql import SUMMARY_METRICS, MONTH, TOTAL_AMOUNT_SUM
from starmart.sources.equivalent_sql import WITH_CSV_RECORDS

FACT_VALUE_COLUMNS = "invoice_no, customer_id, stock_code, quantity, unit_price, total_amount, transaction_date"

# CTEs: `checked` (validated staged rows), `winners` (latest valid row per id) and `merged` (all facts after the upsert).
WITH_MERGED_TRANSACTIONS = f"""
    WITH checked AS (
        SELECT * REPLACE (
            TRY_CAST(quantity AS INTEGER) AS quantity, {to_amount("unit_price")} AS unit_price,
            {to_amount("total_amount")} AS total_amount
        ),
        CASE WHEN transaction_id IS NULL OR invoice_no IS NULL OR quantity IS NULL OR transaction_date IS NULL
                  OR coalesce(isnan(unit_price) OR isnan(total_amount), true) THEN 'null_value'
             WHEN length(transaction_id) > 50
                  OR greatest(length(invoice_no), length(customer_id), length(stock_code)) > 20
                  OR TRY_CAST(quantity AS INTEGER) IS NULL OR {to_amount("unit_price")} IS NULL
                  OR {to_amount("total_amount")} IS NULL THEN 'capacity' END AS fault
        FROM staged_transactions
    ),
    winners AS (
        SELECT transaction_id, {FACT_VALUE_COLUMNS}, staged_row FROM checked WHERE fault IS NULL
        QUALIFY staged_row = max(staged_row) OVER (PARTITION BY transaction_id)
    ),
    changes AS (SELECT * EXCLUDE (staged_row) FROM winners EXCEPT FROM fact_transactions),
    merged AS (FROM winners UNION ALL SELECT *, NULL FROM fact_transactions ANTI JOIN winners USING (transaction_id))"""

FULL_REFRESH_LOAD = f"""{WITH_VALIDATED_TEXT}
    SELECT 'TXN_' || line_number AS transaction_id, {FACT_VALUE_COLUMNS} FROM accepted
"""

WORKBOOK_REFRESH_LOAD = f"""{WITH_VALIDATED_WORKBOOK}
    SELECT 'TXN_' || line_number AS transaction_id, {FACT_VALUE_COLUMNS},
           first(country) OVER (PARTITION BY customer_id ORDER BY row_idx) AS country,
           first(description) OVER (PARTITION BY stock_code ORDER BY row_idx) AS description
    FROM accepted
"""

CSV_FOLDER_LOAD = f"""{WITH_CSV_RECORDS}, {TEXT_VALIDATION_CTES}
    SELECT file_name, count(ok) AS records, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
           {to_revenue("sum(total_amount) FILTER (ok)")} AS revenue
    FROM csv_exports LEFT JOIN export USING (file_name) LEFT JOIN judged USING (row_idx) GROUP BY file_name
"""

STRICT_DATE_LOAD = rf"""
    WITH scanned AS (SELECT *, {trim("invoice_date")} AS written FROM ({WITH_CSV_RECORDS} FROM export)),
    export AS (
        SELECT * REPLACE (coalesce(CASE
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d:\d\d)?')
            THEN try_strptime(written, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y'])
            WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d(T\d\d:\d\d:\d\d)?')
            THEN try_strptime(written, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])
        END::VARCHAR, invoice_date) AS invoice_date) FROM scanned
    ), {TEXT_VALIDATION_CTES},
    files AS (
        SELECT file_name, count(ok) AS records, count(export.invoice_date) - count(judged.invoice_date) AS bad_dates,
               count(*) FILTER (ok) AS passed, max(judged.invoice_date) FILTER (ok) AS latest
        FROM csv_exports LEFT JOIN export USING (file_name) LEFT JOIN judged USING (row_idx) GROUP BY file_name
    )
    SELECT file_name, records, bad_dates, bad_dates > 0 AS stopped, if(stopped, 0, passed) AS loaded,
           if(stopped, NULL, latest) AS last_date
    FROM files
"""

LOAD_TO_METRICS = f"""{WITH_VALIDATED_TEXT},
    totals AS (
        SELECT count(*) AS loaded, (SELECT count(*) FROM judged WHERE NOT ok) AS rejected, {TOTAL_AMOUNT_SUM} AS revenue,
               count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products, sum(quantity) AS items
        FROM accepted
    ){SUMMARY_METRICS}"""

LOAD_DIM_CUSTOMERS = f"""{WITH_VALIDATED_TEXT}
    SELECT customer_id, first(country ORDER BY row_idx) AS country FROM accepted GROUP BY customer_id
"""

LOAD_DIM_PRODUCTS = f"""{WITH_VALIDATED_TEXT}
    SELECT stock_code, first(description ORDER BY row_idx) AS description FROM accepted GROUP BY stock_code
"""

REFRESH_RESTART_AFTER_STOP = f"""{WITH_VALIDATED_TEXT}
    SELECT 'stopped' AS stage, 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
    UNION ALL SELECT 'stopped', 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'stopped', 'fact_transactions', count(*) FROM fact_transactions
    UNION ALL SELECT 'stopped', 'bad_records', count(*) FROM bad_records
    UNION ALL SELECT 'finished', 'dim_customers', count(DISTINCT customer_id) FROM accepted
    UNION ALL SELECT 'finished', 'dim_products', count(DISTINCT stock_code) FROM accepted
    UNION ALL SELECT 'finished', 'fact_transactions', count(*) FROM accepted
    UNION ALL SELECT 'finished', 'bad_records', count(*) FROM judged WHERE NOT ok
"""

PUBLISH_TO_SQL_DATABASE = f"""{WITH_VALIDATED_WORKBOOK}
    SELECT 'fact_transactions' AS table_name, count(*) AS row_count, {TOTAL_AMOUNT_SUM} AS revenue FROM accepted
    UNION ALL SELECT 'dim_customers', count(DISTINCT customer_id), NULL FROM accepted
    UNION ALL SELECT 'dim_products', count(DISTINCT stock_code), NULL FROM accepted
"""

INCREMENTAL_LOAD = f"""{WITH_VALIDATED_TEXT},
    next_id AS (
        SELECT coalesce(max(transaction_id[5:]::BIGINT) + 1, 0) FROM fact_transactions
        WHERE regexp_full_match(transaction_id, 'TXN_[0-9]{{1,18}}')
    )
    SELECT 'TXN_' || (line_number + (FROM next_id)) AS transaction_id, row_idx, customer_id, stock_code, total_amount,
           coalesce(c.country, first(a.country) OVER (PARTITION BY customer_id ORDER BY row_idx)) AS country,
           c.customer_id IS NULL AS new_customer, p.stock_code IS NULL AS new_product
    FROM accepted a LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (stock_code)
"""

APPEND_CHECKED_BATCH = f"""{WITH_MERGED_TRANSACTIONS},
    linked AS (
        SELECT s.*, CASE WHEN fault IS NOT NULL THEN fault
                         WHEN s.customer_id IS DISTINCT FROM c.customer_id THEN 'unknown_key'
                         WHEN s.stock_code IS DISTINCT FROM p.stock_code THEN 'unknown_key' END AS refusal
        FROM checked s LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (stock_code)
    ),
    decided AS (
        SELECT *, refusal IS NULL AND transaction_id NOT IN (SELECT transaction_id FROM fact_transactions)
                  AND staged_row = min(staged_row) OVER (PARTITION BY transaction_id, refusal) AS loaded
        FROM linked
    )
    SELECT staged_row, transaction_id, coalesce(refusal, if(loaded, 'loaded', 'duplicate_key')) AS outcome,
           if(loaded, unit_price, NULL) AS unit_price, if(loaded, total_amount, NULL) AS total_amount
    FROM decided
"""

UPSERT_TRANSACTIONS = f"""{WITH_MERGED_TRANSACTIONS}
    SELECT * EXCLUDE (staged_row),
           CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM fact_transactions) THEN 'inserted'
                WHEN transaction_id IN (SELECT transaction_id FROM changes) THEN 'updated' ELSE 'kept' END AS action
    FROM merged
"""

UPSERT_DIMENSIONS = """
    WITH stored AS (
        SELECT 'dim_customers' AS table_name, customer_id AS key_value, country AS attribute FROM dim_customers
        UNION ALL SELECT 'dim_products', stock_code, description FROM dim_products
    ),
    winners AS (
        FROM (
            SELECT 'dim_customers' AS table_name, customer_id AS key_value, country AS attribute, staged_row
            FROM staged_customers WHERE length(country) <= 100
            UNION ALL SELECT 'dim_products', stock_code, description, staged_row FROM staged_products
        )
        WHERE length(key_value) <= 20 QUALIFY staged_row = max(staged_row) OVER (PARTITION BY table_name, key_value)
    )
    SELECT table_name, key_value, if(staged_row IS NULL, s.attribute, w.attribute) AS attribute,
           s.attribute AS old_attribute,
           CASE WHEN s.key_value IS NULL THEN 'inserted'
                WHEN staged_row IS NOT NULL AND w.attribute IS DISTINCT FROM s.attribute THEN 'updated'
                ELSE 'kept' END AS action
    FROM stored s FULL JOIN winners w USING (table_name, key_value)
"""

RESTATE_CHANGED_MONTHS = f"""{WITH_MERGED_TRANSACTIONS},
    affected AS (
        SELECT {MONTH} AS month FROM changes
        UNION SELECT {MONTH} FROM fact_transactions SEMI JOIN changes USING (transaction_id)
    ),
    earlier AS (SELECT {MONTH} AS month, count(*) AS lines, {TOTAL_AMOUNT_SUM} AS revenue FROM fact_transactions GROUP BY 1),
    later AS (SELECT {MONTH} AS month, count(*) AS lines, {TOTAL_AMOUNT_SUM} AS revenue FROM merged GROUP BY 1)
    SELECT month, coalesce(earlier.lines, 0) AS rows_before, {to_revenue("earlier.revenue")} AS revenue_before,
           coalesce(later.lines, 0) AS rows_after, {to_revenue("later.revenue")} AS revenue_after
    FROM affected LEFT JOIN earlier USING (month) LEFT JOIN later USING (month)
"""

CUSTOMER_COUNTRY_HISTORY = f"""{WITH_VALIDATED_WORKBOOK},
    moves AS (
        SELECT *, country IS DISTINCT FROM lag(country) OVER in_time AS moved FROM accepted
        WHERE customer_id != 'GUEST_USER' WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_date, row_idx)
    ),
    versions AS (
        SELECT *, sum(moved::INT) OVER (PARTITION BY customer_id ORDER BY invoice_date, row_idx)::INT AS version
        FROM moves
    )
    SELECT customer_id, version, country, min(invoice_date) AS valid_from,
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, count(*) AS lines
    FROM versions GROUP BY customer_id, version, country
"""

RECOVER_REJECTED_LINES = f"""{WITH_UNPACKED_REJECTS}
    FROM (
        SELECT row_idx, invoice_no, customer_id, stock_code, TRY_CAST(quantity AS INTEGER) AS quantity,
               {to_amount("unit_price")} AS unit_price, {to_amount("quantity * unit_price")} AS total_amount,
               invoice_date AS transaction_date, c.country
        FROM unpacked u JOIN dim_customers c USING (customer_id)
        WHERE u.country IS NULL AND customer_id != 'GUEST_USER' AND length(invoice_no) <= 20
          AND length(stock_code) <= 20 AND quantity = floor(quantity) AND quantity > 0 AND unit_price > 0
    )
    WHERE COLUMNS(*) IS NOT NULL
"""

ERASE_INACTIVE_CUSTOMERS = f"""{WITH_UNPACKED_REJECTS},
    expired AS (
        SELECT customer_id FROM fact_transactions JOIN dim_customers USING (customer_id)
        WHERE customer_id != 'GUEST_USER' GROUP BY customer_id
        HAVING (SELECT max(transaction_date)::DATE FROM fact_transactions) - max(transaction_date)::DATE > 365
    ),
    held AS (
        SELECT 'dim_customers' AS table_name, customer_id AS row_key, customer_id AS id
        FROM dim_customers ANTI JOIN expired USING (customer_id)
        UNION ALL SELECT 'fact_transactions', transaction_id, customer_id FROM fact_transactions
        UNION ALL SELECT 'bad_records', row_idx::VARCHAR,
                         CASE WHEN json_type(line, '$.CustomerID') = 'VARCHAR' THEN line ->> 'CustomerID' END
        FROM objects
    )
    SELECT table_name, row_key, CASE WHEN expired.customer_id IS NULL THEN id END AS customer_id,
           expired.customer_id IS NOT NULL AS erased
    FROM held LEFT JOIN expired ON expired.customer_id = id
"""
