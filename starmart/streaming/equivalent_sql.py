"""DuckDB SQL over a data directory's tables, equivalent to each feed's output once all input is processed."""

from starmart.plans.equivalent_sql import WITH_MERGED_TRANSACTIONS
from starmart.quality.equivalent_sql import WITH_VALIDATED_TEXT, WITH_VALIDATED_WORKBOOK
from starmart.reports.equivalent_sql import (
    MONTH,
    MONTHLY_GROWTH,
    TOTAL_AMOUNT_SUM,
    TOP_CUSTOMERS,
    WAREHOUSE_METRICS,
)

STREAM_GATE_LOAD = f"""{WITH_VALIDATED_TEXT}
    SELECT row_idx, a.ok IS NOT NULL AS accepted, a.customer_id, a.stock_code, transaction_date, total_amount
    FROM export LEFT JOIN accepted a USING (row_idx)
"""

STREAM_DAILY_QUALITY_ALERTS = f"""{WITH_VALIDATED_TEXT}
    SELECT invoice_date::DATE AS day, count(*) AS lines, count(*) FILTER (NOT ok) AS rejected,
           lines >= 20 AND 20 * rejected > lines AS alert
    FROM judged GROUP BY 1
"""

STREAM_MONTHLY_REVENUE = f"""{WITH_VALIDATED_WORKBOOK},
    months AS (SELECT {MONTH} AS month, {TOTAL_AMOUNT_SUM} AS monthly_revenue FROM accepted GROUP BY 1){MONTHLY_GROWTH}"""

STREAM_DIM_PRODUCTS = f"""{WITH_VALIDATED_WORKBOOK}
    SELECT stock_code, first(description ORDER BY row_idx) AS description, min(row_idx) AS first_row_idx
    FROM accepted GROUP BY stock_code
"""

STREAM_TOP_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id)::INT AS rank, * FROM ({TOP_CUSTOMERS})
"""

STREAM_LOAD_METRICS = (
    f"SELECT * EXCLUDE (total_customers, total_products) FROM ({WAREHOUSE_METRICS})"
)

STREAM_UPSERT_TRANSACTIONS = f"{WITH_MERGED_TRANSACTIONS} SELECT * FROM merged"
