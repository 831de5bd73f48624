"""DuckDB SQL equivalents of the exact (non-approximate) reports, run against the tables in a data directory."""

from starmart.functions.equivalent_sql import (
    to_amount,
    divide_half_even,
    to_revenue,
    trim,
    upper,
)

MONTH = "strftime(transaction_date, '%Y-%m')"
DAY = "CAST(transaction_date AS DATE)"
TOTAL_AMOUNT_SUM = to_revenue("sum(total_amount)")
REGISTERED_TRANSACTIONS = "(FROM fact_transactions WHERE customer_id != 'GUEST_USER')"
RECENCY_DAYS = (
    f"CAST((SELECT max({DAY}) FROM fact_transactions) - max({DAY}) AS INTEGER)"
)

# Computes the summary metrics from a single-row `totals` CTE.
SUMMARY_METRICS = f"""
    SELECT loaded + rejected AS total_records_processed, loaded AS valid_records_loaded,
           rejected AS invalid_records_rejected,
           {divide_half_even("100 * loaded", "loaded + rejected")} AS data_quality_percentage,
           CAST(revenue AS DOUBLE) AS total_revenue, customers AS total_customers, products AS total_products,
           {divide_half_even("revenue", "loaded")} AS average_order_value,
           CAST(coalesce(items, 0) AS BIGINT) AS total_items_sold
    FROM totals
"""

# Computes month-over-month growth from a `months` CTE of monthly revenue.
MONTHLY_GROWTH = """
    SELECT *, (monthly_revenue - prev_month_revenue)::DOUBLE / nullif(prev_month_revenue, 0) * 100 AS growth_pct
    FROM (SELECT *, lag(monthly_revenue) OVER (ORDER BY month) AS prev_month_revenue FROM months) ORDER BY month
"""

BASKET_ITEMS = "items AS (SELECT DISTINCT invoice_no, stock_code FROM fact_transactions WHERE stock_code IS NOT NULL)"
BASKET_COUNT = "(SELECT count(DISTINCT invoice_no) FROM items)"

WAREHOUSE_METRICS = f"""
    WITH totals AS (
        SELECT count(*) AS loaded, {TOTAL_AMOUNT_SUM} AS revenue, sum(quantity) AS items,
               (SELECT count(*) FROM bad_records) AS rejected, (SELECT count(*) FROM dim_customers) AS customers,
               (SELECT count(*) FROM dim_products) AS products
        FROM fact_transactions
    ){SUMMARY_METRICS}"""

DASHBOARD_METRIC_CARDS = f"""
    SELECT CAST(unnest(range(1, 10)) AS INTEGER) AS position,
           unnest([
               'Total Records Processed', 'Valid Records Loaded', 'Invalid Records Rejected', 'Data Quality',
               'Total Revenue', 'Total Customers', 'Total Products', 'Avg Order Value', 'Total Items Sold'
           ]) AS label,
           unnest([
               printf('%,d', total_records_processed), printf('%,d', valid_records_loaded),
               printf('%,d', invalid_records_rejected),
               if(total_records_processed > 0, data_quality_percentage::VARCHAR, '0') || '%',
               printf('$%,.2f', total_revenue), printf('%,d', total_customers), printf('%,d', total_products),
               printf('$%,.2f', average_order_value), printf('%,d', total_items_sold)
           ]) AS value
    FROM ({WAREHOUSE_METRICS})
"""

NULL_PROFILE = """
    SELECT 'dim_customers' AS table_name, count(*) AS total_rows, sum((customer_id IS NULL)::INT)::BIGINT AS nulls
    FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), sum((stock_code IS NULL)::INT)::BIGINT FROM dim_products
    UNION ALL SELECT 'fact_transactions', count(*), sum((transaction_id IS NULL)::INT)::BIGINT FROM fact_transactions
"""

MONTHLY_REVENUE = f"""
    WITH months AS (SELECT {MONTH} AS month, {TOTAL_AMOUNT_SUM} AS monthly_revenue FROM fact_transactions GROUP BY 1)
    {MONTHLY_GROWTH}"""

QUARTERLY_REVENUE = f"""
    SELECT *, (revenue - prev_revenue)::DOUBLE / nullif(prev_revenue, 0) * 100 AS growth_pct
    FROM (
        SELECT strftime(transaction_date, '%Y-Q') || quarter(transaction_date) AS quarter, {TOTAL_AMOUNT_SUM} AS revenue,
               count(*) AS lines, lag(revenue) OVER (ORDER BY min(transaction_date)) AS prev_revenue
        FROM fact_transactions GROUP BY 1
    ) ORDER BY quarter
"""

TOP_CUSTOMERS = f"""
    SELECT customer_id, country, {TOTAL_AMOUNT_SUM} AS total_spent, count(*) AS total_orders
    FROM fact_transactions JOIN dim_customers USING (customer_id) GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 10
"""

TOP_PRODUCTS = f"""
    SELECT description, {TOTAL_AMOUNT_SUM} AS revenue
    FROM fact_transactions JOIN dim_products USING (stock_code) GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""

TOP_PRODUCTS_FOLDED = f"""
    SELECT min(p.description) AS description, {TOTAL_AMOUNT_SUM} AS revenue, count(DISTINCT p.description) AS spellings
    FROM fact_transactions JOIN dim_products p USING (stock_code)
    GROUP BY strip_accents(lower(p.description)) ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
"""

DASHBOARD_SNAPSHOT = f"""
    SELECT view_name, item, {to_revenue("amount")} AS amount
    FROM (
        SELECT 'monthly_revenue' AS view_name, month AS item, monthly_revenue AS amount FROM ({MONTHLY_REVENUE})
        UNION ALL SELECT 'top_customers', customer_id, total_spent FROM ({TOP_CUSTOMERS})
        UNION ALL SELECT 'top_products', description, revenue FROM ({TOP_PRODUCTS})
        UNION ALL SELECT 'errors', error_text, count(*) FROM bad_records WHERE error_text IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'totals', 'loaded', count(*) FROM fact_transactions
        UNION ALL SELECT 'totals', 'rejected', count(*) FROM bad_records
        UNION ALL SELECT 'totals', 'revenue', sum(total_amount) FROM fact_transactions
        UNION ALL SELECT 'totals', 'items', sum(quantity) FROM fact_transactions
    )
"""

COUNTRY_MONTHLY_GROWTH = f"""
    WITH months AS (
        SELECT country, {MONTH} AS month, {TOTAL_AMOUNT_SUM} AS revenue
        FROM fact_transactions LEFT JOIN dim_customers USING (customer_id) GROUP BY ALL
    )
    SELECT *, (revenue - prev_revenue)::DOUBLE / nullif(prev_revenue, 0) * 100 AS growth_pct
    FROM (SELECT *, lag(revenue) OVER (PARTITION BY country ORDER BY month) AS prev_revenue FROM months)
"""

DAILY_REVENUE_TREND = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min({DAY}), max({DAY}), INTERVAL 1 DAY))::DATE AS day FROM fact_transactions
    ),
    days AS (
        SELECT day, {TOTAL_AMOUNT_SUM} AS revenue, count(transaction_id) AS lines
        FROM calendar LEFT JOIN fact_transactions ON day = {DAY} GROUP BY day
    )
    SELECT *, avg(revenue) OVER (ORDER BY day ROWS 6 PRECEDING)::DOUBLE AS avg_7d,
           {to_revenue("sum(revenue) OVER (PARTITION BY year(day) ORDER BY day)")} AS year_to_date
    FROM days
"""

REVENUE_ROLLUP = f"""
    SELECT CASE grouping(country, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country'
                ELSE 'total' END AS level,
           country, year, month, {TOTAL_AMOUNT_SUM} AS revenue, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
           count(DISTINCT customer_id) AS customers
    FROM (
        SELECT *, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month
        FROM fact_transactions LEFT JOIN dim_customers USING (customer_id)
    )
    GROUP BY ROLLUP (country, year, month)
"""

REVENUE_RECONCILIATION = f"""
    SELECT {MONTH} AS month, {TOTAL_AMOUNT_SUM} AS revenue,
           {to_revenue("sum(total_amount) FILTER (c.customer_id IS NOT NULL)")} AS customer_revenue,
           {to_revenue("sum(total_amount) FILTER (p.stock_code IS NOT NULL)")} AS product_revenue,
           count(*) FILTER (c.customer_id IS NULL OR p.stock_code IS NULL) AS unmatched_lines,
           count(*) FILTER (total_amount != quantity::HUGEINT * unit_price) AS mismatched_lines,
           {to_revenue("sum(total_amount - quantity::HUGEINT * unit_price)")} AS amount_gap
    FROM fact_transactions LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_products p USING (stock_code)
    GROUP BY 1
"""

PRICE_VOLUME_BRIDGE = f"""
    WITH sold AS (
        SELECT stock_code, date_trunc('month', transaction_date) AS start, sum(quantity) AS units, {TOTAL_AMOUNT_SUM} AS amount
        FROM fact_transactions GROUP BY ALL
    ),
    pairs AS (
        SELECT coalesce(now.start, past.start + INTERVAL 1 YEAR) AS start, now.units, now.amount,
               past.units AS past_units, past.amount AS past_amount, now.units > 0 AND past.units > 0 AS priced
        FROM sold now FULL JOIN sold past
          ON past.stock_code IS NOT DISTINCT FROM now.stock_code AND past.start + INTERVAL 1 YEAR = now.start
    )
    SELECT strftime(start, '%Y-%m') AS month, {to_revenue("sum(past_amount)")} AS revenue_year_before,
           coalesce(sum((amount / units - past_amount / past_units) * units) FILTER (priced), 0) AS price_effect,
           coalesce(sum((units - past_units) * (past_amount / past_units)) FILTER (priced), 0) AS volume_effect,
           {to_revenue("sum(amount) FILTER (past_units IS NULL)")} AS gained_products,
           {to_revenue("-sum(past_amount) FILTER (units IS NULL)")} AS lost_products,
           {to_revenue("sum(amount - past_amount) FILTER (NOT priced)")} AS returned_products,
           {to_revenue("sum(amount)")} AS revenue
    FROM pairs GROUP BY start HAVING count(units) > 0 AND count(past_units) > 0
"""

CUSTOMER_REVENUE_BRIDGE = f"""
    WITH bought AS (
        SELECT customer_id, date_trunc('month', transaction_date) AS start, {TOTAL_AMOUNT_SUM} AS amount,
               start = min(start) OVER (PARTITION BY customer_id) AS is_first
        FROM fact_transactions GROUP BY 1, 2
    ),
    pairs AS (
        SELECT coalesce(now.start, past.start + INTERVAL 1 MONTH) AS start, now.amount, now.is_first,
               past.amount AS earlier,
               coalesce(now.customer_id, past.customer_id, 'GUEST_USER') != 'GUEST_USER' AS known
        FROM bought now FULL JOIN bought past
          ON past.customer_id IS NOT DISTINCT FROM now.customer_id AND past.start + INTERVAL 1 MONTH = now.start
    )
    SELECT strftime(start, '%Y-%m') AS month, {to_revenue("sum(earlier)")} AS prev_revenue,
           {to_revenue("sum(amount) FILTER (known AND is_first)")} AS new_customers,
           {to_revenue("sum(amount) FILTER (known AND NOT is_first AND earlier IS NULL)")} AS returning_customers,
           {to_revenue("sum(amount - earlier) FILTER (known AND amount > earlier)")} AS growing_customers,
           {to_revenue("sum(amount - earlier) FILTER (known AND amount < earlier)")} AS shrinking_customers,
           {to_revenue("-sum(earlier) FILTER (known AND amount IS NULL)")} AS lapsed_customers,
           {to_revenue("sum(coalesce(amount, 0) - coalesce(earlier, 0)) FILTER (NOT known)")} AS anonymous_sales,
           {to_revenue("sum(amount)")} AS revenue
    FROM pairs WHERE start <= (SELECT max(start) FROM bought) GROUP BY start
"""

INVOICE_ORDER_VALUES = f"""
    SELECT month, count(*) AS invoices, avg(value)::DOUBLE AS mean_value, avg(lines) AS mean_lines,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
           list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90_value, max(value) AS max_value
    FROM (SELECT min({MONTH}) AS month, {TOTAL_AMOUNT_SUM} AS value, count(*) AS lines FROM fact_transactions GROUP BY invoice_no)
    GROUP BY month
"""

CUSTOMER_LIFETIME_VALUE = f"""
    SELECT customer_id, country, {TOTAL_AMOUNT_SUM} AS total_spent, count(transaction_id) AS total_orders,
           count(DISTINCT invoice_no) AS invoices, min(transaction_date) AS first_purchase,
           max(transaction_date) AS last_purchase, rank() OVER (ORDER BY total_spent DESC) AS spend_rank
    FROM dim_customers LEFT JOIN fact_transactions USING (customer_id) GROUP BY customer_id, country
"""

CUSTOMER_STATEMENTS = f"""
    WITH lifetime AS (
        SELECT *, sum(total_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS so_far
        FROM {REGISTERED_TRANSACTIONS} SEMI JOIN dim_customers USING (customer_id)
    )
    SELECT transaction_id, customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS line_no,
           transaction_date, description, total_amount, {to_revenue("so_far")} AS running_spend
    FROM lifetime LEFT JOIN dim_products USING (stock_code)
    WHERE transaction_date >= '2023-10-01' AND transaction_date < '2024-01-01'
"""

CUSTOMER_PURCHASE_GAPS = f"""
    WITH gaps AS (
        SELECT *, (transaction_date - lag(transaction_date) OVER in_order)::INT AS gap
        FROM (SELECT DISTINCT customer_id, {DAY} AS transaction_date FROM {REGISTERED_TRANSACTIONS})
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_date)
    )
    SELECT *, days_since_last > 2 * median_gap AS overdue
    FROM (
        SELECT customer_id, count(*) AS purchase_days, list(gap ORDER BY gap)[count(*) // 2] AS median_gap,
               max(gap) AS longest_gap, {RECENCY_DAYS} AS days_since_last
        FROM gaps GROUP BY customer_id
    )
"""

CUSTOMER_RFM_SCORES = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
    FROM (
        SELECT customer_id, {RECENCY_DAYS} AS recency_days, count(DISTINCT invoice_no) AS invoices,
               {TOTAL_AMOUNT_SUM} AS total_spent
        FROM {REGISTERED_TRANSACTIONS} GROUP BY customer_id
    )
"""

COHORT_RETENTION = f"""
    WITH lines AS (
        SELECT *, date_trunc('month', min({DAY}) OVER (PARTITION BY customer_id)) AS joined FROM {REGISTERED_TRANSACTIONS}
    ),
    sizes AS (SELECT joined, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY joined)
    SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, {DAY})::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           100 * active_customers / cohort_size AS retention_pct, {TOTAL_AMOUNT_SUM} AS revenue
    FROM lines JOIN sizes USING (joined) GROUP BY 1, 2, cohort_size
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code)::INT AS rank,
           stock_code, description, revenue,
           100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS share_pct
    FROM (
        SELECT country, stock_code, description, {TOTAL_AMOUNT_SUM} AS revenue
        FROM fact_transactions JOIN dim_customers USING (customer_id) JOIN dim_products USING (stock_code) GROUP BY ALL
    )
    QUALIFY rank <= 10
"""

PRODUCT_YEAR_OVER_YEAR = f"""
    WITH months AS (
        SELECT stock_code, date_trunc('month', transaction_date) AS start, sum(quantity)::BIGINT AS units,
               {TOTAL_AMOUNT_SUM} AS revenue
        FROM fact_transactions WHERE stock_code IS NOT NULL GROUP BY ALL
    )
    SELECT now.stock_code, strftime(now.start, '%Y-%m') AS month, now.units, now.revenue,
           past.revenue AS revenue_year_before,
           (now.revenue - past.revenue)::DOUBLE / nullif(past.revenue, 0) * 100 AS growth_pct
    FROM months now LEFT JOIN months past
      ON past.stock_code = now.stock_code AND past.start + INTERVAL 1 YEAR = now.start
"""

PRODUCT_ABC_CLASSES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER by_revenue AS rank, {to_revenue("sum(revenue) OVER by_revenue")} AS cumulative_revenue,
               sum(revenue) OVER () AS total
        FROM (SELECT stock_code, {TOTAL_AMOUNT_SUM} AS revenue FROM dim_products LEFT JOIN fact_transactions USING (stock_code)
              GROUP BY ALL)
        WINDOW by_revenue AS (ORDER BY revenue DESC, stock_code)
    )
    SELECT * EXCLUDE (total),
           CASE WHEN total <= 0 THEN 'C' WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
                WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""

PRICE_OUTLIERS = """
    WITH medians AS (
        SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM fact_transactions GROUP BY stock_code HAVING count(*) >= 10
    )
    SELECT transaction_id, stock_code, unit_price, median_price,
           if(unit_price > median_price, 'high', 'low') AS direction
    FROM fact_transactions JOIN medians USING (stock_code)
    WHERE median_price > 0 AND (unit_price >= 10 * median_price OR 10 * unit_price <= median_price)
"""

SIMILAR_DESCRIPTIONS = f"""
    WITH texts AS (
        SELECT {upper("description")} AS text, count(*) AS products FROM dim_products GROUP BY 1 HAVING text != ''
    ),
    cuts AS (
        SELECT *, left(text, place - 1) || substr(text, place + 1) AS rest
        FROM (SELECT *, unnest(range(1, length(text) + 1)) AS place FROM texts)
    ),
    pairs AS (
        SELECT a.text AS one, b.text AS other FROM cuts a JOIN cuts b USING (place, rest) WHERE a.text < b.text
        UNION SELECT least(rest, a.text), greatest(rest, a.text) FROM cuts a JOIN texts b ON b.text = a.rest
    )
    SELECT one AS description_a, other AS description_b, a.products AS products_a, b.products AS products_b
    FROM pairs JOIN texts a ON a.text = one JOIN texts b ON b.text = other
"""

PRODUCT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE labels AS (
        SELECT DISTINCT {upper(trim("stock_code"))} AS code, nullif({upper(trim("description"))}, '') AS label
        FROM sheet_lines
        WHERE code != '' AND quantity > 0 AND unit_price > 0 AND isfinite(quantity) AND isfinite(unit_price)
    ),
    reached(stock_code, other) AS (
        SELECT code, code FROM labels
        UNION SELECT stock_code, b.code FROM reached JOIN labels a ON a.code = other JOIN labels b USING (label)
    )
    SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY stock_code
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH {BASKET_ITEMS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM items),
    pairs AS (
        SELECT a.stock_code, b.stock_code AS partner_code, count(*) AS together, together / a.baskets AS confidence,
               together / a.baskets * {BASKET_COUNT} / b.baskets AS lift
        FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code != b.stock_code
        GROUP BY 1, 2, a.baskets, b.baskets HAVING together >= 3
    )
    SELECT stock_code, row_number() OVER (PARTITION BY stock_code ORDER BY together DESC, partner_code)::INT AS rank,
           * EXCLUDE (stock_code)
    FROM pairs QUALIFY rank <= 5
"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE {BASKET_ITEMS},
    held(invoice_no, codes) AS (
        SELECT invoice_no, [stock_code] FROM items
        UNION ALL
        SELECT invoice_no, list_append(codes, stock_code) AS longer FROM held JOIN items USING (invoice_no)
        WHERE stock_code > codes[-1] QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(20, {BASKET_COUNT} / 1000)
    )
    SELECT array_to_string(codes, '|') AS stock_codes, len(codes)::INT AS set_size, count(*) AS baskets,
           count(*) / {BASKET_COUNT} AS support
    FROM held WHERE len(codes) > 1 GROUP BY codes
"""

NET_REVENUE_AFTER_RETURNS = f"""
    WITH lines AS (
        SELECT *, {to_amount("abs(quantity) * unit_price")} AS amount FROM sheet_lines
        WHERE invoice_date IS NOT NULL AND quantity = floor(quantity) AND quantity != 0 AND unit_price > 0
    )
    SELECT strftime(invoice_date, '%Y-%m') AS month, {to_revenue("sum(amount) FILTER (quantity > 0)")} AS gross_revenue,
           {to_revenue("sum(amount) FILTER (quantity < 0)")} AS returned_amount,
           {to_revenue("gross_revenue - returned_amount")} AS net_revenue,
           100 * returned_amount::DOUBLE / nullif(gross_revenue, 0) AS return_pct
    FROM lines WHERE amount IS NOT NULL GROUP BY 1
"""

MATCH_RETURNS_TO_SALES = f"""
    WITH lines AS (
        SELECT row_idx, {upper(trim("customer_id"))} AS customer, {upper(trim("stock_code"))} AS code, invoice_date,
               quantity
        FROM sheet_lines
        WHERE invoice_date IS NOT NULL AND code != '' AND isfinite(quantity) AND isfinite(unit_price)
          AND unit_price > 0 AND customer NOT IN ('', 'NAN', 'GUEST_USER')
    )
    SELECT r.row_idx, r.customer AS customer_id, r.code AS stock_code, s.row_idx AS sale_row_idx,
           (r.invoice_date::DATE - s.invoice_date::DATE)::INT AS days_since_sale,
           -r.quantity > s.quantity AS exceeds_sale
    FROM lines r LEFT JOIN lines s
      ON s.customer = r.customer AND s.code = r.code AND s.quantity > 0 AND s.invoice_date <= r.invoice_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (PARTITION BY r.row_idx ORDER BY s.invoice_date DESC, s.row_idx DESC) = 1
"""

PUBLISH_API_RESPONSES = f"""
    WITH figures AS (SELECT COLUMNS(*)::DOUBLE FROM ({WAREHOUSE_METRICS})),
    months AS (SELECT month, COLUMNS(* EXCLUDE (month))::DOUBLE FROM ({MONTHLY_REVENUE})),
    customers AS (SELECT customer_id, country, COLUMNS('total_.*')::DOUBLE FROM ({TOP_CUSTOMERS}))
    SELECT 'metrics' AS document, '' AS item, member, value, NULL::VARCHAR AS country
    FROM figures UNPIVOT (value FOR member IN (COLUMNS(*)))
    UNION ALL SELECT 'monthly_revenue', month, member, value, NULL
    FROM months UNPIVOT INCLUDE NULLS (value FOR member IN (monthly_revenue, prev_month_revenue, growth_pct))
    UNION ALL SELECT 'top_customers', customer_id, member, value, country
    FROM customers UNPIVOT (value FOR member IN (total_spent, total_orders))
    UNION ALL SELECT 'data_quality', '', 'total_bad_records', count(*), NULL FROM bad_records
    UNION ALL SELECT 'data_quality', error_text, 'error_distribution', count(*), NULL
    FROM bad_records WHERE error_text IS NOT NULL GROUP BY error_text
"""
