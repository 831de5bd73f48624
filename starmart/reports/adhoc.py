"""Ad hoc Spark SQL queries over the tables in a data directory."""

from pyspark.sql import DataFrame

from starmart.storage.warehouse import Snapshot

QUARTERLY_REVENUE_QUERY = """
    WITH quarters AS (
        SELECT trunc(date(transaction_date), 'quarter') AS start, sum(total_amount) AS revenue, count(*) AS lines,
               lag(sum(total_amount)) OVER (ORDER BY min(transaction_date)) AS prev_revenue
        FROM {fact_transactions}
        GROUP BY start
    )
    SELECT concat(left(string(start), 5), 'Q', quarter(start)) AS quarter, revenue, lines, prev_revenue,
           try_divide(double(revenue - prev_revenue), double(prev_revenue)) * 100 AS growth_pct
    FROM quarters
    ORDER BY 1
"""


def create_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a session-scoped temporary view with the same name."""
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)


def compute_quarterly_revenue(facts: DataFrame) -> DataFrame:
    """Compute revenue and line counts per calendar quarter, with growth over the previous quarter that has data."""
    return facts.sparkSession.sql(QUARTERLY_REVENUE_QUERY, fact_transactions=facts)
