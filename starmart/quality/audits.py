"""Audit loaded transactions for issues that constraints don't catch: duplicate lines and missing invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.numbers import percent, revenue_sum
from starmart.operators.rows import filter_no_pushdown
from starmart.operators.running import lag, with_window_measures
from starmart.schemas import FACT_COLUMNS

# A series prefix (e.g. CR for credit notes, empty for sales) followed by a sequence number.
INVOICE_NUMBER_PATTERN = r"\A([^0-9]*+)([0-9]{1,18})\z"


def summarize_duplicate_transactions(facts: DataFrame) -> DataFrame:
    """Return the monthly count and revenue of duplicate lines, comparing all fact columns except `transaction_id`."""
    line_counts_df = facts.groupBy(
        *[name for name in FACT_COLUMNS if name != "transaction_id"]
    ).count()
    monthly_df = line_counts_df.groupBy(
        month_start("transaction_date").alias("month")
    ).agg(
        F.sum("count").alias("lines"),
        revenue_sum(F.expr("total_amount * count")).alias("revenue"),
        F.expr("sum(count - 1) AS repeated_lines"),
        revenue_sum(F.expr("IF(count > 1, total_amount * (count - 1), NULL)")).alias(
            "repeated_revenue"
        ),
    )
    duplicate_revenue_pct = percent(F.col("repeated_revenue"), F.col("revenue"))
    return monthly_df.withColumns(
        {"month": month_label("month"), "repeated_pct": duplicate_revenue_pct}
    )


def find_invoice_number_gaps(facts: DataFrame) -> DataFrame:
    """Return the ranges of missing invoice numbers between the lowest and highest number of each series."""
    invoices_df = facts.select("invoice_no").distinct()
    series, digits = (
        F.regexp_extract("invoice_no", INVOICE_NUMBER_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = invoices_df.select(
        series.alias("series"), digits.try_cast("bigint").alias("number"), "invoice_no"
    )
    valid_df = filter_no_pushdown(parsed_df, F.col("number").isNotNull())
    lagged_df = with_window_measures(
        valid_df, ["series"], ["number", "invoice_no"], {"before": lag("number")}
    )
    return lagged_df.filter("number > before + 1").selectExpr(
        "series",
        "before + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - before - 1 AS missing",
    )
