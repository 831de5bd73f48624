"""Product return reports. These read the workbook export because validation rejects negative quantities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_calendar_date
from starmart.functions.numbers import (
    fits_amount,
    is_finite,
    is_positive,
    is_whole,
    percent,
    revenue_sum,
    to_amount,
)
from starmart.operators.rows import filter_no_pushdown
from starmart.operators.timelines import as_of_join
from starmart.quality.cleaning import clean_lines
from starmart.reports.customers import is_registered
from starmart.reports.revenue import aggregate_by_month, with_month_labels
from starmart.schemas import REVENUE_TYPE


def compute_net_revenue(workbook: DataFrame) -> DataFrame:
    """Compute gross revenue, returned amount, net revenue and return percentage per month."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    line_amount = F.abs(quantity) * price
    is_valid = (
        is_whole(quantity)
        & (quantity != 0)
        & is_positive(price)
        & fits_amount(line_amount)
    )
    valid_lines = workbook.filter(is_valid & F.col("invoice_date").isNotNull()).select(
        F.col("invoice_date").alias("transaction_date"),
        "quantity",
        to_amount(line_amount).alias("amount"),
    )
    monthly_totals = aggregate_by_month(
        valid_lines,
        [],
        revenue_sum(F.expr("IF(quantity > 0, amount, NULL)")).alias("gross_revenue"),
        revenue_sum(F.expr("IF(quantity < 0, amount, NULL)")).alias("returned_amount"),
    )
    gross = F.col("gross_revenue")
    returned = F.col("returned_amount")
    derived_columns = {
        "net_revenue": (gross - returned).cast(REVENUE_TYPE),
        "return_pct": percent(returned, gross),
    }
    return with_month_labels(monthly_totals.withColumns(derived_columns))


def match_to_sales(workbook: DataFrame) -> DataFrame:
    """Match each registered customer's return line to their latest purchase of that product as of the return."""
    join_keys = ["customer_id", "stock_code"]
    is_valid = (
        F.col("invoice_date").isNotNull()
        & is_finite(F.col("quantity"))
        & is_positive(F.col("unit_price"))
    )

    def select_lines(condition: str) -> DataFrame:
        cleaned_df = clean_lines(workbook.filter(is_valid).filter(condition)).select(
            "row_idx", *join_keys, "invoice_date", "quantity"
        )
        return filter_no_pushdown(
            cleaned_df, is_registered() & (F.col("stock_code") != "")
        )

    return as_of_join(
        select_lines("quantity < 0"),
        select_lines("quantity > 0"),
        join_keys,
        "invoice_date",
        "row_idx",
    ).select(
        "row_idx",
        *join_keys,
        F.col("match.row_idx").alias("sale_row_idx"),
        F.datediff(
            to_calendar_date("invoice_date"), to_calendar_date("match.invoice_date")
        ).alias("days_since_sale"),
        F.expr("-quantity > match.quantity AS exceeds_sale"),
    )
