"""Revenue over time and by country.

Every window here runs over sums per month or day, so the calendar bounds what one task receives.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_calendar_date, month_label, month_start
from starmart.functions.numbers import growth_percent, revenue_sum
from starmart.operators.joins import lookup_join, with_exists_flag
from starmart.operators.ranks import cumulative_counts, quantile
from starmart.operators.rows import union_by_name
from starmart.schemas import REVENUE_TYPE


def aggregate_by_month(
    facts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by the keys and by `month`, which is the first day of the transaction's month."""
    return facts.groupBy(*keys, month_start("transaction_date").alias("month")).agg(
        *aggregates
    )


def with_month_labels(rows: DataFrame) -> DataFrame:
    """The rows with their `month` as `YYYY-MM`."""
    return rows.withColumn("month", month_label("month"))


def with_country(rows: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Add the `country` of each row's customer, null if the dimension does not know the customer."""
    return lookup_join(
        rows, customers.select("customer_id", "country"), "customer_id", how
    )


def sum_revenue_by_month(facts: DataFrame) -> DataFrame:
    """The revenue of every month that has a transaction."""
    return with_month_labels(
        aggregate_by_month(
            facts, [], revenue_sum("total_amount").alias("monthly_revenue")
        )
    )


def with_monthly_growth(sums: DataFrame) -> DataFrame:
    """Compare each of the `monthly_sums` with the latest earlier month that is present."""
    return _with_growth(sums, [], "monthly_revenue", "prev_month_revenue").orderBy(
        "month"
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per month in ascending order, with the previous month's and the growth in percent."""
    return with_monthly_growth(sum_revenue_by_month(facts))


def compute_country_monthly_growth(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue and growth per customer country. Unknown customers make up the null country."""
    located = with_country(
        aggregate_by_month(
            facts, ["customer_id"], F.sum("total_amount").alias("spent")
        ),
        customers,
    )
    sums = located.groupBy("country", "month").agg(
        revenue_sum("spent").alias("revenue")
    )
    return with_month_labels(_with_growth(sums, ["country"], "revenue", "prev_revenue"))


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Revenue for every day from the first to the last sale, with its 7-day mean and the year to date."""
    trading_days = facts.groupBy(
        to_calendar_date("transaction_date").alias("traded")
    ).agg(revenue_sum("total_amount").alias("revenue"), F.count("*").alias("lines"))
    until = F.coalesce(
        F.date_sub(F.lead("traded").over(Window.orderBy("traded")), 1), "traded"
    )
    calendar = trading_days.withColumn("until", until).withColumn(
        "day", F.explode(F.sequence("traded", "until"))
    )
    days = calendar.select(
        "day",
        F.expr("IF(day = traded, revenue, 0)").cast(REVENUE_TYPE).alias("revenue"),
        F.expr("IF(day = traded, lines, 0) AS lines"),
    )
    week = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    year = Window.partitionBy(F.year("day")).orderBy("day")
    return days.withColumns(
        {
            "avg_7d": F.sum("revenue").over(week).cast("double")
            / F.count("*").over(week),
            "year_to_date": F.sum("revenue").over(year).cast(REVENUE_TYPE),
        }
    )


def rollup(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, lines and exact numbers of invoices and customers by country, year and month, with subtotals.

    A rollup copies each row for every level and every distinct count. So the two counts get a rollup each,
    over lines that were first reduced to one row per month and invoice or customer.
    """
    sums = [F.sum("total_amount").alias("revenue"), F.count("*").alias("lines")]
    customer_months = aggregate_by_month(facts, ["customer_id"], *sums)
    invoice_months = aggregate_by_month(
        with_country(facts, customers), ["country", "invoice_no"], F.count("*")
    )
    parts = [
        _apply_rollup(invoice_months, "count(DISTINCT invoice_no) AS invoices"),
        _apply_rollup(
            with_country(customer_months, customers),
            "count(DISTINCT customer_id) AS customers",
            "sum(revenue) AS revenue",
            "sum(lines) AS lines",
        ),
        # A rollup of no rows has no grand total.
        facts.sparkSession.sql("SELECT 'total' AS level"),
    ]
    counts = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("lines", "invoices", "customers")
    ]
    groups = union_by_name(parts).groupBy("level", "country", "year", "month")
    return groups.agg(revenue_sum("revenue").alias("revenue"), *counts)


def reconcile_revenue(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Per month, how much revenue the dimensions cover and how far totals are from quantity times price."""
    linked = with_exists_flag(facts, customers, "customer_id", "has_customer")
    per_product = aggregate_by_month(
        linked.withColumn("gap", F.expr("total_amount - quantity * unit_price")),
        ["stock_code", "has_customer"],
        F.expr("sum(total_amount) AS amount"),
        F.expr("count(*) AS lines"),
        F.expr("count_if(gap != 0) AS mismatched"),
        F.expr("sum(gap) AS gap"),
    )
    sums = (
        with_exists_flag(per_product, products, "stock_code", "has_product")
        .groupBy("month")
        .agg(
            revenue_sum("amount").alias("revenue"),
            revenue_sum(F.expr("IF(has_customer, amount, NULL)")).alias(
                "customer_revenue"
            ),
            revenue_sum(F.expr("IF(has_product, amount, NULL)")).alias(
                "product_revenue"
            ),
            F.expr(
                "sum(IF(has_customer AND has_product, 0, lines)) AS unmatched_lines"
            ),
            F.expr("sum(mismatched) AS mismatched_lines"),
            revenue_sum("gap").alias("amount_gap"),
        )
    )
    return with_month_labels(sums)


def summarize_invoice_values(facts: DataFrame) -> DataFrame:
    """Per month, the number of whole invoices and the mean, median, 90th percentile and top of their values."""
    invoices = facts.groupBy("invoice_no").agg(
        revenue_sum("total_amount").alias("value"),
        F.count("*").alias("lines"),
        F.min("transaction_date").alias("opened"),
    )
    counts = invoices.groupBy(month_start("opened").alias("month"), "value").agg(
        F.count("*").alias("count"),
        F.sum("lines").alias("lines"),
        F.sum("value").alias("revenue"),
    )
    months = cumulative_counts(counts, ["month"], "value").groupBy("month")
    return with_month_labels(
        months.agg(
            F.expr("sum(count) AS invoices"),
            F.expr("double(sum(revenue)) / sum(count) AS mean_value"),
            F.expr("sum(lines) / sum(count) AS mean_lines"),
            quantile("value", Fraction(1, 2)).alias("median_value"),
            quantile("value", Fraction(9, 10)).alias("p90_value"),
            F.max("value").alias("max_value"),
        )
    )


def _with_growth(
    sums: DataFrame, keys: Sequence[str], revenue: str, previous: str
) -> DataFrame:
    compared = sums.withColumn(
        previous, F.lag(revenue).over(Window.partitionBy(*keys).orderBy("month"))
    )
    return compared.withColumn(
        "growth_pct", growth_percent(F.col(revenue), F.col(previous))
    )


def _apply_rollup(months: DataFrame, *aggregates: str) -> DataFrame:
    level = (
        "array('month', 'year', 'country', 'total')[bit_count(grouping_id())] AS level"
    )
    dated = months.withColumns({"year": F.year("month"), "month": F.month("month")})
    return dated.rollup("country", "year", "month").agg(
        *map(F.expr, (level, *aggregates))
    )
