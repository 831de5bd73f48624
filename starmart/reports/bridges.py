"""Revenue bridge reports. In each row, prior-period revenue plus all effects equals current revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import revenue_sum
from starmart.reports.customers import is_registered
from starmart.reports.revenue import aggregate_by_month, with_month_labels

# SQL expressions for each category of month-over-month revenue change among registered customers.
CUSTOMER_EFFECTS = {
    "new_customers": "IF(now.is_first, now.revenue, NULL)",
    "returning_customers": "IF(past IS NULL AND NOT now.is_first, now.revenue, NULL)",
    "growing_customers": "greatest(now.revenue - past.revenue, 0)",
    "shrinking_customers": "least(now.revenue - past.revenue, 0)",
    "lapsed_customers": "IF(now IS NULL, -past.revenue, NULL)",
}


def build_price_volume_bridge(facts: DataFrame) -> DataFrame:
    """Build a year-over-year price/volume bridge for months with sales in both years.

    For products sold in both periods, the volume effect is the change in units at the prior average price,
    and the price effect is the remainder. Products sold in only one period count as gained or lost. If returns
    leave net units at or below zero in either period, the average price is undefined and the change is
    attributed to `returned_products`.
    """
    aggregates = [
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    ]
    period_pairs = _pair_with_prior_period(
        aggregate_by_month(facts, ["stock_code"], *aggregates), "stock_code", 12
    )
    has_prices = "now.units > 0 AND past.units > 0"
    revenue_at_prior_price = f"IF({has_prices}, now.units * try_divide(double(past.revenue), past.units), NULL)"
    bridge = period_pairs.groupBy("month").agg(
        revenue_sum("past.revenue").alias("revenue_year_before"),
        F.expr(
            f"coalesce(sum(now.revenue - {revenue_at_prior_price}), 0) AS price_effect"
        ),
        F.expr(
            f"coalesce(sum({revenue_at_prior_price} - past.revenue), 0) AS volume_effect"
        ),
        revenue_sum(F.expr("IF(past IS NULL, now.revenue, NULL)")).alias(
            "gained_products"
        ),
        revenue_sum(F.expr("IF(now IS NULL, -past.revenue, NULL)")).alias(
            "lost_products"
        ),
        revenue_sum(
            F.expr(f"IF({has_prices}, NULL, now.revenue - past.revenue)")
        ).alias("returned_products"),
        revenue_sum("now.revenue").alias("revenue"),
        F.expr("count(now) > 0 AND count(past) > 0 AS has_both"),
    )
    return with_month_labels(bridge.filter("has_both").drop("has_both"))


def build_customer_bridge(facts: DataFrame) -> DataFrame:
    """Build a month-over-month revenue bridge broken down by customer activity.

    Guest sales and sales without a customer ID cannot be tracked across months, so their net change is
    reported as `anonymous_sales`.
    """
    spend = aggregate_by_month(
        facts, ["customer_id"], F.sum("total_amount").alias("revenue")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    period_pairs = _pair_with_prior_period(
        spend.withColumn("is_first", F.col("month") == first_month), "customer_id", 1
    )
    revenue_change = F.expr("coalesce(now.revenue, 0) - coalesce(past.revenue, 0)")
    amounts = {
        "prev_revenue": "past.revenue",
        **{
            name: F.when(is_registered(), F.expr(amount))
            for name, amount in CUSTOMER_EFFECTS.items()
        },
        "anonymous_sales": F.when(is_registered(), None).otherwise(revenue_change),
        "revenue": "now.revenue",
    }
    aggregates = [revenue_sum(amount).alias(name) for name, amount in amounts.items()]
    # Pairing adds a month after the latest sale. Drop it, or every customer would appear to have lapsed.
    has_next_month = F.lead("month").over(Window.orderBy("month")).isNotNull()
    bridge = (
        period_pairs.groupBy("month")
        .agg(*aggregates)
        .withColumn("has_passed", has_next_month)
    )
    return with_month_labels(bridge.filter("has_passed").drop("has_passed"))


def _pair_with_prior_period(monthly: DataFrame, key: str, lag_months: int) -> DataFrame:
    """Pair each key's monthly row (`now`) with its row `lag_months` earlier (`past`); either may be null."""
    exploded = monthly.select(
        key,
        "month",
        F.struct("*").alias("row"),
        F.explode(F.lit([0, lag_months])).alias("lag"),
    )
    return exploded.groupBy(key, F.add_months("month", "lag").alias("month")).agg(
        F.expr("first(row) FILTER (WHERE lag = 0) AS now"),
        F.expr("first(row) FILTER (WHERE lag > 0) AS past"),
    )
