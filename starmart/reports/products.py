"""Product revenue reports. Facts are pre-aggregated by product before joining the product dimension."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.numbers import growth_percent, percent, revenue_sum
from starmart.functions.text import collation_keys
from starmart.operators.joins import lookup_join
from starmart.operators.ranks import cumulative_counts, quantile
from starmart.operators.rows import top_per_group
from starmart.operators.running import (
    group_sum,
    row_number,
    running_sum,
    with_window_measures,
)
from starmart.reports.revenue import aggregate_by_month, with_country, with_month_labels
from starmart.schemas import REVENUE_TYPE
from starmart.storage.scratch import checkpointed, scratch_table

# Exclusive upper bound for each class on the cumulative revenue share (%) of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
LOWEST_CLASS = "C"


def top_products(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` descriptions by revenue. Products with the same description, including null, are grouped."""
    return _get_top_by_revenue(_sum_revenue_by_description(facts, products), k)


def get_top_products_folded(
    facts: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Like `top_products`, but ignore case and accents. Each group uses the spelling that sorts first."""
    grouped = _sum_revenue_by_description(facts, products).groupBy(
        *collation_keys(F.col("description"))
    )
    folded_totals = grouped.agg(
        F.min("description").alias("description"),
        revenue_sum("revenue").alias("revenue"),
        F.count("description").alias("spellings"),
    )
    return _get_top_by_revenue(
        folded_totals.select("description", "revenue", "spellings"), k
    )


def get_top_products_per_country(
    facts: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue in each country, with their share of that country's revenue."""
    product_totals = _sum_revenue_by(
        with_country(facts, customers, "inner"), "country", "stock_code"
    )
    matched_df = lookup_join(
        product_totals, products.select("stock_code", "description"), "stock_code"
    )
    top_products = top_per_group(
        matched_df, ["country"], [F.desc("revenue"), "stock_code"], k
    )
    country_totals = matched_df.groupBy("country").agg(
        F.sum("revenue").alias("country_revenue")
    )
    share = percent(F.col("revenue"), F.col("country_revenue")).alias("share_pct")
    joined_df = lookup_join(top_products, country_totals, "country")
    return joined_df.select(
        "country", "rank", "stock_code", "description", "revenue", share
    )


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Compute each product's monthly units and revenue with year-over-year revenue growth."""
    aggregates = [
        F.sum("quantity").alias("units"),
        revenue_sum("total_amount").alias("revenue"),
    ]
    monthly_totals = aggregate_by_month(
        facts.filter("stock_code IS NOT NULL"), ["stock_code"], *aggregates
    )
    prior_year_window = (
        Window.partitionBy("stock_code")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    yoy_df = monthly_totals.withColumn(
        "revenue_year_before", F.max("revenue").over(prior_year_window)
    )
    growth = growth_percent(F.col("revenue"), F.col("revenue_year_before"))
    return with_month_labels(yoy_df.withColumn("growth_pct", growth))


def assign_abc_classes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    catalogue = (
        products.select("stock_code")
        .join(_sum_revenue_by(facts, "stock_code"), "stock_code", "left")
        .fillna(0)
    )
    measures = {
        "rank": row_number(),
        "cumulative_revenue": running_sum("revenue"),
        "total": group_sum("revenue"),
    }
    ranked_df = with_window_measures(
        catalogue, [], [-F.col("revenue"), "stock_code"], measures
    )
    class_exprs = [
        F.when(
            F.expr(
                f"total > 0 AND (cumulative_revenue - revenue) * 100 < total * {threshold}"
            ),
            name,
        )
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked_df.select(
        *("stock_code", "revenue", "rank"),
        F.col("cumulative_revenue").cast(REVENUE_TYPE).alias("cumulative_revenue"),
        F.coalesce(*class_exprs, F.lit(LOWEST_CLASS)).alias("abc_class"),
    )


def find_price_outliers(
    facts: DataFrame, factor: int = 10, min_lines: int = 10
) -> DataFrame:
    """Find transactions priced at least `factor` times above or below their product's exact median price."""
    sales = facts.filter("stock_code IS NOT NULL")
    price_counts = cumulative_counts(
        sales.groupBy("stock_code", "unit_price").count(), ["stock_code"], "unit_price"
    )
    medians = (
        price_counts.filter(F.col("group_size") >= min_lines)
        .groupBy("stock_code")
        .agg(quantile("unit_price", Fraction(1, 2)).alias("median_price"))
        .filter("median_price > 0")
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    with scratch_table(medians) as stored_medians:
        joined_df = lookup_join(
            sales.select("transaction_id", "stock_code", "unit_price"),
            stored_medians,
            "stock_code",
        )
        return checkpointed(
            joined_df.withColumn("direction", direction).filter("direction IS NOT NULL")
        )


def _sum_revenue_by(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(revenue_sum("total_amount").alias("revenue"))


def _sum_revenue_by_description(facts: DataFrame, products: DataFrame) -> DataFrame:
    joined_df = _sum_revenue_by(facts, "stock_code").join(products, "stock_code")
    return joined_df.groupBy("description").agg(revenue_sum("revenue").alias("revenue"))


def _get_top_by_revenue(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(F.desc("revenue"), F.asc_nulls_first("description")).limit(k)
