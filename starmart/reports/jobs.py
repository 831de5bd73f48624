"""Reporting jobs that run against a loaded warehouse or a source export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import (
    adhoc,
    baskets,
    bridges,
    catalogue,
    customers,
    dashboard,
    estimates,
    metrics,
    products,
    responses,
    returns,
    revenue,
)
from starmart.schemas import CUSTOMERS, FACTS, PRODUCTS, STAR_TABLES, WORKBOOK_EXPORT
from starmart.sources.exports import read_text_export
from starmart.sources.tables import (
    open_tables,
    read_table,
    read_tables,
    open_target_warehouse,
)


def warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nine summary metrics covering record counts, data quality, revenue, customers, products and items."""
    return metrics.compute_summary_metrics(
        metrics.compute_warehouse_totals(open_tables(spark, data_dir))
    )


def dashboard_metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary metrics as nine labelled dashboard cards."""
    return metrics.build_metric_cards(
        metrics.compute_warehouse_totals(open_tables(spark, data_dir))
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish all dashboard views as JSON records from one warehouse snapshot and return their chart items."""
    views = dashboard.publish_views(
        open_tables(spark, data_dir), open_target_warehouse(spark, target_dir)
    )
    return dashboard.build_chart_items(views)


def publish_api_responses(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish summary metrics, monthly growth, top customers and data quality as precomputed JSON responses."""
    documents = responses.publish_responses(
        open_tables(spark, data_dir), open_target_warehouse(spark, target_dir)
    )
    return responses.extract_response_values(documents)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and null keys in each star schema table."""
    snapshot = open_tables(spark, data_dir)
    return metrics.profile_null_keys(
        {name: snapshot.read(name) for name in STAR_TABLES}
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with the previous month's revenue and percentage growth."""
    return revenue.monthly_revenue(read_table(spark, data_dir, FACTS))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and growth per calendar quarter."""
    return adhoc.compute_quarterly_revenue(read_table(spark, data_dir, FACTS))


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and growth for each customer country."""
    return revenue.compute_country_monthly_growth(
        *read_tables(spark, data_dir, FACTS, CUSTOMERS)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with a 7-day moving average and a year-to-date total."""
    return revenue.compute_daily_trend(read_table(spark, data_dir, FACTS))


def revenue_rollup(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a rollup of revenue, invoices and customers by country, year and month, with subtotals."""
    rollup_df = revenue.rollup(*read_tables(spark, data_dir, FACTS, CUSTOMERS))
    return open_target_warehouse(spark, target_dir).publish("revenue_rollup", rollup_df)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total monthly revenue against revenue by customer, by product and by quantity times price."""
    return revenue.reconcile_revenue(
        *read_tables(spark, data_dir, FACTS, CUSTOMERS, PRODUCTS)
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's year-over-year revenue change into price, volume, gained and lost products."""
    return bridges.build_price_volume_bridge(read_table(spark, data_dir, FACTS))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change by new, reactivated, expanding, contracting and churned customers."""
    return bridges.build_customer_bridge(read_table(spark, data_dir, FACTS))


def invoice_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly statistics for invoice totals: count, mean, median, 90th percentile and maximum."""
    return revenue.summarize_invoice_values(read_table(spark, data_dir, FACTS))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the customers with the highest lifetime spend."""
    return customers.top_customers(*read_tables(spark, data_dir, FACTS, CUSTOMERS), k)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the lifetime spend, activity and overall rank of every customer."""
    lifetime_values = customers.compute_lifetime_values(
        *read_tables(spark, data_dir, FACTS, CUSTOMERS)
    )
    return open_target_warehouse(spark, target_dir).publish(
        "customer_values", lifetime_values
    )


def customer_statements(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 10, 1),
    end: date = date(2024, 1, 1),
) -> DataFrame:
    """List each customer's transactions in the range [`start`, `end`), with their running lifetime spend."""
    return customers.build_statements(
        *read_tables(spark, data_dir, FACTS, CUSTOMERS, PRODUCTS), start, end
    )


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between purchases for each customer and flag overdue customers."""
    return customers.compute_purchase_gaps(read_table(spark, data_dir, FACTS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, FACTS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention and spend for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, FACTS))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the product descriptions with the highest revenue."""
    return products.top_products(*read_tables(spark, data_dir, FACTS, PRODUCTS), k)


def top_products_folded(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the product descriptions with the highest revenue, ignoring case and accents."""
    return products.get_top_products_folded(
        *read_tables(spark, data_dir, FACTS, PRODUCTS), k
    )


def top_products_per_country(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the products with the highest revenue in each customer country."""
    return products.get_top_products_per_country(
        *read_tables(spark, data_dir, FACTS, CUSTOMERS, PRODUCTS), k
    )


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's monthly units and revenue with year-over-year revenue growth."""
    return products.compute_year_over_year(read_table(spark, data_dir, FACTS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them by cumulative share: A up to 80%, B up to 95%, otherwise C."""
    return products.assign_abc_classes(*read_tables(spark, data_dir, FACTS, PRODUCTS))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Find loaded transactions whose unit price is an outlier relative to the product's median."""
    return products.find_price_outliers(read_table(spark, data_dir, FACTS), factor)


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product descriptions that differ by one character."""
    return catalogue.find_similar_descriptions(read_table(spark, data_dir, PRODUCTS))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions, directly or transitively."""
    return catalogue.resolve_product_identities(
        read_table(spark, data_dir, WORKBOOK_EXPORT)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """List the products that most often share an invoice with each product, with confidence and lift."""
    return baskets.find_copurchased_products(read_table(spark, data_dir, FACTS), k)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product itemsets that appear on at least 20 invoices and have at least 0.1% support."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, FACTS))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(read_table(spark, data_dir, FACTS))


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue net of returns, which validation excludes from the warehouse."""
    return returns.compute_net_revenue(read_table(spark, data_dir, WORKBOOK_EXPORT))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the customer's latest purchase of that product as of the return."""
    return returns.match_to_sales(read_table(spark, data_dir, WORKBOOK_EXPORT))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per month, and distinct customers over the trailing 12 months."""
    return estimates.estimate_active_customers(read_table(spark, data_dir, FACTS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of the transaction amount per customer country."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, FACTS, CUSTOMERS)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of the export's lines, before loading."""
    return estimates.estimate_frequent_products(read_text_export(spark, data_dir))
