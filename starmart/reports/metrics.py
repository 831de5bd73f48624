"""Warehouse summary metrics and their display formatting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import divide_half_even, revenue_sum
from starmart.operators.rows import union_by_name
from starmart.schemas import CUSTOMERS, FACTS, PRIMARY_KEYS, PRODUCTS
from starmart.sources.tables import read_rejects_or_empty
from starmart.storage.warehouse import Snapshot

# Dashboard card label for each summary metric, in display order.
CARD_LABELS = {
    "total_records_processed": "Total Records Processed",
    "valid_records_loaded": "Valid Records Loaded",
    "invalid_records_rejected": "Invalid Records Rejected",
    "data_quality_percentage": "Data Quality",
    "total_revenue": "Total Revenue",
    "total_customers": "Total Customers",
    "total_products": "Total Products",
    "average_order_value": "Avg Order Value",
    "total_items_sold": "Total Items Sold",
}
QUALITY_METRIC = "data_quality_percentage"
CURRENCY_METRICS = ("total_revenue", "average_order_value")


def totals(facts: DataFrame, **tables_to_count: DataFrame) -> DataFrame:
    """Return one row with the fact totals (`loaded`, `revenue`, `items`) and each additional table's row count.

    Uses a single aggregation over the union of all inputs, so streaming DataFrames are also supported.
    """
    projections = [
        facts.select(F.lit(1).alias("loaded"), "total_amount", "quantity"),
        *[df.select(F.lit(1).alias(name)) for name, df in tables_to_count.items()],
    ]
    return union_by_name(projections).agg(
        *[F.count(name).alias(name) for name in ("loaded", *tables_to_count)],
        revenue_sum("total_amount").alias("revenue"),
        F.expr("coalesce(sum(quantity), 0) AS items"),
    )


def compute_warehouse_totals(snapshot: Snapshot) -> DataFrame:
    """Compute `totals` for a warehouse snapshot. A missing rejects table counts as zero rejected rows."""
    facts, customers, products = map(snapshot.read, (FACTS, CUSTOMERS, PRODUCTS))
    return totals(
        facts,
        rejected=read_rejects_or_empty(snapshot),
        customers=customers,
        products=products,
    )


def compute_summary_metrics(totals_df: DataFrame) -> DataFrame:
    """Derive the summary metrics from `totals`. Average order value is per invoice line, not per invoice."""
    return _compute_exact_metrics(totals_df).withColumns(
        {
            name: F.col(name).cast("double")
            for name in (QUALITY_METRIC, *CURRENCY_METRICS)
        }
    )


def build_metric_cards(totals_df: DataFrame) -> DataFrame:
    """Build labelled metric cards from `compute_warehouse_totals`, using locale-independent formatting."""
    cards = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            _format_metric(name).alias("value"),
        )
        for position, (name, label) in enumerate(CARD_LABELS.items(), start=1)
    ]
    return _compute_exact_metrics(totals_df).select(F.inline(F.array(*cards)))


def profile_null_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Count the rows and null keys in each table. The null key count is null for an empty table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.sum(F.isnull(keys[name]).cast("int")).alias("nulls"),
        )
        for name, df in tables.items()
    )


def _compute_exact_metrics(totals_df: DataFrame) -> DataFrame:
    loaded = F.col("loaded")
    processed = F.expr("loaded + rejected")
    derived_columns = {
        "total_records_processed": processed,
        QUALITY_METRIC: divide_half_even(loaded * 100, processed),
        "average_order_value": divide_half_even(F.col("revenue"), loaded),
    }
    metrics_df = totals_df.withColumns(derived_columns).withColumnsRenamed(
        {
            "loaded": "valid_records_loaded",
            "rejected": "invalid_records_rejected",
            "revenue": "total_revenue",
            "customers": "total_customers",
            "products": "total_products",
            "items": "total_items_sold",
        }
    )
    return metrics_df.select(
        *[name for name in CARD_LABELS if name in metrics_df.columns]
    )


def _format_metric(name: str) -> Column:
    if name in CURRENCY_METRICS:
        return F.concat(F.lit("$"), F.format_number(name, 2))
    if name == QUALITY_METRIC:
        formatted_pct = F.regexp_replace(F.format_number(name, 2), "0$", "")
        return F.concat(
            F.when(F.col("total_records_processed") > 0, formatted_pct).otherwise("0"),
            F.lit("%"),
        )
    return F.format_number(name, 0)
