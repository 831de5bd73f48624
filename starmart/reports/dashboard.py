"""Dashboard views, published as JSON records that any front end can serve."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.records import to_json_compatible
from starmart.operators.rows import union_by_name
from starmart.quality.rejects import count_error_texts
from starmart.reports.customers import top_customers
from starmart.reports.metrics import (
    compute_summary_metrics,
    build_metric_cards,
    compute_warehouse_totals,
)
from starmart.reports.products import top_products
from starmart.reports.revenue import monthly_revenue
from starmart.schemas import CUSTOMERS, FACTS, PRODUCTS, REVENUE_TYPE
from starmart.session import run_concurrently
from starmart.sources.tables import read_rejects_or_empty
from starmart.storage.warehouse import Draft, Snapshot, Warehouse

# Maps each view to its (label column, value column).
CHART_COLUMNS = {
    "monthly_revenue": ("month", "monthly_revenue"),
    "top_customers": ("customer_id", "total_spent"),
    "top_products": ("description", "revenue"),
    "errors": ("error", "count"),
    "totals": ("figure", "value"),
}
CHARTED_TOTALS = ["loaded", "rejected", "revenue", "items"]


def publish_views(snapshot: Snapshot, target: Warehouse) -> dict[str, DataFrame]:
    """Compute all views from one snapshot, overwrite them atomically, and return them as read from storage."""
    facts = snapshot.read(FACTS)
    views = {
        "monthly_revenue": monthly_revenue(facts),
        "top_customers": top_customers(facts, snapshot.read(CUSTOMERS)),
        "top_products": top_products(facts, snapshot.read(PRODUCTS)),
        "errors": count_error_texts(read_rejects_or_empty(snapshot)),
        "totals": compute_warehouse_totals(snapshot),
    }
    with target.change() as draft:
        written_views = _write_views(draft, views)
        totals = written_views["totals"]
        return written_views | _write_views(
            draft,
            {
                "figures": compute_summary_metrics(totals),
                "cards": build_metric_cards(totals),
            },
        )


def build_chart_items(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the chart views into one DataFrame with columns `view_name`, `item` and `amount`."""
    charts = {
        **views,
        "totals": views["totals"].unpivot([], CHARTED_TOTALS, *CHART_COLUMNS["totals"]),
    }
    return union_by_name(
        charts[name].select(
            F.lit(name).alias("view_name"),
            F.col(label_column).alias("item"),
            F.col(value_column).cast(REVENUE_TYPE).alias("amount"),
        )
        for name, (label_column, value_column) in CHART_COLUMNS.items()
    )


def _write_views(draft: Draft, views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    write_tasks = [
        partial(draft.replace, f"dashboard_{name}", to_json_compatible(df), "json")
        for name, df in views.items()
    ]
    return dict(zip(views, run_concurrently(draft.spark, *write_tasks), strict=True))
