"""Streaming feeds. They reuse the batch jobs' validation, merges and reports, and produce the same results.

No feed uses a watermark, because invoices can arrive months late and must still be counted. State size is
bounded by the grouping key (day or month) instead, except for deduplication, which tracks every distinct line.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_calendar_date
from starmart.operators.rows import first_per_key
from starmart.plans.intake import validated
from starmart.plans.merges import apply_changes, with_existing_rows
from starmart.plans.upserts import merge_newer_versions
from starmart.quality.gate import (
    get_accepted_lines,
    validate_lines,
    count_validation_results,
    get_lineage_columns,
    stored_values,
)
from starmart.quality.rules import Rule
from starmart.reports.customers import aggregate_customer_spend, get_top_spenders
from starmart.reports.metrics import compute_summary_metrics, totals
from starmart.reports.revenue import sum_revenue_by_month, with_monthly_growth
from starmart.schemas import FACTS, LINE_COLUMNS, PRODUCTS, REJECTS
from starmart.session import run_concurrently
from starmart.storage.scratch import scratch_space
from starmart.storage.warehouse import Draft
from starmart.streaming.changes import IncrementalSummary
from starmart.streaming.sink import LARGE_STATE_SETTINGS, SMALL_STATE_SETTINGS, Feed

ACCEPTED_LINES = "accepted_lines"
DISTINCT_LINES = "distinct_lines"
MONTHLY_REVENUE = "monthly_revenue"
TOP_CUSTOMERS = "top_customers"
LOAD_METRICS = "load_metrics"
DAILY_QUALITY = "daily_quality"
CUSTOMER_SPEND = "customer_spend"
LOAD_TOTALS = "load_totals"
MAX_SPEND_FOLDERS = 100


def build_validation_feed(lines: DataFrame, extra_rules: Sequence[Rule] = ()) -> Feed:
    """Build a feed that appends each line to the accepted or rejects table, committing both atomically."""

    def route_batch(draft: Draft, batch_df: DataFrame) -> None:
        with validated(batch_df, extra_rules) as validation:
            accepted_df = validation.lines.filter("accepted").select(
                *get_lineage_columns(batch_df), *stored_values()
            )
            writes = [
                partial(draft.append, ACCEPTED_LINES, accepted_df),
                partial(draft.append, REJECTS, validation.rejects),
            ]
            run_concurrently(draft.spark, *writes)

    return Feed("gated_lines", lines, route_batch)


def build_deduplication_feed(lines: DataFrame) -> Feed:
    """Build a feed that deduplicates lines on all eight line columns across the stream's entire history.

    Streaming `dropDuplicates` would shuffle all duplicates of a line to one task. An aggregation combines them
    before the shuffle, and a line is new if it was first and last seen in the same micro-batch.
    """
    # Prefix the key with a hash so the state store can distinguish most keys by their first bytes.
    dedup_key = [F.xxhash64(*LINE_COLUMNS).alias("hash"), *LINE_COLUMNS]
    grouped_lines = lines.withColumn("batch_time", F.current_timestamp()).groupBy(
        *dedup_key
    )
    distinct_df = grouped_lines.agg(
        F.min("row_idx").alias("row_idx"),
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )

    def append_new_lines(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(DISTINCT_LINES, batch_df.filter("is_new").drop("hash", "is_new"))

    return Feed(
        DISTINCT_LINES, distinct_df, append_new_lines, "update", LARGE_STATE_SETTINGS
    )


def monthly_revenue(lines: DataFrame) -> Feed:
    """Build a feed of monthly revenue and growth. A late line updates its month and the next month's growth."""

    def write_monthly_revenue(draft: Draft, revenue_df: DataFrame) -> None:
        draft.replace(MONTHLY_REVENUE, with_monthly_growth(revenue_df))

    return Feed(
        MONTHLY_REVENUE,
        sum_revenue_by_month(get_accepted_lines(lines)),
        write_monthly_revenue,
        "complete",
        SMALL_STATE_SETTINGS,
    )


def build_daily_quality_feed(
    lines: DataFrame, min_lines: int = 20, max_rejected_pct: float = 5
) -> Feed:
    """Build a feed of daily reject counts. `alert` flags days over `max_rejected_pct` with at least `min_lines`."""
    counts_df = count_validation_results(
        validate_lines(lines), to_calendar_date("invoice_date").alias("day")
    ).drop("accepted")
    should_alert = (F.col("lines") >= min_lines) & (
        F.col("rejected") * 100 > F.col("lines") * max_rejected_pct
    )

    def write_daily_quality(draft: Draft, daily_counts_df: DataFrame) -> None:
        draft.replace(DAILY_QUALITY, daily_counts_df.withColumn("alert", should_alert))

    return Feed(
        DAILY_QUALITY, counts_df, write_daily_quality, "complete", SMALL_STATE_SETTINGS
    )


def top_customers(customers: DataFrame, k: int = 10) -> IncrementalSummary:
    """Build a summary of the top `k` customers by spend. All customers are tracked, as any may qualify later.

    Each batch appends its partial sums, and only its customers are ranked against the current top `k`. The full
    ranking is recomputed only if a current top customer's total decreased.
    """
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("total_spent"), "customer_id"))
        .alias("rank")
    )

    def update_top_customers(draft: Draft, new_rows: Mapping[str, DataFrame]) -> None:
        batch_spend_df = draft.append(
            CUSTOMER_SPEND, aggregate_customer_spend(new_rows[FACTS])
        )
        if len(draft.table(CUSTOMER_SPEND).folders) > MAX_SPEND_FOLDERS:
            draft.replace(
                CUSTOMER_SPEND, _sum_by_key(draft.read(CUSTOMER_SPEND), "customer_id")
            )
        candidates_df = draft.read(CUSTOMER_SPEND)
        if TOP_CUSTOMERS in draft:
            top_ids_df = draft.read(TOP_CUSTOMERS).select("customer_id")
            if (
                batch_spend_df.filter("total_spent < 0")
                .join(top_ids_df, "customer_id")
                .isEmpty()
            ):
                candidates_df = candidates_df.join(
                    top_ids_df.union(batch_spend_df.select("customer_id")),
                    "customer_id",
                    "left_semi",
                )
        draft.replace(
            TOP_CUSTOMERS,
            get_top_spenders(
                _sum_by_key(candidates_df, "customer_id"), customers, k
            ).select(rank, "*"),
        )

    return IncrementalSummary(
        TOP_CUSTOMERS, (FACTS,), (CUSTOMER_SPEND, TOP_CUSTOMERS), update_top_customers
    )


def build_load_metrics_summary() -> IncrementalSummary:
    """Build a summary of load metrics from facts and rejects, which may be processed in either order."""

    def update_load_metrics(draft: Draft, new_rows: Mapping[str, DataFrame]) -> None:
        totals_df = totals(new_rows[FACTS], rejected=new_rows[REJECTS])
        totals_df = (
            _sum_by_key(totals_df.unionByName(draft.read(LOAD_TOTALS)))
            if LOAD_TOTALS in draft
            else totals_df
        )
        draft.replace(
            LOAD_METRICS, compute_summary_metrics(draft.replace(LOAD_TOTALS, totals_df))
        )

    return IncrementalSummary(
        LOAD_METRICS, (FACTS, REJECTS), (LOAD_TOTALS,), update_load_metrics
    )


def build_product_dimension_feed(lines: DataFrame) -> Feed:
    """Build a feed that upserts each product from its accepted line with the lowest `row_idx`, even if it is late.

    The dimension table serves as the state. A batch only inserts new products and rewrites files with updated ones.
    Products inserted by a batch load have no `first_row_idx` and are left unchanged.
    """

    def upsert_products(draft: Draft, batch_df: DataFrame) -> None:
        accepted_df = get_accepted_lines(batch_df).selectExpr(
            "stock_code", "description", "row_idx AS first_row_idx"
        )
        incoming_df = first_per_key(accepted_df, "stock_code", "first_row_idx")
        if PRODUCTS not in draft:
            draft.replace(
                PRODUCTS, incoming_df.withColumn("created_at", F.localtimestamp())
            )
            return
        has_first_row_idx = "first_row_idx" in draft.table(PRODUCTS).schema.names
        update_condition = (
            "first_row_idx < stored.first_row_idx" if has_first_row_idx else "false"
        )
        with scratch_space(draft.spark) as materialize:
            changes_df = with_existing_rows(
                materialize(incoming_df), draft, PRODUCTS
            ).filter(f"stored IS NULL OR {update_condition}")
            apply_changes(draft, PRODUCTS, materialize(changes_df))

    return Feed(PRODUCTS, lines, upsert_products)


def build_transaction_upsert_feed(staged_df: DataFrame) -> Feed:
    """Build a feed that upserts the latest version of each staged transaction, rewriting only affected fact files."""
    return Feed("transaction_upserts", staged_df, merge_newer_versions)


def _sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their data types."""
    value_fields = [field for field in df.schema if field.name not in keys]
    return df.groupBy(*keys).agg(
        *[
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in value_fields
        ]
    )
