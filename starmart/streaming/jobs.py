"""Streaming jobs that run a feed over all available files and return its output table.

When rerun with the same `target_dir`, a job resumes from its checkpoint and reads only new files. A backlog
is processed in micro-batches of `files_per_batch` files, each committed separately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import union_by_name
from starmart.plans.upserts import with_version
from starmart.schemas import (
    CUSTOMERS,
    FACT_COLUMNS,
    FACTS,
    PRODUCTS,
    REJECTS,
    STAGED,
    TEXT_EXPORT,
    WORKBOOK_EXPORT,
)
from starmart.sources.tables import (
    open_seeded_warehouse,
    open_tables,
    read_table,
    stream_table,
    open_target_warehouse,
)
from starmart.streaming import feeds

FILES_PER_BATCH = 1000


def stream_gate_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route incoming lines to the accepted or rejects table and return each line's validation status."""
    feed = feeds.build_validation_feed(
        stream_table(spark, data_dir, TEXT_EXPORT, files_per_batch)
    )
    snapshot = feed.catch_up(open_target_warehouse(spark, target_dir))
    value_columns = ("customer_id", "stock_code", "transaction_date", "total_amount")
    accepted_df = snapshot.read(feeds.ACCEPTED_LINES).select(
        "row_idx", F.lit(True).alias("accepted"), *value_columns
    )
    return union_by_name(
        [
            accepted_df,
            snapshot.read(REJECTS).select("row_idx", F.lit(False).alias("accepted")),
        ]
    )


def stream_drop_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the lines of the text export."""
    feed = feeds.build_deduplication_feed(
        stream_table(spark, data_dir, TEXT_EXPORT, files_per_batch)
    )
    return feed.catch_up(open_target_warehouse(spark, target_dir)).read(
        feeds.DISTINCT_LINES
    )


def stream_daily_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count rejects per trading day and flag days with at least 20 lines and a rejection rate above 5%."""
    feed = feeds.build_daily_quality_feed(
        stream_table(spark, data_dir, TEXT_EXPORT, files_per_batch)
    )
    return feed.catch_up(open_target_warehouse(spark, target_dir)).read(
        feeds.DAILY_QUALITY
    )


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update monthly revenue and growth from incoming workbook rows."""
    feed = feeds.monthly_revenue(
        stream_table(spark, data_dir, WORKBOOK_EXPORT, files_per_batch)
    )
    return feed.catch_up(open_target_warehouse(spark, target_dir)).read(
        feeds.MONTHLY_REVENUE
    )


def stream_dim_products(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the product dimension using each product's first accepted workbook row in source order."""
    feed = feeds.build_product_dimension_feed(
        stream_table(spark, data_dir, WORKBOOK_EXPORT, files_per_batch)
    )
    return (
        feed.catch_up(open_target_warehouse(spark, target_dir))
        .read(PRODUCTS)
        .drop("created_at")
    )


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the top ten customers by spend from incoming transactions."""
    feed = feeds.top_customers(read_table(spark, data_dir, CUSTOMERS)).feed(
        spark, data_dir, files_per_batch
    )
    return feed.catch_up(open_target_warehouse(spark, target_dir)).read(
        feeds.TOP_CUSTOMERS
    )


def stream_load_metrics(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update volume, quality and revenue metrics from incoming transactions and rejects."""
    feed = feeds.build_load_metrics_summary().feed(spark, data_dir, files_per_batch)
    return feed.catch_up(open_target_warehouse(spark, target_dir)).read(
        feeds.LOAD_METRICS
    )


def stream_upsert_transactions(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming transactions into the fact table and return the table with each row's version."""
    feed = feeds.build_transaction_upsert_feed(
        stream_table(spark, data_dir, STAGED[FACTS], files_per_batch)
    )
    facts_df = feed.catch_up(
        open_seeded_warehouse(open_tables(spark, data_dir), target_dir, FACTS)
    ).read(FACTS)
    return with_version(facts_df).selectExpr(*FACT_COLUMNS, "version AS staged_row")
