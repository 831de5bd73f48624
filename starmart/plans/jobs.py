"""Warehouse load jobs.

Each job reads from `data_dir` and publishes to `target_dir`, which may be the same directory. Without a target,
tables are written to a new directory under `spark.checkpoint.dir`, which makes the job a dry run.
"""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import COMMON_DATE_FORMATS
from starmart.operators.rows import union_by_name
from starmart.plans import refresh, restatements, retention, upserts
from starmart.plans.appends import validate_and_append
from starmart.plans.history import build_country_history
from starmart.plans.increments import load_increment
from starmart.plans.intake import validated
from starmart.plans.recovery import recover_missing_countries
from starmart.plans.refresh import full_refresh
from starmart.plans.strict_dates import load_with_strict_dates
from starmart.quality.gate import stored_values
from starmart.reports.metrics import compute_summary_metrics, compute_warehouse_totals
from starmart.schemas import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    DIMENSIONS,
    FACT_COLUMNS,
    FACTS,
    PRODUCT_DIMENSION,
    PRODUCTS,
    REJECTS,
    STAGED,
    STAR_TABLES,
)
from starmart.session import run_concurrently
from starmart.sources.csv_files import parse_invoice_lines
from starmart.sources.exports import (
    csv_exports,
    read_preferred_export,
    read_text_export,
)
from starmart.sources.tables import (
    open_seeded_warehouse,
    open_tables,
    open_target_warehouse,
)
from starmart.storage.database import configured_database


class _Cancelled(Exception):
    """Raised to deliberately abort a refresh."""


def full_refresh_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    date_forms: str = "",
    fail_on_bad_date: bool = False,
) -> DataFrame:
    """Rebuild the star schema and reject report from the text export, and return the new fact table."""
    export_df = read_text_export(spark, data_dir)
    warehouse = open_target_warehouse(spark, target_dir)
    return refresh.refresh_with_date_options(
        export_df, warehouse, date_forms, fail_on_bad_date
    ).tables.read(FACTS)


def workbook_refresh_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the workbook, falling back to the text export, and return it denormalized."""
    result = full_refresh(
        read_preferred_export(spark, data_dir), open_target_warehouse(spark, target_dir)
    )
    return refresh.joined_star(result.tables)


def csv_folder_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from CSV files with differing headers, and return per-file record counts."""
    files = csv_exports(spark, data_dir)
    return refresh.file_account(
        files.headers,
        full_refresh(
            parse_invoice_lines(files), open_target_warehouse(spark, target_dir)
        ),
    )


def strict_date_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    date_forms: str = "",
    fail_on_bad_date: bool = False,
) -> DataFrame:
    """Rebuild the star schema from the CSV files with no unparseable dates, and return a per-file summary."""
    files = csv_exports(spark, data_dir)
    date_formats = [*COMMON_DATE_FORMATS, *refresh.listed_forms(date_forms)]
    return load_with_strict_dates(
        files, open_target_warehouse(spark, target_dir), date_formats, fail_on_bad_date
    )


def load_to_metrics(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the text export, and return summary metrics for the loaded data."""
    result = full_refresh(
        read_text_export(spark, data_dir), open_target_warehouse(spark, target_dir)
    )
    return compute_summary_metrics(compute_warehouse_totals(result.tables))


def load_dim_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, taking the country from each customer's first valid line."""
    export_df = read_text_export(spark, data_dir)
    warehouse = open_target_warehouse(spark, target_dir)
    return refresh.refresh_dimension(export_df, warehouse, CUSTOMER_DIMENSION).drop(
        "created_at"
    )


def load_dim_products(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, taking the description from each product's first valid line."""
    export_df = read_text_export(spark, data_dir)
    warehouse = open_target_warehouse(spark, target_dir)
    return refresh.refresh_dimension(export_df, warehouse, PRODUCT_DIMENSION).drop(
        "created_at"
    )


def refresh_restart_after_stop(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Simulate an outage: abort a live refresh midway, rerun it, and return the visible row counts after each run."""

    def cancel() -> None:
        raise _Cancelled

    table_names = (*STAR_TABLES, REJECTS)
    warehouse = open_seeded_warehouse(
        open_tables(spark, data_dir), target_dir, *table_names
    )
    export_df = read_text_export(spark, data_dir)
    with suppress(_Cancelled):
        full_refresh(export_df, warehouse, audit=True, after_dimensions=cancel)
    snapshots = {"stopped": warehouse.snapshot()}
    full_refresh(export_df, warehouse, audit=True)
    snapshots["finished"] = warehouse.snapshot()
    return union_by_name(
        refresh.row_counts(snapshot, table_names).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, snapshot in snapshots.items()
    )


def publish_to_sql_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema in the SQL database configured in the environment, and read back its totals."""
    with configured_database(spark) as database, validated(
        read_preferred_export(spark, data_dir)
    ) as validated_export:
        database.refresh(validated_export.star())
        return database.totals()


def incremental_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append the text export to the existing warehouse unless it is already loaded, and return the new facts."""
    source = open_tables(spark, data_dir)
    warehouse = open_seeded_warehouse(
        source, target_dir, *STAR_TABLES, *([REJECTS] if REJECTS in source else [])
    )
    return load_increment(read_text_export(spark, data_dir), warehouse).report()


def append_checked_batch(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append staged transactions that satisfy all constraints, quarantine the rest, and return each row's outcome."""
    source = open_tables(spark, data_dir)
    with open_seeded_warehouse(source, target_dir, *STAR_TABLES).change() as draft:
        return validate_and_append(draft, source.read(STAGED[FACTS]))


def upsert_transactions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions into the fact table, and return it with each row's merge action."""
    source = open_tables(spark, data_dir)
    with open_seeded_warehouse(source, target_dir, FACTS).change() as draft:
        return upserts.upsert(draft, FACTS, source.read(STAGED[FACTS])).select(
            *FACT_COLUMNS, "action"
        )


def upsert_dimensions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert staged customers and products into their dimensions, and return both with their changes."""
    source = open_tables(spark, data_dir)
    with open_seeded_warehouse(
        source, target_dir, CUSTOMERS, PRODUCTS
    ).change() as draft:
        upsert_tasks = [
            partial(
                upserts.upsert_dimension, draft, dim, source.read(STAGED[dim.table])
            )
            for dim in DIMENSIONS
        ]
        return union_by_name(run_concurrently(spark, *upsert_tasks))


def restate_changed_months(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving and corrected transactions into only the affected months, and report how they changed."""
    source = open_tables(spark, data_dir)
    warehouse = open_seeded_warehouse(source, target_dir, FACTS)
    with warehouse.change() as draft:
        restatements.partition_by_month(draft)
    before = warehouse.snapshot()
    draft = before.draft()
    months = restatements.merge_changed_values(draft, source.read(STAGED[FACTS]))
    return restatements.build_restatement_report(before, draft.publish(), months)


def customer_country_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history with one row for each period in which a customer bought from one country."""
    history_df = build_country_history(read_preferred_export(spark, data_dir))
    return open_target_warehouse(spark, target_dir).publish(
        "dim_customer_history", history_df
    )


def recover_rejected_lines(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill lines rejected only for a missing country, and move them out of the reject report for the next load."""
    source = open_tables(spark, data_dir)
    with open_seeded_warehouse(source, target_dir, REJECTS).change() as draft:
        recovered_df = recover_missing_countries(draft, source.read(CUSTOMERS))
    return (
        recovered_df.withColumns(stored_values())
        .select("row_idx", *stored_values())
        .drop("description")
    )


def erase_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    retention_days: int = 365,
) -> DataFrame:
    """Copy tables with customer data to the target if missing, then erase customers past the retention period there."""
    source = open_tables(spark, data_dir)
    warehouse = open_target_warehouse(spark, target_dir)
    draft = warehouse.draft()
    if missing_tables := [
        name for name in retention.ROW_KEYS if name in source and name not in draft
    ]:
        run_concurrently(
            spark,
            *[
                partial(draft.replace, name, source.read(name))
                for name in missing_tables
            ],
        )
        draft.publish()
    return retention.erase_expired_customers(warehouse, retention_days)
