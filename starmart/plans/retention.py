"""Erase customers who have been inactive for longer than the retention period."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_calendar_date
from starmart.operators.joins import with_exists_flag
from starmart.operators.rows import union_by_name
from starmart.quality.rejects import DATA_COLUMNS, with_customer_id
from starmart.reports.customers import is_registered
from starmart.plans.staging import clustered_by_month
from starmart.schemas import CUSTOMERS, FACT_TIME_COLUMN, FACTS, PRIMARY_KEYS, REJECTS
from starmart.session import run_concurrently
from starmart.storage.scratch import checkpointed, scratch_space
from starmart.storage.warehouse import Draft, Snapshot, Warehouse

# Row key column for each table that contains customer data.
ROW_KEYS = {
    CUSTOMERS: PRIMARY_KEYS[CUSTOMERS],
    FACTS: PRIMARY_KEYS[FACTS],
    REJECTS: "row_idx",
}


def erase_expired_customers(
    warehouse: Warehouse, retention_days: int = 365
) -> DataFrame:
    """Erase customers whose last purchase is more than `retention_days` before the warehouse's latest transaction.

    Deletes their dimension rows, nulls `customer_id` on their transactions, and nulls the data in their rejected
    lines. Only affected files are rewritten. All tables are updated atomically, and earlier versions are expired.
    Returns each remaining row's key, its `customer_id`, and an `erased` flag for rows redacted by this run.
    """
    draft = warehouse.draft()
    table_names = [name for name in ROW_KEYS if name in draft]
    with scratch_space(warehouse.spark) as materialize:
        last_purchase_df = materialize(
            draft.read(FACTS)
            .groupBy("customer_id")
            .agg(F.max(to_calendar_date(FACT_TIME_COLUMN)).alias("last_day"))
        )
        days_inactive = F.datediff(
            last_purchase_df.agg(F.max("last_day")).scalar(), "last_day"
        )
        inactive_df = last_purchase_df.filter(
            is_registered() & (days_inactive > retention_days)
        )
        expired = materialize(
            inactive_df.join(draft.read(CUSTOMERS), "customer_id", "left_semi").select(
                "customer_id"
            )
        )
        erased_key_dfs = run_concurrently(
            warehouse.spark,
            *[partial(_erase_from_table, draft, name, expired) for name in table_names],
        )
    snapshot = draft.publish() if draft.tables != draft.base.tables else draft.base
    warehouse.expire(versions_to_keep=1)
    return union_by_name(
        _flag_erased_rows(snapshot, name, keys_df)
        for name, keys_df in zip(table_names, erased_key_dfs, strict=True)
    )


def _erase_from_table(draft: Draft, name: str, expired: DataFrame) -> DataFrame:
    """Rewrite the table's files that reference an expired customer, and return each affected row's `row_key`."""

    def flag_expired(df: DataFrame) -> DataFrame:
        return with_exists_flag(
            _ensure_customer_id(df, name), expired, "customer_id", "is_expired"
        )

    def erase_customer_data(df: DataFrame) -> DataFrame:
        if name == CUSTOMERS:
            return df.join(expired, "customer_id", "left_anti")
        pii_columns = [
            column for column in ("customer_id", *DATA_COLUMNS) if column in df.columns
        ]
        redacted_df = flag_expired(df).withColumns(
            {
                column: F.expr(f"IF(is_expired, NULL, {column})")
                for column in pii_columns
            }
        )
        return (
            clustered_by_month(redacted_df) if partition_column else redacted_df
        ).select(df.columns)

    partition_column = FACT_TIME_COLUMN if draft.table(name).is_monthly else None
    matched_df = flag_expired(
        draft.read(name).withColumn("stored_file", F.col("_metadata.file_path"))
    ).filter("is_expired")
    matched_df = checkpointed(
        matched_df.selectExpr(f"string({ROW_KEYS[name]}) AS row_key", "stored_file")
    )
    if affected_files := [
        path for (path,) in matched_df.select("stored_file").distinct().collect()
    ]:
        draft.rewrite_files(name, affected_files, erase_customer_data, partition_column)
    return matched_df


def _ensure_customer_id(df: DataFrame, name: str) -> DataFrame:
    return with_customer_id(df) if name == REJECTS else df


def _flag_erased_rows(
    snapshot: Snapshot, name: str, erased_keys_df: DataFrame
) -> DataFrame:
    df = _ensure_customer_id(snapshot.read(name), name)
    row_keys_df = df.selectExpr(
        f"'{name}' AS table_name", f"string({ROW_KEYS[name]}) AS row_key", "customer_id"
    )
    return with_exists_flag(row_keys_df, erased_keys_df, "row_key", "erased")
