"""Copy-on-write merges that replace rows by key, rewriting only the affected files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import union_by_name
from starmart.plans.staging import clustered_by_month
from starmart.schemas import FACT_TIME_COLUMN, PRIMARY_KEYS
from starmart.storage.warehouse import Draft, Snapshot


def with_existing_rows(df: DataFrame, snapshot: Snapshot, table: str) -> DataFrame:
    """Add each key's existing row as `stored` and its file path as `stored_file`, both null for new keys.

    Keys in `df` must be unique. The target table is the streamed side of the first join, so it is not shuffled
    as long as Spark can broadcast `df`.
    """
    key = PRIMARY_KEYS[table]
    file_path_col = F.col("_metadata.file_path").alias("stored_file")
    existing_df = snapshot.read(table).select(
        key, F.struct("*").alias("stored"), file_path_col
    )
    return df.join(existing_df.join(df, key, "left_semi"), key, "left")


def apply_changes(draft: Draft, table: str, changes: DataFrame) -> None:
    """Upsert `changes`, the output of `with_existing_rows`, into the table.

    Columns missing from `changes` keep their existing values, and new keys get the load time as `created_at`.
    `changes` is evaluated several times. Only the affected file paths are collected to the driver.
    """
    target_columns = draft.table(table).schema.names
    preserved_columns = {
        name: F.col("stored")[name]
        for name in target_columns
        if name not in changes.columns
    }
    if "created_at" in preserved_columns:
        preserved_columns["created_at"] = F.when(
            F.isnull("stored"), F.localtimestamp()
        ).otherwise(preserved_columns["created_at"])
    upserts_df = changes.withColumns(preserved_columns).drop("stored", "stored_file")
    partition_column = FACT_TIME_COLUMN if draft.table(table).is_monthly else None

    def merge_changes(existing_df: DataFrame) -> DataFrame:
        merged_df = union_by_name(
            [existing_df.join(changes, PRIMARY_KEYS[table], "left_anti"), upserts_df]
        )
        return clustered_by_month(merged_df) if partition_column else merged_df

    affected_files = {
        path for (path,) in changes.select("stored_file").distinct().collect()
    }
    if affected_files:
        draft.rewrite_files(
            table, affected_files - {None}, merge_changes, partition_column
        )
