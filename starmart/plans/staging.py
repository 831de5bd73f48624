"""Shared helpers for staged batch loads: quarantine invalid rows and cast valid ones to the target schema.

These loads write to a draft, so merged and quarantined rows are published atomically. The target table is
always the streamed side of their joins, so it is not shuffled as long as Spark can broadcast the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.rows import get_latest_per_key
from starmart.quality.constraints import row_violation
from starmart.schemas import FACT_TIME_COLUMN, PRIMARY_KEYS, SCHEMAS, STAGED
from starmart.storage.warehouse import Draft


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for a target table's rejected staged rows."""
    return f"{STAGED[table]}_quarantine"


def quarantine_invalid(draft: Draft, table: str, staged: DataFrame) -> None:
    """Quarantine staged rows with missing required values or oversized values, recording the reason in `outcome`.

    A fingerprint of the rows is published with them, so reprocessing the same batch is idempotent.
    """
    invalid_df = staged.withColumn("outcome", row_violation(staged, table)).filter(
        "outcome IS NOT NULL"
    )
    row_hash = F.xxhash64(*staged.columns, *map(F.isnull, staged.columns))
    invalid_count, fingerprint = invalid_df.agg(
        F.count("*"), F.bit_xor(row_hash)
    ).first()
    idempotency_key = (
        f"{get_quarantine_table_name(table)}:{invalid_count}:{fingerprint}"
    )
    if idempotency_key not in draft.marks:
        draft.append(get_quarantine_table_name(table), invalid_df)
        draft.marks[idempotency_key] = invalid_count


def get_latest_valid_rows(staged: DataFrame, table: str) -> DataFrame:
    """Return the latest valid staged row per key by arrival order, cast to the target schema."""
    valid_df = staged.filter(row_violation(staged, table).isNull())
    return get_latest_per_key(
        cast_to_table_schema(valid_df, table), PRIMARY_KEYS[table], "staged_row"
    )


def cast_to_table_schema(valid_df: DataFrame, table: str) -> DataFrame:
    """Cast valid staged rows to the target schema, which rounds amounts half up to cents."""
    fields = [field for field in SCHEMAS[table] if field.name in valid_df.columns]
    return valid_df.withColumns(
        {field.name: F.col(field.name).try_cast(field.dataType) for field in fields}
    )


def clustered_by_month(facts: DataFrame) -> DataFrame:
    """Rebalance by month so each task doesn't write a small file per month. Large months are split across tasks."""
    return (
        facts.withColumn("_month", month_start(FACT_TIME_COLUMN))
        .hint("rebalance", "_month")
        .drop("_month")
    )
