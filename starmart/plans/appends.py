"""Append staged transactions while enforcing all fact table constraints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import with_exists_flag
from starmart.operators.rows import union_by_name
from starmart.plans.staging import (
    cast_to_table_schema,
    clustered_by_month,
    get_quarantine_table_name,
)
from starmart.quality.constraints import row_violation
from starmart.schemas import DIMENSIONS, FACT_TIME_COLUMN, FACTS
from starmart.session import run_concurrently
from starmart.storage.scratch import checkpointed
from starmart.storage.warehouse import Draft, Snapshot


def validate_and_append(draft: Draft, staged_df: DataFrame) -> DataFrame:
    """Append the staged transactions that satisfy all constraints and quarantine the rest.

    If several valid rows share a new id, only the first is loaded. Returns each staged row's `outcome`
    as written, with the stored amounts for loaded rows.
    """
    validated_df = checkpointed(_with_row_violations(staged_df, draft))
    outcomes_df = checkpointed(_flag_duplicate_keys(validated_df, draft.read(FACTS)))
    new_facts_df = clustered_by_month(
        cast_to_table_schema(outcomes_df.filter("outcome = 'loaded'"), FACTS)
    )
    appended_df, quarantined_df = run_concurrently(
        draft.spark,
        partial(
            draft.append,
            FACTS,
            new_facts_df,
            by_month=FACT_TIME_COLUMN,
            notes=("staged_row", "outcome"),
        ),
        partial(
            draft.append,
            get_quarantine_table_name(FACTS),
            outcomes_df.filter("outcome != 'loaded'"),
        ),
    )
    columns = ("staged_row", "transaction_id", "outcome")
    return union_by_name(
        [
            appended_df.select(*columns, "unit_price", "total_amount"),
            quarantined_df.select(*columns),
        ]
    )


def _with_row_violations(staged_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add an `outcome` naming the row's not-null, capacity or foreign key violation, or null if it is valid."""
    flagged_df = staged_df
    for dimension in DIMENSIONS:
        flagged_df = with_exists_flag(
            flagged_df,
            snapshot.read(dimension.table),
            dimension.key,
            f"{dimension.key}_known",
        )
    has_unknown_key = F.expr(
        " OR ".join(f"({d.key} IS NOT NULL AND NOT {d.key}_known)" for d in DIMENSIONS)
    )
    violation = F.coalesce(
        row_violation(staged_df, FACTS), F.when(has_unknown_key, "unknown_key")
    )
    return flagged_df.select(*staged_df.columns, violation.alias("outcome"))


def _flag_duplicate_keys(validated_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    first_valid_df = (
        validated_df.filter("outcome IS NULL")
        .groupBy("transaction_id")
        .agg(F.min("staged_row").alias("staged_row"))
    )
    existing_df = facts_df.join(first_valid_df, "transaction_id", "left_semi")
    flagged_df = with_exists_flag(
        validated_df,
        first_valid_df.join(existing_df, "transaction_id", "left_anti"),
        "staged_row",
        "is_new",
    )
    outcome = F.expr("coalesce(outcome, IF(is_new, 'loaded', 'duplicate_key'))")
    return flagged_df.withColumn("outcome", outcome).drop("is_new")
