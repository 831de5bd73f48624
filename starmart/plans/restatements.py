"""Merge late-arriving and corrected transactions, rewriting only the affected monthly partitions."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.numbers import revenue_sum
from starmart.operators.rows import union_by_name
from starmart.plans.merges import with_existing_rows
from starmart.plans.staging import (
    clustered_by_month,
    get_latest_valid_rows,
    quarantine_invalid,
)
from starmart.schemas import FACT_COLUMNS, FACT_TIME_COLUMN, FACTS
from starmart.session import run_concurrently
from starmart.storage.scratch import scratch_table
from starmart.storage.warehouse import Draft, Snapshot


def partition_by_month(draft: Draft) -> None:
    """Rewrite any unpartitioned fact data into monthly partitions."""
    if None in draft.table(FACTS).folders.values():
        draft.rewrite_months(FACTS, (), clustered_by_month, FACT_TIME_COLUMN)


def merge_changed_values(draft: Draft, staged: DataFrame) -> list[str]:
    """Merge new or changed staged transactions, and return the rewritten months."""
    compared = with_existing_rows(
        get_latest_valid_rows(staged, FACTS).drop("staged_row"), draft, FACTS
    ).drop("stored_file")
    is_unchanged = F.struct(*FACT_COLUMNS).eqNullSafe(
        F.struct(*[f"stored.{name}" for name in FACT_COLUMNS])
    )
    months, _ = run_concurrently(
        draft.spark,
        partial(_rewrite_affected_months, draft, compared.filter(~is_unchanged)),
        partial(quarantine_invalid, draft, FACTS, staged),
    )
    return months


def build_restatement_report(
    before: Snapshot, after: Snapshot, months: Collection[str]
) -> DataFrame:
    """Compare monthly row counts and revenue between two snapshots, reading only the given months."""
    amounts_df = union_by_name(
        snapshot.read(FACTS, months).select(
            month_start(FACT_TIME_COLUMN).alias("month"),
            F.col("total_amount").alias(stage),
        )
        for stage, snapshot in (("before", before), ("after", after))
    )
    totals_df = amounts_df.groupBy("month").agg(
        F.count("before").alias("rows_before"),
        revenue_sum("before").alias("revenue_before"),
        F.count("after").alias("rows_after"),
        revenue_sum("after").alias("revenue_after"),
    )
    return totals_df.withColumn("month", month_label("month")).filter(
        F.col("month").isin(list(months))
    )


def _rewrite_affected_months(draft: Draft, compared: DataFrame) -> list[str]:
    """Rewrite partitions that gain or lose a row. Only the small set of month labels is collected to the driver."""
    affected_months_col = F.array_compact(
        F.array(
            month_label(FACT_TIME_COLUMN), month_label(f"stored.{FACT_TIME_COLUMN}")
        )
    )
    with scratch_table(
        compared.withColumn("touched", affected_months_col).drop("stored")
    ) as changes:

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(changes, "transaction_id", "left_anti")
            return clustered_by_month(
                union_by_name([unchanged_df, changes.drop("touched")])
            )

        months = sorted(
            month
            for (month,) in changes.select(F.explode("touched")).distinct().collect()
        )
        if months:
            draft.rewrite_months(FACTS, months, merge_changes, FACT_TIME_COLUMN)
    return months
