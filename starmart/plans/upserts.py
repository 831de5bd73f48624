"""Upsert a staged batch into a star schema table. Only files containing a changed key are rewritten."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.merges import apply_changes, with_existing_rows
from starmart.plans.staging import get_latest_valid_rows, quarantine_invalid
from starmart.schemas import FACTS, PRIMARY_KEYS, Dimension
from starmart.session import run_concurrently
from starmart.storage.scratch import checkpointed, scratch_space
from starmart.storage.warehouse import Draft


def upsert(draft: Draft, table: str, staged: DataFrame) -> DataFrame:
    """Upsert the latest valid staged row for each key, and quarantine invalid rows.

    Returns the full merged table with each row's `action` and, for updated rows, the previous values in `old`.
    """
    key = PRIMARY_KEYS[table]
    latest_df = get_latest_valid_rows(staged, table).drop("staged_row")
    is_unchanged = F.struct(*latest_df.columns).eqNullSafe(
        F.struct(*[f"stored.{name}" for name in latest_df.columns])
    )

    def merge() -> DataFrame:
        with scratch_space(draft.spark) as materialize:
            changes = materialize(
                with_existing_rows(materialize(latest_df), draft, table).filter(
                    ~is_unchanged
                )
            )
            actions_df = changes.selectExpr(
                key,
                "IF(stored IS NULL, 'inserted', 'updated') AS action",
                "stored AS old",
            )
            tasks = partial(checkpointed, actions_df), partial(
                apply_changes, draft, table, changes
            )
            return run_concurrently(draft.spark, *tasks)[0]

    actions_df = _merge_and_quarantine(draft, table, staged, merge)
    return draft.read(table).join(actions_df, key, "left").fillna({"action": "kept"})


def upsert_dimension(
    draft: Draft, dimension: Dimension, staged: DataFrame
) -> DataFrame:
    """Upsert a dimension, and return the result in a schema shared by all dimensions."""
    return upsert(draft, dimension.table, staged).selectExpr(
        f"'{dimension.table}' AS table_name",
        f"{dimension.key} AS key_value",
        f"{dimension.attribute} AS attribute",
        f"IF(action = 'kept', {dimension.attribute}, old.{dimension.attribute}) AS old_attribute",
        "action",
    )


def merge_newer_versions(draft: Draft, staged: DataFrame) -> None:
    """Merge staged transactions that are newer than the existing rows.

    Merged facts store `staged_row` as `version`, so batches can safely be replayed or arrive out of order.
    """
    latest_df = get_latest_valid_rows(staged, FACTS).withColumnRenamed(
        "staged_row", "version"
    )
    is_newer = (
        "(version > stored.version) IS NOT FALSE"
        if "version" in draft.table(FACTS).schema.names
        else "true"
    )

    def merge() -> None:
        with scratch_space(draft.spark) as materialize:
            apply_changes(
                draft,
                FACTS,
                materialize(
                    with_existing_rows(materialize(latest_df), draft, FACTS).filter(
                        is_newer
                    )
                ),
            )

    _merge_and_quarantine(draft, FACTS, staged, merge)


def with_version(facts: DataFrame) -> DataFrame:
    """Ensure the facts have a `version` column, which is null unless set by `merge_newer_versions`."""
    return (
        facts
        if "version" in facts.columns
        else facts.withColumn("version", F.lit(None).cast("bigint"))
    )


def _merge_and_quarantine[Result](
    draft: Draft, table: str, staged: DataFrame, merge: Callable[[], Result]
) -> Result:
    return run_concurrently(
        draft.spark, merge, partial(quarantine_invalid, draft, table, staged)
    )[0]
