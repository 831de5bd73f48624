"""Incremental load: append an export to the warehouse without rewriting existing data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import parse_transaction_number
from starmart.operators.joins import lookup_join, with_exists_flag
from starmart.operators.rows import union_by_name
from starmart.plans.intake import Intake, Summary, validated
from starmart.plans.staging import clustered_by_month
from starmart.quality.gate import LINEAGE_COLUMNS
from starmart.quality.rules import Rule
from starmart.schemas import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    FACT_TIME_COLUMN,
    FACTS,
    PRODUCT_DIMENSION,
    PRODUCTS,
    REJECTS,
    Dimension,
)
from starmart.session import run_concurrently
from starmart.sources.tables import read_rejects_or_empty
from starmart.storage.warehouse import Draft, Snapshot, Warehouse

# Keys in `marks` for the version published by the last incremental load and its next available transaction number.
SEQUENCE_VERSION_KEY = "numbering:version"
SEQUENCE_NEXT_KEY = "numbering:next"


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The snapshot `before` a load, plus the `customers` and `facts` (with lineage columns) that the load added."""

    before: Snapshot
    customers: DataFrame
    facts: DataFrame

    def report(self) -> DataFrame:
        """Return the appended facts with the customer's country and flags for new customers and products."""
        customers_df = union_by_name(
            [
                self.before.read(CUSTOMERS),
                self.customers.withColumn("is_new", F.lit(True)),
            ]
        )
        enriched_df = lookup_join(self.facts, customers_df, "customer_id", "left")
        return with_exists_flag(
            enriched_df, self.before.read(PRODUCTS), "stock_code", "product_known"
        ).selectExpr(
            *(
                "transaction_id",
                "row_idx",
                "customer_id",
                "stock_code",
                "total_amount",
                "country",
            ),
            "is_new IS TRUE AS new_customer",
            "NOT product_known AS new_product",
        )


def load_increment(
    export_df: DataFrame, warehouse: Warehouse, extra_rules: Sequence[Rule] = ()
) -> IncrementalLoadResult:
    """Append an export's facts and rejects, and insert its new keys into the dimensions.

    Transaction numbers continue after the highest stored one. The load is idempotent: a fingerprint of the
    export is published together with its rows, so reloading the same export adds nothing.
    """
    spark = warehouse.spark
    base_snapshot = warehouse.snapshot()
    draft = base_snapshot.draft()
    with validated(export_df, extra_rules) as intake:
        summary, first_number = run_concurrently(
            spark,
            intake.summary,
            partial(next_transaction_number, warehouse, base_snapshot),
        )
        if summary.mark in base_snapshot.marks:
            return IncrementalLoadResult(
                base_snapshot,
                base_snapshot.read(CUSTOMERS).limit(0),
                intake.facts().limit(0),
            )
        new_facts_df = clustered_by_month(intake.facts(first_number))
        appended_df, new_customers_df, *_ = run_concurrently(
            spark,
            partial(
                draft.append,
                FACTS,
                new_facts_df,
                by_month=FACT_TIME_COLUMN,
                notes=LINEAGE_COLUMNS,
            ),
            partial(_insert_new_keys, draft, intake, CUSTOMER_DIMENSION),
            partial(_insert_new_keys, draft, intake, PRODUCT_DIMENSION),
            partial(_append_rejects, draft, intake, summary),
        )
    draft.marks[summary.mark] = summary.accepted
    draft.marks |= {
        SEQUENCE_VERSION_KEY: base_snapshot.version + 1,
        SEQUENCE_NEXT_KEY: first_number + summary.accepted,
    }
    draft.publish()
    return IncrementalLoadResult(base_snapshot, new_customers_df, appended_df)


def next_transaction_number(warehouse: Warehouse, state: Snapshot) -> int:
    """Return the highest transaction number plus one, or 0 if there is none. Ids in other formats are ignored.

    Only facts appended since the last incremental load are scanned, unless older ones were rewritten or that
    version has expired.
    """
    if state.marks.get(SEQUENCE_VERSION_KEY) in warehouse.versions():
        last_load_snapshot = warehouse.snapshot(state.marks[SEQUENCE_VERSION_KEY])
        if state.extends(last_load_snapshot, FACTS):
            return max(
                state.marks[SEQUENCE_NEXT_KEY],
                _get_next_transaction_number(
                    state.added_since(last_load_snapshot, FACTS)
                ),
            )
    return _get_next_transaction_number(state.read(FACTS))


def _get_next_transaction_number(facts_df: DataFrame) -> int:
    max_number = facts_df.agg(
        F.max(parse_transaction_number(F.col("transaction_id")))
    ).first()[0]
    return 0 if max_number is None else max_number + 1


def _append_rejects(draft: Draft, intake: Intake, summary: Summary) -> None:
    """Append rejects with their export fingerprint and source row index, offsetting `row_idx` to keep it unique."""
    if REJECTS in draft and not summary.rejected:
        return
    max_row_idx = read_rejects_or_empty(draft).agg(F.max("row_idx")).scalar()
    offset = F.greatest(
        max_row_idx + 1 - intake.lines.agg(F.min("row_idx")).scalar(), F.lit(0)
    )
    lineage_cols = {
        "export_mark": F.lit(summary.mark),
        "source_row_idx": F.col("row_idx"),
    }
    draft.append(
        REJECTS,
        intake.rejects.withColumns(
            lineage_cols | {"row_idx": F.col("row_idx") + offset}
        ),
    )


def _insert_new_keys(draft: Draft, intake: Intake, dimension: Dimension) -> DataFrame:
    new_rows_df = intake.dimension(dimension).join(
        draft.read(dimension.table), dimension.key, "left_anti"
    )
    return draft.append(dimension.table, new_rows_df)
