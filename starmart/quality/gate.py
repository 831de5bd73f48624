"""Data quality gate: splits invoice lines into accepted and rejected rows and reports validation errors.

Validation is a chain of projections with no shuffle, and supports both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import to_amount
from starmart.operators.rows import with_column_no_pushdown
from starmart.quality.cleaning import clean_lines, is_text_export
from starmart.quality.rules import (
    CAPACITY_RULES,
    INFINITE_QUANTITY_RULE,
    PARSING_RULES,
    SURPLUS_CELLS_RULE,
    VALUE_RULES,
    Rule,
    build_missing_column_rule,
)
from starmart.schemas import HEADERS, LINE_COLUMNS, OPTIONAL_COLUMNS, TEXT_TYPE

# Columns that identify a line's source. Only `row_idx` is always present.
LINEAGE_COLUMNS = ("row_idx", "file_name", "position")

RuleTiers = tuple[tuple[Rule, ...], ...]


def validate_lines(lines: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Clean and validate every line of a text or workbook export. Columns may use the source header names.

    Returns the output of `clean_lines` with the unrounded `total_amount`, the raw row as the `exported`
    struct, and an `accepted` flag.
    """
    lines = _normalize_column_names(lines)
    missing_columns = {
        name: F.lit(None).cast(TEXT_TYPE)
        for name in LINE_COLUMNS
        if name not in lines.columns
    }
    cleaned_df = clean_lines(
        lines.withColumns({"exported": F.struct("*")} | missing_columns)
    )
    with_total_df = cleaned_df.withColumn("total_amount", line_total())
    return with_column_no_pushdown(
        with_total_df,
        "accepted",
        ~_violates_any(chain(*_build_rule_tiers(lines, extra_rules))),
    )


def get_accepted_lines(lines: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the valid lines with warehouse column names and types."""
    accepted_df = validate_lines(lines, extra_rules).filter("accepted")
    return accepted_df.withColumns(stored_values()).select(
        *get_lineage_columns(lines), *stored_values()
    )


def get_rejected_lines(lines: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the invalid lines with their cleaned values, raw `exported` row and validation errors.

    `faults` is an ordered array of (field, code, message, value). Capacity errors are only reported for
    lines with no other errors.
    """
    lines = _normalize_column_names(lines)
    errors = _first_tier_errors(
        _build_rule_tiers(lines, extra_rules), frozenset(lines.columns)
    ).alias("faults")
    rejected_df = validate_lines(lines, extra_rules).filter("NOT accepted")
    return rejected_df.select(
        *get_lineage_columns(lines), *LINE_COLUMNS, "exported", errors
    )


def get_validation_errors(
    lines: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return one row per line and invalid field, with the error code and raw value."""
    return (
        get_rejected_lines(lines, extra_rules)
        .select("row_idx", F.inline_outer("faults"))
        .drop("message")
    )


def get_lineage_columns(lines: DataFrame) -> list[str]:
    """Return the lineage columns present in `lines`."""
    return [name for name in LINEAGE_COLUMNS if name in lines.columns]


def line_total() -> Column:
    """Return quantity times the unrounded unit price. Price and total are rounded independently when stored."""
    return F.expr("quantity * unit_price")


def is_loadable() -> Column:
    """Return the validation predicate for an already typed line with `total_amount`, without cleaning it."""
    has_required_values = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in LINE_COLUMNS
            if name not in OPTIONAL_COLUMNS
        )
    )
    return has_required_values & ~_violates_any([*VALUE_RULES, *CAPACITY_RULES])


@cache
def stored_values() -> dict[str, Column]:
    """Return the expressions that convert an accepted line to the warehouse column names and types."""
    return {
        "invoice_no": F.col("invoice_no"),
        "customer_id": F.col("customer_id"),
        "stock_code": F.col("stock_code"),
        "quantity": F.col("quantity").try_cast("int"),
        "unit_price": to_amount(F.col("unit_price")),
        "total_amount": to_amount(line_total()),
        "transaction_date": F.col("invoice_date"),
        "country": F.col("country"),
        "description": F.col("description"),
    }


def count_validation_results(
    validated_df: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Count total, accepted and rejected lines, overall or per group."""
    return validated_df.groupBy(*group_columns).agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(accepted) AS accepted"),
        F.expr("count_if(NOT accepted) AS rejected"),
    )


def _normalize_column_names(lines: DataFrame) -> DataFrame:
    renames = {
        header: name for name, header in HEADERS.items() if header in lines.columns
    }
    return lines.withColumnsRenamed(renames) if renames else lines


def _build_rule_tiers(lines: DataFrame, extra_rules: Sequence[Rule]) -> RuleTiers:
    """Build an export's rule tiers in priority order: record-level (CSV only), field-level, then capacity."""
    field_rules = (
        *[
            build_missing_column_rule(name)
            for name in LINE_COLUMNS
            if name not in (*lines.columns, *OPTIONAL_COLUMNS)
        ],
        *([] if is_text_export(lines) else [INFINITE_QUANTITY_RULE]),
        *PARSING_RULES,
        *VALUE_RULES,
        *extra_rules,
    )
    record_tiers = [(SURPLUS_CELLS_RULE,)] if "malformed" in lines.columns else []
    return (*record_tiers, field_rules, CAPACITY_RULES)


def _violates_any(rules: Iterable[Rule]) -> Column:
    return F.expr(
        "(" + " OR ".join(f"({rule.condition})" for rule in rules) + ") IS TRUE"
    )


@cache
def _first_tier_errors(tiers: RuleTiers, exported: frozenset[str]) -> Column:
    """Return the errors from the first rule tier that a line violates."""

    def build_error(rule: Rule) -> Column:
        raw_value = (
            F.col(f"exported.{rule.field}") if rule.field in exported else F.lit(None)
        )
        labels = [
            F.lit(getattr(rule, name)).alias(name)
            for name in ("field", "code", "message")
        ]
        return F.when(
            F.expr(rule.condition),
            F.struct(*labels, raw_value.cast(TEXT_TYPE).alias("value")),
        )

    def first_error_per_field(rules: Sequence[Rule]) -> Column:
        errors_by_field: dict[str, list[Column]] = {name: [] for name in LINE_COLUMNS}
        for rule in rules:
            errors_by_field.setdefault(rule.field, []).append(build_error(rule))
        return F.array_compact(
            F.array(
                *[F.coalesce(*errors) for errors in errors_by_field.values() if errors]
            )
        )

    *earlier_tiers, last_tier = tiers
    earlier_tier_errors = [
        F.when(_violates_any(tier), first_error_per_field(tier))
        for tier in earlier_tiers
    ]
    return F.coalesce(*earlier_tier_errors, first_error_per_field(last_tier))
