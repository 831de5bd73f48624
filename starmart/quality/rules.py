"""Validation rules that an invoice line must pass to be loaded."""

from dataclasses import dataclass

from starmart.functions.numbers import AMOUNT_OVERFLOW, INT_MAX
from starmart.schemas import LINE_COLUMNS, MAX_TEXT_LENGTHS


@dataclass(frozen=True)
class Rule:
    """A validation rule that reports `code` and `message` for `field` when the SQL `condition` is true.

    The condition is evaluated on the cleaned line. Only the first violated rule is reported for each field.
    """

    field: str
    code: str
    condition: str
    message: str = "breaks a rule"


SURPLUS_CELLS_RULE = Rule(
    "record", "surplus_cells", "malformed", "must not have more cells than the header"
)
INFINITE_QUANTITY_RULE = Rule(
    "quantity", "finite_number", "abs(quantity) = double('inf')", "must be finite"
)

PARSING_RULES = (
    Rule("invoice_no", "string_type", "invoice_no IS NULL", "must be given"),
    Rule("stock_code", "string_type", "stock_code IS NULL", "must be given"),
    Rule("quantity", "int_type", "NOT has_quantity", "must be given"),
    Rule("quantity", "int_parsing", "quantity IS NULL", "must be a number"),
    Rule("invoice_date", "datetime_type", "NOT has_invoice_date", "must be given"),
    Rule(
        "invoice_date",
        "datetime_parsing",
        "invoice_date IS NULL",
        "must be a real day and time",
    ),
    Rule("unit_price", "float_type", "NOT has_unit_price", "must be given"),
    Rule("unit_price", "float_parsing", "unit_price IS NULL", "must be a number"),
    Rule("country", "string_type", "country IS NULL", "must be given"),
)

VALUE_RULES = (
    Rule("quantity", "int_from_float", "quantity != rint(quantity)", "must be whole"),
    Rule("quantity", "greater_than", "quantity <= 0", "must be above 0"),
    Rule("unit_price", "greater_than", "unit_price <= 0", "must be above 0"),
)

CAPACITY_RULES = (
    *[
        Rule(
            name,
            "capacity",
            f"length({name}) > {limit}",
            f"must fit {limit} characters",
        )
        for name, limit in MAX_TEXT_LENGTHS.items()
        if name in LINE_COLUMNS
    ],
    Rule("quantity", "capacity", f"quantity > {INT_MAX}", "is too large to store"),
    Rule(
        "unit_price",
        "capacity",
        f"unit_price >= {AMOUNT_OVERFLOW}D",
        "is too large to store",
    ),
    Rule(
        "total_amount",
        "capacity",
        f"total_amount >= {AMOUNT_OVERFLOW}D",
        "is too large to store",
    ),
)


def build_missing_column_rule(name: str) -> Rule:
    """Build a rule that rejects every line, for an export that is missing a required column."""
    return Rule(name, "missing", "true", "must be a column of the export")
