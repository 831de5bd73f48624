"""Clean and cast raw export values. Unparseable values become null."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_export_timestamp, parse_timestamp
from starmart.functions.numbers import is_finite, is_whole, to_number, null_if_nan
from starmart.functions.text import (
    coalesce_guest_key,
    trim_whitespace,
    null_if_missing,
    to_upper_case,
)
from starmart.schemas import LINE_COLUMNS, TEXT_TYPE, TIMESTAMP_TYPE

TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id", "country")
TYPED_COLUMNS = ("quantity", "invoice_date", "unit_price")


def is_text_export(lines_df: DataFrame) -> bool:
    """Return whether the numeric and date columns are strings, as in a CSV, rather than typed, as in a workbook."""
    return all(
        lines_df.schema[name].dataType == TEXT_TYPE
        for name in TYPED_COLUMNS
        if name in lines_df.columns
    )


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Trim strings, uppercase keys, default missing customers to the guest key, and parse doubles and timestamps.

    `has_quantity`, `has_invoice_date` and `has_unit_price` distinguish unparseable values from missing ones.
    """
    for step in _text_export_steps() if is_text_export(lines_df) else _workbook_steps():
        lines_df = lines_df.withColumns(step)
    return lines_df


def with_iso_dates(lines_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Convert date strings matching any of `date_formats` to ISO format so that validation can parse them."""
    if not date_formats or dict(lines_df.dtypes).get("invoice_date") != "string":
        return lines_df
    iso_dates = [
        parse_timestamp(trim_whitespace(F.col("invoice_date")), fmt).cast(TEXT_TYPE)
        for fmt in date_formats
    ]
    return lines_df.withColumn("invoice_date", F.coalesce(*iso_dates, "invoice_date"))


def normalize_lines(lines_df: DataFrame) -> DataFrame:
    """Return the cleaned text columns of every line, including invalid lines."""
    return clean_lines(lines_df).select("row_idx", *TEXT_COLUMNS)


def coerce_line_types(lines_df: DataFrame) -> DataFrame:
    """Return each line's 32-bit integer quantity, finite price and timestamp, with null for missing or invalid values."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    return clean_lines(lines_df).select(
        "row_idx",
        F.when(is_whole(quantity), quantity).try_cast("int").alias("quantity"),
        F.when(is_finite(price), price).alias("unit_price"),
        "invoice_date",
    )


@cache
def _text_export_steps() -> list[dict[str, Column]]:
    """Return the cleaning steps for text exports. Each is a separate projection, so reused values are computed once."""
    typed_exprs = {
        "quantity": to_number(F.col("quantity")),
        "invoice_date": parse_export_timestamp(F.col("invoice_date")),
        "unit_price": to_number(F.col("unit_price")),
    }
    text_exprs = {
        name: trim_whitespace(null_if_missing(F.col(name).cast(TEXT_TYPE)))
        for name in LINE_COLUMNS
    }
    return [
        text_exprs,
        _key_and_presence_columns() | typed_exprs,
        _default_customer_to_guest(),
    ]


@cache
def _workbook_steps() -> list[dict[str, Column]]:
    typed_exprs = {
        "quantity": null_if_nan(F.col("quantity").cast("double")),
        "invoice_date": F.col("invoice_date").cast(TIMESTAMP_TYPE),
        "unit_price": null_if_nan(F.col("unit_price").cast("double")),
    }
    text_exprs = {
        name: trim_whitespace(F.col(name).cast(TEXT_TYPE)) for name in TEXT_COLUMNS
    }
    return [
        text_exprs | typed_exprs,
        _key_and_presence_columns(),
        _default_customer_to_guest(),
    ]


def _key_and_presence_columns() -> dict[str, Column]:
    key_exprs = {
        name: to_upper_case(F.col(name)) for name in ("stock_code", "customer_id")
    }
    return key_exprs | {
        f"has_{name}": F.col(name).isNotNull() for name in TYPED_COLUMNS
    }


def _default_customer_to_guest() -> dict[str, Column]:
    return {"customer_id": coalesce_guest_key(F.col("customer_id"))}
