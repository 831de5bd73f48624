"""Tests for the data quality validation rules. The invalid values are synthetic test data."""

from datetime import datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import trim_whitespace
from starmart.quality.cleaning import normalize_lines
from starmart.quality.gate import get_accepted_lines, get_validation_errors
from starmart.quality.rules import Rule
from starmart.schemas import HEADERS, TEXT_EXPORT, WORKBOOK_EXPORT
from tests.support import (
    create_df,
    create_df_from_tuples,
    sheet_line,
    text_line,
    collect_sorted_tuples,
)

TEXT_VALIDATION_CASES = [
    ({"invoice_no": "N/A"}, {"invoice_no": "string_type"}),
    (
        {"stock_code": None, "country": ""},
        {"stock_code": "string_type", "country": "string_type"},
    ),
    (
        {
            "stock_code": " ",
            "country": "\xa0",
            "description": None,
            "customer_id": None,
        },
        {},
    ),
    ({"quantity": ""}, {"quantity": "int_type"}),
    ({"quantity": " "}, {"quantity": "int_parsing"}),
    ({"quantity": "-6.5"}, {"quantity": "int_from_float"}),
    (
        {"quantity": "-1", "unit_price": "0"},
        {"quantity": "greater_than", "unit_price": "greater_than"},
    ),
    ({"unit_price": "nan"}, {"unit_price": "float_type"}),
    ({"unit_price": "5d"}, {"unit_price": "float_parsing"}),
    ({"invoice_date": "NULL"}, {"invoice_date": "datetime_type"}),
    ({"invoice_date": "13/1/2010 8:26"}, {"invoice_date": "datetime_parsing"}),
    ({"quantity": "1000000", "unit_price": "1000000"}, {"total_amount": "capacity"}),
    ({"quantity": "2147483648", "unit_price": "0.001"}, {"quantity": "capacity"}),
    ({"quantity": "1", "unit_price": "99999999.994"}, {}),
    (
        {"quantity": "1", "unit_price": "99999999.995"},
        {"unit_price": "capacity", "total_amount": "capacity"},
    ),
    ({"stock_code": "ß" * 11}, {"stock_code": "capacity"}),
    ({"stock_code": "x" * 21, "quantity": "0"}, {"quantity": "greater_than"}),
]
WORKBOOK_VALIDATION_CASES = [
    ({"invoice_no": "N/A", "country": ""}, {}),
    (
        {"quantity": nan, "unit_price": nan},
        {"quantity": "int_type", "unit_price": "float_type"},
    ),
    (
        {"quantity": -inf, "unit_price": -inf},
        {"quantity": "finite_number", "unit_price": "greater_than"},
    ),
    ({"unit_price": inf}, {"unit_price": "capacity", "total_amount": "capacity"}),
]
COERCION_CASES = [
    ({"quantity": " 6.0 "}, {"quantity": 6}),
    ({"quantity": "1e2"}, {"quantity": 100}),
    (
        {"quantity": "1", "unit_price": "1.005"},
        {"unit_price": Decimal("1.01"), "total_amount": Decimal("1.01")},
    ),
    (
        {"quantity": "1000", "unit_price": "0.001"},
        {"unit_price": Decimal("0.00"), "total_amount": Decimal("1.00")},
    ),
    (
        {"invoice_date": "12/1/2010 8:26"},
        {"transaction_date": datetime(2010, 12, 1, 8, 26)},
    ),
    (
        {"invoice_date": "2024-03-10 02:30:00"},
        {"transaction_date": datetime(2024, 3, 10, 2, 30)},
    ),
    (
        {"stock_code": "\t85123a\xa0", "description": " a  b "},
        {"stock_code": "85123A", "description": "a  b"},
    ),
    ({"customer_id": "17850.0"}, {"customer_id": "17850.0"}),
    *[
        ({"customer_id": cell}, {"customer_id": "GUEST_USER"})
        for cell in (None, "", "  ", "NULL", " nAn")
    ],
]


@pytest.mark.parametrize(
    ("table", "line", "cases"),
    [
        (TEXT_EXPORT, text_line, TEXT_VALIDATION_CASES),
        (WORKBOOK_EXPORT, sheet_line, WORKBOOK_VALIDATION_CASES),
    ],
)
def test_reports_first_validation_error_per_field(spark, table, line, cases):
    lines_df = create_df(
        spark, table, [line(n, **cells) for n, (cells, _) in enumerate(cases)]
    )
    expected = [
        (n, *error) for n, (_, errors) in enumerate(cases) for error in errors.items()
    ]
    assert collect_sorted_tuples(
        get_validation_errors(lines_df), "row_idx", "field", "code"
    ) == sorted(expected)
    assert collect_sorted_tuples(get_accepted_lines(lines_df), "row_idx") == [
        (n,) for n, (_, errors) in enumerate(cases) if not errors
    ]


def test_accepted_lines_are_normalized_and_cast_to_storage_types(spark):
    lines_df = create_df(
        spark,
        TEXT_EXPORT,
        [text_line(n, **cells) for n, (cells, _) in enumerate(COERCION_CASES)],
    )
    for row, (_, expected) in zip(
        sorted(get_accepted_lines(lines_df).collect()), COERCION_CASES, strict=True
    ):
        assert {name: row[name] for name in expected} == expected


def test_handles_header_aliases_unknown_columns_and_missing_optional_columns(spark):
    lines_df = (
        create_df(spark, TEXT_EXPORT, [text_line(0)])
        .withColumnsRenamed(HEADERS)
        .withColumn("Till", F.lit(7))
    )
    accepted_df = get_accepted_lines(lines_df.drop("Description", "CustomerID"))
    assert "Till" not in accepted_df.columns
    assert collect_sorted_tuples(accepted_df, "description", "customer_id") == [
        (None, "GUEST_USER")
    ]


def test_missing_required_column_rejects_every_line(spark):
    lines_df = create_df(spark, TEXT_EXPORT, [text_line(0)]).drop("country")
    assert collect_sorted_tuples(get_validation_errors(lines_df)) == [
        (0, "country", "missing", None)
    ]


def test_custom_rules_apply_to_normalized_values(spark):
    lines_df = create_df(
        spark, TEXT_EXPORT, [text_line(0), text_line(1, stock_code=" post ")]
    )
    rules = [Rule("stock_code", "not_merchandise", "stock_code = 'POST'")]
    assert collect_sorted_tuples(get_validation_errors(lines_df, rules)) == [
        (1, "stock_code", "not_merchandise", " post ")
    ]
    assert collect_sorted_tuples(get_accepted_lines(lines_df, rules), "row_idx") == [
        (0,)
    ]


def test_trims_exactly_the_unicode_whitespace_characters(spark):
    characters = [chr(code) for code in range(0x3100)]
    whitespace = {character for character in characters if character.isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    texts = [
        text
        for character in characters
        for text in (character, f"{character}x", f"x{character}")
    ]
    actual = collect_sorted_tuples(
        create_df_from_tuples(spark, zip(texts), ["text"]),
        "text",
        trim_whitespace(F.col("text")),
    )
    assert actual == [(text, text.strip("".join(whitespace))) for text in sorted(texts)]


def test_key_uppercasing_is_unaffected_by_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        lines_df = create_df(
            spark, TEXT_EXPORT, [text_line(0, stock_code="éi", customer_id="i1")]
        )
        assert collect_sorted_tuples(
            normalize_lines(lines_df), "stock_code", "customer_id"
        ) == [("ÉI", "I1")]
    finally:
        locale.setDefault(original_locale)
