"""Tests that check jobs on small datasets against results calculated by hand from the business rules."""

import json
from decimal import Decimal
from math import inf, log, nan
from pathlib import Path

import pytest

from starmart.models import jobs as models
from starmart.plans import jobs as plans
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from starmart.schemas import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    REJECTS,
    STAGED,
    TEXT_EXPORT,
    WORKBOOK_EXPORT,
)
from tests.support import (
    fact,
    sheet_line,
    staged_fact,
    text_line,
    collect_sorted_tuples,
    write_tables,
)

NEW_CUSTOMERS = [
    ("C3", ""),
    ("c3", "é" * 101),
    (None, "é" * 100),
    (None, None),
    ("C3", "X"),
]
SHOP_TABLES = {
    CUSTOMERS: [
        {"customer_id": key, "country": "Norland"} for key in ("C1", "C2", "GUEST_USER")
    ],
    PRODUCTS: [
        {"stock_code": "P1", "description": "Mug"},
        {"stock_code": "P2"},
        {"stock_code": "P3"},
    ],
    FACTS: [
        fact(1, "60.00", "2023-09-30T23:59"),
        fact(9, "20.00", "2023-10-01", invoice_no="2"),
        fact(10, "15.00", "2023-10-01", invoice_no="2", stock_code="P2", quantity=2),
        fact(4, "4.00", "2023-10-05", invoice_no="5", stock_code="P9"),
        fact(
            5,
            "3.00",
            "2023-12-31",
            invoice_no="6",
            customer_id="GUEST_USER",
            stock_code="P3",
        ),
        fact(
            6, "2.00", "2024-01-01", invoice_no="7", customer_id="C2", stock_code="P3"
        ),
        fact(
            7, "1.00", "2024-01-01", invoice_no="8", customer_id=None, stock_code=None
        ),
    ],
    REJECTS: [
        {"row_idx": n, "error_text": text}
        for n, text in enumerate(["late", "late", None])
    ],
    TEXT_EXPORT: [
        text_line(0),
        text_line(1, customer_id=None),
        text_line(2, quantity="0", stock_code="P7"),
    ],
    STAGED[CUSTOMERS]: [
        {"staged_row": n, "customer_id": key, "country": country}
        for n, (key, country) in enumerate(NEW_CUSTOMERS)
    ],
    STAGED[PRODUCTS]: [],
    STAGED[FACTS]: [
        staged_fact(
            1,
            1,
            customer_id="C3",
            stock_code=None,
            unit_price=nan,
            total_amount=99_999_999.994,
        ),
        staged_fact(
            2,
            2,
            customer_id="c1",
            stock_code="P1 ",
            quantity=2**31,
            total_amount=-99_999_999.995,
        ),
        staged_fact(3, 1, invoice_no=None, quantity=-(2**31), unit_price=inf),
    ],
}
EXPECTED = {
    quality.check_unique_keys: [
        ("staged_customers", "C3", 2, 0, 4),
        ("staged_transactions", "TXN_1", 2, 1, 3),
    ],
    quality.check_orphans: [(2, "customer_id", "c1"), (2, "stock_code", "P1 ")],
    quality.invoice_number_gaps: [("", 3, 4, 2)],
    quality.check_capacity: [
        ("staged_customers", 1, "country", "too_long"),
        ("staged_transactions", 2, "quantity", "out_of_range"),
        ("staged_transactions", 2, "total_amount", "out_of_range"),
        ("staged_transactions", 3, "unit_price", "out_of_range"),
    ],
    quality.check_not_null: [
        ("staged_customers", "country", 1, 5, False),
        ("staged_customers", "customer_id", 2, 5, False),
        ("staged_products", "stock_code", 0, 0, True),
        ("staged_transactions", "invoice_no", 1, 3, False),
        ("staged_transactions", "quantity", 0, 3, True),
        ("staged_transactions", "total_amount", 0, 3, True),
        ("staged_transactions", "transaction_date", 0, 3, True),
        ("staged_transactions", "transaction_id", 0, 3, True),
        ("staged_transactions", "unit_price", 1, 3, False),
    ],
    plans.refresh_restart_after_stop: [
        *[
            ("finished", name, count)
            for name, count in [(REJECTS, 1), (CUSTOMERS, 2), (PRODUCTS, 1), (FACTS, 2)]
        ],
        *[
            ("stopped", name, count)
            for name, count in [(REJECTS, 3), (CUSTOMERS, 3), (PRODUCTS, 3), (FACTS, 7)]
        ],
    ],
    reports.revenue_rollup: [
        ("country", None, None, None, 1, 1, 1, 0),
        ("country", "Norland", None, None, 104, 6, 5, 3),
        ("month", None, 2024, 1, 1, 1, 1, 0),
        ("month", "Norland", 2023, 9, 60, 1, 1, 1),
        ("month", "Norland", 2023, 10, 39, 3, 2, 1),
        ("month", "Norland", 2023, 12, 3, 1, 1, 1),
        ("month", "Norland", 2024, 1, 2, 1, 1, 1),
        ("total", None, None, None, 105, 7, 6, 3),
        ("year", None, 2024, None, 1, 1, 1, 0),
        ("year", "Norland", 2023, None, 102, 5, 4, 2),
        ("year", "Norland", 2024, None, 2, 1, 1, 1),
    ],
    reports.revenue_reconciliation: [
        ("2023-09", 60, 60, 60, 0, 0, 0),
        ("2023-10", 39, 39, 35, 1, 1, -15),
        ("2023-12", 3, 3, 3, 0, 0, 0),
        ("2024-01", 3, 2, 2, 1, 0, 0),
    ],
    reports.cohort_retention: [
        ("2023-09", 0, 1, 1, 100, 60),
        ("2023-09", 1, 1, 1, 100, 39),
        ("2024-01", 0, 1, 1, 100, 2),
    ],
    reports.customer_rfm_scores: [("C1", 88, 3, 99, 1, 3, 3), ("C2", 0, 1, 2, 3, 1, 1)],
    reports.customer_purchase_gaps: [
        ("C1", 3, 1, 4, 88, True),
        ("C2", 1, None, None, 0, None),
    ],
    reports.product_abc_classes: [
        ("P1", 80, 1, 80, "A"),
        ("P2", 15, 2, 95, "B"),
        ("P3", 5, 3, 100, "C"),
    ],
    reports.dashboard_snapshot: [
        ("errors", "late", 2),
        *[
            ("monthly_revenue", *month)
            for month in [
                ("2023-09", 60),
                ("2023-10", 39),
                ("2023-12", 3),
                ("2024-01", 3),
            ]
        ],
        *[
            ("top_customers", *customer)
            for customer in [("C1", 99), ("C2", 2), ("GUEST_USER", 3)]
        ],
        *[("top_products", *product) for product in [(None, 20), ("Mug", 80)]],
        *[
            ("totals", *metric)
            for metric in [
                ("items", 8),
                ("loaded", 7),
                ("rejected", 3),
                ("revenue", 105),
            ]
        ],
    ],
    reports.customer_revenue_bridge: [
        ("2023-09", 0, 60, 0, 0, 0, 0, 0, 60),
        ("2023-10", 60, 0, 0, 0, -21, 0, 0, 39),
        ("2023-11", 39, 0, 0, 0, 0, -39, 0, 0),
        ("2023-12", 0, 0, 0, 0, 0, 0, 3, 3),
        ("2024-01", 3, 2, 0, 0, 0, 0, -2, 3),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


def read_published_json(warehouse, table_name):
    (path,) = warehouse.read(table_name).inputFiles()
    return json.loads(
        Path(path.removeprefix("file://")).read_text(), parse_constant=pytest.fail
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, shop_dir, job):
    assert collect_sorted_tuples(job(spark, shop_dir)) == EXPECTED[job]


def test_statements_break_ties_by_string_id_and_include_prior_spend(spark, shop_dir):
    statements_df = reports.customer_statements(spark, shop_dir)
    lines = collect_sorted_tuples(
        statements_df, "line_no", "transaction_id", "description", "running_spend"
    )
    assert lines == [
        (1, "TXN_10", None, 75),
        (2, "TXN_9", "Mug", 95),
        (3, "TXN_4", None, 99),
    ]


def test_null_profile_counts_only_null_keys_and_is_null_for_empty_tables(
    spark, tmp_path
):
    tables = {
        CUSTOMERS: [{"customer_id": ""}, {"country": "X"}],
        PRODUCTS: [],
        FACTS: [fact(1, customer_id=None)],
    }
    profile_df = reports.null_profile(spark, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(profile_df) == [
        (CUSTOMERS, 2, 1),
        (PRODUCTS, 0, None),
        (FACTS, 1, 0),
    ]


def test_price_outlier_thresholds_are_ten_times_and_one_tenth_of_lower_median(
    spark, tmp_path
):
    prices = [
        "0.20",
        "0.21",
        "1.00",
        "1.00",
        "2.00",
        "3.00",
        "3.00",
        "3.00",
        "19.99",
        "20.00",
    ]
    facts = [fact(n, price) for n, price in enumerate(prices)]
    facts += [
        fact(n + 10, price, stock_code="P2") for n, price in enumerate(prices[:9])
    ]
    outliers_df = reports.price_outliers(spark, write_tables(tmp_path, {FACTS: facts}))
    assert collect_sorted_tuples(outliers_df) == [
        ("TXN_0", "P1", Decimal("0.20"), 2, "low"),
        ("TXN_9", "P1", 20, 2, "high"),
    ]


def test_price_elasticity_is_minus_two_for_inverse_square_demand(spark, tmp_path):
    lines = [("1.00", 16), ("2.00", 4), ("4.00", 1)] * 7 + [("0.00", 5), ("9.00", -1)]
    facts = [fact(n, price, quantity=units) for n, (price, units) in enumerate(lines)]
    elasticity_df = models.price_elasticity(
        spark, write_tables(tmp_path, {FACTS: facts})
    )
    assert collect_sorted_tuples(elasticity_df) == [
        pytest.approx(("P1", 21, -2, log(16), 1))
    ]


def test_price_volume_bridge_includes_returns(spark, tmp_path):
    sales = [
        ("2022", "P1", 10, "20"),
        ("2023", "P1", 12, "36"),
        ("2022", "P2", 1, "5"),
        ("2023", "P2", -1, "-5"),
    ]
    sales += [("2022", "P3", 1, "7"), ("2023", None, 1, "1")]
    facts = [
        fact(0, amount, f"{year}-03-04", stock_code=code, quantity=units)
        for year, code, units, amount in sales
    ]
    bridge_df = reports.price_volume_bridge(
        spark, write_tables(tmp_path, {FACTS: facts})
    )
    assert collect_sorted_tuples(bridge_df) == [("2023-03", 32, 12, 4, 1, -7, -10, 32)]


def test_single_far_future_timestamp_does_not_mark_other_lines_late(spark, tmp_path):
    lines = [sheet_line(7 * n) for n in range(250)]
    lines[0]["invoice_date"] = lines[0]["invoice_date"].replace(year=2042)
    lines[240]["invoice_date"] = lines[240]["invoice_date"].replace(day=1)
    profile_df = quality.late_line_profile(
        spark, write_tables(tmp_path, {WORKBOOK_EXPORT: lines})
    )
    assert collect_sorted_tuples(profile_df) == [
        (0, 249, 747, pytest.approx(99.6)),
        (3, 1, 3, 100),
    ]


def test_double_booked_revenue_excludes_first_occurrence(spark, tmp_path):
    facts = [fact(1), fact(2), fact(3), fact(4, customer_id=None)]
    monthly_df = quality.double_booked_revenue(
        spark, write_tables(tmp_path, {FACTS: facts})
    )
    assert collect_sorted_tuples(monthly_df) == [("2023-03", 4, 12, 2, 6, 50)]


def test_dashboard_publishes_all_nine_metrics(spark, shop_dir, warehouse):
    reports.dashboard_snapshot(spark, shop_dir, warehouse.root)
    assert list(read_published_json(warehouse, "dashboard_figures").values()) == [
        10,
        7,
        3,
        70,
        105,
        3,
        3,
        15,
        8,
    ]


def test_api_responses_are_single_json_documents_preserving_order_and_nulls(
    spark, shop_dir, warehouse
):
    reports.publish_api_responses(spark, shop_dir, warehouse.root)
    names = ("metrics", "monthly_revenue", "top_customers", "data_quality", "cards")
    metrics, months, customers, errors, cards = (
        read_published_json(warehouse, f"response_{name}") for name in names
    )
    assert months[0] == {
        "month": "2023-09",
        "monthly_revenue": 60,
        "prev_month_revenue": None,
        "growth_pct": None,
    }
    assert [month["growth_pct"] for month in months[1:]] == pytest.approx(
        [-35, -3600 / 39, 0]
    )
    assert [customer["customer_id"] for customer in customers] == [
        "C1",
        "GUEST_USER",
        "C2",
    ]
    assert errors == {"total_bad_records": 3, "error_distribution": {"late": 2}}
    assert metrics["average_order_value"] == 15
    assert cards[4] == {"position": 5, "label": "Total Revenue", "value": "$105.00"}
