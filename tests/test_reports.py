"""Tests for report ordering, rounding and error bounds, which row set comparisons do not cover."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.functions.numbers import divide_half_even
from starmart.quality.equivalent_sql import NORMALIZE_LINES
from starmart.reports import customers, estimates, jobs, metrics, products, revenue
from starmart.schemas import CUSTOMERS, FACTS, PRODUCTS
from tests.support import (
    fact,
    create_df,
    create_df_from_tuples,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_monthly_revenue_is_sorted_and_growth_handles_gaps_and_zeros(spark):
    facts = [
        fact(1, "5.00", "2023-06-01"),
        fact(2, "1.00", "2023-01-31 23:59"),
        fact(3, "0.00", "2023-03-01"),
    ]
    assert revenue.monthly_revenue(create_df(spark, FACTS, facts)).collect() == [
        ("2023-01", 1, None, None),
        ("2023-03", 0, 1, -100),
        ("2023-06", 5, 0, None),
    ]


def test_top_customers_are_sorted_by_spend_then_id(spark):
    spend_by_customer = {
        "b": "1.00",
        "B": "1.00",
        "a": "1.00",
        "GUEST_USER": "2.00",
        "unknown": "9.00",
        None: "9.00",
    }
    facts_df = create_df(
        spark,
        FACTS,
        [
            fact(key, amount, customer_id=key)
            for key, amount in spend_by_customer.items()
        ],
    )
    customers_df = create_df(
        spark,
        CUSTOMERS,
        [{"customer_id": key, "country": ""} for key in list(spend_by_customer)[:4]],
    )
    assert [
        row.customer_id
        for row in customers.top_customers(facts_df, customers_df, 3).collect()
    ] == ["GUEST_USER", "B", "a"]


def test_description_normalization_ignores_case_and_accents_but_not_whitespace(spark):
    descriptions = [
        "CAFÉ",
        "Cafe",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "a b",
        "A\xa0B",
        "ab",
        "",
        None,
    ]
    products_df = create_df(
        spark,
        PRODUCTS,
        [
            {"stock_code": str(n), "description": text}
            for n, text in enumerate(descriptions)
        ],
    )
    facts_df = create_df(
        spark,
        FACTS,
        [fact(n, "1.00", stock_code=str(n)) for n in range(len(descriptions))],
    )
    assert products.get_top_products_folded(facts_df, products_df).collect() == [
        ("CAFÉ", 3, 3),
        (None, 1, 0),
        *[(text, 1, 1) for text in ("", "A\xa0B", "a b", "ab")],
    ]


def test_divide_half_even_matches_exact_rounding(spark):
    cases = [
        (Decimal(cents) / 100, count)
        for cents in range(-30, 31)
        for count in (1, 2, 3, 4, 8)
    ]
    cases += [
        (Decimal(5 * 10**11) + Decimal(offset) / 100, 10**14) for offset in (-1, 0, 1)
    ]
    df = create_df_from_tuples(spark, cases, ["total", "count"])
    for total, count, ratio in collect_sorted_tuples(
        df, "*", divide_half_even(F.col("total"), F.col("count"))
    ):
        assert ratio == round(Fraction(total) / count, 2)


@pytest.mark.parametrize(
    ("loaded", "rejected", "quality"),
    [(9785, 215, "97.85%"), (978, 22, "97.8%"), (5, 0, "100.0%"), (0, 5, "0.0%")],
)
def test_metric_cards_are_formatted_for_display(spark, loaded, rejected, quality):
    columns = ["loaded", "rejected", "revenue", "items", "customers", "products"]
    totals_df = create_df_from_tuples(
        spark, [(loaded, rejected, Decimal("-1234.50"), 1234567, 1, 1)], columns
    )
    cards = dict(
        collect_sorted_tuples(metrics.build_metric_cards(totals_df), "label", "value")
    )
    assert cards["Data Quality"] == quality
    assert (cards["Total Revenue"], cards["Total Items Sold"]) == (
        "$-1,234.50",
        "1,234,567",
    )


def test_missing_reject_report_counts_as_zero_rejects(spark, tmp_path):
    data_dir = write_tables(tmp_path, {FACTS: [fact(1)], CUSTOMERS: [], PRODUCTS: []})
    metrics_row = jobs.warehouse_metrics(spark, data_dir).first()
    assert (
        metrics_row.invalid_records_rejected,
        metrics_row.data_quality_percentage,
    ) == (0, 100)


@pytest.mark.parametrize(
    "job", [jobs.price_volume_bridge, jobs.customer_revenue_bridge]
)
def test_bridge_components_sum_to_monthly_revenue(spark, awkward_dir, job):
    bridge_rows = job(spark, awkward_dir).collect()
    assert len(bridge_rows) >= 12
    revenue_by_month = dict(
        collect_sorted_tuples(
            jobs.monthly_revenue(spark, awkward_dir), "month", "monthly_revenue"
        )
    )
    for month, *components, total in bridge_rows:
        assert sum(map(float, components)) == pytest.approx(float(total), abs=0.001)
        assert total == revenue_by_month.get(month, 0)


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    exact_sql = """
        WITH lines AS (
            SELECT date_trunc('month', transaction_date) AS start, nullif(customer_id, 'GUEST_USER') AS buyer, *
            FROM fact_transactions
        )
        SELECT strftime(start, '%Y-%m'), count(*), count(DISTINCT buyer), count(DISTINCT stock_code),
               (SELECT count(DISTINCT buyer) FROM lines WHERE date_diff('month', start, this.start) BETWEEN 0 AND 11)
        FROM lines this GROUP BY start ORDER BY start
    """
    expected = [
        tuple(row.values()) for row in run_sql(awkward_dir, exact_sql).to_pylist()
    ]
    for actual_row, expected_row in zip(
        collect_sorted_tuples(jobs.approx_active_customers(spark, awkward_dir)),
        expected,
        strict=True,
    ):
        assert actual_row[:2] == expected_row[:2] and actual_row[2:] == pytest.approx(
            expected_row[2:], rel=0.05, abs=2
        )


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    facts_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS customer_id",
        "string(id % 50000) AS stock_code",
        "make_timestamp_ntz(2023, int(1 + id div 300000), 1, 0, 0, 0) AS transaction_date",
    )
    _, february = collect_sorted_tuples(estimates.estimate_active_customers(facts_df))
    assert february[1:] == pytest.approx((300_000, 300_000, 50_000, 400_000), rel=0.05)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    exact_sql = """
        SELECT country, list(total_amount::DOUBLE) AS amounts
        FROM fact_transactions LEFT JOIN dim_customers USING (customer_id) GROUP BY country
    """
    amounts_by_country = {
        row["country"]: row["amounts"]
        for row in run_sql(medium_dir, exact_sql).to_pylist()
    }
    actual = jobs.approx_amount_quantiles(spark, medium_dir).collect()
    assert {row[:2] for row in actual} == {
        (country, p) for country in amounts_by_country for p in (50, 90, 99)
    }
    for country, percentile, line_count, estimate in actual:
        assert line_count == len(amounts_by_country[country])
        assert (
            sum(amount < estimate for amount in amounts_by_country[country])
            <= (percentile / 100 + 0.005) * line_count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts_by_country[country])
            >= (percentile / 100 - 0.005) * line_count - 1
        )


def test_frequent_products_are_counted_by_normalized_stock_code(spark, awkward_dir):
    exact_sql = f"SELECT stock_code, count(*) FROM ({NORMALIZE_LINES}) WHERE stock_code != '' GROUP BY 1"
    counts = dict(row.values() for row in run_sql(awkward_dir, exact_sql).to_pylist())
    total = sum(counts.values())
    actual = jobs.approx_frequent_products(spark, awkward_dir).collect()
    assert {row.stock_code for row in actual} >= {
        code for code, count in counts.items() if count >= 0.005 * total
    }
    for code, line_count, total_lines in actual:
        assert (
            total_lines == total
            and counts[code] >= 0.004 * total
            and abs(line_count - counts[code]) <= 0.001 * total
        )


def test_frequent_products_are_detected_in_long_tail_data(spark):
    stock_code_expr = "CASE WHEN id % 200 = 0 THEN 'hit' WHEN id % 256 = 1 THEN 'miss' ELSE string(id) END AS stock_code"
    (actual,) = estimates.estimate_frequent_products(
        spark.range(1_000_000).selectExpr(stock_code_expr)
    ).collect()
    assert actual == ("HIT", pytest.approx(5000, abs=1000), 1_000_000)


def test_copurchase_rank_excludes_products_bought_alone(spark, tmp_path):
    lines = [
        ("1", "A"),
        ("1", "A"),
        ("1", "B"),
        ("1", ""),
        ("1", None),
        ("2", "C"),
        ("2", None),
    ]
    facts = [
        fact(n, invoice_no=invoice, stock_code=code)
        for n, (invoice, code) in enumerate(lines)
    ]
    ranks_df = jobs.product_copurchase_rank(
        spark, write_tables(tmp_path, {FACTS: facts})
    )
    assert collect_sorted_tuples(ranks_df) == [
        (code, 2, pytest.approx(1 / 3)) for code in ("", "A", "B")
    ]
