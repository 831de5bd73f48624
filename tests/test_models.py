"""Evaluate models on the holdout quarter after the cutoff, which must not leak into training."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.models import anomalies, demand, jobs, recommendations, segments
from starmart.models.store import load_model
from starmart.operators.rows import top_per_group
from starmart.reports.equivalent_sql import CUSTOMER_RFM_SCORES
from starmart.schemas import CUSTOMERS, FACTS
from tests.support import (
    assert_tables_equal,
    fact,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

HISTORY = "(FROM fact_transactions WHERE transaction_date < '2023-10-01')"
QUARTER = "(FROM fact_transactions WHERE transaction_date >= '2023-10-01' AND transaction_date < '2024-01-01')"
CUSTOMER_OUTCOMES = f"""
    SELECT customer_id, count(total_amount) > 0 AS bought, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) actual_spend
    FROM (SELECT DISTINCT customer_id FROM {HISTORY} WHERE customer_id != 'GUEST_USER')
    LEFT JOIN {QUARTER} USING (customer_id) GROUP BY customer_id
"""


@pytest.fixture
def predicted(spark, medium_dir, tmp_path, warehouse):
    """Return a job runner that checks for data leakage: dropping post-cutoff rows must not change predictions."""

    def run_job(job, label_col, *job_args):
        history_dir = write_tables(
            tmp_path / "history", {FACTS: run_sql(medium_dir, HISTORY).to_pylist()}
        )
        result = job(spark, medium_dir, *job_args).toArrow()
        assert_tables_equal(
            result.drop_columns(label_col),
            job(spark, history_dir).drop(label_col).toArrow(),
        )
        return result

    return run_job


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(
    predicted, medium_dir, warehouse
):
    result = predicted(jobs.repeat_purchase_model, "bought", warehouse.root)
    assert_tables_equal(
        result.drop_columns("probability"),
        run_sql(medium_dir, CUSTOMER_OUTCOMES).select([0, 1]),
    )
    probability, bought = (
        result[name].to_numpy() for name in ("probability", "bought")
    )
    assert np.mean(probability[bought, None] > probability[~bought]) >= 0.8
    assert np.mean((probability - bought) ** 2) <= 0.8 * bought.var()
    assert load_model(warehouse, "repeat_purchase").stages[0].getFamily() == "binomial"


def test_spend_forecast_beats_mean_baseline(predicted, medium_dir):
    result = predicted(jobs.customer_value_forecast, "actual_spend")
    assert_tables_equal(
        result.drop_columns("predicted_spend"),
        run_sql(medium_dir, CUSTOMER_OUTCOMES).select([0, 2]),
    )
    forecast, actual = (
        result[name].to_pandas().astype(float)
        for name in ("predicted_spend", "actual_spend")
    )
    assert forecast.between(0, 1e12).all()
    assert forecast.rank().corr(actual.rank()) >= 0.45
    assert (forecast - actual).abs().mean() < (actual.mean() - actual).abs().mean()
    assert 0.5 <= forecast.sum() / actual.sum() <= 2


def test_demand_forecast_beats_last_month_baseline(predicted, medium_dir):
    result = predicted(jobs.product_demand_forecast, "actual_units")
    baseline_sql = f"""
        SELECT stock_code, month,
               sum(if(strftime(transaction_date, '%Y-%m') = month, quantity, 0))::BIGINT AS actual_units,
               sum(if(strftime(transaction_date, '%Y-%m') = '2023-09', quantity, 0))::BIGINT AS forecast_units
        FROM fact_transactions, (VALUES ('2023-10'), ('2023-11'), ('2023-12')) months(month)
        WHERE stock_code IN (SELECT stock_code FROM {HISTORY}) GROUP BY ALL
    """
    baseline = run_sql(medium_dir, baseline_sql)
    assert_tables_equal(
        result.drop_columns("forecast_units"), baseline.drop_columns("forecast_units")
    )
    forecast_pdf = result.to_pandas()
    baseline_pdf = baseline.to_pandas()
    errors = [
        (pdf.forecast_units - pdf.actual_units).abs().sum()
        for pdf in (forecast_pdf, baseline_pdf)
    ]
    assert forecast_pdf.forecast_units.between(0, 1e12).all() and errors[0] < errors[1]
    assert (
        0.5 <= forecast_pdf.forecast_units.sum() / forecast_pdf.actual_units.sum() <= 2
    )


def test_demand_forecast_accounts_for_overall_seasonality_and_growth(spark):
    lines_per_month = {
        "2022-07": 1,
        "2022-08": 1,
        "2022-09": 1,
        "2022-10": 3,
        "2023-08": 2,
        "2023-09": 4,
    }
    facts = [
        fact(0, time=f"{month}-05", quantity=10)
        for month, n in lines_per_month.items()
        for _ in range(n)
    ]
    forecast_df = demand.forecast_units(
        create_df(spark, FACTS, facts), date(2023, 10, 1), months=2
    )
    october_units = 20 * 3**demand.SEASONALITY_WEIGHT
    assert collect_sorted_tuples(forecast_df) == [
        ("P1", "2023-10", pytest.approx(october_units)),
        ("P1", "2023-11", pytest.approx(20)),
    ]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    predicted, medium_dir
):
    result = predicted(jobs.product_recommendations, "bought_later").to_pandas()
    purchases_sql = "SELECT DISTINCT customer_id, stock_code FROM {} WHERE customer_id != 'GUEST_USER'"
    train_pdf, holdout_pdf = (
        run_sql(medium_dir, purchases_sql.format(subquery)).to_pandas()
        for subquery in (HISTORY, QUARTER)
    )
    holdout_purchases = set(holdout_pdf.itertuples(index=False))
    popularity_ranking = (
        train_pdf.groupby("stock_code")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    baseline_hits = 0
    for customer, purchased in (
        train_pdf.groupby("customer_id").stock_code.agg(set).items()
    ):
        candidates = [code for code in popularity_ranking if code not in purchased]
        baseline_hits += sum(
            (customer, code) in holdout_purchases for code in candidates[:10]
        )
        recommended = result[result.customer_id == customer]
        assert sorted(recommended["rank"]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert recommended.stock_code.is_unique and set(recommended.stock_code) <= set(
            candidates
        )
        assert list(recommended.bought_later) == [
            (customer, code) in holdout_purchases for code in recommended.stock_code
        ]
    assert result.bought_later.sum() >= 1.05 * baseline_hits


def test_votes_per_task_limits_partition_size_without_changing_recommendations(
    spark, tmp_path, monkeypatch
):
    lines = [
        (f"C{n}", f"P{code}") for n in range(200) for code in (0, 1 + n % 7, 8 + n % 11)
    ]
    lines += [("WHOLESALE", f"P{code}") for code in range(5, 300)]
    rows = [
        fact(n, time="2023-09-30", invoice_no=c, customer_id=c, stock_code=p)
        for n, (c, p) in enumerate(lines)
    ]
    facts_df = spark.read.parquet(
        f"{write_tables(tmp_path, {FACTS: rows})}/{FACTS}.parquet"
    )
    expected = collect_sorted_tuples(
        recommendations.recommend(facts_df, jobs.DEFAULT_CUTOFF)
    )
    partition_sizes = []

    def spy_top_per_group(candidates_df, *args):
        partition_sizes.extend(
            row["count"]
            for row in candidates_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return top_per_group(candidates_df, *args)

    monkeypatch.setattr(recommendations, "VOTES_PER_TASK", 400)
    monkeypatch.setattr(recommendations, "top_per_group", spy_top_per_group)
    assert (
        collect_sorted_tuples(recommendations.recommend(facts_df, jobs.DEFAULT_CUTOFF))
        == expected
    )
    assert max(partition_sizes) <= 400 < sum(partition_sizes) / 5


def test_models_handle_cold_start(spark, tmp_path):
    lines = [
        ("A", "P1"),
        ("A", "P2"),
        ("B", "P2"),
        ("C", None),
        ("GUEST_USER", "P3"),
        (None, "P3"),
    ]
    facts = [
        fact(n, "-1.00", "2023-09-30", customer_id=c, stock_code=p)
        for n, (c, p) in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, {FACTS: facts})
    recommended = collect_sorted_tuples(
        jobs.product_recommendations(spark, data_dir).drop("bought_later")
    )
    assert recommended == [("B", 1, "P1"), ("C", 1, "P2"), ("C", 2, "P1")]
    assert collect_sorted_tuples(jobs.repeat_purchase_model(spark, data_dir)) == [
        (customer, 0.5, False) for customer in "ABC"
    ]
    assert collect_sorted_tuples(jobs.customer_value_forecast(spark, data_dir)) == [
        (customer, 0, 0) for customer in "ABC"
    ]
    assert (
        collect_sorted_tuples(jobs.customer_segments(spark, data_dir), "segment")
        == [(0,)] * 3
    )


@pytest.mark.parametrize("months", [["01"], ["05", "08"]])
def test_models_handle_single_class_training_data(spark, tmp_path, months):
    data_dir = write_tables(
        tmp_path, {FACTS: [fact(month, time=f"2023-{month}-01") for month in months]}
    )
    assert 0 <= jobs.repeat_purchase_model(spark, data_dir).first().probability <= 1
    assert (
        0
        <= jobs.customer_value_forecast(spark, data_dir).first().predicted_spend
        <= 300
    )


def test_segments_have_low_inertia_and_saved_model_reproduces_assignments(
    spark, medium_dir, warehouse
):
    segments_df = jobs.customer_segments(spark, medium_dir, warehouse.root)
    result = segments_df.toArrow()
    assert_tables_equal(
        result.drop_columns("segment"),
        run_sql(medium_dir, CUSTOMER_RFM_SCORES).select(range(4)),
    )
    segments_pdf = result.to_pandas()
    log_features = np.log1p(segments_pdf[list(segments.RFM_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.38 * (
        scaled_features**2
    ).to_numpy().sum()
    saved_model = load_model(warehouse, "customer_segments")
    assert collect_sorted_tuples(
        segments.assign_segments(saved_model, segments_df.drop("segment"))
    ) == collect_sorted_tuples(segments_df)


def test_invoice_anomalies_are_scored_against_per_customer_baseline(spark):
    rng = random.Random(5)
    orders = [("shop", rng.randint(400, 600)) for _ in range(300)] + [
        ("home", rng.randint(1, 3)) for _ in range(300)
    ]
    orders += [("home", 500), (None, 2)]
    facts = [
        fact(
            n,
            invoice_no=str(n),
            customer_id=customer,
            quantity=units,
            total_amount=Decimal(units * 3),
        )
        for n, (customer, units) in enumerate(orders)
    ]
    customers_df = create_df(
        spark,
        CUSTOMERS,
        [{"customer_id": key, "country": "Norland"} for key in ("shop", "home")],
    )
    scored_df = anomalies.score_invoices(create_df(spark, FACTS, facts), customers_df)
    (flagged,) = scored_df.where("review").collect()
    assert (
        flagged.invoice_no == "600"
        and flagged.reason in ("value", "top_quantity")
        and flagged.usual < 10
    )
    assert scored_df.where("score >= 0").count() == len(orders)


def test_invoices_with_price_fifty_times_median_are_flagged_for_review(
    spark, medium_dir
):
    overpriced_sql = """
        SELECT invoice_no FROM fact_transactions WHERE stock_code IS NOT NULL
        QUALIFY unit_price >= 50 * nullif(median(unit_price) OVER (PARTITION BY stock_code), 0)
    """
    scored_pdf = jobs.unusual_invoices(spark, medium_dir).toPandas()
    expected = set(run_sql(medium_dir, overpriced_sql)["invoice_no"].to_pylist())
    assert set() < expected <= set(scored_pdf.invoice_no[scored_pdf.review])
    assert scored_pdf.review.mean() < 0.02
