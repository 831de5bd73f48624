"""Repeat-purchase and spend prediction per customer for the quarter after a cutoff.

The training data consists of point-in-time snapshots: each customer's features at the start of every quarter
since their first purchase, labelled with their activity in that quarter. Every fourth snapshot falls in the
same season as the cutoff, which lets the models learn its seasonal effect.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    to_calendar_date,
    month_offset_literal,
    timestamp_literal,
)
from starmart.reports.customers import aggregate_customer_spend, is_registered
from starmart.storage.scratch import checkpointed

FEATURES = (
    "ln(1 + recency)",
    "recency / 365",
    "ln(1 + tenure)",
    "ln(1 + visits)",
    "ln(1 + visits_last_quarter)",
    "ln(1 + visits_last_year)",
    "ln(1 + recency * visits / (tenure - recency + 90))",
    "ln(1 + spend_per_visit)",
    "double(quarters_back % 4 = 0)",
)


def build_customer_snapshots(facts: DataFrame, cutoff: date) -> DataFrame:
    """Build each customer's `features` as of the cutoff and each `quarters_back`, using only earlier transactions.

    A visit is a day with a purchase. `next_visits` counts visits in the quarter that starts at the snapshot
    date, and `next_days` is that quarter's length.
    """
    history = facts.filter(
        is_registered() & (F.col("transaction_date") < timestamp_literal(cutoff))
    )
    day = to_calendar_date("transaction_date").alias("day")
    visits = history.groupBy("customer_id", day).agg(
        F.sum("total_amount").alias("spent")
    )
    first_day = F.min("day").over(Window.partitionBy("customer_id"))
    with_quarters = visits.withColumn(
        "quarters", F.ceil(F.months_between(F.lit(cutoff), first_day) / 3).cast("int")
    )
    exploded = with_quarters.withColumn(
        "quarters_back", F.expr("explode(sequence(0, quarters))")
    )
    with_snapshot_date = exploded.withColumn(
        "today", F.add_months(F.lit(cutoff), F.col("quarters_back") * -3)
    )
    snapshots = (
        with_snapshot_date.withColumn("age", F.datediff("today", "day"))
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
            F.expr("max(age) AS tenure"),
            F.expr("count_if(age > 0) AS visits"),
            F.expr("count_if(age BETWEEN 1 AND 92) AS visits_last_quarter"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS visits_last_year"),
            F.expr(
                "double(greatest(avg(spent) FILTER (WHERE age > 0), 0)) AS spend_per_visit"
            ),
            F.expr("count_if(age <= 0 AND day < add_months(today, 3)) AS next_visits"),
            F.expr("max(datediff(add_months(today, 3), today)) AS next_days"),
        )
        .filter("visits > 0")
    )
    features = array_to_vector(F.array(*map(F.expr, FEATURES))).alias("features")
    columns = (
        "customer_id",
        "quarters_back",
        "spend_per_visit",
        "next_visits",
        "next_days",
    )
    return checkpointed(snapshots.select(*columns, features))


def fit_return_model(snapshots: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for whether a customer buys again. Return None if there is no training data."""
    return _fit_logistic_regression(snapshots, "double(next_visits > 0)")


def fit_visit_model(snapshots: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for the fraction of days with a visit. Return None if there is no training data."""
    return _fit_logistic_regression(snapshots, "next_visits / next_days")


def predict_return_probabilities(
    model: PipelineModel | None, snapshots: DataFrame
) -> DataFrame:
    """Predict each customer's `probability` of buying in the next quarter, defaulting to 0.5 without a model."""
    return _predict(model, snapshots, default=0.5).selectExpr(
        "customer_id", "prediction AS probability"
    )


def predict_spend(model: PipelineModel | None, snapshots: DataFrame) -> DataFrame:
    """Predict each customer's spend as their expected visits times their mean spend per visit.

    Without a model, the daily visit rate defaults to 1. Spend is not regressed directly, because a single
    wholesale account would dominate the fit.
    """
    visit_rates = _predict(model, snapshots, default=1.0)
    return visit_rates.selectExpr(
        "customer_id", "prediction * next_days * spend_per_visit AS predicted_spend"
    )


def with_outcome(predictions: DataFrame, facts: DataFrame, cutoff: date) -> DataFrame:
    """Add whether each customer `bought` in the quarter after the cutoff, and their `actual_spend`."""
    transaction_date = F.col("transaction_date")
    spend = aggregate_customer_spend(
        facts.filter(
            (transaction_date >= timestamp_literal(cutoff))
            & (transaction_date < month_offset_literal(cutoff, 3))
        )
    )
    return predictions.join(spend, "customer_id", "left").selectExpr(
        *predictions.columns,
        "total_orders IS NOT NULL AS bought",
        "coalesce(total_spent, 0) AS actual_spend"
    )


def _fit_logistic_regression(
    snapshots: DataFrame, label_expr: str
) -> PipelineModel | None:
    training_data = snapshots.filter("quarters_back > 0").select(
        "features", F.expr(label_expr).alias("label")
    )
    if training_data.isEmpty():
        return None
    return PipelineModel(
        [
            GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
                training_data
            )
        ]
    )


def _predict(
    model: PipelineModel | None, snapshots: DataFrame, default: float
) -> DataFrame:
    current = snapshots.filter("quarters_back = 0")
    return (
        model.transform(current)
        if model
        else current.withColumn("prediction", F.lit(default))
    )
