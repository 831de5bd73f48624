"""Model training jobs. Jobs with a cutoff return the actual outcome alongside each prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models import anomalies, demand, next_quarter, recommendations, segments
from starmart.models.store import save_model
from starmart.reports.customers import compute_rfm_metrics
from starmart.schemas import CUSTOMERS, FACTS
from starmart.sources.tables import read_table, read_tables, open_target_warehouse

DEFAULT_CUTOFF = date(2023, 10, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend, and save the model for new customers."""
    customers = compute_rfm_metrics(read_table(spark, data_dir, FACTS))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    model = segments.fit_segments(customers)
    save_model(open_target_warehouse(spark, target_dir), "customer_segments", model)
    return segments.assign_segments(model, customers)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which customers buy again in the quarter after the cutoff, and save the model."""
    facts = read_table(spark, data_dir, FACTS)
    snapshots = next_quarter.build_customer_snapshots(facts, cutoff)
    model = next_quarter.fit_return_model(snapshots)
    if model:
        save_model(open_target_warehouse(spark, target_dir), "repeat_purchase", model)
    probabilities = next_quarter.predict_return_probabilities(model, snapshots)
    return next_quarter.with_outcome(probabilities, facts, cutoff).drop("actual_spend")


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each customer's spend in the quarter after the cutoff, and save the model."""
    facts = read_table(spark, data_dir, FACTS)
    snapshots = next_quarter.build_customer_snapshots(facts, cutoff)
    model = next_quarter.fit_visit_model(snapshots)
    if model:
        save_model(open_target_warehouse(spark, target_dir), "customer_visits", model)
    forecasts = next_quarter.predict_spend(model, snapshots)
    return next_quarter.with_outcome(forecasts, facts, cutoff).drop("bought")


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast every product's units for each of the three months from the cutoff."""
    facts = read_table(spark, data_dir, FACTS)
    return demand.with_actual_units(demand.forecast_units(facts, cutoff), facts, cutoff)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    neighbours: int = 20,
    min_together: int = 3,
) -> DataFrame:
    """Publish ten recommendations per customer, excluding products they bought before the cutoff."""
    facts = read_table(spark, data_dir, FACTS)
    recommended = recommendations.recommend(
        facts, cutoff, neighbours=neighbours, min_together=min_together
    )
    published = open_target_warehouse(spark, target_dir).publish(
        "recommendations", recommended
    )
    return recommendations.with_later_purchases(published, facts, cutoff)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line-level quantities and prices."""
    return demand.fit_price_elasticities(read_table(spark, data_dir, FACTS))


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loaded invoice against its customer's history, and flag anomalies for review."""
    return anomalies.score_invoices(*read_tables(spark, data_dir, FACTS, CUSTOMERS))
