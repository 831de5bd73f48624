"""Anomaly scoring of invoices against each customer's purchase history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import revenue_sum
from starmart.operators.joins import lookup_join
from starmart.reports.revenue import with_country
from starmart.storage.scratch import checkpointed

INVOICE_FEATURES = ("value", "lines", "top_quantity", "top_price", "top_price_ratio")
# Weight of the country-level prior, in invoices. Stabilises estimates for customers with short histories.
PRIOR_INVOICES = 5
# Variance floor, so that a customer with identical orders is not flagged for every small change.
MIN_VARIANCE = 0.1


def score_invoices(
    facts: DataFrame, customers: DataFrame, review_threshold: float = 4.0
) -> DataFrame:
    """Return each customer's invoices with an anomaly `score`, the feature behind it (`reason`) and a `review` flag.

    The score is the largest absolute z-score among the log-transformed features, relative to the mean of
    the customer's other invoices. `usual` is that mean in the feature's original unit. A line's price
    ratio is its unit price divided by the median price of its product.
    """
    medians = facts.groupBy("stock_code").agg(
        F.expr("percentile_approx(double(unit_price), 0.5) AS median_price")
    )
    facts_with_median = lookup_join(facts, medians, "stock_code", "left")
    invoices = facts_with_median.groupBy("invoice_no", "customer_id").agg(
        F.min("transaction_date").alias("invoice_date"),
        revenue_sum("total_amount").alias("value"),
        F.count("*").alias("lines"),
        F.max("quantity").alias("top_quantity"),
        F.max("unit_price").alias("top_price"),
        F.expr(
            "coalesce(max(try_divide(unit_price, median_price)), 1) AS top_price_ratio"
        ),
    )
    enriched = with_country(invoices, customers)
    log_features = {
        f"log_{name}": F.expr(f"log1p(greatest({name}, 0))")
        for name in INVOICE_FEATURES
    }
    with_moments = features = checkpointed(enriched.withColumns(log_features))
    for key in ("customer_id", "country"):
        with_moments = lookup_join(with_moments, _compute_moments(features, key), key)
    scored = with_moments.withColumn(
        "worst", F.greatest(*map(_deviation_score, INVOICE_FEATURES))
    ).select(*enriched.columns, "worst.*")
    return scored.withColumn("review", F.col("score") >= review_threshold)


def _compute_moments(features: DataFrame, key: str) -> DataFrame:
    sums = [
        F.sum(F.pow(f"log_{name}", power)).alias(f"{key}_{name}_{power}")
        for name in INVOICE_FEATURES
        for power in (1, 2)
    ]
    return features.groupBy(key).agg(F.count("*").alias(f"{key}_invoices"), *sums)


def _deviation_score(name: str) -> Column:
    log_value = F.col(f"log_{name}")

    def smoothed_moment(power: int) -> Column:
        leave_one_out_sum = F.col(f"customer_id_{name}_{power}") - log_value**power
        prior = F.col(f"country_{name}_{power}") / F.col("country_invoices")
        return (leave_one_out_sum + PRIOR_INVOICES * prior) / (
            F.col("customer_id_invoices") + (PRIOR_INVOICES - 1)
        )

    mean = smoothed_moment(1)
    stddev = F.sqrt(F.greatest(smoothed_moment(2) - mean**2, F.lit(MIN_VARIANCE)))
    score = F.abs(log_value - mean) / stddev
    return F.struct(
        score.alias("score"), F.lit(name).alias("reason"), F.expm1(mean).alias("usual")
    )
