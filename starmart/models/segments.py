"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import run_concurrently

RFM_COLUMNS = ("recency_days", "invoices", "total_spent")


def fit_segments(customers: DataFrame, k: int = 5, num_runs: int = 3) -> PipelineModel:
    """Fit k-means on standardised log RFM features, keeping the seeded run with the lowest training cost."""
    features = _with_log_features(customers)
    scaler = StandardScaler(
        inputCol="logarithms", outputCol="features", withMean=True
    ).fit(features)
    scaled = scaler.transform(features)
    fit_tasks = [
        partial(KMeans(k=k, seed=seed, tol=0.01, predictionCol="segment").fit, scaled)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(customers.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return PipelineModel([scaler, best_model])


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Assign each customer to the nearest `segment`, including customers not seen in training."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "segment"
    )


def _with_log_features(customers: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    return customers.withColumn("logarithms", array_to_vector(F.array(*log_features)))
