"""Customer segmentation by recency, frequency and spend."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import from_cents
from tillhouse.functions.orders import cents_as_revenue
from tillhouse.plans.reports.customers import recency_frequency_spend


def segment_customers(
    orders: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each customer a zero-based ``segment``, using the lowest-cost of ``num_runs`` k-means models.

    The three features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = recency_frequency_spend(orders)
    output_cols = ["customer_id", "recency_days", "order_count", cents_as_revenue()]
    if customers.isEmpty():
        return customers.select(*output_cols, F.lit(0).alias("segment"))

    measures = (
        F.col("recency_days"),
        F.col("order_count"),
        F.greatest(from_cents("cents"), F.lit(0.0)),
    )
    log_features = customers.withColumn(
        "measures", array_to_vector(F.array(*map(F.log1p, measures)))
    )
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(log_features)
        .transform(log_features)
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=num_segments, tol=0.01, solver="row", predictionCol="segment"
    )
    models = run_concurrently(
        orders.sparkSession,
        [partial(k_means(seed=seed).fit, scaled) for seed in range(num_runs)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(scaled)
        .select(*output_cols, "segment")
    )
