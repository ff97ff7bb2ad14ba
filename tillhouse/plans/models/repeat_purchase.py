"""Repeat purchase prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.sources.scratch import materialize


def predict_repeat_purchases(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=90)
) -> DataFrame:
    """Predict the ``probability`` that each customer known at ``cutoff`` orders again within ``horizon``.

    A logistic regression is trained on features from one ``horizon`` earlier, so all labels are known by
    ``cutoff``. Later orders are only used to populate ``ordered_again``, the actual outcome for evaluation.
    """
    historical_orders = orders.filter(F.col("order_datetime") < F.lit(cutoff))
    training_data = materialize(
        _build_customer_features(historical_orders, cutoff - horizon, horizon)
    )
    customers = _build_customer_features(orders, cutoff, horizon)
    total_count, positive_count = training_data.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()

    if 0 < positive_count < total_count:
        input_cols = {
            "features": array_to_vector(F.col("habits")),
            "label": F.col("ordered_again").cast("double"),
        }
        model = LogisticRegression(regParam=0.001, tol=1e-5, probabilityCol="odds").fit(
            training_data.withColumns(input_cols)
        )
        customers = model.transform(customers.withColumns(input_cols))
        probability = vector_to_array(F.col("odds"))[1]
    else:
        # A classifier needs both classes in the training data, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((positive_count + 1) / (total_count + 2))
    return customers.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_customer_features(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build the features (``habits``) and label (``ordered_again``) for customers with an order before ``cutoff``."""
    is_past = F.col("order_datetime") < F.lit(cutoff)
    days_ago = F.when(
        is_past,
        (F.unix_seconds(F.lit(cutoff)) - F.unix_seconds("order_datetime"))
        / SECONDS_PER_DAY,
    )
    past_orders = F.count(days_ago)
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    features = F.array(
        F.log(past_orders),
        F.log1p(F.count_if(days_ago < horizon.days)),
        F.log1p(recency),
        F.sqrt(recency),
        F.log1p(tenure),
        # Expected number of orders since the last one, given the customer's historical order rate.
        F.log1p(recency * past_orders / (tenure + 1)),
    )
    return (
        orders.filter(
            F.col("customer_id").isNotNull()
            & (F.col("order_datetime") < F.lit(cutoff + horizon))
        )
        .groupBy("customer_id")
        .agg(
            past_orders.alias("past_orders"),
            features.alias("habits"),
            F.bool_or(~is_past).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )
