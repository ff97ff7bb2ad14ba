"""Predict order amounts from historical median prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import lower_median
from tillhouse.plans.reports.products import compute_unit_prices
from tillhouse.sources.replay import split_at
from tillhouse.sources.scratch import materialize


def compute_median_prices(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(product_id, price)``: the median unit price in cents, or the category median for unsold products.

    The median is robust to mistyped amounts that would distort the mean.
    """
    product_medians = lower_median(
        compute_unit_prices(orders).dropna(), ["product_id"], "unit_cents", "price"
    )
    product_prices = materialize(
        product_medians.join(
            products.select("product_id", "category"), "product_id", "full"
        )
    )
    category_medians = product_prices.groupBy("category").agg(
        F.percentile_approx("price", 0.5).alias("category_price")
    )
    prices = skew_join(product_prices, category_medians, ["category"], "left")
    return materialize(
        prices.select(
            "product_id", F.coalesce("price", "category_price").alias("price")
        )
    )


def predict_amounts(
    orders: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute ``predicted_amount`` for orders at or after ``cutoff``, using prices from earlier orders.

    Orders with a null quantity are excluded. Unknown products fall back to the median price of all products.
    """
    training_orders, holdout_orders = split_at(orders, "order_datetime", cutoff)
    prices = compute_median_prices(training_orders, products)
    fallback_price = prices.agg(F.percentile_approx("price", 0.5)).first()[0] or 0
    predicted_amount = from_cents(F.coalesce("price", F.lit(fallback_price))) * F.col(
        "total_quantity"
    )
    orders_with_quantity = holdout_orders.filter(F.col("total_quantity").isNotNull())
    priced_orders = skew_join(
        orders_with_quantity, prices, ["product_id"], "left", salt_on=["order_id"]
    )
    return priced_orders.select(
        "order_id", "total_amount", predicted_amount.alias("predicted_amount")
    )
