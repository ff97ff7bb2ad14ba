"""Jobs that train machine learning models on shop orders and products."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import NEW_YEAR
from tillhouse.plans.models.amounts import predict_amounts
from tillhouse.plans.models.categories import predict_categories
from tillhouse.plans.models.forecast import forecast_revenue
from tillhouse.plans.models.recommendations import NUM_PREFERENCE_CLUSTERS, recommend
from tillhouse.plans.models.repeat_purchase import predict_repeat_purchases
from tillhouse.plans.models.segments import segment_customers
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.replay import split_at


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value."""
    return segment_customers(read_table(spark, data_dir, "shop_orders"), segments)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Predict which customers will order within 90 days of ``cutoff`` and return predictions with actuals."""
    return predict_repeat_purchases(read_table(spark, data_dir, "shop_orders"), cutoff)


def order_amount_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Predict the amount of each order placed on or after ``cutoff``, to impute missing amounts."""
    return predict_amounts(
        *read_tables(spark, data_dir, "shop_orders", "shop_products"), cutoff
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = NEW_YEAR,
    picks: int = 10,
    groups: int = NUM_PREFERENCE_CLUSTERS,
) -> DataFrame:
    """Recommend products that each customer had not purchased before ``cutoff``."""
    order_history, _ = split_at(
        read_table(spark, data_dir, "shop_orders"), "order_datetime", cutoff
    )
    return recommend(order_history, picks, groups)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = date(2025, 3, 1)
) -> DataFrame:
    """Return forecast and actual daily revenue per country for the four weeks starting on ``first_day``."""
    return forecast_revenue(
        *read_tables(spark, data_dir, "shop_orders", "shop_locations"), first_day
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and brand, to impute missing labels and flag suspect ones."""
    return predict_categories(read_table(spark, data_dir, "shop_products"))
