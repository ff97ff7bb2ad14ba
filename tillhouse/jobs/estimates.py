"""Approximate aggregation and sampling jobs that accept a bounded error to reduce compute cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import NEW_YEAR
from tillhouse.plans import estimates
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.replay import split_at
from tillhouse.sources.scratch import make_scratch_folder


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per country and month."""
    return estimates.estimate_monthly_reach(
        *read_tables(spark, data_dir, "shop_orders", "shop_locations")
    )


def approx_cumulative_customers(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Estimate the growth of the customer dimension from a persisted sketch of each delivery."""
    sketches = estimates.CustomerGrowthSketches(
        spark, make_scratch_folder(spark, "customer-growth")
    )
    batches = split_at(
        read_table(spark, data_dir, "transactions_raw"), "landed_at", cutoff
    )
    for load_id, batch_df in enumerate(batches, start=1):
        sketches.load(batch_df, load_id)
    return sketches.read()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per category."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "transactions_raw")
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes that appear in at least 0.5% of transactions and cause skew in key lookups."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "transactions_raw"), "product_code"
    )


def stratified_order_sample(
    spark: SparkSession, data_dir: str, *, size: int = 500, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of orders, stratified by country."""
    return estimates.sample_per_country(
        *read_tables(spark, data_dir, "shop_orders", "shop_locations"), size, seed
    )
