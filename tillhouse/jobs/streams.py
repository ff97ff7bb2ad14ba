"""Streaming jobs that read an input table as a file stream and incrementally update a target table.

Each job stores its tables and checkpoint in ``state_dir``. Restarting with the same directory after a stop or
crash resumes from the unfinished files. Without ``state_dir``, the job starts fresh in a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import PRODUCT, TRANSACTION
from tillhouse.sources.datasets import read_table
from tillhouse.sources.scratch import make_scratch_folder
from tillhouse.streaming import totals
from tillhouse.streaming.lateness import divert_late_orders
from tillhouse.streaming.repeats import keep_first_copies
from tillhouse.streaming.replica import replicate
from tillhouse.streaming.runner import read_table_stream
from tillhouse.streaming.sessions import shopping_sessions


def _state(spark: SparkSession, state_dir: str | None) -> str:
    return state_dir or make_scratch_folder(spark, "stream")


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the transaction stream, keeping the first occurrence of each row."""
    deduped_df = keep_first_copies(
        read_table_stream(spark, data_dir, "transactions_raw"), _state(spark, state_dir)
    )
    return deduped_df.select("source_file", *TRANSACTION.fieldNames())


def stream_daily_country_revenue(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Maintain daily orders and revenue per country from the transaction stream, including late-arriving orders."""
    return totals.daily_country_revenue(
        read_table_stream(spark, data_dir, "transactions_raw"), _state(spark, state_dir)
    )


def stream_divert_late_orders(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed orders by day, diverting those that exceed the allowed lateness."""
    # Files may not be in delivery order, so each run must process them in a single micro-batch.
    transactions = read_table_stream(
        spark, data_dir, "transactions_raw", max_bytes_per_batch=None
    )
    return divert_late_orders(transactions, _state(spark, state_dir))


def stream_sliding_category_sales(
    spark: SparkSession, data_dir: str, *, days: int = 7, state_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed orders by product category over sliding windows."""
    orders = read_table_stream(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "shop_products")
    return totals.sliding_category_sales(
        orders, _state(spark, state_dir), products, days
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's profile from the order stream."""
    return totals.customer_profiles(
        read_table_stream(spark, data_dir, "shop_orders"), _state(spark, state_dir)
    )


def stream_product_replica(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Replicate the product table from its streamed change feed, handling deletes and late-arriving changes."""
    replica = replicate(
        read_table_stream(spark, data_dir, "product_feed"),
        _state(spark, state_dir),
        PRODUCT.key,
    )
    return replica.select(
        PRODUCT.key, *PRODUCT.attributes, "updated_at", "commit_version"
    )


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Group each customer's streamed orders into shopping sessions."""
    return shopping_sessions(
        read_table_stream(spark, data_dir, "shop_orders"), _state(spark, state_dir)
    )
