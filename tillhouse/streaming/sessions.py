"""Incremental sessionization of an order stream, with support for late and out-of-order data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROSECOND
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    revenue_cents,
    sum_columns,
)
from tillhouse.operators.merge import union_with_target
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import run_micro_batches
from tillhouse.tables import KeyedTable

SESSION_KEY = ["customer_id", "session_start"]


def shopping_sessions(
    orders: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Update and return the sessions stored in ``folder``. Inactivity longer than ``gap`` ends a session.

    Spark's session windows only emit a session once the watermark has closed it, and drop late orders.
    Here every session is visible immediately, and a late order can still extend a session or merge two.
    """
    gap_micros = gap // MICROSECOND
    customer_orders_df = orders.select(
        "customer_id", "order_datetime", "total_amount"
    ).dropna(subset=["customer_id"])
    table = KeyedTable(
        orders.sparkSession,
        f"{folder}/sessions",
        _aggregate_orders_by_time_bucket(customer_orders_df, gap_micros).schema,
        SESSION_KEY,
    )

    def read_nonempty_sessions() -> DataFrame:
        return table.read().filter(F.col("order_count") > 0)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        partial_sessions_df = union_with_target(
            read_nonempty_sessions(),
            materialize(_aggregate_orders_by_time_bucket(batch_df, gap_micros)),
            ["customer_id"],
        )
        table.upsert(_merge_sessions(partial_sessions_df, gap_micros), version)

    run_micro_batches(customer_orders_df, f"{folder}/checkpoint", upsert_batch)
    return read_nonempty_sessions().select(
        *SESSION_KEY, "last_order_at", "order_count", cents_as_revenue()
    )


def _aggregate_orders_by_time_bucket(orders: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate orders by customer and time bucket. Buckets are one gap wide, so none can span two sessions.

    This bounds the output to one row per customer and bucket, however often a customer orders.
    """
    order_micros = F.unix_micros("order_datetime")
    return (
        orders.groupBy(
            "customer_id",
            (order_micros - F.pmod(order_micros, F.lit(gap_micros))).alias("slot"),
        )
        .agg(
            F.min("order_datetime").alias("session_start"),
            F.max("order_datetime").alias("last_order_at"),
            order_count(),
            revenue_cents(),
        )
        .drop("slot")
    )


def _merge_sessions(partial_sessions_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge stored sessions and new partial sessions that are within the session gap of each other.

    Returns the sessions that gained orders, plus a zero-count tombstone for each stored one whose start moved earlier.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "_is_stored"
    )
    prev_end_micros = F.max(F.unix_micros("last_order_at")).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.unix_micros("session_start") <= prev_end_micros + gap_micros
    sessionized_df = partial_sessions_df.withColumn(
        "opens_at", F.when(is_within_gap, None).otherwise(F.col("session_start"))
    ).withColumn("merged_start", F.max("opens_at").over(customer_window))

    is_superseded = F.col("_is_stored") & (
        F.col("session_start") != F.col("merged_start")
    )
    session_starts = F.when(
        is_superseded, F.array("merged_start", "session_start")
    ).otherwise(F.array("merged_start"))
    is_tombstone = F.col("session_start") != F.col("merged_start")
    return (
        sessionized_df.withColumn("session_start", F.explode(session_starts))
        .withColumns(
            {
                col_name: F.when(is_tombstone, 0).otherwise(F.col(col_name))
                for col_name in ("order_count", "cents")
            }
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("last_order_at").alias("last_order_at"),
            *sum_columns("order_count", "cents"),
            F.bool_or(is_tombstone | ~F.col("_is_stored")).alias("has_changed"),
        )
        .filter("has_changed")
    )
