"""Totals that streams keep current in stored tables. No order is ever too late to be counted.

Each function runs its stream until it has caught up, keeps all its state below ``folder``, and returns the
totals so far. Called again, it carries on with the files that have arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_date,
    revenue_cents,
    sum_columns,
)
from tillhouse.streaming.runner import run_micro_batches
from tillhouse.tables import KeyedTable


def daily_country_revenue(transactions: DataFrame, folder: str) -> DataFrame:
    """Orders, units and revenue per date and country.

    The state is one row per date and country, so it needs no watermark. Each batch upserts the rows it changed.
    """
    totals = (
        transactions.filter(F.col("order_datetime").isNotNull())
        .groupBy(order_date(), "country")
        .agg(
            order_count(),
            F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("units"),
            revenue_cents(),
        )
    )
    table = KeyedTable(
        transactions.sparkSession,
        f"{folder}/totals",
        totals.schema,
        ["order_date", "country"],
    )

    def store(changed: DataFrame, version: int) -> None:
        if version > table.version:
            table.upsert(changed, version)
        else:
            # A repeated batch is stored already, but its state is only saved if it is computed to the end.
            changed.write.format("noop").mode("append").save()

    run_micro_batches(totals, f"{folder}/checkpoint", store, output_mode="update")
    return table.read().select(
        "order_date", "country", "order_count", "units", cents_as_revenue()
    )


def sliding_category_sales(
    orders: DataFrame, folder: str, products: DataFrame, days: int = 7
) -> DataFrame:
    """Orders and revenue per product category in windows of ``days`` that start at every UTC midnight.

    Orders are totalled by product and day before they meet the products, and by category and day before
    they are copied into their windows, so neither a hot product nor the overlap multiplies the work.
    """

    def window_totals(batch: DataFrame) -> DataFrame:
        midnight = F.timestamp_seconds(
            F.unix_date("order_date").cast("bigint") * SECONDS_PER_DAY
        )
        return (
            batch.groupBy("product_id", order_date())
            .agg(order_count(), revenue_cents())
            .join(products.select("product_id", "category"), "product_id", "left")
            .groupBy("category", midnight.alias("midnight"))
            .agg(*sum_columns("order_count", "cents"))
            .groupBy(F.window("midnight", f"{days} days", "1 day"), "category")
            .agg(*sum_columns("order_count", "cents"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "category",
                "order_count",
                "cents",
            )
        )

    key = ["window_start", "window_end", "category"]
    sales = orders.select("product_id", "order_datetime", "total_amount")
    totals = _update_running_totals(
        sales, folder, window_totals, key, sum_columns("order_count", "cents")
    )
    return totals.select(*key, "order_count", cents_as_revenue())


def customer_profiles(orders: DataFrame, folder: str) -> DataFrame:
    """Each customer's first and last order time, orders, revenue and the location of their latest order.

    The profiles grow with the customers, so they live in the stored table alone and not in executor memory.
    """

    def profiles(batch: DataFrame) -> DataFrame:
        return batch.groupBy("customer_id").agg(
            F.min("order_datetime").alias("first_order_at"),
            F.max(F.struct("order_datetime", "order_id", "location_id")).alias(
                "latest"
            ),
            order_count(),
            revenue_cents(),
        )

    identified = orders.filter(F.col("customer_id").isNotNull()).drop(
        "product_id", "total_quantity"
    )
    combine = [
        F.min("first_order_at").alias("first_order_at"),
        F.max("latest").alias("latest"),
        *sum_columns("order_count", "cents"),
    ]
    return _update_running_totals(
        identified, folder, profiles, ["customer_id"], combine
    ).select(
        "customer_id",
        "first_order_at",
        F.col("latest.order_datetime").alias("last_order_at"),
        "order_count",
        cents_as_revenue(),
        F.col("latest.location_id").alias("last_location_id"),
    )


def _update_running_totals(
    stream: DataFrame,
    folder: str,
    summarise: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    combine: Sequence[Column],
) -> DataFrame:
    """Summarise each batch by ``key`` and fold the summary into the stored totals."""
    table = KeyedTable(
        stream.sparkSession, f"{folder}/totals", summarise(stream).schema, key
    )
    run_micro_batches(
        stream,
        f"{folder}/checkpoint",
        lambda batch, version: table.accumulate(summarise(batch), combine, version),
    )
    return table.read()
