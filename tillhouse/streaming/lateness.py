"""Daily totals that can be finalized because late-arriving orders are routed to a separate table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROSECOND
from tillhouse.functions.money import sum_cents
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_date,
    revenue_cents,
    sum_columns,
)
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import BIGINT, DATE, TIMESTAMP, columns
from tillhouse.streaming.runner import run_micro_batches
from tillhouse.tables import AppendedTable, KeyedTable

DAILY_TOTALS_SCHEMA = columns(
    order_date=DATE, order_count=BIGINT, late_rows=BIGINT, cents=BIGINT
)
ARRIVALS_SCHEMA = columns(
    landed_at=TIMESTAMP,
    order_date=DATE,
    order_count=BIGINT,
    cents=BIGINT,
    newest_order=TIMESTAMP,
)


def divert_late_orders(
    transactions: DataFrame, folder: str, allowance: timedelta = timedelta(days=45)
) -> DataFrame:
    """Aggregate streamed orders per day, writing late orders to ``<folder>/late`` and excluding their revenue.

    An order is late if it is more than ``allowance`` older than the latest order of all earlier deliveries.
    Spark's built-in watermark would drop such rows and advances per micro-batch. This watermark is tracked per
    ``landed_at``, so a batch may contain several deliveries or part of one, as long as they arrive in order.
    """
    spark = transactions.sparkSession
    arrivals = AppendedTable(spark, f"{folder}/arrivals", ARRIVALS_SCHEMA)
    late_orders = AppendedTable(spark, f"{folder}/late", transactions.schema)
    totals = KeyedTable(spark, f"{folder}/totals", DAILY_TOTALS_SCHEMA, ["order_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_event_time = F.max("order_datetime").alias("newest_order")
        summary = batch_df.groupBy("landed_at", order_date()).agg(
            order_count(), revenue_cents(), max_event_time
        )
        arrivals.append(summary, batch_id)
        is_late = F.unix_micros("order_datetime") < F.col("watermark")
        late_df = skew_join(
            batch_df,
            _compute_watermarks(arrivals.read(), allowance),
            ["landed_at"],
            "left_semi",
            condition=is_late,
        )
        late_orders.append(late_df.hint("rebalance"), batch_id)
        increments = _compute_daily_totals(
            arrivals.read([batch_id]), late_orders.read([batch_id])
        )
        totals.accumulate(
            increments, sum_columns("order_count", "late_rows", "cents"), batch_id
        )

    run_micro_batches(
        transactions.filter(F.col("order_datetime").isNotNull()),
        f"{folder}/checkpoint",
        process_batch,
    )
    on_time_count = F.col("order_count") - F.col("late_rows")
    return totals.read().select(
        "order_date",
        on_time_count.alias("on_time_rows"),
        "late_rows",
        cents_as_revenue(),
    )


def _compute_watermarks(arrivals: DataFrame, allowance: timedelta) -> DataFrame:
    """Compute each delivery's watermark in epoch microseconds (null for the first). Orders before it are late."""
    # The unpartitioned window runs on one row per delivery, never on raw orders.
    earlier_deliveries_window = Window.orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_event_time = F.unix_micros(
        F.max(F.max("newest_order")).over(earlier_deliveries_window)
    )
    return arrivals.groupBy("landed_at").agg(
        (prior_max_event_time - allowance // MICROSECOND).alias("watermark")
    )


def _compute_daily_totals(arrivals: DataFrame, late_orders: DataFrame) -> DataFrame:
    """Compute total and late order counts per day, with revenue excluding late orders."""
    gross_totals = arrivals.select(
        "order_date", "order_count", F.lit(0).alias("late_rows"), "cents"
    )
    late_adjustments = late_orders.groupBy(order_date()).agg(
        F.lit(0).alias("order_count"),
        F.count("*").alias("late_rows"),
        (-sum_cents()).alias("cents"),
    )
    return (
        gross_totals.unionByName(late_adjustments)
        .groupBy("order_date")
        .agg(*sum_columns("order_count", "late_rows", "cents"))
    )
