"""Incremental load jobs that run in two batches: rows that landed before a cutoff, then the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import NEW_YEAR
from tillhouse.plans.incremental import MonthlyTotals, LatestOrdersTable
from tillhouse.sources.datasets import read_table
from tillhouse.sources.replay import split_at
from tillhouse.sources.scratch import make_scratch_folder


def replace_resent_orders(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Upsert batches into an order table so that resent orders replace their earlier version."""
    table = LatestOrdersTable(spark, make_scratch_folder(spark, "order-book"))
    for batch_df in split_at(
        read_table(spark, data_dir, "transactions_raw"), "landed_at", cutoff
    ):
        table.load(batch_df)
    output_columns = [
        "order_datetime",
        "product_code",
        "total_quantity",
        "total_amount",
        "landed_at",
    ]
    return table.orders.read().select(*LatestOrdersTable.KEY, *output_columns)


def maintain_monthly_totals(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Incrementally update monthly totals per country, correcting past months for late-arriving orders."""
    totals = MonthlyTotals(spark, make_scratch_folder(spark, "monthly-totals"))
    batches = split_at(
        read_table(spark, data_dir, "transactions_raw"), "landed_at", cutoff
    )
    for load_id, batch_df in enumerate(batches, start=1):
        totals.load(batch_df, load_id)
    return totals.read()
