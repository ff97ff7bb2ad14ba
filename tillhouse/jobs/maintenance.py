"""Maintenance jobs that rewrite stored lakehouse data: compaction, customer erasure and delivery rollback."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import DECEMBER, NEW_YEAR, OCTOBER, YEAR_CLOSE
from tillhouse.operators.joins import join_on
from tillhouse.plans.lakehouse import Lakehouse, control, fact, run_lakehouse
from tillhouse.plans.lakehouse.compaction import TARGET_BYTES, compact_fact
from tillhouse.plans.lakehouse.erasure import erase_inactive_customers
from tillhouse.plans.lakehouse.withdrawal import withdraw_deliveries
from tillhouse.sources.datasets import read_table
from tillhouse.sources.replay import deliver_parquet
from tillhouse.sources.scratch import materialize


def _load_all(lake: Lakehouse, data_dir: str, run_timestamp: datetime) -> None:
    deliver_parquet(
        read_table(lake.spark, data_dir, "transactions_raw"), lake.landing_folder
    )
    run_lakehouse(lake, run_timestamp)


def compact_fact_order(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact the fact table's small files and return per-date order totals and before/after file counts.

    Rows are unchanged. Uses the fact table at ``root`` if set; otherwise loads the transactions one delivery at a time.
    """
    with Lakehouse.at(spark, root) as lake:
        if not root:
            fact.append_deliveries(
                lake.fact_order.create(),
                read_table(spark, data_dir, "transactions_raw"),
            )
        file_counts = compact_fact(lake, target_bytes)
    return join_on(
        control.date_totals(lake.fact_order),
        file_counts,
        ["order_date"],
        null_safe=True,
    )


def lakehouse_erase_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = OCTOBER,
    clock: datetime = YEAR_CLOSE,
) -> DataFrame:
    """Load all layers, erase customers inactive since ``cutoff``, and count the records removed from each table."""
    with Lakehouse.temporary(spark) as lake:
        _load_all(lake, data_dir, clock)
        before = materialize(control.count_customer_records(lake))
        erase_inactive_customers(lake, cutoff)
        return materialize(
            control.compare_customer_record_counts(
                before, control.count_customer_records(lake)
            )
        )


def lakehouse_withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = DECEMBER,
    end: datetime = NEW_YEAR,
    clock: datetime = YEAR_CLOSE,
) -> DataFrame:
    """Load all layers, roll back deliveries landed in a time range, and compare the monthly view before and after."""
    with Lakehouse.temporary(spark) as lake:
        _load_all(lake, data_dir, clock)
        before = materialize(spark.table(lake.monthly_view))
        withdraw_deliveries(lake, start, end)
        return materialize(
            control.compare_months(before, spark.table(lake.monthly_view))
        ).orderBy("country", "month")
