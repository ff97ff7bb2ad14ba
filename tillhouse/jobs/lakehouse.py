"""Jobs that run the lakehouse pipeline end to end, from source files to report views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.defaults import FIRST_DAY, NEW_YEAR, YEAR_CLOSE
from tillhouse.plans import export
from tillhouse.plans.lakehouse import Lakehouse, control, run_lakehouse
from tillhouse.plans.quality.integrity import find_orphaned_orders
from tillhouse.schemas import TRANSACTION
from tillhouse.sources import csv
from tillhouse.sources.datasets import SHOP_TABLES, read_table, read_tables
from tillhouse.sources.replay import deliver_csv, deliver_parquet, split_at
from tillhouse.sources.scratch import materialize


def _load_until(lake: Lakehouse, data_dir: str, cutoff: datetime) -> None:
    """Load the transactions that landed before ``cutoff`` and stage the rest in the landing folder."""
    before_cutoff, remaining = split_at(
        read_table(lake.spark, data_dir, "transactions_raw"), "landed_at", cutoff
    )
    deliver_parquet(before_cutoff.select(TRANSACTION.fieldNames()), lake.landing_folder)
    run_lakehouse(lake, cutoff)
    deliver_parquet(remaining.select(TRANSACTION.fieldNames()), lake.landing_folder)


def lakehouse_first_load(
    spark: SparkSession, data_dir: str, *, clock: datetime = YEAR_CLOSE
) -> DataFrame:
    """Run the initial load from raw CSV through all layers and return row counts for every table and view."""
    with Lakehouse.temporary(spark) as lake:
        deliver_csv(read_table(spark, data_dir, "transaction_csv"), lake.raw_folder)
        run_lakehouse(lake, clock)
        return materialize(control.row_counts(lake))


def lakehouse_incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = NEW_YEAR,
    clock: datetime = YEAR_CLOSE,
) -> DataFrame:
    """Load new files incrementally, preserving existing keys and facts, and return the monthly view."""
    with Lakehouse.temporary(spark) as lake:
        _load_until(lake, data_dir, cutoff)
        run_lakehouse(lake, clock)
        return materialize(spark.table(lake.monthly_view)).orderBy("country", "month")


def lakehouse_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = NEW_YEAR,
    clock: datetime = YEAR_CLOSE,
) -> DataFrame:
    """Stop a load after the fact append, resume from persisted state only, and return the demographic view."""
    with Lakehouse.temporary(spark) as lake:
        _load_until(lake, data_dir, cutoff)
        run_lakehouse(lake, clock, stop_after="fact")
        resumed_lake = lake.reopened()
        run_lakehouse(resumed_lake, clock)
        return materialize(spark.table(resumed_lake.demographic_view)).orderBy(
            "country", F.desc("revenue_pct_share")
        )


def lakehouse_reconciliation(
    spark: SparkSession, data_dir: str, *, clock: datetime = YEAR_CLOSE
) -> DataFrame:
    """Export shop orders to CSV, load them through all layers, and reconcile the orders at each stage."""
    shop_tables = read_tables(spark, data_dir, *SHOP_TABLES)
    export_df = csv.format_csv_columns(export.denormalize_orders(*shop_tables))
    with Lakehouse.temporary(spark) as lake:
        export_path = export.get_export_path(f"{lake.root}/exports", FIRST_DAY)
        csv.write_csv(export_df, export_path)
        lake.csv_landing.run(export_path, exported=True)
        run_lakehouse(lake, clock)
        csv_df = csv.read_csv(spark, export_path, export_df.schema)
        return materialize(
            control.reconcile_orders(
                lake, shop_tables[0], find_orphaned_orders(*shop_tables), csv_df
            )
        )
