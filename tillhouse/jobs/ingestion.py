"""Jobs that export, land and ingest transaction files."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import FIRST_DAY, NEW_YEAR
from tillhouse.plans import export
from tillhouse.plans.lakehouse import Lakehouse, control
from tillhouse.schemas import TRANSACTION
from tillhouse.sources import csv
from tillhouse.sources.datasets import (
    SHOP_TABLES,
    require_table_path,
    read_table,
    read_tables,
)
from tillhouse.sources.replay import deliver_csv, deliver_parquet, split_at
from tillhouse.sources.scratch import make_scratch_folder


def export_transactions_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start_date: date = FIRST_DAY,
    single_file: bool = False,
) -> DataFrame:
    """Export shop orders to CSV as denormalized transactions and return the exported rows."""
    export_df = csv.format_csv_columns(
        export.denormalize_orders(*read_tables(spark, data_dir, *SHOP_TABLES))
    )
    export_path = export.get_export_path(
        output_dir or make_scratch_folder(spark, "export"), start_date
    )
    csv.write_csv(export_df, export_path, single_file)
    return csv.read_csv(spark, export_path, export_df.schema)


def land_csv_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw CSV files to typed Parquet, quarantine malformed lines, and return the landed rows."""
    lake = Lakehouse(spark, make_scratch_folder(spark, "landing"))
    deliver_csv(read_table(spark, data_dir, "transaction_csv"), lake.raw_folder)
    lake.csv_landing.run(lake.raw_folder)
    return lake.csv_landing.landed.read().select(TRANSACTION.fieldNames())


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV lines with their rejection reasons."""
    rejected_lines = csv.get_rejected_lines(
        csv.parse_lines(read_table(spark, data_dir, "transaction_csv"))
    )
    return rejected_lines.select("source_file", "line_no", "reason", "line_text")


def ingest_transactions_stream(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Stream the landed transaction files into the bronze table in one run and return the table.

    If ``root`` is set, the table and checkpoint are stored there, and later runs ingest only new files.
    """
    with Lakehouse.at(spark, root) as lake:
        lake.transactions.create().run(
            landing=require_table_path(spark, data_dir, "transactions_raw")
        )
    return lake.transactions.scan().select(TRANSACTION.fieldNames())


def ingest_restart_new_files(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Ingest in three runs (files before ``cutoff``, no new files, remaining files) and return per-run totals."""
    before_cutoff, remaining = split_at(
        read_table(spark, data_dir, "transactions_raw"), "landed_at", cutoff
    )
    batches_by_run = {1: before_cutoff, 2: None, 3: remaining}
    with Lakehouse.temporary(spark) as lake:
        ingest = lake.transactions.create()
        for run_id, batch_df in batches_by_run.items():
            if batch_df is not None:
                deliver_parquet(
                    batch_df.select(TRANSACTION.fieldNames()), lake.landing_folder
                )
            ingest.run(lake.landing_folder, run_id)
    return control.ingest_totals(ingest.scan(), list(batches_by_run))
