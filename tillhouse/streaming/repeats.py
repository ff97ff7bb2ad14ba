"""Streaming deduplication of redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import find_new_rows
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import run_micro_batches
from tillhouse.tables import AppendedTable
from tillhouse.tables.appended import LOAD_ID


def keep_first_copies(transactions: DataFrame, folder: str) -> DataFrame:
    """Deduplicate the stream against the table in ``folder``, append the new rows, and return the table.

    Rows are duplicates if they match on every column except ``landed_at``, however far apart they arrive. Without
    a watermark a state store would need a second copy of every row, so the table itself serves as the state.
    Duplicates share their ``source_file``, so a file index identifies which earlier loads to compare against,
    and a new file needs no such comparison.
    """
    spark = transactions.sparkSession
    stream_df = transactions.drop("landed_at")
    table = AppendedTable(spark, f"{folder}/rows", stream_df.schema)
    file_index = AppendedTable(
        spark, f"{folder}/files", stream_df.select("source_file").schema
    )

    def read_existing_rows_for_files(batch_df: DataFrame) -> DataFrame:
        if not file_index.load_ids():
            return table.read([])
        batch_files = materialize(batch_df.select("source_file").distinct())
        matching_loads = (
            file_index.read()
            .join(batch_files, "source_file", "left_semi")
            .select(LOAD_ID)
            .distinct()
            .collect()
        )
        return skew_join(
            table.read([load_id for (load_id,) in matching_loads]),
            batch_files,
            ["source_file"],
            "left_semi",
        )

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        table.append(
            find_new_rows(read_existing_rows_for_files(batch_df), batch_df), load_id
        )
        file_index.append(
            table.read([load_id]).select("source_file").distinct(), load_id
        )

    run_micro_batches(stream_df, f"{folder}/checkpoint", process_batch)
    return table.read().drop(LOAD_ID)
