"""Backfill helpers that replay archived rows, unchanged, into the folders watched by file-based jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import micros_to_datetime
from tillhouse.sources import files


def split_at(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` is before ``cutoff`` and all other rows, including nulls."""
    timestamp = F.col(column)
    return df.filter(timestamp < F.lit(cutoff)), df.filter(
        (timestamp >= F.lit(cutoff)) | timestamp.isNull()
    )


def iter_batches_by_time(
    df: DataFrame, column: str
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each distinct timestamp in ``column`` with its rows, oldest first. Only the timestamps are collected."""
    timestamps = df.select(F.unix_micros(column)).distinct().collect()
    for timestamp in sorted(micros_to_datetime(micros) for (micros,) in timestamps):
        yield timestamp, df.filter(F.col(column) == F.lit(timestamp)).drop(column)


def deliver_parquet(df: DataFrame, folder: str) -> None:
    """Atomically publish ``df`` to a watched folder as Parquet files."""
    with files.publishing(df.sparkSession, _new_delivery_path(folder)) as staging_path:
        df.write.parquet(staging_path)


def deliver_csv(lines: DataFrame, folder: str) -> None:
    """Publish archived CSV lines to a watched folder as text files, partitioned by ``source_file``."""
    with files.publishing(
        lines.sparkSession, _new_delivery_path(folder)
    ) as staging_path:
        sorted_lines = lines.sortWithinPartitions("source_file", "line_no").select(
            "source_file", "line_text"
        )
        # Use CRLF so that a trailing carriage return in the data is not mistaken for part of the line separator.
        sorted_lines.write.partitionBy("source_file").text(staging_path, lineSep="\r\n")


def _new_delivery_path(folder: str) -> str:
    return f"{folder}/delivery-{uuid.uuid4().hex}"
