"""Helpers for creating file streams and running them until all available data is processed."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.datasets import TABLE_SCHEMAS, require_table_path

# Process a backlog in micro-batches of about this size, so a failure loses one batch rather than the whole run.
MAX_BYTES_PER_BATCH = 1 << 40
# By default Spark silently skips files a week older than the latest one it has seen, which can affect copied files.
MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession,
    folder: str,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataStreamReader:
    """Return a stream reader that recursively discovers files under ``folder``, creating it if it does not exist."""
    files.make_folder(spark, folder)
    return _create_stream_reader(spark, folder, max_bytes_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema.

    If ``max_bytes_per_batch`` is None, each run processes all available files in a single micro-batch.
    """
    if files.is_file(spark, path):
        # Spark only streams from directories and globs, so use a glob that matches just this file.
        parent_dir, file_name = posixpath.split(path)
        reader = _create_stream_reader(
            spark,
            posixpath.join(parent_dir, "{" + file_name + "}"),
            max_bytes_per_batch,
        )
    else:
        reader = create_file_stream_reader(spark, path, max_bytes_per_batch)
    return reader.schema(schema).format("parquet").load()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, directly from its source files."""
    return read_parquet_stream(
        spark,
        require_table_path(spark, data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        max_bytes_per_batch,
    )


def _create_stream_reader(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        path=path, recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def run_micro_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its 1-based number, blocking until all are processed.

    After a failure, the last batch is replayed with the same rows and number. Handlers use that number as the
    table version or load ID, which makes their writes idempotent. Filters and projections in a handler are not
    pushed down to the file scan, so apply them to ``stream_df`` beforehand.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).outputMode(output_mode)
    writer.foreachBatch(
        lambda batch_df, batch_id: batch_handler(batch_df, batch_id + 1)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
