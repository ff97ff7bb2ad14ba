"""Streaming ingestion of landed Parquet files into the bronze transactions table."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import (
    BIGINT,
    LANDED_TRANSACTION,
    STRING,
    columns,
    concat_schemas,
)
from tillhouse.sources import files
from tillhouse.streaming.runner import read_parquet_stream, run_micro_batches
from tillhouse.tables import PartitionedTable
from tillhouse.tables.appended import LOAD_ID

INGESTED_TRANSACTION = concat_schemas(LANDED_TRANSACTION, columns(**{LOAD_ID: BIGINT}))
# Schema of an entry in the checkpoint's file source log, which lists the files the stream has seen.
SEEN_FILE = columns(path=STRING, batchId=BIGINT)


def with_landing_time(scanned: DataFrame) -> DataFrame:
    """Fill null ``landed_at`` values with the source file's modification time."""
    return scanned.withColumn(
        "landed_at", F.coalesce("landed_at", "_metadata.file_modification_time")
    )


@dataclass(frozen=True)
class TransactionIngest:
    """A table of all landed transactions with their landing time, partitioned by load ID.

    The checkpoint assigns each landed file to one batch, and the table commits each batch exactly once. The table
    is plain Parquet without Spark's file sink metadata log, which would prevent correcting stored files.
    """

    spark: SparkSession
    name: str
    folder: str
    checkpoint: str

    def create(self) -> TransactionIngest:
        """Create the table with its declared schema if it does not exist."""
        if files.exists(self.spark, f"{self.folder}/_spark_metadata"):
            raise ValueError(
                f"{self.folder} has a file sink's log, which would hide new files; load a new root"
            )
        self._table.create()
        return self

    def load_ids(self) -> list[int]:
        """Return the IDs of the loads that wrote files, in ascending order."""
        return files.list_folder_numbers(self.spark, self.folder, LOAD_ID)

    def finish_batches(self) -> None:
        """Move files written by an interrupted run into the table."""
        self._table.finish_loads()

    def run(
        self,
        landing: str,
        load_id: int | None = None,
        screen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Append the files under ``landing`` that have not been ingested yet, and return this run's load ID.

        If given, ``screen`` is applied to each batch before writing. Otherwise rows are stored unchanged.
        """
        self.finish_batches()
        latest_load_id = max(self.load_ids(), default=0)
        if load_id is None:
            load_id = latest_load_id + 1
        elif load_id <= latest_load_id:
            raise ValueError(
                f"load {load_id} does not come after load {latest_load_id} of {self.name}"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            accepted_df = screen(batch_df) if screen else batch_df
            self._table.append(
                accepted_df.withColumn(LOAD_ID, F.lit(load_id).cast("bigint")), batch_id
            )

        stream_df = read_parquet_stream(self.spark, landing, LANDED_TRANSACTION)
        if marker := self._taken_label():
            stream_df = stream_df.filter(~F.col("_metadata.file_name").contains(marker))
        run_micro_batches(with_landing_time(stream_df), self.checkpoint, process_batch)
        return load_id

    def label_taken(self, uris: Sequence[str]) -> dict[str, str]:
        """Map each already ingested file in ``uris`` to a marker. ``run`` skips files whose names contain it.

        This allows their rows to be rewritten to new files without being ingested twice.
        """
        marker = self._taken_label()
        if not marker:
            return {}
        ingested_paths = self._taken_paths()
        return {
            uri: marker
            for uri in uris
            if files.uri_to_path(uri) in ingested_paths
            or marker in posixpath.basename(uri)
        }

    def read(self) -> DataFrame:
        """Read all ingested transactions, including ``landed_at`` and ``load_id``."""
        return self._table.read()

    def scan(self) -> DataFrame:
        """Return the same rows as ``read``, bypassing the catalog."""
        return self._table.scan()

    def read_load(self, load_id: int) -> DataFrame:
        """Read the transactions of one load, pruning all other partitions."""
        return self.read().filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)

    def _taken_label(self) -> str | None:
        """Return the file name marker for ingested files, or None before the first run.

        The marker includes the streaming query ID, so an ingest with another checkpoint still processes every file.
        """
        path = f"{self.checkpoint}/metadata"
        if not files.exists(self.spark, path):
            return None
        return f"-taken-by-{json.loads(files.read_text(self.spark, path))['id']}"

    def _taken_paths(self) -> set[str]:
        """Return the source paths of committed batches. Files of a batch interrupted before its write remain pending."""
        last_batch_id = max(self._table.load_ids(), default=0)
        if not last_batch_id:
            return set()
        offset = json.loads(
            files.read_text(
                self.spark, f"{self.checkpoint}/offsets/{last_batch_id - 1}"
            ).splitlines()[-1]
        )
        source_log = self.spark.read.schema(SEEN_FILE).json(
            f"{self.checkpoint}/sources/0"
        )
        return {
            files.uri_to_path(entry.path)
            for entry in source_log.filter(
                F.col("batchId") <= offset["logOffset"]
            ).collect()
        }

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.folder, INGESTED_TRANSACTION, LOAD_ID, self.name
        )
