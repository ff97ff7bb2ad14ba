"""An append-only table written in atomic loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import BIGINT, columns, concat_schemas
from tillhouse.sources import files
from tillhouse.sources.parquet import read_folders, write_typed

LOAD_ID = "load_id"


@dataclass(frozen=True)
class AppendedTable:
    """A Parquet table partitioned by ``load_id`` and then by ``partition_by``."""

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str] = ()

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus the ``load_id`` column."""
        return concat_schemas(self.schema, columns(**{LOAD_ID: BIGINT}))

    def load_ids(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return files.list_folder_numbers(self.spark, self.folder, LOAD_ID)

    def next_load_id(self) -> int:
        """Return the latest load ID plus one, or 1 if there are no loads."""
        return max(self.load_ids(), default=0) + 1

    def has_load(self, load_id: int) -> bool:
        """Return whether the load exists. Loads are atomic, so an existing load is always complete."""
        return files.exists(self.spark, self.load_folder(load_id))

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads (all by default), including the ``load_id`` column."""
        load_dirs = [
            self.load_folder(load_id)
            for load_id in (self.load_ids() if load_ids is None else load_ids)
        ]
        df = read_folders(
            self.spark, load_dirs, self.stored_schema, basePath=self.folder
        )
        return df.select(self.stored_schema.fieldNames())

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append ``df`` as a single load. This is a no-op if ``load_id`` already exists."""
        if self.has_load(load_id):
            return
        with files.publishing(self.spark, self.load_folder(load_id)) as staging_dir:
            write_typed(df, staging_dir, self.schema, self.partition_by)

    def load_folder(self, load_id: int) -> str:
        """Return the partition directory for a load."""
        return f"{self.folder}/{LOAD_ID}={load_id}"
