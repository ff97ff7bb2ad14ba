"""An append-only table written in loads, with Hive-style partitioning on a single column."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import concat_schemas
from tillhouse.sources import files
from tillhouse.sources.parquet import read_folders, write_typed
from tillhouse.tables import catalog
from tillhouse.tables.appended import LOAD_ID

STAGED = "staged"
LOADED = "loaded"
SEALED = "sealed"
FILE_LIST = "_files.txt"
LAST_KEY = "_last_key.txt"
# Table property holding the ID of the last load whose partitions are registered in the catalog.
REGISTERED_LOAD_PROPERTY = "registered_load"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned only by ``column``, optionally registered in the catalog as ``name``.

    Each load is written with a file manifest to ``_loads/staged=N``, which readers ignore. The files are then
    moved into their partitions, those partitions are registered, and the directory is renamed to ``loaded=N``.
    If a staged load is interrupted, the next ``append`` with its ID completes it without writing it again.

    Any ``lineage`` columns present in a load are stored in its files, but are not part of the table schema.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    column: str
    name: str | None = None
    lineage: StructType = field(default_factory=StructType)

    def create(self) -> PartitionedTable:
        """Register the table in the catalog if needed. Recover partitions only if the catalog has missed a load."""
        if self.column != LOAD_ID and files.list_folder_numbers(
            self.spark, self.folder, LOAD_ID
        ):
            raise ValueError(
                f"{self.folder} is partitioned by {LOAD_ID}; rewrite it by {self.column} first"
            )
        catalog.create_table(
            self.spark, self.name, self.schema, self.folder, [self.column]
        )
        latest_load_id = max(self.load_ids(), default=0)
        if latest_load_id and latest_load_id > int(
            catalog.get_table_properties(self.spark, self.name).get(
                REGISTERED_LOAD_PROPERTY, 0
            )
        ):
            self.spark.catalog.recoverPartitions(self.name)
            catalog.set_table_property(
                self.spark, self.name, REGISTERED_LOAD_PROPERTY, str(latest_load_id)
            )
        return self

    def load_ids(self) -> list[int]:
        """Return the completed load IDs in ascending order."""
        return files.list_folder_numbers(self.spark, f"{self.folder}/_loads", LOADED)

    def has_load(self, load_id: int) -> bool:
        """Return whether the load has completed."""
        return files.exists(self.spark, self._record(LOADED, load_id))

    def read(self) -> DataFrame:
        """Read all rows. If ``name`` is set, filtered reads use the catalog to avoid listing pruned partitions."""
        if self.name:
            return self.spark.table(self.name).select(self.schema.fieldNames())
        return self.scan().select(self.schema.fieldNames())

    def scan(self) -> DataFrame:
        """Read all rows directly from the files, bypassing the catalog."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def scan_with_lineage(self) -> DataFrame:
        """Read all rows as in ``scan``, plus the ``lineage`` columns, which are null for loads written without them."""
        return self.spark.read.schema(
            concat_schemas(self.schema, self.lineage)
        ).parquet(self.folder)

    def seal(self, max_key: int) -> None:
        """Stop tracking existing loads individually so their files can be rewritten, and record their maximum key."""
        latest_load_id = max(self.load_ids(), default=0)
        if latest_load_id > self.sealed()[0]:
            with files.publishing(
                self.spark, self._record(SEALED, latest_load_id)
            ) as staging_dir:
                files.write_text(self.spark, f"{staging_dir}/{LAST_KEY}", str(max_key))

    def sealed(self) -> tuple[int, int]:
        """Return the latest sealed load ID and its recorded maximum key, or ``(0, 0)`` if no load is sealed."""
        sealed_load_id = max(
            files.list_folder_numbers(self.spark, f"{self.folder}/_loads", SEALED),
            default=0,
        )
        return sealed_load_id, sealed_load_id and int(
            files.read_text(
                self.spark, f"{self._record(SEALED, sealed_load_id)}/{LAST_KEY}"
            )
        )

    def read_load(self, load_id: int) -> DataFrame:
        """Read a completed, unsealed load using its manifest, without listing any partitions."""
        if load_id <= self.sealed()[0]:
            raise ValueError(
                f"load {load_id} is in {self.folder}, but can no longer be told from the others"
            )
        paths = [
            f"{self.folder}/{path}"
            for path in self._listed_files(self._record(LOADED, load_id))
        ]
        return read_folders(
            self.spark, paths, self.schema, basePath=self.folder
        ).select(self.schema.fieldNames())

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append ``df`` as a single load, skipping the write if ``load_id`` has already been written."""
        self.finish_loads()
        if self.has_load(load_id):
            return
        with files.publishing(self.spark, self._record(STAGED, load_id)) as staging_dir:
            lineage_schema = StructType(
                [column for column in self.lineage if column.name in df.columns]
            )
            write_typed(
                df,
                staging_dir,
                concat_schemas(self.schema, lineage_schema),
                [self.column],
            )
            written_uris = (
                self.spark.read.schema(self.schema).parquet(staging_dir).inputFiles()
            )
            manifest = "".join(
                unquote("/".join(uri.split("/")[-2:])) + "\n" for uri in written_uris
            )
            files.write_text(self.spark, f"{staging_dir}/{FILE_LIST}", manifest)
        self.finish_loads()

    def finish_loads(self) -> None:
        """Complete any staged loads by moving their files into the table's partitions."""
        for load_id in files.list_folder_numbers(
            self.spark, f"{self.folder}/_loads", STAGED
        ):
            staged_load_dir = self._record(STAGED, load_id)
            files_by_partition = defaultdict(list)
            for path in self._listed_files(staged_load_dir):
                files_by_partition[path.split("/")[0]].append(path)
            files.move_into(
                self.spark, staged_load_dir, self.folder, files_by_partition
            )
            if self.name:
                catalog.add_partitions(
                    self.spark, self.create().name, list(files_by_partition)
                )
                catalog.set_table_property(
                    self.spark, self.name, REGISTERED_LOAD_PROPERTY, str(load_id)
                )
            files.publish_folder(
                self.spark, staged_load_dir, self._record(LOADED, load_id)
            )

    def _record(self, state: str, load_id: int) -> str:
        return f"{self.folder}/_loads/{state}={load_id}"

    def _listed_files(self, load_dir: str) -> list[str]:
        return files.read_text(self.spark, f"{load_dir}/{FILE_LIST}").splitlines()
