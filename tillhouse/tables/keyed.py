"""A versioned table with one row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.changes import build_commit_rows
from tillhouse.operators.merge import (
    aggregate_with_target,
    get_latest_per_key,
    replace_by_key,
)
from tillhouse.schemas import CHANGE_COLUMNS, STRING, columns, concat_schemas
from tillhouse.sources import files
from tillhouse.sources.parquet import read_folders, write_typed
from tillhouse.sources.scratch import materialize
from tillhouse.tables import catalog

# Number of versions between full snapshots for a table that is not registered in the catalog.
SNAPSHOT_INTERVAL = 10
# The partitions a version can contain, each in a ``part=<name>`` directory.
SNAPSHOT = "snapshot"
UPSERTS = "upserts"
FEED = "feed"
COMMIT_METADATA_FILE = "_stamp.txt"


class CommitMetadata(NamedTuple):
    """A version's commit timestamp and an optional digest that lets the writer identify its source later."""

    committed_at: datetime
    source: str = ""


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table stored in directories ``version=1``, ``version=2`` and so on. Version 0 is the empty table.

    An upsert writes the affected rows to ``upserts``. If the table has a catalog ``name``, every version also
    includes a full ``snapshot``, so SQL readers can scan plain files. Otherwise snapshots are written only
    periodically, so frequent small upserts do not rewrite a large table.

    Every write accepts a ``version`` and is a no-op if the table is already at or past that version.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    name: str | None = None

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order. They may have gaps."""
        return [
            version
            for version in files.list_folder_numbers(self.spark, self.folder, "version")
            if version > 0
        ]

    @property
    def version(self) -> int:
        """The latest version number."""
        return max(self.versions(), default=0)

    def create(self) -> KeyedTable:
        """Register the table in the catalog if needed, and point it at the latest version's snapshot."""
        catalog.set_table_location(
            self.spark, self.name, self.schema, self._stored(self.version, SNAPSHOT)
        )
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default). Later writes do not affect the result."""
        snapshot_version, upsert_versions = self._snapshot_and_later(version)
        snapshot_df = read_folders(
            self.spark,
            [self._stored(snapshot_version, SNAPSHOT)] if snapshot_version else [],
            self.schema,
        )
        if not upsert_versions:
            return snapshot_df
        upserts_df = read_folders(
            self.spark,
            [
                self._stored(upsert_version, UPSERTS)
                for upsert_version in upsert_versions
            ],
            self.schema,
        )
        if len(upsert_versions) > 1:
            version_col = F.regexp_extract(
                "_metadata.file_path", r"version=(\d+)/[^/]*/[^/]*$", 1
            ).cast("bigint")
            upserts_df = get_latest_per_key(
                upserts_df.withColumn("_version", version_col), self.key, ["_version"]
            )
        return replace_by_key(snapshot_df, upserts_df, self.key)

    def feed(self, after_version: int = 0, since: datetime | None = None) -> DataFrame:
        """Read the change feed for versions after ``after_version`` that were committed at or after ``since``.

        The directories of all other versions are neither listed nor scanned.
        """
        versions = [version for version in self.versions() if version > after_version]
        if since:
            earlier_versions = {
                version
                for version, metadata in self.stamps().items()
                if metadata.committed_at < since.astimezone(UTC)
            }
            versions = [
                version for version in versions if version not in earlier_versions
            ]
        return read_folders(
            self.spark,
            self._existing(FEED, versions),
            concat_schemas(self.schema, CHANGE_COLUMNS),
        )

    def stamps(self) -> dict[int, CommitMetadata]:
        """Return commit metadata by version, omitting versions that have none."""
        metadata_by_version = {}
        for version in self.versions():
            path = f"{self.folder}/version={version}/{COMMIT_METADATA_FILE}"
            if files.exists(self.spark, path):
                timestamp, _, source_digest = files.read_text(
                    self.spark, path
                ).partition(" ")
                metadata_by_version[version] = CommitMetadata(
                    datetime.fromisoformat(timestamp), source_digest
                )
        return metadata_by_version

    def reserve_keys(self, max_key: int) -> None:
        """Reserve all keys up to ``max_key`` so they are not reused, even if their rows are deleted."""
        files.make_folder(self.spark, f"{self.folder}/_keys/reserved={max_key}")

    def reserved_keys(self) -> int:
        """Return the highest key passed to ``reserve_keys``, or 0 if there is none."""
        return max(
            files.list_folder_numbers(self.spark, f"{self.folder}/_keys", "reserved"),
            default=0,
        )

    def superseded_snapshots(self) -> list[str]:
        """Return the snapshot directories needed only for time travel. Deleting them is left to the caller."""
        snapshot_version, _ = self._snapshot_and_later(None)
        return self._existing(
            SNAPSHOT,
            [version for version in self.versions() if version < snapshot_version],
        )

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table contents with ``df``."""
        self._commit(
            version,
            lambda staging_dir: write_typed(
                df, _get_partition_path(staging_dir, SNAPSHOT), self.schema
            ),
            metadata,
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` by key. It must contain complete rows, with one row per key."""
        snapshot_version, upsert_versions = self._snapshot_and_later(None)

        def write_version(staging_dir: str) -> None:
            write_typed(df, _get_partition_path(staging_dir, UPSERTS), self.schema)
            if self.name or len(upsert_versions) + 1 >= SNAPSHOT_INTERVAL:
                upserts_df = read_folders(
                    self.spark, [_get_partition_path(staging_dir, UPSERTS)], self.schema
                )
                write_typed(
                    replace_by_key(self.read(), upserts_df, self.key),
                    _get_partition_path(staging_dir, SNAPSHOT),
                    self.schema,
                )

        if snapshot_version:
            self._commit(version, write_version)
        else:
            self.replace(df, version)

    def apply_changes(
        self, matched_df: DataFrame, metadata: CommitMetadata, version: int
    ) -> None:
        """Commit the ``merge.match_upsert_rows`` result and its change feed in one write, keeping them consistent."""
        commit_df = build_commit_rows(matched_df, version, metadata.committed_at)
        output_df = commit_df.withColumn(
            "part", F.when(F.col("change_type").isNull(), SNAPSHOT).otherwise(FEED)
        )

        def write_version(staging_dir: str) -> None:
            write_typed(
                output_df,
                staging_dir,
                concat_schemas(self.schema, CHANGE_COLUMNS, columns(part=STRING)),
                ["part"],
            )
            # A partitioned write does not create a directory for an empty partition.
            files.make_folder(self.spark, _get_partition_path(staging_dir, SNAPSHOT))

        self._commit(version, write_version, metadata)

    def accumulate(
        self,
        increments_df: DataFrame,
        agg_exprs: Sequence[Column],
        version: int | None = None,
    ) -> None:
        """Merge ``increments_df`` (one row per key) into the existing rows using the aggregates in ``agg_exprs``."""
        current_version = self.version
        if current_version == 0:
            self.replace(increments_df, version)
        elif version is None or version > current_version:
            self.upsert(
                aggregate_with_target(
                    self.read(), materialize(increments_df), self.key, agg_exprs
                ),
                version,
            )

    def _commit(
        self,
        version: int | None,
        write_version: Callable[[str], None],
        metadata: CommitMetadata | None = None,
    ) -> None:
        current_version = self.version
        if version is not None and version <= current_version:
            return
        with files.publishing(
            self.spark, f"{self.folder}/version={version or current_version + 1}"
        ) as staging_dir:
            write_version(staging_dir)
            if metadata:
                timestamp = metadata.committed_at.astimezone(UTC).isoformat()
                files.write_text(
                    self.spark,
                    f"{staging_dir}/{COMMIT_METADATA_FILE}",
                    f"{timestamp} {metadata.source}",
                )
        if self.name:
            self.create()

    def _snapshot_and_later(self, version: int | None) -> tuple[int, list[int]]:
        """Return the latest snapshot version as of ``version``, and the upsert-only versions that follow it."""
        upsert_versions: list[int] = []
        for candidate_version in reversed(self.versions()):
            if version is not None and candidate_version > version:
                continue
            if files.exists(self.spark, self._stored(candidate_version, SNAPSHOT)):
                return candidate_version, upsert_versions
            upsert_versions.append(candidate_version)
        return 0, upsert_versions

    def _existing(self, partition: str, versions: Sequence[int]) -> list[str]:
        paths = (self._stored(version, partition) for version in versions)
        return [path for path in paths if files.exists(self.spark, path)]

    def _stored(self, version: int, partition: str) -> str:
        return _get_partition_path(f"{self.folder}/version={version}", partition)


def _get_partition_path(version_dir: str, partition: str) -> str:
    return f"{version_dir}/part={partition}"
