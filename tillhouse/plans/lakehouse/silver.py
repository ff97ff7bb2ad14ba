"""Silver layer: upsert keyed extracts into tables with audit timestamps and a change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import micros_to_datetime
from tillhouse.functions.logic import row_hash
from tillhouse.operators import merge
from tillhouse.tables import KeyedTable
from tillhouse.tables.keyed import CommitMetadata


class LateExtractError(ValueError):
    """Raised when late-arriving rows are timestamped at or before the table's latest commit."""


def upsert_extract(
    table: KeyedTable,
    extract: DataFrame,
    commit_time: datetime,
    *,
    version: int | None = None,
    only_changed: bool = False,
    record_feed: bool = True,
    source: str = "",
) -> None:
    """Upsert a keyed extract into ``table`` in a single commit tagged with ``commit_time`` and ``source``.

    Inserted rows get ``commit_time`` as ``created_at`` and ``updated_at``. Matched rows have their attributes
    and ``updated_at`` overwritten; with ``only_changed``, this happens only if an attribute differs.
    Keys missing from the extract are retained. Conflicting rows for one key cause the whole extract to be rejected.
    """
    version = table.version + 1 if version is None else version
    updates = extract.withColumns(
        {"created_at": F.lit(commit_time), "updated_at": F.lit(commit_time)}
    )
    compare_cols = extract.columns if only_changed else []
    matched = merge.match_upsert_rows(
        table.read(),
        updates,
        table.key,
        insert_only=["created_at"],
        unless_equal=compare_cols,
    )
    if record_feed:
        table.apply_changes(matched, CommitMetadata(commit_time, source), version)
    else:
        table.replace(
            merge.get_merged_rows(matched), version, CommitMetadata(commit_time, source)
        )


def upsert_archived_extracts(
    table: KeyedTable,
    extracts: DataFrame,
    *,
    only_changed: bool = False,
    record_feed: bool = True,
) -> None:
    """Upsert archived extracts oldest first, one commit each, using ``extracted_at`` as the commit time.

    Every commit records a digest of its extract, even if no rows change. Applied extracts are skipped, so a
    resumed run gives the same result as a fresh one. If an applied extract's rows have changed, or a new extract
    predates the latest commit, nothing is written and ``LateExtractError`` lists the offending extracts.
    """
    applied = set(table.stamps().values())
    pending = sorted(_extract_stamps(extracts) - applied)
    late_times = [
        timestamp.isoformat()
        for timestamp, _ in pending
        if applied and timestamp <= max(applied).committed_at
    ]
    if late_times:
        raise LateExtractError(
            f"{table.folder} has passed the extracts of {late_times}; send their rows under a later time"
        )
    for timestamp, source in pending:
        extract = extracts.filter(F.col("extracted_at") == F.lit(timestamp)).drop(
            "extracted_at"
        )
        upsert_extract(
            table,
            extract,
            timestamp,
            only_changed=only_changed,
            record_feed=record_feed,
            source=source,
        )


def _extract_stamps(extracts: DataFrame) -> set[CommitMetadata]:
    """Return each extract's timestamp and a content digest that ignores row order and duplicates."""
    hashes = extracts.select(
        F.unix_micros("extracted_at").alias("time"),
        row_hash(extracts.columns).alias("hash"),
    )
    digests = hashes.distinct().groupBy("time").agg(F.hex(F.bit_xor("hash"))).collect()
    return {
        CommitMetadata(micros_to_datetime(epoch_micros), digest)
        for epoch_micros, digest in digests
    }
