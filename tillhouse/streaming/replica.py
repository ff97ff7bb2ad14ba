"""Table replication from a streaming change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.changes import (
    DELETE,
    PREIMAGE,
    change_precedence,
    is_change_type,
)
from tillhouse.operators.merge import filter_newer_rows
from tillhouse.streaming.runner import run_micro_batches
from tillhouse.tables import KeyedTable


def replicate(feed: DataFrame, folder: str, key: str) -> DataFrame:
    """Upsert streamed changes, which may arrive out of order, into the replica in ``folder`` and return its rows.

    A change only replaces an older one. Deletes are retained as tombstones, so that a late-arriving older
    update cannot restore a deleted key.
    """
    table = KeyedTable(feed.sparkSession, f"{folder}/rows", feed.schema, [key])

    def apply_changes(changes: DataFrame, version: int) -> None:
        table.upsert(
            filter_newer_rows(
                table.read(), changes, [key], ["commit_version", change_precedence()]
            ),
            version,
        )

    run_micro_batches(
        feed.filter(~is_change_type(PREIMAGE)), f"{folder}/checkpoint", apply_changes
    )
    return table.read().filter(~is_change_type(DELETE))
