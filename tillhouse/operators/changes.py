"""Change data feeds: generate them from upserts and reconstruct table state from them.

A feed holds a table's columns plus ``change_type``, ``commit_version`` and ``commit_timestamp``. Readers
tolerate duplicate and out-of-order rows. They first deduplicate to one row per key and commit, so the size
of a key's window partition is bounded by the table's commit count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import micros_to_datetime
from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import get_latest_per_key

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def is_change_type(*change_types: str) -> Column:
    """Return a predicate matching feed rows with any of the given change types."""
    return F.col("change_type").isin(*change_types)


def change_precedence() -> Column:
    """Return the tie-breaking rank within a commit: delete > post-image > insert."""
    return (
        F.when(is_change_type(DELETE), 2)
        .when(is_change_type(POSTIMAGE), 1)
        .otherwise(0)
    )


def build_commit_rows(
    matched_df: DataFrame, version: int, committed_at: datetime
) -> DataFrame:
    """Build all rows for one commit from the ``before`` and ``after`` pairs of ``merge.match_upsert_rows``.

    The result contains the change feed rows and the post-commit snapshot, whose rows have a null ``change_type``.
    """
    stack_expr = f"""
        stack(3,
            coalesce(after, before), string(NULL),
            if(after IS NULL, NULL, before), '{PREIMAGE}',
            after, if(before IS NULL, '{INSERT}', '{POSTIMAGE}')
        ) AS (image, change_type)
    """
    commit_cols = [
        F.lit(version).cast("bigint").alias("commit_version"),
        F.lit(committed_at).alias("commit_timestamp"),
    ]
    return (
        matched_df.selectExpr(stack_expr)
        .filter("image IS NOT NULL")
        .select("image.*", "change_type", *commit_cols)
    )


def get_high_watermark(df: DataFrame, column: str = "updated_at") -> datetime | None:
    """Return the maximum timestamp in ``column``, or None if there is none."""
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else micros_to_datetime(micros)


def get_upserts_since(feed: DataFrame, start: datetime | None = None) -> DataFrame:
    """Return the inserts and post-images committed at or after ``start``, or all of them if it is None."""
    upserts_df = feed.filter(is_change_type(INSERT, POSTIMAGE))
    return (
        upserts_df
        if start is None
        else upserts_df.filter(F.col("commit_timestamp") >= F.lit(start))
    )


def get_latest_upserts(
    feed: DataFrame, key: str, start: datetime | None = None
) -> DataFrame:
    """Return the latest insert or post-image per key at or after ``start``, so each key has one row to upsert."""
    return get_latest_per_key(
        get_upserts_since(feed, start), [key], ["commit_version", change_precedence()]
    )


def get_latest_upserts_with_counts(
    feed: DataFrame, key: str, start: datetime | None = None
) -> DataFrame:
    """Return the rows of ``get_latest_upserts`` plus ``versions_read``, the number of commits read for each key."""
    row_struct = F.struct(*[name for name in feed.columns if name != key])
    return (
        deduplicate_commit_changes(get_upserts_since(feed, start), key)
        .groupBy(key)
        .agg(
            F.max_by(row_struct, "commit_version").alias("_row"),
            F.count("*").alias("versions_read"),
        )
        .select(key, "_row.*", "versions_read")
    )


def deduplicate_commit_changes(feed: DataFrame, key: str) -> DataFrame:
    """Keep the highest-precedence change per key and commit, ignoring pre-images."""
    return get_latest_per_key(
        feed.filter(~is_change_type(PREIMAGE)),
        [key, "commit_version"],
        [change_precedence()],
    )


def get_snapshot_as_of(feed: DataFrame, key: str, timestamp: datetime) -> DataFrame:
    """Return the table snapshot as of ``timestamp``, with the commit that wrote each row."""
    committed_df = feed.filter(
        ~is_change_type(PREIMAGE) & (F.col("commit_timestamp") <= F.lit(timestamp))
    )
    return get_latest_per_key(
        committed_df, [key], ["commit_version", change_precedence()]
    ).filter(~is_change_type(DELETE))


def compute_net_changes(
    feed: DataFrame, key: str, attributes: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Return the keys that are ``added``, ``removed`` or ``changed`` at ``end`` compared with ``start``.

    Each row includes the attributes at both times, as ``old_<name>`` and ``new_<name>``. Intermediate changes
    that cancel out are omitted. Both states are computed in a single aggregation.
    """

    def state_as_of(timestamp: datetime) -> Column:
        return F.max(
            F.when(
                F.col("commit_timestamp") <= F.lit(timestamp), _ranked_state(attributes)
            )
        )["state"]

    old_state, new_state = F.col("old"), F.col("new")
    net_change = (
        F.when(old_state.isNull(), "added")
        .when(new_state.isNull(), "removed")
        .otherwise("changed")
    )
    attribute_cols = [
        F.col(prefix)[name].alias(f"{prefix}_{name}")
        for name in attributes
        for prefix in ("old", "new")
    ]
    return (
        feed.filter(
            ~is_change_type(PREIMAGE)
            & (F.col("commit_timestamp") <= F.lit(max(start, end)))
        )
        .groupBy(key)
        .agg(state_as_of(start).alias("old"), state_as_of(end).alias("new"))
        .filter(~old_state.eqNullSafe(new_state))
        .select(key, net_change.alias("net_change"), *attribute_cols)
    )


def build_scd2_history(
    feed: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a key's attributes were unchanged."""
    commit_window = Window.partitionBy(key).orderBy("commit_version")
    state = _state(attributes)
    state_changes_df = (
        deduplicate_commit_changes(
            feed.select(
                key, *attributes, "change_type", "commit_version", "commit_timestamp"
            ),
            key,
        )
        .withColumn("_turns", ~state.eqNullSafe(F.lag(state).over(commit_window)))
        .filter("_turns")
        .withColumn("valid_to", F.lead("commit_timestamp").over(commit_window))
    )
    return state_changes_df.filter(~is_change_type(DELETE)).select(
        key,
        F.col("commit_version").alias("from_version"),
        *attributes,
        F.col("commit_timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def join_as_of(
    df: DataFrame,
    feed: DataFrame,
    key: str,
    timestamp_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each row to the point-in-time ``attributes`` of its ``key`` as of ``timestamp_col``.

    If the key did not exist at that time, ``matched`` is false and the attributes are null. The feed is split into
    non-overlapping validity intervals, so each row matches at most one. The highest version committed so far takes
    precedence, even if commit timestamps are out of order.
    """
    time_window = Window.partitionBy(key).orderBy("_from")
    intervals_df = (
        feed.filter(~is_change_type(PREIMAGE))
        .groupBy(key, F.col("commit_timestamp").alias("_from"))
        .agg(F.max(_ranked_state(attributes)).alias("_candidate"))
        .withColumn("_state", F.max("_candidate").over(time_window)["state"])
        .withColumn(
            "_turns", ~F.col("_state").eqNullSafe(F.lag("_state").over(time_window))
        )
        .filter("_turns")
        .select(
            key, "_from", F.lead("_from").over(time_window).alias("_until"), "_state"
        )
        .filter(F.col("_state").isNotNull())
    )
    is_in_interval = (F.col(timestamp_col) >= F.col("_from")) & (
        F.col("_until").isNull() | (F.col(timestamp_col) < F.col("_until"))
    )
    return skew_join(df, intervals_df, [key], "left", condition=is_in_interval).select(
        *df.columns, F.col("_state").isNotNull().alias("matched"), "_state.*"
    )


def _state(attributes: Sequence[str]) -> Column:
    """Return a key's state after a change: a struct of its attributes, or null after a delete."""
    return F.when(~is_change_type(DELETE), F.struct(*attributes))


def _ranked_state(attributes: Sequence[str]) -> Column:
    """Wrap the ``state`` in a struct ordered by commit version and precedence, so ``max`` picks the latest change."""
    return F.struct(
        "commit_version",
        change_precedence().alias("rank"),
        _state(attributes).alias("state"),
    )
