"""Upserts as DataFrame transformations: update matched rows, insert unmatched rows, and never delete.

Source rows are aggregated by key before being joined to the target, so partial aggregation collapses duplicates
of a hot key within each task. Key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on
from tillhouse.operators.sizes import fits_broadcast

AMBIGUOUS_SOURCE_ERROR = "upsert source has different rows for the key"


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(
        *[name if name in key else f"_row.{name}" for name in df.columns]
    )


def split_target(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that may match a key in ``source`` and rows that cannot.

    If the target is large and the source keys can be broadcast, the split happens during the scan, so a small
    upsert does not shuffle a large table. Otherwise splitting would not save a shuffle, so the first
    DataFrame is the whole target and the second is empty.
    """
    source_keys = source.select(*key).distinct()
    if fits_broadcast(target) or not fits_broadcast(source_keys):
        return target, target.limit(0)
    join_source_keys = partial(
        join_on, target, F.broadcast(source_keys), key, null_safe=True
    )
    return join_source_keys("left_semi"), join_source_keys("left_anti")


def prune_target(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the ``target`` rows whose key occurs in ``source``."""
    return split_target(target, source, key)[0]


def replace_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replace or insert rows in ``target`` by key. ``source`` must have one complete row per key."""
    unmatched = join_on(target, source.select(*key), key, "left_anti", null_safe=True)
    return unmatched.union(source.select(target.columns))


def match_upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    unless_equal: Sequence[str] = (),
) -> DataFrame:
    """Return the before and after images of an upsert for each key, as structs of the target's columns.

    ``before`` is the existing row, or null for a new key. ``after`` takes the values of the source's columns,
    including nulls, except that existing rows keep their ``insert_only`` columns. It is null for unchanged keys:
    those missing from the source, or whose ``unless_equal`` columns, if specified, all match the target.
    Exact duplicates in the source are deduplicated; conflicting rows for a key fail the job.
    """
    candidates, unmatched = split_target(target, source, key)
    # Struct equality treats null fields as equal, which makes the join null-safe without a second shuffle.
    key_expr = f"struct({', '.join(key)}) AS _key"
    error_message = F.concat(F.lit(f"{AMBIGUOUS_SOURCE_ERROR} "), F.to_json("_key"))
    unique_row = F.when(F.min("row") == F.max("row"), F.min("row")).otherwise(
        F.raise_error(error_message)
    )
    incoming = (
        source.selectExpr(key_expr, "struct(*) AS row")
        .groupBy("_key")
        .agg(unique_row.alias("incoming"))
    )
    joined = candidates.selectExpr(key_expr, "struct(*) AS before").join(
        incoming, "_key", "full"
    )

    def build_merge_expr(name: str) -> str:
        if name not in source.columns:
            return f"before.{name}"
        return (
            f"if(before IS NULL, incoming.{name}, before.{name})"
            if name in insert_only
            else f"incoming.{name}"
        )

    is_unchanged = (
        " AND ".join(f"before.{name} <=> incoming.{name}" for name in unless_equal)
        or "false"
    )
    new_row = ", ".join(
        f"{build_merge_expr(name)} AS {name}" for name in target.columns
    )
    after_expr = f"if(incoming IS NULL OR (before IS NOT NULL AND {is_unchanged}), NULL, struct({new_row})) AS after"
    passthrough = unmatched.selectExpr("struct(*) AS before")
    return joined.selectExpr("before", after_expr).unionByName(
        passthrough, allowMissingColumns=True
    )


def get_merged_rows(matched: DataFrame) -> DataFrame:
    """Build the full merged table from the output of ``match_upsert_rows``."""
    return matched.select(F.inline(F.array(F.coalesce("after", "before"))))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result. See ``match_upsert_rows`` for the semantics."""
    return get_merged_rows(match_upsert_rows(target, source, key, insert_only))


def filter_newer_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the latest ``source`` row per key by ``order_by``, if it is new or newer than the ``target`` row.

    Upserting only these rows is idempotent and independent of the order in which sources arrive.
    """
    latest = get_latest_per_key(
        union_with_target(target, source, key), key, [*order_by, "_is_stored"]
    )
    return latest.filter(~F.col("_is_stored")).drop("_is_stored")


def aggregate_with_target(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate the rows of each ``source`` key together with the matching ``target`` row using ``agg_exprs``."""
    aggregated = (
        union_with_target(target, source, key)
        .groupBy(*key)
        .agg(*agg_exprs, F.every("_is_stored").alias("_is_stored"))
    )
    return aggregated.filter(~F.col("_is_stored")).drop("_is_stored")


def union_with_target(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union ``source`` with a superset of the matching ``target`` rows, which are flagged by ``_is_stored``."""
    existing = prune_target(target, source, key).withColumn("_is_stored", F.lit(True))
    return existing.unionByName(source.withColumn("_is_stored", F.lit(False)))


def find_new_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the distinct rows of ``source`` that are not in ``target``, using null-safe equality."""
    cols = source.columns
    combined = target.select(*cols, F.lit(True).alias("_is_stored")).union(
        source.select(*cols, F.lit(False))
    )
    deduplicated = combined.groupBy(*cols).agg(
        F.bool_or("_is_stored").alias("_is_stored")
    )
    return deduplicated.filter(~F.col("_is_stored")).drop("_is_stored")
