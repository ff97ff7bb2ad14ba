"""Distributed surrogate key generation."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.merge import find_new_rows
from tillhouse.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_BITS = 33
MENTIONS = "mentions"


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def generate_unique_key(after: int = 0) -> Column:
    """Generate unique, non-consecutive keys greater than ``after``, without a shuffle or an extra job.

    The values are non-deterministic, so add them as the last step before a write.
    """
    return F.monotonically_increasing_id() + (after + 1)


def fill_missing_keys(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Fill nulls in ``key`` with consecutive values starting at ``after + 1``.

    Rows are numbered within each partition and offset by the counts of the preceding partitions. The local
    numbers are materialized before counting, so executor loss cannot renumber rows between the two steps.
    Only one count per partition is collected; the rows themselves are not shuffled.
    """
    is_new = F.col(key).isNull()
    partition_id = F.shiftright("_slot", _POSITION_BITS).cast("int")
    indexed = materialize(
        df.sortWithinPartitions(is_new.desc()).withColumn(
            "_slot", F.monotonically_increasing_id()
        )
    )

    counts = dict(indexed.filter(is_new).groupBy(partition_id).count().collect())
    start_keys = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=after + 1
    )
    start_key = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in start_keys)})"), partition_id
    )
    new_key = start_key + F.col("_slot") % (1 << _POSITION_BITS)
    return indexed.withColumn(key, F.coalesce(key, new_key)).select(df.columns)


def add_sequential_keys(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Prepend a ``key`` column with consecutive values starting at ``after + 1``."""
    return fill_missing_keys(
        df.select(F.lit(None).cast("bigint").alias(key), "*"), key, after
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, key_map: DataFrame | None = None, max_reserved: int = 0
) -> DataFrame:
    """Return the distinct members of ``df`` and ``key_map``, each with its ``key`` and its row count in ``df``.

    ``key_map`` contains ``key`` and the columns of ``df``; matching is null-safe. New members get non-deterministic
    keys above both the existing keys and ``max_reserved``, so the result must be written before it is used.
    """
    if key_map is None:
        return (
            df.groupBy(*df.columns)
            .agg(F.count("*").alias(MENTIONS))
            .withColumn(key, generate_unique_key())
        )
    return (
        df.unionByName(key_map.select(*df.columns, key), allowMissingColumns=True)
        .groupBy(*df.columns)
        .agg(
            F.count_if(F.col(key).isNull()).alias(MENTIONS),
            F.min(key).alias("_known_key"),
        )
        .withColumn(
            key,
            F.coalesce(
                "_known_key",
                generate_unique_key(max(get_max_key(key_map, key), max_reserved)),
            ),
        )
        .drop("_known_key")
    )


def assign_new_member_keys(df: DataFrame, key: str, key_map: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` missing from ``key_map``, with the next sequential keys assigned."""
    return add_sequential_keys(
        find_new_rows(key_map, df), key, get_max_key(key_map, key)
    )
