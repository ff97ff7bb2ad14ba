"""Null-aware predicates, hashes and aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(column_names: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in column_names))


def all_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the given columns are null."""
    return F.expr(" AND ".join(f"`{name}` IS NULL" for name in column_names))


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the given columns.

    Spark's ``xxhash64`` skips nulls, so null flags are included to distinguish ``("a", null)`` from ``(null, "a")``.
    """
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in column_names)
    return F.expr(f"xxhash64({seed}, {hash_args})")


def single_value_or_null(column_name: str) -> Column:
    """Return the group's only distinct non-null value, or null if there is not exactly one."""
    return F.when(F.min(column_name) == F.max(column_name), F.min(column_name))
