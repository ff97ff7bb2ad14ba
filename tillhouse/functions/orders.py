"""Common grouping columns and aggregate expressions for orders, with standard aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date, utc_month
from tillhouse.functions.money import from_cents, sum_cents


def order_date() -> Column:
    """Return the UTC date of the order."""
    return utc_date("order_datetime").alias("order_date")


def order_month() -> Column:
    """Return the first day of the order's UTC month."""
    return utc_month("order_datetime").alias("month")


def order_count() -> Column:
    """Count the orders in each group."""
    return F.count("*").alias("order_count")


def revenue_cents() -> Column:
    """Sum revenue as integer ``cents`` for further aggregation, treating nulls as 0."""
    return sum_cents().alias("cents")


def revenue() -> Column:
    """Sum revenue in currency units, treating nulls as 0."""
    return from_cents(sum_cents()).alias("revenue")


def cents_as_revenue() -> Column:
    """Convert the fully aggregated ``cents`` column to ``revenue`` in currency units."""
    return from_cents("cents").alias("revenue")


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in column_names]
