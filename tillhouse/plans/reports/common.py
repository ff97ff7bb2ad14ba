"""Shared helpers for country-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tillhouse.functions.orders import order_count, revenue_cents, sum_columns
from tillhouse.operators.joins import skew_join


def with_country(orders: DataFrame, locations: DataFrame, *cols: str) -> DataFrame:
    """Return ``cols`` and ``country`` for orders with a known location."""
    countries = locations.select("location_id", "country")
    return skew_join(
        orders.select("location_id", *cols), countries, ["location_id"], salt_on=cols
    ).drop("location_id")


def totals_by_country(
    orders: DataFrame, locations: DataFrame, period: Column
) -> DataFrame:
    """Compute ``order_count`` and ``cents`` per country and ``period``, pre-aggregating by location to avoid skew."""
    location_totals = orders.groupBy("location_id", period).agg(
        order_count(), revenue_cents()
    )
    joined = location_totals.join(
        locations.select("location_id", "country"), "location_id"
    )
    return joined.groupBy("country", location_totals.columns[1]).agg(
        *sum_columns("order_count", "cents")
    )
