"""Sales reports by geography and time. Window functions run on daily or monthly aggregates, never on raw orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, from_cents, percent
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_date,
    order_month,
    revenue,
    revenue_cents,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.periods import fill_gaps
from tillhouse.plans.reports.common import totals_by_country, with_country


def country_totals(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate distinct customers, orders and sales per country. Sales are null if all amounts are null."""
    return (
        with_country(orders, locations, "customer_id", "total_amount")
        .groupBy("country")
        .agg(
            F.count_distinct("customer_id").alias("total_customers"),
            F.count("*").alias("total_orders"),
            from_cents(F.sum(cents())).alias("total_sales"),
        )
    )


def sales_between(
    fact: DataFrame, dim_geo: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate orders, customers and revenue per country for an inclusive date range, using partition pruning."""
    orders_in_range = fact.filter(F.col("order_date").between(start_date, end_date))
    return (
        skew_join(
            orders_in_range,
            dim_geo.select("geo_key", "country"),
            ["geo_key"],
            salt_on=["customer_key", "total_amount"],
        )
        .groupBy("country")
        .agg(
            order_count(),
            F.count_distinct("customer_key").alias("customer_count"),
            revenue(),
        )
    )


def geo_rollup(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up totals by city, state, country and overall. ``geo_level`` distinguishes subtotals from nulls in the data.

    The rollup duplicates every row once per level, so orders are pre-aggregated to one row per city and customer.
    """
    levels = ["country", "state", "city"]
    geo_level = F.coalesce(
        *[F.when(F.grouping(level) == 0, level) for level in reversed(levels)],
        F.lit("all"),
    )
    cities = locations.select("location_id", *levels)
    totals = (
        skew_join(
            orders, cities, ["location_id"], salt_on=["customer_id", "total_amount"]
        )
        .groupBy(*levels, "customer_id")
        .agg(order_count(), revenue_cents())
        .rollup(*levels)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
    return totals.select(
        "geo_level", *levels, "order_count", "customer_count", "revenue"
    )


def month_on_month(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each country's revenue with the previous calendar month, filling missing months with zeros."""
    monthly_totals = totals_by_country(orders, locations, order_month())
    with_previous = fill_gaps(monthly_totals, ["country"], "month", "month").withColumn(
        "previous", F.lag("cents").over(Window.partitionBy("country").orderBy("month"))
    )
    return with_previous.select(
        "country",
        "month",
        "order_count",
        cents_as_revenue(),
        percent("cents - previous", "previous").alias("growth_pct"),
    )


def daily_revenue_cents(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Return revenue in ``cents`` for each country and date with orders."""
    return totals_by_country(orders, locations, order_date()).drop("order_count")


def daily_trend(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Return daily revenue per country, with trailing seven-day and month-to-date totals."""
    daily_totals = fill_gaps(
        daily_revenue_cents(orders, locations), ["country"], "order_date", "day"
    )
    trailing_7d_window = (
        Window.partitionBy("country")
        .orderBy("order_date")
        .rowsBetween(-6, Window.currentRow)
    )
    month_to_date_window = Window.partitionBy(
        "country", F.trunc("order_date", "month")
    ).orderBy("order_date")
    return daily_totals.select(
        "country",
        "order_date",
        cents_as_revenue(),
        from_cents(F.sum("cents").over(trailing_7d_window)).alias("revenue_7d"),
        from_cents(F.sum("cents").over(month_to_date_window)).alias("month_to_date"),
    )
