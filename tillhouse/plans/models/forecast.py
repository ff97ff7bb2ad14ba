"""Daily revenue forecasts per country."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents
from tillhouse.functions.orders import cents_as_revenue, sum_columns
from tillhouse.operators.periods import fill_gaps
from tillhouse.plans.reports.sales import daily_revenue_cents
from tillhouse.sources.scratch import materialize

# Half-life of the exponential decay that weights past days when estimating a country's revenue level.
HALF_LIFE_DAYS = 28


def forecast_revenue(
    orders: DataFrame, locations: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return each country's daily ``forecast`` and actual ``revenue`` for ``horizon_days`` from ``start_date``.

    The forecast is the country's exponentially weighted level times a weekday weight, both fitted on earlier dates
    only. Weekly seasonality is pooled across countries, since most have too little data to estimate their own.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    order_date = F.col("order_date")
    is_history = order_date < F.lit(start_date)

    totals = materialize(
        daily_revenue_cents(orders, locations.dropna(subset=["country"])).filter(
            order_date <= F.lit(end_date)
        )
    )
    end_date_rows = totals.filter(is_history).select(
        "country", F.lit(end_date), F.lit(0)
    )
    series = (
        totals.union(end_date_rows)
        .groupBy("country", "order_date")
        .agg(*sum_columns("cents"))
    )
    series = fill_gaps(series, ["country"], "order_date", "day").withColumn(
        "weekday_weight", _weekday_weight(totals.filter(is_history), start_date)
    )

    country_window = Window.partitionBy("country")
    decay = F.when(
        is_history,
        F.pow(0.5, F.date_diff(F.lit(start_date), order_date) / HALF_LIFE_DAYS),
    )
    observed, expected = (
        F.sum(decay * F.col(name)).over(country_window)
        for name in ("cents", "weekday_weight")
    )
    level = F.coalesce(F.try_divide(observed, expected), F.lit(0.0))
    forecast = from_cents(level * F.col("weekday_weight"))
    return (
        series.withColumns(
            {
                "forecast": forecast,
                "has_past": F.bool_or(is_history).over(country_window),
            }
        )
        .filter(F.col("has_past") & ~is_history)
        .select("country", order_date, cents_as_revenue(), "forecast")
    )


def _weekday_weight(history: DataFrame, cutoff: date) -> Column:
    """Return the mean historical revenue for the row's weekday, or equal weights with under a week of history."""
    weekday_stats = (
        history.groupBy(F.weekday("order_date"))
        .agg(F.sum("cents"), F.min("order_date"))
        .collect()
    )
    start = min((min_date for _, _, min_date in weekday_stats), default=cutoff)
    weekday_counts = Counter(
        (start + timedelta(days=offset)).weekday()
        for offset in range((cutoff - start).days)
    )
    if len(weekday_counts) < 7:
        return F.lit(1.0)
    means = {
        weekday: max(total, 0) / weekday_counts[weekday]
        for weekday, total, _ in weekday_stats
    }
    return F.lit([means.get(weekday, 0.0) for weekday in range(7)])[
        F.weekday("order_date")
    ]
