"""Run the reports in ``plans.reports`` against the lakehouse's gold tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.plans.lakehouse import fact
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.plans.reports import checkouts, customers, products, sales


@dataclass(frozen=True)
class Star:
    """The gold tables, with the column names the reports expect."""

    orders: DataFrame
    products: DataFrame
    locations: DataFrame

    @classmethod
    def of(cls, lake: Lakehouse) -> Star:
        """Read the current gold tables, excluding orders with a null date because the reports are date-based."""
        return cls(
            orders=fact.facts_to_orders(
                lake.fact_order.read().dropna(subset=["order_date"])
            ),
            products=lake.dim_products.read(),
            locations=lake.dim_geo.read().withColumnRenamed("geo_key", "location_id"),
        )


ANALYSES: dict[str, Callable[[Star], DataFrame]] = {
    "country-totals": lambda star: sales.country_totals(star.orders, star.locations),
    "geo-rollup": lambda star: sales.geo_rollup(star.orders, star.locations),
    "month-on-month": lambda star: sales.month_on_month(star.orders, star.locations),
    "daily-trend": lambda star: sales.daily_trend(star.orders, star.locations),
    "best-sellers": lambda star: products.best_sellers(
        star.orders, star.products, star.locations
    ),
    "brand-shares": lambda star: products.brand_shares(star.orders, star.products),
    "revenue-bridge": lambda star: products.revenue_bridge(star.orders, star.products),
    "abc-classes": lambda star: products.abc_classes(star.orders),
    "price-outliers": lambda star: products.price_outliers(star.orders),
    "new-and-returning": lambda star: customers.new_and_returning(
        star.orders, star.locations
    ),
    "active-customers": lambda star: customers.active_customers(
        star.orders, star.locations
    ),
    "cohorts": lambda star: customers.cohorts(star.orders),
    "lifecycle": lambda star: customers.lifecycle(star.orders),
    "rfm-scores": lambda star: customers.rfm_scores(star.orders),
    "product-pairs": lambda star: checkouts.product_pairs(star.orders),
}
