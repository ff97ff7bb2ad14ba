"""Sales by product, brand and category. Orders are aggregated before product attributes are joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_per_unit, cents_sql, from_cents, percent
from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_month,
    revenue,
    revenue_cents,
    sum_columns,
)
from tillhouse.operators.changes import join_as_of
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import lower_median, add_running_sums, top_k
from tillhouse.plans.reports.common import with_country
from tillhouse.sources.scratch import materialize

# A product gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = (("A", 80), ("B", 95))
LAST_ABC_CLASS = "C"


def best_sellers(
    orders: DataFrame, products: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known products by revenue per country and month. Ties go to the smaller id."""
    sales = (
        with_country(orders, locations, "order_datetime", "product_id", "total_amount")
        .groupBy("country", order_month(), "product_id")
        .agg(order_count(), revenue_cents())
        .join(products.select("product_id", "name"), "product_id")
    )
    ranked = top_k(
        sales,
        ["country", "month"],
        [F.desc("cents"), "product_id"],
        top_n,
        "sales_rank",
    )
    return ranked.select(
        "country",
        "month",
        "sales_rank",
        "product_id",
        "name",
        "order_count",
        cents_as_revenue(),
    )


def brand_shares(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's product count, order count, revenue and revenue share within each category."""
    brand_totals = materialize(
        orders.groupBy("product_id")
        .agg(order_count(), revenue_cents())
        .join(products, "product_id")
        .groupBy("category", "brand")
        .agg(F.count("*").alias("product_count"), *sum_columns("order_count", "cents"))
    )
    category_totals = brand_totals.groupBy("category").agg(
        F.sum("cents").alias("category_cents")
    )
    return skew_join(
        brand_totals, category_totals, ["category"], null_safe=True
    ).select(
        "category",
        "brand",
        "product_count",
        "order_count",
        cents_as_revenue(),
        percent("cents", "category_cents").alias("revenue_pct_share"),
    )


def category_revenue_as_ordered(
    orders: DataFrame, product_feed: DataFrame
) -> DataFrame:
    """Compute monthly totals by product category as of order time."""
    keyed_orders = orders.select(
        F.col("product_id").alias("product_key"), "order_datetime", "total_amount"
    )
    return (
        join_as_of(
            keyed_orders, product_feed, "product_key", "order_datetime", ["category"]
        )
        .groupBy(order_month(), "matched", "category")
        .agg(order_count(), revenue())
    )


def revenue_bridge(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change. A month without sales counts as 0.

    Four components sum exactly to the change: new products (no sales last month), lost products (no sales this
    month), volume effect (quantity change at the previous average price) and price effect (the remainder). Every
    month after the first in ``orders``, up to the last, has a row if the category sold in it or the previous month.
    """
    is_previous_month = F.col("months_back") == 1

    def sum_where(measure: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(measure)))

    units = F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("units")
    sales = materialize(
        orders.groupBy("product_id", order_month()).agg(revenue_cents(), units)
    )
    first_month, last_month = sales.agg(F.min("month"), F.max("month")).first()
    # Copy each month's totals into the next month to compare them without a join or a window.
    month_over_month = (
        sales.join(products.select("product_id", "category"), "product_id")
        .withColumn("months_back", F.explode(F.lit([0, 1])))
        .groupBy(
            "product_id",
            "category",
            F.add_months("month", "months_back").alias("month"),
        )
        .agg(
            *[
                sum_where(name, ~is_previous_month).alias(name)
                for name in ("cents", "units")
            ],
            *[
                sum_where(name, is_previous_month).alias(f"old_{name}")
                for name in ("cents", "units")
            ],
        )
    )
    current_cents = F.col("cents")
    previous_cents = F.col("old_cents")
    volume_effect = F.coalesce(
        (F.col("units") - F.col("old_units"))
        * cents_per_unit("old_cents", "old_units"),
        F.lit(0),
    )
    amounts = {
        "previous_revenue": previous_cents,
        "new_products": F.when(previous_cents.isNull(), current_cents).otherwise(0),
        "lost_products": F.when(current_cents.isNull(), -previous_cents).otherwise(0),
        "volume_effect": volume_effect,
        "price_effect": F.coalesce(
            current_cents - previous_cents - volume_effect, F.lit(0)
        ),
        "revenue": current_cents,
    }
    totals = [
        from_cents(F.coalesce(F.sum(amount), F.lit(0))).alias(name)
        for name, amount in amounts.items()
    ]
    observed = month_over_month.filter(
        (F.col("month") > F.lit(first_month)) & (F.col("month") <= F.lit(last_month))
    )
    return observed.groupBy("category", "month").agg(*totals)


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative revenue share and ABC class."""
    product_revenue = (
        orders.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(revenue_cents(), F.lit(1).alias("products"))
        .filter(F.col("cents") > 0)
    )
    ranked = add_running_sums(
        product_revenue, [F.desc("cents"), "product_id"], ["cents", "products"]
    )
    preceding_cents, total_cents = (
        F.col(name).cast("decimal(19)") for name in ("cents_before", "cents_total")
    )
    classes = [
        F.when(preceding_cents * 100 < total_cents * limit, name)
        for name, limit in ABC_LIMITS
    ]
    return ranked.select(
        "product_id",
        cents_as_revenue(),
        (F.col("products_before") + 1).alias("sales_rank"),
        ((F.col("cents_before") + F.col("cents")) / F.col("cents_total")).alias(
            "cumulative_share"
        ),
        F.coalesce(*classes, F.lit(LAST_ABC_CLASS)).alias("abc_class"),
    )


def compute_unit_prices(orders: DataFrame) -> DataFrame:
    """Return ``(order_id, product_id, unit_cents)`` for orders with a positive quantity and amount."""
    return orders.filter(
        (F.col("total_quantity") > 0) & (F.col("total_amount") > 0)
    ).select(
        "order_id",
        "product_id",
        cents_per_unit(cents_sql(), "total_quantity").alias("unit_cents"),
    )


def price_outliers(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Find orders whose unit price is more than ``factor`` times above or below the product's exact median."""
    prices = compute_unit_prices(orders).filter(F.col("product_id").isNotNull())
    medians = lower_median(prices, ["product_id"], "unit_cents")
    price = F.col("unit_cents")
    median = F.col("median")
    is_outlier = (price > factor * median) | (factor * price < median)
    return skew_join(prices, medians, ["product_id"], condition=is_outlier).select(
        "order_id",
        "product_id",
        from_cents(price).alias("unit_price"),
        from_cents(median).alias("median_price"),
    )
