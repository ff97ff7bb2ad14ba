"""Gold layer: customer and product dimensions, refreshed incrementally from change feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_per_unit, from_cents
from tillhouse.functions.orders import sum_columns
from tillhouse.functions.people import age_group, age_in_year, get_name_part
from tillhouse.operators.changes import get_high_watermark, get_latest_upserts
from tillhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.tables import KeyedTable


def with_age(customers: DataFrame, year: Column | int) -> DataFrame:
    """Set ``age`` and ``age_group`` as of the given calendar year."""
    return customers.withColumns(
        {"age": age_in_year(year), "age_group": age_group(age_in_year(year))}
    )


def customer_rows(customers: DataFrame, year: Column | int) -> DataFrame:
    """Transform silver customers into dimension rows, deriving first name, last name and age as of ``year``.

    ``updated_at`` is preserved because it serves as the change feed watermark.
    """
    derived_cols = {
        "customer_id": F.col("customer_key"),
        "first_name": get_name_part("full_name", 0),
        "last_name": get_name_part("full_name", 1),
    }
    return (
        with_age(customers, year)
        .withColumns(derived_cols)
        .select(DIM_CUSTOMERS.fieldNames())
    )


def get_refresh_watermark(dimension: KeyedTable) -> datetime | None:
    """Return the watermark for the next refresh: the dimension's maximum ``updated_at``, or None if it is empty."""
    return get_high_watermark(dimension.read()) if dimension.version else None


def _get_pending_upserts(
    dimension: KeyedTable, feed: DataFrame | KeyedTable, key: str
) -> DataFrame:
    """Return the latest upsert per key at or after the watermark, from change rows or a table's change feed."""
    watermark = get_refresh_watermark(dimension)
    return get_latest_upserts(
        feed.feed(since=watermark) if isinstance(feed, KeyedTable) else feed,
        key,
        watermark,
    )


def refresh_customers(
    dimension: KeyedTable, feed: DataFrame | KeyedTable, year: int
) -> None:
    """Upsert the customers that have changed since the dimension's ``updated_at`` watermark."""
    dimension.upsert(
        customer_rows(_get_pending_upserts(dimension, feed, "customer_key"), year)
    )


def recompute_stale_ages(customers: DataFrame, year: int) -> DataFrame:
    """Return the dimension rows with a stale age, recomputed as of ``year``."""
    return with_age(customers.filter(F.col("age") != age_in_year(year)), year)


def refresh_ages(dimension: KeyedTable, year: int) -> None:
    """Update the ages of customers with no changes in ``year``, preserving their ``updated_at``."""
    dimension.upsert(recompute_stale_ages(dimension.read(), year))


def compare_ages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each customer's age and age group between two versions of the dimension."""
    old_ages = before.select(
        "customer_id",
        F.col("age").alias("old_age"),
        F.col("age_group").alias("old_age_group"),
    )
    return old_ages.join(after, "customer_id").select(
        "customer_id",
        "old_age",
        "age",
        "old_age_group",
        "age_group",
        (F.col("old_age_group") != F.col("age_group")).alias("group_changed"),
    )


def product_sales(orders: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Sum the ``cents`` and ``units`` sold per ``product_id``. Each sum ignores nulls independently."""
    return (
        orders.filter(F.col(product_col).isNotNull())
        .groupBy(F.col(product_col).alias("product_id"))
        .agg(F.sum(cents()).alias("cents"), F.sum("total_quantity").alias("units"))
    )


def add_product_sales(totals: KeyedTable, facts: DataFrame, version: int) -> None:
    """Add one load's facts to the stored sales per product, so pricing never needs a full fact table scan."""
    totals.accumulate(
        product_sales(facts, "product_key"), sum_columns("cents", "units"), version
    )


def average_price(cents_col: str = "cents", units_col: str = "units") -> Column:
    """Return the average unit price, or null if there are no sales or the units sum to 0."""
    return from_cents(cents_per_unit(cents_col, units_col)).cast("float")


def product_rows(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Transform silver products into dimension rows with an upper-cased code and the average price from ``sales``."""
    return (
        products.withColumnRenamed("product_key", "product_id")
        .join(sales, "product_id", "left")
        .withColumns(
            {"product_code": F.upper("product_code"), "product_cost": average_price()}
        )
        .select(DIM_PRODUCTS.fieldNames())
    )


def refresh_products(
    dimension: KeyedTable, feed: DataFrame | KeyedTable, orders: DataFrame
) -> None:
    """Reprice and upsert the products that have changed since the dimension's ``updated_at`` watermark."""
    dimension.upsert(
        product_rows(
            _get_pending_upserts(dimension, feed, "product_key"), product_sales(orders)
        )
    )


def compare_prices(
    products: DataFrame, orders: DataFrame, priced_at: datetime
) -> DataFrame:
    """Compare each product's current average price with its price as of ``priced_at``, in one pass over the orders."""
    is_before_cutoff = F.col("order_datetime") < F.lit(priced_at)
    sales = orders.groupBy("product_id").agg(
        F.sum(cents()).alias("cents"),
        F.sum("total_quantity").alias("units"),
        F.sum(F.when(is_before_cutoff, cents())).alias("old_cents"),
        F.sum(F.when(is_before_cutoff, F.col("total_quantity"))).alias("old_units"),
    )
    prices = products.join(sales, "product_id", "left").select(
        "product_id",
        average_price("old_cents", "old_units").alias("old_cost"),
        average_price().alias("product_cost"),
    )
    return prices.withColumn(
        "is_stale", ~F.col("old_cost").eqNullSafe(F.col("product_cost"))
    )
