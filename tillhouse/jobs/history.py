"""Jobs that run historical and point-in-time queries on change feeds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import NEW_YEAR
from tillhouse.operators import changes
from tillhouse.plans.reports.products import category_revenue_as_ordered
from tillhouse.schemas import CUSTOMER, PRODUCT
from tillhouse.sources.datasets import read_table, read_tables


def read_changes_since(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 12, 1, 4, 17, 28, tzinfo=UTC),
) -> DataFrame:
    """Return the latest upsert per key in the customer change feed since ``start``."""
    latest_df = changes.get_latest_upserts_with_counts(
        read_table(spark, data_dir, "customer_feed"), CUSTOMER.key, start
    )
    return latest_df.select(
        CUSTOMER.key,
        *CUSTOMER.attributes,
        "updated_at",
        "commit_version",
        "versions_read",
    )


def customer_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension with validity intervals from the customer change feed."""
    return changes.build_scd2_history(
        read_table(spark, data_dir, "customer_feed"), CUSTOMER.key, CUSTOMER.attributes
    )


def products_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    time: datetime = datetime(2024, 10, 15, tzinfo=UTC),
) -> DataFrame:
    """Rebuild a snapshot of the product table as of ``time`` from its change feed."""
    products = changes.get_snapshot_as_of(
        read_table(spark, data_dir, "product_feed"), PRODUCT.key, time
    )
    return products.select(*PRODUCT.audited_schema.fieldNames(), "commit_version")


def product_net_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 10, 1, tzinfo=UTC),
    end: datetime = NEW_YEAR,
) -> DataFrame:
    """List products inserted, deleted or updated between ``start`` and ``end``, with old and new values."""
    feed = read_table(spark, data_dir, "product_feed")
    return changes.compute_net_changes(
        feed, PRODUCT.key, PRODUCT.attributes, start, end
    )


def revenue_by_category_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by each product's category as of the order time."""
    return category_revenue_as_ordered(
        *read_tables(spark, data_dir, "shop_orders", "product_feed")
    )
