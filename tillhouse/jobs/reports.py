"""Jobs that build reports from shop orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.defaults import REPORTING_YEAR
from tillhouse.plans.lakehouse import Lakehouse, control, dimensions, fact, views
from tillhouse.plans.reports import checkouts, customers, products, sales
from tillhouse.schemas import FACT_ORDER
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.scratch import make_scratch_folder
from tillhouse.tables import PartitionedTable


def _read_orders_and_locations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "shop_orders", "shop_locations")


def _read_fact_and_geo(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read shop orders and locations, with columns renamed to match the gold tables."""
    orders, locations = _read_orders_and_locations(spark, data_dir)
    return fact.orders_to_facts(orders), locations.withColumnRenamed(
        "location_id", "geo_key"
    )


def _make_temp_fact_table(spark: SparkSession) -> PartitionedTable:
    return PartitionedTable(
        spark, make_scratch_folder(spark, "fact"), FACT_ORDER, "order_date"
    )


def customer_demographic_report(
    spark: SparkSession, data_dir: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Create a view of customers, orders, revenue and share of country revenue by country, age group and gender."""
    customers_with_age = dimensions.with_age(
        read_table(spark, data_dir, "shop_customers"), year
    )
    report = views.demographic_report(
        *_read_fact_and_geo(spark, data_dir), customers_with_age
    )
    report.createOrReplaceTempView("view_customer_demographic")
    return spark.table("view_customer_demographic")


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of orders, new customers, revenue and month-over-month growth by country and month."""
    report = views.monthly_report(*_read_fact_and_geo(spark, data_dir))
    report.createOrReplaceTempView("view_monthly_sales_summary")
    return spark.table("view_monthly_sales_summary")


def country_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct customers, orders and sales by country."""
    return sales.country_totals(*_read_orders_and_locations(spark, data_dir))


def calendar_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's revenue with the previous calendar month, zero-filling months with no orders."""
    return sales.month_on_month(*_read_orders_and_locations(spark, data_dir))


def date_range_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 11, 15),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Write orders partitioned by date, then aggregate a date range by country using partition pruning."""
    facts, locations = _read_fact_and_geo(spark, data_dir)
    fact_table = _make_temp_fact_table(spark)
    fact_table.append(fact.cluster_by_date(facts), load_id=1)
    return sales.sales_between(fact_table.read(), locations, first_day, last_day)


def fact_partition_sizes(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count loads, files, bytes and orders per date partition to detect small files from late-arriving orders.

    Uses the fact table at ``root`` if set; otherwise loads the transactions one delivery at a time.
    """
    if root:
        return control.partition_sizes(Lakehouse(spark, root).fact_order)
    fact_table = _make_temp_fact_table(spark)
    fact.append_deliveries(fact_table, read_table(spark, data_dir, "transactions_raw"))
    return control.partition_sizes(fact_table)


def geo_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, distinct customers and revenue by city, state and country, with a grand total."""
    return sales.geo_rollup(*_read_orders_and_locations(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per country with trailing seven-day and month-to-date totals."""
    return sales.daily_trend(*_read_orders_and_locations(spark, data_dir))


def top_products_by_country(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the best-selling products by country and month."""
    return products.best_sellers(
        *read_tables(spark, data_dir, "shop_orders", "shop_products", "shop_locations"),
        top,
    )


def brand_share_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's share of its category's revenue."""
    return products.brand_shares(
        *read_tables(spark, data_dir, "shop_orders", "shop_products")
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into new-product, lost-product, volume and price effects."""
    return products.revenue_bridge(
        *read_tables(spark, data_dir, "shop_orders", "shop_products")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.abc_classes(read_table(spark, data_dir, "shop_orders"))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is far from the product's median and would skew its average."""
    return products.price_outliers(read_table(spark, data_dir, "shop_orders"))


def new_customers_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's monthly customers into new and returning, based on their first purchase month."""
    return customers.new_and_returning(*_read_orders_and_locations(spark, data_dir))


def first_of_month_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers counted as new by the monthly summary, with their number of active months."""
    return customers.find_first_of_month_customers(
        read_table(spark, data_dir, "shop_orders")
    )


def demographic_category_cube(
    spark: SparkSession, data_dir: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Build a sales cube over category, age group and gender, including all subtotals."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "shop_products", "shop_customers"
    )
    return customers.demographic_cube(*tables, year)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohorts(read_table(spark, data_dir, "shop_orders"))


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, reactivated and lapsed customers."""
    return customers.lifecycle(read_table(spark, data_dir, "shop_orders"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_table(spark, data_dir, "shop_orders"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active customers per country and day over a rolling 30-day window."""
    return customers.active_customers(*_read_orders_and_locations(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same checkout and compute their lift."""
    return checkouts.product_pairs(read_table(spark, data_dir, "shop_orders"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return checkouts.product_centrality(read_table(spark, data_dir, "shop_orders"))


def frequent_category_sets(
    spark: SparkSession, data_dir: str, *, min_percent: int = 5
) -> DataFrame:
    """Find frequent itemsets of the categories that customers buy from."""
    return checkouts.find_frequent_category_sets(
        *read_tables(spark, data_dir, "shop_orders", "shop_products"), min_percent
    )
