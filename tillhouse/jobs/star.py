"""Jobs that build individual star schema tables: key maps, silver tables, the fact table and dimensions.

Given a dedicated ``root``, a job persists its tables there and later runs resume from them.
Otherwise it starts from empty tables in a scratch directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import MICROSECOND, utc_date
from tillhouse.jobs.defaults import NEW_YEAR, REPORTING_YEAR, SEPTEMBER
from tillhouse.operators.changes import get_latest_upserts
from tillhouse.operators.keys import get_max_key
from tillhouse.plans.lakehouse import (
    Lakehouse,
    bronze,
    catch_up,
    dimensions,
    fact,
    silver,
)
from tillhouse.schemas import (
    CUSTOMER,
    ENTITIES,
    FACT_ORDER,
    GEO,
    MEASURES,
    PRODUCT,
    TRANSACTION,
    Entity,
)
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.replay import split_at
from tillhouse.sources.scratch import materialize, make_scratch_folder
from tillhouse.tables import KeyedTable


def _rebuild_extract(
    spark: SparkSession, data_dir: str, root: str | None, entity: Entity
) -> DataFrame:
    with Lakehouse.at(spark, root) as lake:
        table = lake.extracts[entity.name]
        bronze.write_extract(
            table,
            bronze.extract_entity(
                read_table(spark, data_dir, "transactions_raw"), entity
            ),
        )
    return table.read()


def extract_customers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the bronze table of distinct customers, each with a surrogate key."""
    return _rebuild_extract(spark, data_dir, root, CUSTOMER)


def extract_products(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the bronze table of distinct products, each with a surrogate key."""
    return _rebuild_extract(spark, data_dir, root, PRODUCT)


def extract_geo(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the bronze table of distinct locations, each with a surrogate key."""
    return _rebuild_extract(spark, data_dir, root, GEO)


def extend_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new customers to the shop's key map, preserving existing surrogate keys."""
    customers, transactions = read_tables(
        spark, data_dir, "shop_customers", "transactions_raw"
    )
    key_map = KeyedTable(
        spark,
        make_scratch_folder(spark, "customer-keys"),
        CUSTOMER.keyed_schema,
        [CUSTOMER.key],
    )
    key_map.replace(customers.withColumnRenamed("customer_id", CUSTOMER.key))
    max_existing_key = get_max_key(key_map.read(), CUSTOMER.key)
    bronze.extend_key_map(key_map, transactions, CUSTOMER)
    key = F.col(CUSTOMER.key)
    return key_map.read().select(
        key,
        F.when(key <= max_existing_key, key).alias("previous_key"),
        *CUSTOMER.attributes,
    )


def products_by_code_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by product code, keeping the attributes from the latest order."""
    return bronze.latest_product_per_code(
        read_table(spark, data_dir, "transactions_raw")
    )


def merge_silver_customers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert every customer extract into the silver table, recording audit timestamps and a change feed."""
    with Lakehouse.at(spark, root) as lake:
        table = lake.silver_customers.create()
        silver.upsert_archived_extracts(
            table, read_table(spark, data_dir, "customer_extracts")
        )
    return table.read()


def merge_silver_products(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert every product extract into the silver table, recording audit timestamps and a change feed."""
    with Lakehouse.at(spark, root) as lake:
        table = lake.silver_products.create()
        silver.upsert_archived_extracts(
            table, read_table(spark, data_dir, "product_extracts")
        )
    return table.read()


def merge_dim_geo(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert every location extract directly into the gold geography dimension, recording audit timestamps."""
    with Lakehouse.at(spark, root) as lake:
        table = lake.dim_geo.create()
        silver.upsert_archived_extracts(
            table, read_table(spark, data_dir, "geo_extracts"), record_feed=False
        )
    return table.read()


def emit_customer_change_feed(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert every customer extract and return the change feed of inserts and update pre- and post-images."""
    with Lakehouse.at(spark, root) as lake:
        table = lake.silver_customers.create()
        silver.upsert_archived_extracts(
            table, read_table(spark, data_dir, "customer_extracts")
        )
    return table.feed()


def emit_product_real_changes(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert every product extract, skipping unchanged rows, and return the change feed."""
    with Lakehouse.at(spark, root) as lake:
        table = lake.silver_products.create()
        silver.upsert_archived_extracts(
            table, read_table(spark, data_dir, "product_extracts"), only_changed=True
        )
    return table.feed()


def load_fact_order(
    spark: SparkSession, data_dir: str, *, root: str | None = None, load_id: int = 1
) -> DataFrame:
    """Resolve keys, append transactions to the date-partitioned fact table, and return it with entity labels.

    Each new input needs the next ``load_id``. Retries are idempotent; reusing an ID for different input is rejected.
    """
    transactions = read_table(spark, data_dir, "transactions_raw").select(
        TRANSACTION.fieldNames()
    )
    with Lakehouse.at(spark, root) as lake:
        lake.rewrites.finish()
        fact_table = lake.fact_order.create()
        fact_table.finish_loads()
        is_retry = fact_table.has_load(load_id)

        def prepare_key_map(entity: Entity) -> DataFrame:
            key_map = lake.extracts[entity.name]
            if not is_retry:
                bronze.write_extract(
                    key_map, bronze.extract_entity(transactions, entity, key_map)
                )
            return bronze.read_extract(key_map)

        key_maps = bronze.for_each_entity(spark, prepare_key_map)
        if is_retry:
            fact.validate_retry(fact_table, transactions, load_id)
        else:
            fact.append_orders(
                fact_table, fact.resolve_keys(transactions, key_maps), load_id
            )
    return fact.add_entity_labels(
        fact_table.scan().select(FACT_ORDER.fieldNames()), key_maps
    )


def fact_order_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with source lineage, using null-safe joins so every transaction resolves all three keys."""
    transactions = read_table(spark, data_dir, "transactions_raw").drop("landed_at")
    key_maps = bronze.build_temporary_extracts(transactions)
    facts = fact.resolve_keys(transactions, key_maps, null_safe=True).select(
        "source_file",
        F.col("order_id").alias("source_order_id"),
        "order_date",
        *[entity.key for entity in ENTITIES],
        *MEASURES.fieldNames(),
    )
    return fact.add_entity_labels(materialize(facts), key_maps, null_safe=True)


def refresh_dim_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cutoff: datetime = NEW_YEAR,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Refresh the customer dimension from the change feed, computing ages as of ``year``.

    Uses the change feed of the silver table under ``root`` if it exists, falling back to ``customer_feed``.
    In the fallback case, an empty dimension is first backfilled with the changes before ``cutoff``.
    """
    with Lakehouse.at(spark, root) as lake:
        dimension, feed = lake.dim_customers.create(), lake.silver_customers
        if not feed.version:
            feed = read_table(spark, data_dir, "customer_feed")
            if not dimension.version:
                backfill_feed, _ = split_at(feed, "commit_timestamp", cutoff)
                dimensions.refresh_customers(
                    dimension, backfill_feed, (cutoff - MICROSECOND).year
                )
        dimensions.refresh_customers(dimension, feed, year)
    return dimension.read()


def refresh_dim_products(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cutoff: datetime = NEW_YEAR,
) -> DataFrame:
    """Refresh the product dimension from the change feed, deriving prices from shop orders.

    Uses the change feed of the silver table under ``root`` if it exists, falling back to ``product_feed``.
    In the fallback case, an empty dimension is first backfilled with the changes before ``cutoff``.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    with Lakehouse.at(spark, root) as lake:
        dimension, feed = lake.dim_products.create(), lake.silver_products
        if not feed.version:
            feed = read_table(spark, data_dir, "product_feed")
            if not dimension.version:
                backfill_feed, _ = split_at(feed, "commit_timestamp", cutoff)
                backfill_orders, _ = split_at(orders, "order_datetime", cutoff)
                dimensions.refresh_products(dimension, backfill_feed, backfill_orders)
        dimensions.refresh_products(dimension, feed, orders)
    return dimension.read()


def catch_up_gold_dimensions(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    first_cutoff: datetime = SEPTEMBER,
    second_cutoff: datetime = NEW_YEAR,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Incrementally refresh both gold dimensions from the silver change feeds and return the refresh log.

    A new dimension is refreshed after silver is loaded up to each cutoff, and again after all extracts are loaded.
    A dimension that already exists under ``root`` is refreshed once.
    """
    sales = materialize(
        dimensions.product_sales(read_table(spark, data_dir, "shop_orders"))
    )

    def get_extract_batches(
        table_name: str, dimension: KeyedTable
    ) -> list[tuple[DataFrame, int]]:
        extracts = read_table(spark, data_dir, table_name)
        cutoffs = [] if dimension.version else [first_cutoff, second_cutoff]
        backfills = [
            (split_at(extracts, "extracted_at", cutoff)[0], (cutoff - MICROSECOND).year)
            for cutoff in cutoffs
        ]
        return [*backfills, (extracts, year)]

    def load_customers() -> None:
        for extracts, run_year in get_extract_batches(
            "customer_extracts", lake.dim_customers
        ):
            silver.upsert_archived_extracts(lake.silver_customers.create(), extracts)
            catch_up.catch_up_customers(lake.reopened(), run_year)

    def load_products() -> None:
        for extracts, _ in get_extract_batches("product_extracts", lake.dim_products):
            silver.upsert_archived_extracts(lake.silver_products.create(), extracts)
            catch_up.catch_up_products(lake.reopened(), sales)

    with Lakehouse.at(spark, root) as lake:
        run_concurrently(spark, [load_customers, load_products])
    return catch_up.read_refresh_log(lake)


def refresh_customer_ages(
    spark: SparkSession, data_dir: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Recompute ages as of ``year`` and report age group changes since each customer's last update."""
    latest_upserts = get_latest_upserts(
        read_table(spark, data_dir, "customer_feed"), CUSTOMER.key
    )
    with Lakehouse.temporary(spark) as lake:
        dimension = lake.dim_customers.create()
        dimension.replace(
            dimensions.customer_rows(
                latest_upserts, F.year(utc_date("commit_timestamp"))
            )
        )
        before = dimension.read()
        dimensions.refresh_ages(dimension, year)
    return dimensions.compare_ages(before, dimension.read())


def refresh_all_product_costs(
    spark: SparkSession, data_dir: str, *, priced_at: datetime = NEW_YEAR
) -> DataFrame:
    """Recompute each product's average price and report which prices computed as of ``priced_at`` are stale."""
    return dimensions.compare_prices(
        *read_tables(spark, data_dir, "shop_products", "shop_orders"), priced_at
    )
