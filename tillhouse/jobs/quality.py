"""Data quality jobs that validate deliveries, extracts and change feeds, and apply safe repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.quality import deliveries, dimensions, integrity, repairs
from tillhouse.schemas import CUSTOMER, ENTITIES, TRANSACTION
from tillhouse.sources.datasets import SHOP_TABLES, read_table, read_tables


def transaction_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery against the source's value ranges and count violations per rule."""
    return deliveries.count_rule_violations(
        read_table(spark, data_dir, "transactions_raw")
    )


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every transaction column for nulls, cardinality, skew and length."""
    transactions = read_table(spark, data_dir, "transactions_raw")
    return deliveries.profile_columns(transactions.select(TRANSACTION.fieldNames()))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's duplicate, resent and late row counts, and the dates it covers."""
    return deliveries.audit_deliveries(read_table(spark, data_dir, "transactions_raw"))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each delivery restates the revenue of previously reported months."""
    return deliveries.compute_restatements(
        read_table(spark, data_dir, "transactions_raw")
    )


def repair_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected CSV lines that have an unambiguous fix, so they can be reprocessed."""
    return repairs.repair_rejected_lines(read_table(spark, data_dir, "transaction_csv"))


def unresolved_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and revenue with an unresolved product, customer or geography key."""
    return integrity.summarize_unresolved_keys(
        read_table(spark, data_dir, "transactions_raw")
    )


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction attributes when exactly one dimension member matches, so key lookups succeed."""
    return repairs.impute_missing_attributes(
        read_table(spark, data_dir, "transactions_raw")
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching product, location or customer."""
    return integrity.find_orphaned_orders(*read_tables(spark, data_dir, *SHOP_TABLES))


def missing_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, location and customer IDs referenced by orders but missing from the dimension tables."""
    return integrity.find_missing_members(*read_tables(spark, data_dir, *SHOP_TABLES))


def merge_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted, updated, rewritten unchanged and left untouched by each dimension upsert."""
    return dimensions.upsert_counts(
        (entity, read_table(spark, data_dir, f"{entity.name}_extracts"))
        for entity in ENTITIES
    )


def key_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers assigned multiple surrogate keys, whose older facts may now reference another customer."""
    return dimensions.find_members_with_multiple_keys(
        read_table(spark, data_dir, "customer_extracts"), CUSTOMER
    )


def rekey_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer key was reassigned, with the original customer's current key, if any."""
    orders, extracts = read_tables(spark, data_dir, "shop_orders", "customer_extracts")
    keyed_orders = orders.select(
        "order_id", "order_datetime", F.col("customer_id").alias(CUSTOMER.key)
    )
    return dimensions.find_rekeyed_orders(
        keyed_orders, extracts, CUSTOMER, identity=["full_name", "birthdate"]
    )


def restated_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and revenue restated by later upserts to customer attributes."""
    orders, extracts = read_tables(spark, data_dir, "shop_orders", "customer_extracts")
    keyed_orders = orders.select(
        F.col("customer_id").alias(CUSTOMER.key), "order_datetime", "total_amount"
    )
    return dimensions.summarize_restated_orders(keyed_orders, extracts, CUSTOMER)


def change_feed_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or inconsistent records in the customer change feed."""
    return dimensions.find_feed_inconsistencies(
        read_table(spark, data_dir, "customer_feed"), CUSTOMER
    )
