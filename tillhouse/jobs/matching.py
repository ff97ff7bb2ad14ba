"""Entity resolution jobs that find duplicate customers and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.matching import customers, places
from tillhouse.sources.datasets import read_table


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers with similar names and the same birthdate."""
    return customers.find_similar_names(read_table(spark, data_dir, "transactions_raw"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that refer to the same person."""
    return customers.resolve_identities(read_table(spark, data_dir, "transactions_raw"))


def customer_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per person, with total orders and revenue."""
    return customers.build_master_records(
        read_table(spark, data_dir, "transactions_raw")
    )


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared locations that they use repeatedly."""
    return customers.group_by_shared_address(read_table(spark, data_dir, "shop_orders"))


def match_address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge variants of the same address caused by abbreviations, typos, missing fields or delivery notes."""
    return places.merge_address_variants(
        read_table(spark, data_dir, "transactions_raw")
    )
