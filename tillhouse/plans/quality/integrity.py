"""Referential integrity checks between orders and the product, customer and location dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_null
from tillhouse.functions.orders import order_count, order_month, revenue
from tillhouse.operators.joins import skew_join_all
from tillhouse.schemas import ENTITIES


def summarize_unresolved_keys(transactions: DataFrame) -> DataFrame:
    """Summarize monthly orders and revenue by which dimension keys are unresolved because of null attributes."""
    flags = [
        any_null(entity.attributes).alias(f"no_{entity.name}") for entity in ENTITIES
    ]
    return transactions.groupBy(order_month(), *flags).agg(order_count(), revenue())


def find_orphaned_orders(
    orders: DataFrame, products: DataFrame, locations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find orders with a foreign key that is ``missing`` (null) or ``unknown`` (not in its dimension table)."""
    dimensions = {"product": products, "location": locations, "customer": customers}
    lookups = [
        (table.select(f"{name}_id", F.lit(True).alias(f"{name}_found")), [f"{name}_id"])
        for name, table in dimensions.items()
    ]

    def get_key_status(name: str) -> Column:
        unmatched_status = F.when(F.col(f"{name}_id").isNull(), "missing").otherwise(
            "unknown"
        )
        return (
            F.when(F.col(f"{name}_found"), "ok")
            .otherwise(unmatched_status)
            .alias(f"{name}_status")
        )

    joined = skew_join_all(orders, lookups, "left", salt_on=["order_id"])
    orphaned = joined.filter(any_null(f"{name}_found" for name in dimensions))
    return orphaned.select("order_id", *map(get_key_status, dimensions), "total_amount")


def find_missing_members(
    orders: DataFrame, products: DataFrame, locations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find referenced ids missing from their dimension, with the affected order totals, to request from the source."""

    def find_unmatched_ids(name: str, table: DataFrame) -> DataFrame:
        referenced = (
            orders.filter(F.col(f"{name}_id").isNotNull())
            .groupBy(f"{name}_id")
            .agg(
                F.min("order_datetime").alias("first_order_at"),
                order_count(),
                revenue(),
            )
        )
        unmatched = referenced.join(table, f"{name}_id", "left_anti").withColumnRenamed(
            f"{name}_id", "member_id"
        )
        return unmatched.select(F.lit(name).alias("dimension"), "*")

    dimensions = {"product": products, "location": locations, "customer": customers}
    return reduce(
        DataFrame.union,
        (find_unmatched_ids(name, table) for name, table in dimensions.items()),
    )
