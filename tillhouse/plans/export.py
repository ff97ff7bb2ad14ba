"""Denormalize the shop's orders into wide transaction records for file export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.joins import skew_join_all
from tillhouse.schemas import TRANSACTION


def denormalize_orders(
    orders: DataFrame, products: DataFrame, locations: DataFrame, customers: DataFrame
) -> DataFrame:
    """Replace each foreign key with its dimension attributes, dropping orders with a null or unmatched key."""
    lookups = [
        (products, ["product_id"]),
        (customers, ["customer_id"]),
        (locations, ["location_id"]),
    ]
    return skew_join_all(orders, lookups, salt_on=["order_id"]).select(
        TRANSACTION.fieldNames()
    )


def get_export_path(base_path: str, start_date: date) -> str:
    """Return the output directory for the export period beginning on ``start_date``."""
    return f"{base_path}/{start_date.isoformat()}_transactions.csv"
