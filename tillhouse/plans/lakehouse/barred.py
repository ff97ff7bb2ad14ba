"""Suppression lists that prevent resent files from restoring erased customers or withdrawn deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.schemas import CUSTOMER, LANDING_TIME, STRING, TIMESTAMP, columns
from tillhouse.sources import files
from tillhouse.sources.parquet import read_tree
from tillhouse.tables.rewrites import MARKED, nullify_marked_rows

ERASED_CUSTOMER = columns(customer_digest=STRING, erased_before=TIMESTAMP)
SALT_COLUMNS = ("order_id", "order_datetime")


def customer_digest() -> Column:
    """Return a SHA-256 digest of the four customer columns that distinguishes nulls from empty strings."""
    binary_cols = [
        F.col(name).cast("string").cast("binary").alias(name)
        for name in CUSTOMER.attributes
    ]
    return F.sha2(
        F.to_json(F.struct(*binary_cols), {"ignoreNullFields": "false"}), 256
    ).alias("customer_digest")


def activity_time() -> Column:
    """Return the transaction's order timestamp, falling back to its landing timestamp."""
    return F.coalesce("order_datetime", "landed_at")


def read_erased_customers(lake: Lakehouse) -> DataFrame:
    """Read the digests and cutoff timestamps of all erased customers."""
    return read_tree(lake.spark, lake.erased_folder, ERASED_CUSTOMER)


def mark_erased(transactions: DataFrame, erasures: DataFrame) -> DataFrame:
    """Flag transactions that predate their customer's erasure cutoff. Later ones are treated as new activity."""
    cutoffs = erasures.groupBy("customer_digest").agg(
        F.max("erased_before").alias("erased_before")
    )
    joined = skew_join(
        transactions.select("*", customer_digest()),
        cutoffs,
        ["customer_digest"],
        "left",
        salt_on=SALT_COLUMNS,
    )
    return joined.withColumn(MARKED, activity_time() < F.col("erased_before")).drop(
        *cutoffs.columns
    )


def screen(lake: Lakehouse, arrivals: DataFrame) -> DataFrame:
    """Drop withdrawn deliveries from ``arrivals`` and null out the attributes of erased customers."""
    if files.exists(lake.spark, lake.withdrawn_folder):
        withdrawn = read_tree(lake.spark, lake.withdrawn_folder, LANDING_TIME)
        arrivals = skew_join(
            arrivals, withdrawn, ["landed_at"], "left_anti", salt_on=SALT_COLUMNS
        )
    if files.exists(lake.spark, lake.erased_folder):
        arrivals = nullify_marked_rows(
            mark_erased(arrivals, read_erased_customers(lake)), CUSTOMER.attributes
        ).drop(MARKED)
    return arrivals
