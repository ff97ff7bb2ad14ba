"""Bronze layer: extract distinct customers, products and locations from transactions and assign surrogate keys.

A dimension member is a distinct combination of an entity's attributes. Comparison is null-safe, and null is not
equal to the empty string.

Extract files also store the transaction count of each member. The count is not part of the table schema, but it
lets the fact load detect skewed keys without rescanning the transactions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.keys import (
    MENTIONS,
    assign_surrogate_keys,
    assign_new_member_keys,
)
from tillhouse.schemas import BIGINT, ENTITIES, Entity, columns, concat_schemas
from tillhouse.sources.scratch import materialize
from tillhouse.tables import KeyedTable


def extract_entity(
    transactions: DataFrame, entity: Entity, key_map: KeyedTable | None = None
) -> DataFrame:
    """Return the members of ``transactions`` and ``key_map`` with ``mentions`` counts, preserving existing keys."""
    attributes_df = transactions.select(entity.attributes)
    if key_map and key_map.version:
        return assign_surrogate_keys(
            attributes_df, entity.key, key_map.read(), key_map.reserved_keys()
        )
    return assign_surrogate_keys(attributes_df, entity.key)


def for_each_entity(
    spark: SparkSession, func: Callable[[Entity], DataFrame]
) -> dict[str, DataFrame]:
    """Run ``func`` concurrently for each entity and return the results keyed by entity name."""
    results = run_concurrently(spark, [partial(func, entity) for entity in ENTITIES])
    return {entity.name: result for entity, result in zip(ENTITIES, results)}


def build_temporary_extracts(transactions: DataFrame) -> dict[str, DataFrame]:
    """Materialize ``extract_entity`` for every entity. Keys are stable for the lifetime of the application."""
    return for_each_entity(
        transactions.sparkSession,
        lambda entity: materialize(extract_entity(transactions, entity)),
    )


def write_extract(
    table: KeyedTable, members: DataFrame, version: int | None = None
) -> None:
    """Overwrite ``table`` with the output of ``extract_entity`` in a single write."""
    _with_mentions(table).replace(members, version)
    table.create()


def read_extract(table: KeyedTable) -> DataFrame:
    """Read the members last written by ``write_extract``, including their ``mentions`` counts."""
    return _with_mentions(table).read()


def _with_mentions(table: KeyedTable) -> KeyedTable:
    return replace(
        table,
        schema=concat_schemas(table.schema, columns(**{MENTIONS: BIGINT})),
        name=None,
    )


def extend_key_map(
    key_map: KeyedTable, transactions: DataFrame, entity: Entity
) -> None:
    """Insert new members into a stored key map with consecutive keys. Existing keys are unchanged."""
    key_map.upsert(
        assign_new_member_keys(
            transactions.select(entity.attributes), entity.key, key_map.read()
        )
    )


def latest_product_per_code(transactions: DataFrame) -> DataFrame:
    """Return one product per upper-cased code, with the attributes from its latest ingested order.

    With the code as the only key, a new name, brand or category updates a product instead of adding one.
    ``variant_count`` is the number of distinct attribute combinations seen for the code.
    """
    attribute_cols = ["name", "brand", "category"]
    variants = (
        transactions.filter(F.col("product_code").isNotNull())
        .groupBy(F.upper("product_code").alias("product_code"), *attribute_cols)
        .agg(F.max(F.struct("order_datetime", "landed_at")).alias("last_seen"))
    )
    latest = variants.groupBy("product_code").agg(
        F.max(F.struct("last_seen", *attribute_cols)).alias("latest"),
        F.count("*").alias("variant_count"),
    )
    return latest.select(
        "product_code",
        *[f"latest.{name}" for name in attribute_cols],
        F.col("latest.last_seen.order_datetime").alias("last_ordered_at"),
        "variant_count",
    )
