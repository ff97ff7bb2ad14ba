"""Gold layer: the order fact table, which references products, customers and locations by surrogate key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.logic import any_null, row_hash
from tillhouse.operators.joins import KeySkewProfile, skew_join
from tillhouse.operators.keys import MENTIONS, get_max_key, generate_unique_key
from tillhouse.plans.lakehouse import bronze
from tillhouse.schemas import ENTITIES, MEASURES, Entity
from tillhouse.sources.replay import iter_batches_by_time
from tillhouse.sources.scratch import materialize, release_materialized
from tillhouse.tables import PartitionedTable

AMBIGUOUS_KEY_MAP_ERROR = "a key map has two members that cannot be told apart"

_ID_TO_KEY_COLUMN = {
    "product_id": "product_key",
    "customer_id": "customer_key",
    "location_id": "geo_key",
}


def resolve_keys(
    transactions: DataFrame, key_maps: Mapping[str, DataFrame], null_safe: bool = False
) -> DataFrame:
    """Replace each entity's attributes with its surrogate key and add ``order_date``. All rows are preserved.

    ``key_maps`` maps each entity name to the ``bronze.extract_entity`` output for ``transactions``. Its counts also
    identify skewed keys, so the transactions are scanned only once. A null attribute yields a null key unless
    ``null_safe`` is set.

    If the key maps are too large to broadcast, the transactions are shuffled three times. To reduce shuffle size,
    the twelve attributes are replaced with three 128-bit fingerprints during the scan. Matching remains exact:
    the job fails on a hash collision between two members of a key map.
    """
    fingerprints = {
        name: hash_col
        for entity in ENTITIES
        for name, hash_col in _fingerprint(entity).items()
    }
    attributes = [name for entity in ENTITIES for name in entity.attributes]
    facts = transactions.withColumns(fingerprints).drop(*attributes)
    for entity in ENTITIES:
        members = key_maps[entity.name].withColumns(_fingerprint(entity))
        join_keys = list(_fingerprint(entity))
        key_lookup = members.groupBy(*join_keys).agg(
            _unique_key_or_error(entity, null_safe).alias(entity.key)
        )
        facts = skew_join(
            facts,
            key_lookup,
            join_keys,
            "left",
            spread=KeySkewProfile(members, join_keys, MENTIONS),
        )
    return facts.drop(*fingerprints).withColumn(
        "order_date", utc_date("order_datetime")
    )


def _fingerprint(entity: Entity) -> dict[str, Column]:
    return {
        f"_{entity.name}_hash_{seed}": row_hash(entity.attributes, seed)
        for seed in (1, 2)
    }


def _resolved_key(entity: Entity, null_safe: bool) -> Column:
    return (
        F.col(entity.key)
        if null_safe
        else F.when(~any_null(entity.attributes), F.col(entity.key))
    )


def _unique_key_or_error(entity: Entity, null_safe: bool) -> Column:
    collision_error = F.raise_error(f"{AMBIGUOUS_KEY_MAP_ERROR}: {entity.name}")
    return F.when(F.count("*") == 1, F.min(_resolved_key(entity, null_safe))).otherwise(
        collision_error
    )


def add_entity_labels(
    facts: DataFrame, key_maps: Mapping[str, DataFrame], null_safe: bool = False
) -> DataFrame:
    """Join each entity's label on the keys from ``resolve_keys``. A null key yields a null label."""
    enriched = facts
    for entity in ENTITIES:
        members = key_maps[entity.name]
        join_keys = [entity.key]
        skew = KeySkewProfile(
            members.withColumn(entity.key, _resolved_key(entity, null_safe)),
            join_keys,
            MENTIONS,
        )
        enriched = skew_join(
            enriched,
            members.select(entity.key, entity.label),
            join_keys,
            "left",
            spread=skew,
        )
    return enriched


def orders_to_facts(orders: DataFrame) -> DataFrame:
    """Convert orders that already have entity ids to the fact schema."""
    return orders.withColumnsRenamed(_ID_TO_KEY_COLUMN).withColumn(
        "order_date", utc_date("order_datetime")
    )


def facts_to_orders(facts: DataFrame) -> DataFrame:
    """Rename the fact's key columns to match the source orders schema."""
    return facts.withColumnsRenamed(
        {key: id_column for id_column, key in _ID_TO_KEY_COLUMN.items()}
    )


def cluster_by_date(facts: DataFrame) -> DataFrame:
    """Rebalance and sort facts by date to write few files per partition while splitting skewed dates across tasks."""
    return facts.hint("rebalance", "order_date").sortWithinPartitions("order_date")


def append_orders(fact_table: PartitionedTable, facts: DataFrame, load_id: int) -> None:
    """Append ``facts`` as one load, assigning each row an ``order_id`` greater than those of all earlier loads.

    An existing load is skipped, so retries are idempotent and never duplicate orders.
    """
    fact_table.finish_loads()
    load_ids = fact_table.load_ids()
    if load_id in load_ids:
        return
    if load_ids and load_id < load_ids[-1]:
        raise ValueError(
            f"load {load_id} comes before load {load_ids[-1]}, which is already in the fact"
        )
    order_id = generate_unique_key(get_max_order_id(fact_table))
    fact_table.append(
        cluster_by_date(facts.drop("order_id")).withColumn("order_id", order_id),
        load_id,
    )


def append_deliveries(fact_table: PartitionedTable, transactions: DataFrame) -> None:
    """Backfill an empty fact table with one load per ``landed_at`` value in ``transactions``, oldest first."""
    source_df = transactions.drop("order_id", "source_file")
    facts = materialize(
        resolve_keys(
            source_df, bronze.build_temporary_extracts(source_df)
        ).sortWithinPartitions("landed_at")
    )
    for load_id, (landed_at, batch_df) in enumerate(
        iter_batches_by_time(facts, "landed_at"), start=1
    ):
        append_orders(
            fact_table, batch_df.withColumn("landed_at", F.lit(landed_at)), load_id
        )
    release_materialized(facts)


def get_max_order_id(fact_table: PartitionedTable) -> int:
    """Return the maximum order id ever assigned. Ids increase across loads, so it is in the latest non-empty load."""
    sealed_load_id, sealed_max_id = fact_table.sealed()
    unsealed_loads = [
        load_id
        for load_id in reversed(fact_table.load_ids())
        if load_id > sealed_load_id
    ]
    return next(
        filter(
            None,
            (
                get_max_key(fact_table.read_load(load_id), "order_id")
                for load_id in unsealed_loads
            ),
        ),
        sealed_max_id,
    )


def seal_loads(fact_table: PartitionedTable) -> None:
    """Record the maximum order id before the table's files are rewritten, so later loads never reuse an id."""
    fact_table.seal(get_max_order_id(fact_table))


def validate_retry(
    fact_table: PartitionedTable, transactions: DataFrame, load_id: int
) -> None:
    """Raise ``ValueError`` if ``transactions`` differs from the stored load in row count or checksum."""
    checksum = F.count("*"), F.sum(
        row_hash(["order_datetime", *MEASURES.fieldNames()]).cast("decimal(20)")
    )
    if (
        fact_table.read_load(load_id).agg(*checksum).first()
        != transactions.agg(*checksum).first()
    ):
        raise ValueError(
            f"load {load_id} holds other transactions; the next free load is {fact_table.load_ids()[-1] + 1}"
        )
