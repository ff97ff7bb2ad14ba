"""Data quality checks for dimension extracts and change feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.orders import (
    cents_as_revenue,
    order_count,
    order_month,
    revenue_cents,
    sum_columns,
)
from tillhouse.operators.changes import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    is_change_type,
    join_as_of,
)
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import Entity
from tillhouse.sources.scratch import materialize


def upsert_effects(extracts: DataFrame, entity: Entity) -> DataFrame:
    """Count the keys that upserting each extract would insert, change or rewrite with identical values."""
    current_row = F.struct(*entity.attributes)
    previous_row = F.lag(current_row).over(
        Window.partitionBy(entity.key).orderBy("extracted_at")
    )
    return (
        extracts.distinct()
        .withColumn("stored", previous_row)
        .groupBy(F.lit(entity.name).alias("dimension"), "extracted_at")
        .agg(
            F.count_if(F.col("stored").isNull()).alias("inserted"),
            F.count_if(F.col("stored") != current_row).alias("changed"),
            F.count_if(F.col("stored") == current_row).alias("unchanged"),
        )
    )


def upsert_counts(extracts: Iterable[tuple[Entity, DataFrame]]) -> DataFrame:
    """Union the ``upsert_effects`` of several dimensions, adding untouched key and total row counts after each run."""
    effects = reduce(
        DataFrame.union, (upsert_effects(df, entity) for entity, df in extracts)
    )
    total_rows = F.sum("inserted").over(
        Window.partitionBy("dimension").orderBy("extracted_at")
    )
    upserted_rows = F.col("inserted") + F.col("changed") + F.col("unchanged")
    return effects.withColumns(
        {"kept": total_rows - upserted_rows, "total_rows": total_rows}
    )


def find_members_with_multiple_keys(extracts: DataFrame, entity: Entity) -> DataFrame:
    """Find members that have had multiple keys, with their first and last key. Ties go to the smallest key."""
    extracted_micros = F.unix_micros("extracted_at")
    key_history = extracts.groupBy(*entity.attributes, entity.key).agg(
        F.min(extracted_micros).alias("first_seen"),
        F.max(extracted_micros).alias("last_seen"),
    )
    return (
        key_history.groupBy(*entity.attributes)
        .agg(
            F.count("*").alias("key_count"),
            F.min_by(entity.key, F.struct("first_seen", entity.key)).alias("first_key"),
            F.min_by(entity.key, F.struct(-F.col("last_seen"), entity.key)).alias(
                "last_key"
            ),
        )
        .filter(F.col("key_count") > 1)
    )


def summarize_restated_orders(
    orders: DataFrame, extracts: DataFrame, entity: Entity
) -> DataFrame:
    """Summarize, per month and attribute, the orders whose dimension value has changed since they were placed.

    An upserted dimension keeps only the latest attributes, so reports restate these orders. ``orders`` must
    include the entity's key. Orders that predate the key's first extract cannot be compared and are excluded.
    """
    as_of_totals = (
        join_as_of(
            orders,
            _to_change_feed(extracts),
            entity.key,
            "order_datetime",
            entity.attributes,
        )
        .filter("matched")
        .groupBy(entity.key, order_month(), *entity.attributes)
        .agg(order_count(), revenue_cents())
    )
    changed_attributes = [
        F.when(~F.col(name).eqNullSafe(F.col("latest")[name]), name)
        for name in entity.attributes
    ]
    return (
        as_of_totals.join(_latest_members(extracts, entity), entity.key)
        .withColumn(
            "attribute", F.explode(F.array_compact(F.array(*changed_attributes)))
        )
        .groupBy("month", "attribute")
        .agg(*sum_columns("order_count", "cents"))
        .select("month", "attribute", "order_count", cents_as_revenue())
    )


def find_rekeyed_orders(
    orders: DataFrame, extracts: DataFrame, entity: Entity, identity: Sequence[str]
) -> DataFrame:
    """Find ``orders`` whose key was reassigned to another member, with the original member's ``current_key``.

    An order belongs to the member that its key referenced at order time, identified by the ``identity`` attributes.
    A key is reassigned if all of those attributes changed; a partial change is an update. ``status`` is ``moved``
    if the member now has one key, ``several_keys`` if it has more (``current_key`` is the smallest), and
    ``no_key``, with a null ``current_key``, if the member must be restored before the order can be repaired.
    """
    latest_identity = F.struct(*[f"latest.{name}" for name in identity])
    latest = materialize(
        _latest_members(extracts, entity).withColumn("latest", latest_identity)
    )
    current_keys = latest.groupBy(F.col("latest").alias("member")).agg(
        F.min(entity.key).alias("current_key"),
        F.when(F.count("*") == 1, "moved").otherwise("several_keys").alias("status"),
    )
    key_history = extracts.select(
        entity.key, "extracted_at", F.struct(*identity).alias("member")
    ).distinct()
    is_reassigned = ~reduce(
        or_,
        [F.col("member")[name].eqNullSafe(F.col("latest")[name]) for name in identity],
    )
    key_map = skew_join(
        materialize(key_history.join(latest, entity.key)),
        current_keys,
        ["member"],
        "left",
        condition=is_reassigned,
    )
    key_map = key_map.withColumn(
        "status", F.when(is_reassigned, F.coalesce("status", F.lit("no_key")))
    )
    joined = join_as_of(
        orders,
        _to_change_feed(key_map),
        entity.key,
        "order_datetime",
        ["current_key", "status"],
    )
    return joined.filter(F.col("status").isNotNull()).drop("matched")


def _to_change_feed(extracts: DataFrame) -> DataFrame:
    """Convert extracts to a change feed with one commit per extract."""
    return extracts.withColumns(
        {
            "change_type": F.lit(POSTIMAGE),
            "commit_version": F.unix_micros("extracted_at"),
            "commit_timestamp": F.col("extracted_at"),
        }
    )


def _latest_members(extracts: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's most recently extracted attributes as a ``latest`` struct."""
    return extracts.groupBy(entity.key).agg(
        F.max_by(F.struct(*entity.attributes), "extracted_at").alias("latest")
    )


def find_feed_inconsistencies(feed: DataFrame, entity: Entity) -> DataFrame:
    """Find commits where a key's change rows are missing or contradict its prior state. Empty for a valid feed."""

    def get_row_image(change_type: str) -> Column:
        return F.max(
            F.when(
                is_change_type(change_type), F.struct(*entity.attributes, "updated_at")
            )
        ).alias(change_type)

    def has(name: str) -> Column:
        return F.col(name).isNotNull()

    commits = feed.groupBy(entity.key, "commit_version").agg(
        *map(get_row_image, (INSERT, PREIMAGE, POSTIMAGE, DELETE))
    )
    prior_row = F.lag(F.coalesce(POSTIMAGE, INSERT)).over(
        Window.partitionBy(entity.key).orderBy("commit_version")
    )
    checks = {
        "missing_preimage": has(POSTIMAGE) & ~has(PREIMAGE),
        "missing_postimage": has(PREIMAGE) & ~has(POSTIMAGE),
        "no_prior_row": (has(PREIMAGE) | has(POSTIMAGE) | has(DELETE)) & ~has("prior"),
        "double_insert": has(INSERT) & has("prior"),
        "stale_preimage": F.col(PREIMAGE) != F.col("prior"),
    }
    problem = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        commits.withColumn("prior", prior_row)
        .select(entity.key, "commit_version", problem.alias("problem"))
        .dropna()
    )
