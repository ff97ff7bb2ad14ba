"""Repair rejected lines and impute missing order attributes when the rest of the data gives an unambiguous match."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.logic import any_null, single_value_or_null
from tillhouse.operators.joins import skew_join_all
from tillhouse.schemas import ENTITIES, GEO, TRANSACTION, Entity
from tillhouse.sources import csv
from tillhouse.sources.scratch import materialize

_FIELDS_BEFORE_ADDRESS = TRANSACTION.fieldNames().index("address")
_FIELDS_AFTER_ADDRESS = len(TRANSACTION) - _FIELDS_BEFORE_ADDRESS - 1
_UNQUOTED_ADDRESS_PATTERN = rf'\A((?:{csv.FIELD_PATTERN},){{{_FIELDS_BEFORE_ADDRESS}}})([^"\\]*)((?:,{csv.FIELD_PATTERN}){{{_FIELDS_AFTER_ADDRESS}}})\z'
_SLASHED_BIRTHDATE_PATTERN = r",([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

# Repairs to try on each rejected line, as (regex pattern, replacement, key into _VERIFICATION_COLUMNS).
REPAIRS = {
    "quoted_address": (_UNQUOTED_ADDRESS_PATTERN, '$1"$2"$3', "place"),
    "day_first_birthdate": (_SLASHED_BIRTHDATE_PATTERN, ",$3-$2-$1", "person"),
    "month_first_birthdate": (_SLASHED_BIRTHDATE_PATTERN, ",$3-$1-$2", "person"),
}
_VERIFICATION_COLUMNS = {"place": GEO.attributes, "person": ["full_name", "birthdate"]}


def repair_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the repairable rejected ``lines``, each with its ``repair`` name and corrected ``mended_text``.

    Repairs are heuristic: an extra comma may belong to the country, and 03/04 may be March or April. A line is
    repaired only if exactly one distinct candidate is valid and matches a location or customer in the accepted lines.
    """
    rejected_line = F.when(F.col("reason").isNotNull(), F.struct(*lines.columns))
    verification_cols = [
        name for names in _VERIFICATION_COLUMNS.values() for name in names
    ]
    parsed = materialize(
        csv.parse_lines(lines).select(
            rejected_line.alias("original"), *verification_cols
        )
    )
    accepted = parsed.filter(F.col("original").isNull())
    rejected = parsed.filter(F.col("original").isNotNull())

    repair_exprs = [
        F.struct(
            F.lit(name), F.regexp_replace("original.line_text", pattern, replacement)
        )
        for name, (pattern, replacement, _) in REPAIRS.items()
    ]
    candidates = rejected.select(
        "original", F.inline(F.array(*repair_exprs)).alias("repair", "line_text")
    )
    valid_candidates = materialize(
        csv.parse_lines(candidates).filter(F.col("reason").isNull())
    )

    lookups = [
        (
            accepted.select(*names).distinct().withColumn(f"known_{kind}", F.lit(True)),
            names,
        )
        for kind, names in _VERIFICATION_COLUMNS.items()
    ]
    match_flags = [
        F.when(F.col("repair") == name, F.col(f"known_{kind}"))
        for name, (*_, kind) in REPAIRS.items()
    ]
    return (
        skew_join_all(valid_candidates, lookups, "left")
        .filter(F.coalesce(*match_flags))
        .groupBy("original")
        .agg(
            F.min("repair").alias("repair"),
            single_value_or_null("line_text").alias("mended_text"),
        )
        .filter(F.col("mended_text").isNotNull())
        .select("original.*", "repair", "mended_text")
    )


def impute_missing_attributes(transactions: DataFrame) -> DataFrame:
    """Return all ``transactions``, imputing a missing attribute when exactly one complete member matches.

    A null attribute fails the key lookup, which drops the order from reports. A product, customer or location is
    imputed only if it lacks a single attribute other than its label. ``filled_count`` counts a row's imputed values.
    """
    matches = run_concurrently(
        transactions.sparkSession,
        [
            partial(_match_incomplete_members, transactions, entity)
            for entity in ENTITIES
        ],
    )
    lookups = [(lookup, entity.attributes) for lookup, entity in zip(matches, ENTITIES)]
    complete_members = {
        entity.name: F.col(f"whole_{entity.name}") for entity in ENTITIES
    }
    imputed_cols = {
        name: F.coalesce(name, complete_members[entity.name][name])
        for entity in ENTITIES
        for name in entity.attributes
    }
    filled_count = sum(
        member.isNotNull().cast("int") for member in complete_members.values()
    )

    # Most rows have no null attributes and bypass the joins.
    has_nulls = any_null(imputed_cols)
    imputed = skew_join_all(
        transactions.filter(has_nulls), lookups, "left", null_safe=True
    ).withColumns(imputed_cols)
    unchanged = transactions.filter(~has_nulls).withColumn("filled_count", F.lit(0))
    return unchanged.union(imputed.select(*transactions.columns, filled_count))


def _match_incomplete_members(transactions: DataFrame, entity: Entity) -> DataFrame:
    """Return incomplete members that match exactly one complete member, with the match in ``whole_<entity>``."""
    match_col = f"whole_{entity.name}"
    is_incomplete = any_null(entity.attributes)
    member = F.struct(*entity.attributes)
    masked_variants = [
        member.withField(name, F.lit(None))
        for name in entity.attributes
        if name != entity.label
    ]
    match_keys = F.when(is_incomplete, F.array(member)).otherwise(
        F.array(*masked_variants)
    )
    return materialize(
        transactions.select(entity.attributes)
        .distinct()
        .select(F.inline(match_keys), F.when(~is_incomplete, member).alias("candidate"))
        .groupBy(*entity.attributes)
        .agg(
            single_value_or_null("candidate").alias(match_col),
            F.bool_or(F.col("candidate").isNull()).alias("occurs"),
        )
        .filter(F.col("occurs") & F.col(match_col).isNotNull())
        .drop("occurs")
    )
