"""Address deduplication: match geography rows that are variants of the same place."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.addresses import (
    extract_house_and_unit_numbers,
    has_malformed_number,
    has_postcode,
    plain_address,
    normalize_text,
    strip_postcode,
)
from tillhouse.functions.logic import any_null, single_value_or_null
from tillhouse.functions.orders import order_count
from tillhouse.operators.graph import label_components, build_membership_edges
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import add_sequential_keys
from tillhouse.operators.similarity import is_within_two_edits, delete_character
from tillhouse.schemas import GEO
from tillhouse.sources.scratch import materialize

# A variant is treated as a distinct place rather than a typo once it has at least this many orders and at
# least this fraction of the similar variant's order count.
RARE_ORDER_THRESHOLD = 3
RARE_SHARE_THRESHOLD = 0.05

_NORMALIZED_COLUMNS = [f"plain_{name}" for name in GEO.attributes]
_PART_SEPARATOR = "|"


def merge_address_variants(transactions: DataFrame) -> DataFrame:
    """Map each distinct (address, city, state, country) to its canonical place.

    Rows are merged if they are equal after normalizing case, accents, punctuation, abbreviations and delivery
    notes; if one is a rare variant within one edit of the other (two if their numbers and postcode match);
    if they share an address and postcode within a city or state; or if one is missing its postcode, city,
    state or country and matches exactly one more complete place. Different house or unit numbers are never
    merged, nor are two frequently used rows that differ in both city and state.

    Each row gets a ``place_key``, its place's number of ``variants``, and the place's most complete and most
    frequent variant as ``place_address``, ``place_city``, ``place_state`` and ``place_country``.
    """
    normalized = [
        plain_address(F.col("address")),
        *[normalize_text(F.col(name)) for name in GEO.attributes[1:]],
    ]
    raw_variants = transactions.groupBy(*GEO.attributes).agg(order_count())
    variants = materialize(
        raw_variants.withColumns(dict(zip(_NORMALIZED_COLUMNS, normalized)))
    ).withColumn("form", _address_match_key(_NORMALIZED_COLUMNS))

    with_address = variants.filter(F.col("plain_address").isNotNull())
    match_keys = materialize(
        with_address.groupBy("form", *_NORMALIZED_COLUMNS).agg(
            F.sum("order_count").alias("orders")
        )
    )
    edges = _find_typo_edges(match_keys).union(_find_postal_address_edges(match_keys))
    clustered = materialize(label_components(match_keys, "form", edges, "place"))
    completed = clustered.join(_complete_partial_addresses(clustered), "form", "left")
    place_lookup = completed.select(
        "form", F.coalesce("completed", "place").alias("place")
    )
    resolved = skew_join(variants, place_lookup, ["form"], "left").withColumn(
        "place", F.coalesce("place", "form")
    )
    return _assign_canonical_places(materialize(resolved))


def _address_match_key(parts: Iterable[Column | str]) -> Column:
    return F.array_join(F.array(*parts), _PART_SEPARATOR, null_replacement="")


def _is_rare() -> Column:
    return F.col("orders") < F.greatest(
        F.lit(RARE_ORDER_THRESHOLD), F.col("leader.orders") * RARE_SHARE_THRESHOLD
    )


def _find_typo_edges(match_keys: DataFrame) -> DataFrame:
    """Build an edge from each misspelled match key to the most frequent of its closest matches."""
    candidates = [
        matches.select(
            "form",
            F.struct(F.lit(priority), "is_sound", "leader.orders", "leader.form").alias(
                "guess"
            ),
        )
        for priority, matches in enumerate(
            (_match_double_edits(match_keys), _match_single_edits(match_keys))
        )
    ]
    return (
        DataFrame.union(*candidates)
        .groupBy("form")
        .agg(F.max("guess")["form"].alias("meant"))
    )


def _match_single_edits(match_keys: DataFrame) -> DataFrame:
    """Pair each rare match key with every block representative (``leader``) that is one edit away.

    Uses symmetric-delete blocking: keys one edit apart become equal after deleting at most one character from each.
    Keys are compared only with the most frequent key in each block, which avoids all-pairs comparison.
    """
    position = F.explode(F.sequence(F.lit(0), F.length("form")))
    deletions = match_keys.select("form", "orders", position.alias("position")).select(
        "form",
        "orders",
        F.xxhash64(delete_character(F.col("form"), F.col("position"))).alias(
            "remainder"
        ),
    )
    # Nearly all blocks contain a single key. Filter those out using hashes before shuffling any strings.
    key_hash = F.xxhash64("form")
    blocks = deletions.groupBy("remainder").agg(
        (F.min(key_hash) != F.max(key_hash)).alias("is_shared")
    )
    shared_blocks = materialize(blocks.filter("is_shared").select("remainder"))
    candidates = materialize(
        skew_join(deletions, shared_blocks, ["remainder"], "left_semi")
    )

    address = F.substring_index("form", _PART_SEPARATOR, 1)
    candidates = candidates.withColumns(
        {
            "door": extract_house_and_unit_numbers(address),
            "is_garbled": has_malformed_number(address),
        }
    )
    valid_numbers = F.when(~F.col("is_garbled"), F.col("door"))
    representatives = candidates.groupBy("remainder").agg(
        F.max(
            F.struct((~F.col("is_garbled")).alias("is_sound"), "orders", "form", "door")
        ).alias("leader"),
        (F.min(valid_numbers) == F.max(valid_numbers)).alias("has_one_door"),
    )
    numbers_match = (F.col("door") == F.col("leader.door")) | (
        F.col("is_garbled") & F.col("has_one_door")
    )
    is_similar = F.levenshtein("form", "leader.form", 2) > 0
    typos = skew_join(
        candidates,
        representatives,
        ["remainder"],
        condition=_is_rare() & numbers_match & is_similar,
    )
    return typos.withColumn("is_sound", F.col("leader.is_sound"))


def _match_double_edits(match_keys: DataFrame) -> DataFrame:
    """Pair each rare match key with every ``leader`` within two edits that has the same numbers and postcode.

    Few streets share a house number and postcode, so keys are blocked on those plus each of first letter, city and
    state. Two edits leave at least one of the three intact. Keys are compared only with each block's most frequent key.
    """
    address = F.col("plain_address")
    blocking_key = F.explode(
        F.array(F.regexp_extract(address, r"\p{L}", 0), "plain_city", "plain_state")
    )
    candidates = match_keys.filter(has_postcode(address)).select(
        "form",
        "orders",
        F.array_append(
            extract_house_and_unit_numbers(address), F.substring_index(address, " ", -1)
        ).alias("numbers"),
        blocking_key.alias("trait"),
    )
    representatives = candidates.groupBy("numbers", "trait").agg(
        F.max(F.struct("orders", "form")).alias("leader")
    )
    is_similar = (F.col("form") != F.col("leader.form")) & is_within_two_edits(
        F.col("form"), F.col("leader.form")
    )
    typos = skew_join(
        candidates,
        representatives,
        ["numbers", "trait"],
        condition=_is_rare() & is_similar,
    )
    return typos.withColumn("is_sound", F.lit(True))


def _find_postal_address_edges(match_keys: DataFrame) -> DataFrame:
    """Build edges between match keys with the same address and postcode but a renamed or incorrect city or state."""
    regions = match_keys.filter(has_postcode(F.col("plain_address"))).select(
        "form",
        "plain_address",
        "plain_city",
        F.concat("plain_state", F.lit(_PART_SEPARATOR), "plain_country").alias(
            "plain_state"
        ),
    )
    unpivoted = regions.unpivot(
        ["form", "plain_address"], ["plain_city", "plain_state"], "level", "region"
    )
    return build_membership_edges(
        unpivoted.dropna(), "form", ["plain_address", "level", "region"]
    )


def _complete_partial_addresses(match_keys: DataFrame) -> DataFrame:
    """Return ``(form, completed)``, mapping each partial address to a more complete place if the match is unique."""
    address = F.col("plain_address")
    combinations = product(
        (address, strip_postcode(address)),
        *[(F.lit(None), F.col(part)) for part in _NORMALIZED_COLUMNS[1:]],
    )
    partial_key = F.explode(
        F.array_distinct(F.array(*map(_address_match_key, combinations)))
    )
    candidates = match_keys.select(
        "form", "place", partial_key.alias("shorter")
    ).filter(F.col("shorter") != F.col("form"))
    is_incomplete = any_null(_NORMALIZED_COLUMNS) | ~has_postcode(address)
    incomplete_keys = materialize(
        match_keys.filter(is_incomplete).select(F.col("form").alias("shorter"))
    )
    matches = materialize(
        skew_join(candidates, incomplete_keys, ["shorter"], "left_semi")
    )
    # Keep only the most complete matches; a partial version of another match would count the same place twice.
    most_complete = matches.join(
        matches.select(F.col("shorter").alias("form")).distinct(), "form", "left_anti"
    )
    return most_complete.groupBy(F.col("shorter").alias("form")).agg(
        single_value_or_null("place").alias("completed")
    )


def _assign_canonical_places(variants: DataFrame) -> DataFrame:
    completeness = sum(
        F.col(part).isNotNull().cast("int") for part in _NORMALIZED_COLUMNS
    )
    negated_length = -F.length(F.concat_ws("", *GEO.attributes))
    canonical = F.max(
        F.struct(completeness, "order_count", negated_length, *GEO.attributes)
    )
    places = variants.groupBy("place").agg(
        *[canonical[name].alias(f"place_{name}") for name in GEO.attributes],
        F.count("*").alias("variants"),
    )
    keyed_places = add_sequential_keys(places, "place_key")
    return skew_join(
        variants.select(*GEO.attributes, "order_count", "place"),
        keyed_places,
        ["place"],
    ).drop("place")
