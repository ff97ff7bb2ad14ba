"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison within a group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 4

# Possible alignments of a string with one that is ``length_diff`` characters longer: the two segments that
# contain the edits, and the shift of the substring between them.
_ALIGNMENTS = [
    (first, second, length_diff, shift)
    for first, second in combinations(range(SEGMENTS), 2)
    for length_diff in range(MAX_EDITS + 1)
    for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
]


def find_similar_pairs(
    df: DataFrame, text_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return all ``(group, text_a, text_b, distance)`` with ``text_a < text_b`` and an edit distance of at most 2.

    Two edits affect at most two of a string's four segments, so candidate pairs must match on the other two
    (the partition filter of Li et al., "Pass-Join", 2011). When many strings share those segments, such as a
    common surname, comparing them would still be quadratic. These oversized buckets are instead matched on
    variants with up to two characters deleted, which only near-duplicates share. There are no false negatives.
    """
    texts = materialize(
        df.select(*group_by, F.col(text_col).alias("text")).dropna().distinct()
    )
    signatures = _segment_signatures(texts, group_by)

    # A string has about length^2 / 2 deletion variants; for buckets larger than that, matching on variants is cheaper.
    min_length = F.min(F.length("text")).cast("bigint")
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("texts"),
        F.bool_or("is_own").alias("has_owner"),
        (2 * F.count("*") > min_length * min_length).alias("is_crowded"),
    )
    shared_buckets = materialize(
        buckets.filter(F.col("has_owner") & (F.col("texts") > 1)).select(
            "signature", "is_crowded"
        )
    )
    entries = materialize(skew_join(signatures, shared_buckets, ["signature"]))

    large_bucket_texts = (
        entries.filter("is_crowded").select(*group_by, "text").distinct()
    )
    small_bucket_entries = entries.filter(~F.col("is_crowded")).drop("is_crowded")
    entries = materialize(
        small_bucket_entries.unionByName(
            _deletion_signatures(large_bucket_texts, group_by)
        )
    )
    index_entries = entries.filter("is_own").select(
        *group_by, "signature", F.col("text").alias("other")
    )
    # Two index entries with the same signature match in both directions, so keep only one.
    is_canonical_pair = ~F.col("is_own") | (F.col("text") < F.col("other"))
    candidates = entries.join(
        index_entries.hint("merge"), [*group_by, "signature"]
    ).filter(is_canonical_pair)
    scored_pairs = candidates.select(
        *group_by,
        F.least("text", "other").alias("text_a"),
        F.greatest("text", "other").alias("text_b"),
        F.levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return scored_pairs.filter(F.col("distance") > 0).distinct()


def is_within_two_edits(text: Column, other: Column) -> Column:
    """Check whether two strings are within two edits, counting an adjacent transposition as one edit.

    A transposition costs two Levenshtein edits but preserves the character multiset; any other typo costs one and
    changes the multiset by one. The distance plus the multiset difference is therefore twice the number of typos.
    """

    def count_extra_chars(left: Column, right: Column) -> Column:
        def add_extra_count(acc: Column, char: Column) -> Column:
            left_count, right_count = (
                F.length(side) - F.length(F.replace(side, char))
                for side in (left, right)
            )
            return acc + F.greatest(left_count - right_count, F.lit(0))

        return F.aggregate(
            F.array_distinct(F.split(left, "")), F.lit(0), add_extra_count
        )

    distance = F.levenshtein(text, other, 4)
    return (distance >= 0) & (
        distance
        + F.greatest(count_extra_chars(text, other), count_extra_chars(other, text))
        <= 4
    )


def delete_character(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position`` from ``text``. Position 0 is a no-op."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _segment_signatures(texts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """For each alignment, hash the unedited segments a string would share with one of equal or shorter length.

    ``is_own`` flags the index entries: alignments that describe the string itself as the shorter one of a pair.
    """
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in _ALIGNMENTS)
    aligned = texts.selectExpr(
        "*", f"inline(array({alignments_sql})) AS (first, second, growth, shift)"
    )
    text = F.col("text")
    first = F.col("first")
    second = F.col("second")
    length = F.length(text) - F.col("growth")

    def get_offset(segment: Column) -> Column:
        return F.floor(length * segment / SEGMENTS).cast("int")

    prefix = F.left(text, get_offset(first))
    middle = F.substr(
        text,
        get_offset(first + 1) + F.col("shift") + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.right(text, length - get_offset(second + 1))
    return aligned.filter(length >= 0).select(
        *group_by,
        text,
        F.xxhash64(*group_by, length, first, second, prefix, middle, suffix).alias(
            "signature"
        ),
        ((F.col("growth") == 0) & (F.col("shift") == 0)).alias("is_own"),
    )


def _deletion_signatures(texts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Hash every variant of each string with up to two characters deleted."""
    positions = texts.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.length("text")))
    )
    position_pairs = positions.withColumn(
        "earlier",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("later") - 1, F.lit(0)))),
    )
    variant = delete_character(
        delete_character(F.col("text"), F.col("later")), F.col("earlier")
    )
    signature = F.xxhash64(*group_by, variant).alias("signature")
    return position_pairs.select(
        *group_by, "text", signature, F.lit(True).alias("is_own")
    ).distinct()
